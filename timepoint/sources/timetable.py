"""Read the stored, versioned timetable.

Each version is a Parquet directory ``edition=<n>`` holding the combined timetable, partitioned into
``transport=bus`` and ``transport=tram``. The latest version is the current one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint import schemas
from timepoint.functions.codes import get_transport_mode
from timepoint.functions.times import clock_seconds
from timepoint.operators.projection import with_columns_once
from timepoint.sources.tables import read_parquet, table_path
from timepoint.storage.tables import VersionedTable


def get_versioned_timetable(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned timetable table at ``path``."""
    return VersionedTable(
        spark, path, f"{schemas.TIMETABLE}, transport string", "transport"
    )


def read_timetable(
    spark: SparkSession, path: str, transport: str | None = None
) -> DataFrame:
    """Read the current version with its ``transport`` column, optionally filtered to bus or tram.

    Also accepts a plain Parquet table with the timetable schema.
    """
    table = get_versioned_timetable(spark, path)
    if table.editions():
        timetable = table.read()
    else:
        timetable = with_transport(read_parquet(spark, path, schemas.TIMETABLE))
    return timetable.filter(F.col("transport") == transport) if transport else timetable


def read_input_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``timetable`` table from a data directory."""
    return read_timetable(spark, table_path(data_dir, "timetable")).drop("transport")


def with_transport(timetable: DataFrame) -> DataFrame:
    """Add ``transport``, which is ``bus`` or ``tram``."""
    return timetable.withColumn("transport", get_transport_mode("line"))


def with_valid_clock(timetable: DataFrame) -> DataFrame:
    """Keep rows with a valid stop time, adding ``clock`` as seconds into the service date."""
    parsed_df = with_columns_once(
        timetable, clock=clock_seconds("stop_time").cast("bigint")
    )
    return parsed_df.filter(F.col("clock").isNotNull())
