"""Bus and tram delay document collections used by the reports."""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from timepoint import schemas
from timepoint.functions.codes import TRANSPORT_MODES
from timepoint.functions.times import parse_instant, utc_date
from timepoint.sources.delays import OUTLIER_DELAY_S
from timepoint.storage.live import AppendTable

_DOCUMENT_SCHEMA = (
    "doc_id string, vehicle_id string, stop_name string, stop_id string, line bigint, "
    "ts_text string, delay bigint, msg_partition int, msg_offset bigint"
)
_SMALL_FILES_PER_DATE = 4


class DelayStore:
    """The ``bus`` and ``tram`` collections, partitioned by collection and UTC observation date.

    Each partition can be read independently, and its small files are compacted as batches arrive.
    The store's path can be used as a data directory's ``delay_docs`` table. Documents ingested from
    messages also retain the source partition and offset.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = AppendTable(
            spark,
            path,
            f"store_name string, {_DOCUMENT_SCHEMA}, obs_date date",
            parts={name: F.col(name) for name in ("store_name", "obs_date")},
            max_files=_SMALL_FILES_PER_DATE,
        )

    def load(self, docs: DataFrame, batch_id: str) -> None:
        """Append documents to their ``store_name`` collection, idempotently per ``batch_id``.

        Missing fields are filled with nulls.
        """
        self.table.append(_with_obs_date(docs), batch_id)

    def insert(self, store_name: str, **fields: str | int | None) -> str:
        """Insert a single document without rewriting existing data, and return its generated ID."""
        unknown_fields = set(fields) - (
            set(schemas.column_names(_DOCUMENT_SCHEMA)) - {"doc_id"}
        )
        if unknown_fields:
            raise ValueError(
                f"a delay document cannot be given {', '.join(sorted(unknown_fields))}"
            )
        if store_name not in TRANSPORT_MODES:
            raise ValueError(f"there is no collection {store_name}")
        doc_id = uuid.uuid4().hex
        document = {"store_name": store_name, "doc_id": doc_id, **fields}
        values = (F.lit(value).alias(name) for name, value in document.items())
        row = _with_obs_date(self.spark.range(0, 1, 1, 1).select(*values))
        self.table.append(row, f"insert@{doc_id}", merge=False)
        return doc_id

    def read(
        self, store_name: str | None = None, obs_date: dt.date | None = None
    ) -> DataFrame:
        """Read documents, optionally filtered by collection and ``obs_date``."""
        if store_name is None:
            docs = self.table.read()
            return docs.filter(F.col("obs_date") == obs_date) if obs_date else docs
        date_partition = f"obs_date={obs_date}/" if obs_date else ""
        return self.table.read(f"store_name={store_name}/{date_partition}")

    def summary(self) -> DataFrame:
        """Return document counts, mean plausible delay and file count per collection and date."""
        return (
            self.read()
            .withColumn("file", F.input_file_name())
            .groupBy("store_name", "obs_date")
            .agg(
                F.count("*").alias("docs"),
                F.count("msg_offset").alias("streamed_docs"),
                F.avg(F.when(F.col("delay") < OUTLIER_DELAY_S, F.col("delay"))).alias(
                    "avg_delay"
                ),
                F.count_distinct("file").alias("data_files"),
            )
        )


def _with_obs_date(docs: DataFrame) -> DataFrame:
    fields = (
        (docs[field.name] if field.name in docs.columns else F.lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(_DOCUMENT_SCHEMA)
    )
    docs = docs.filter(F.col("store_name").isin(*TRANSPORT_MODES)).select(
        "store_name", *fields
    )
    return docs.withColumn("obs_date", utc_date(parse_instant("ts_text")))
