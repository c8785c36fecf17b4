"""Batch and streaming readers for Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from timepoint.operators.partitioning import repartition_across_cores
from timepoint.schemas import TABLE_SCHEMAS, column_names
from timepoint.storage import files


def table_path(data_dir: str, table: str) -> str:
    """Return the path of the ``<table>.parquet`` file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory, selecting only the columns in ``schema``."""
    return spark.read.schema(schema).parquet(path).select(column_names(schema))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from a data directory."""
    return read_parquet(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def spread(df: DataFrame, repartition_col: str) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions for downstream parsing.

    Highly compressed text can fit in a single input split and still take minutes to parse. Tables
    with enough splits, which includes all large ones, are not shuffled.
    """
    return (
        repartition_across_cores(df, repartition_col)
        if _is_underpartitioned(df)
        else df
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    repartition_col: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming files, as a stream.

    All available files form one micro-batch unless ``max_files_per_trigger`` is set. A single file
    is repartitioned by ``repartition_col`` under the same condition as in :func:`spread`.
    """
    # Declare the ``delivery`` partition column, as it can't be discovered from an empty directory.
    reader = spark.readStream.schema(f"{schema}, delivery string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not files.is_file(spark, path):
        return reader.parquet(path).select(column_names(schema))
    # The file source accepts only directories and globs; braces turn the file name into a glob.
    parent_dir, separator, file_name = path.rpartition("/")
    stream = reader.parquet(f"{parent_dir}{separator}{{{file_name}}}").select(
        column_names(schema)
    )
    if _is_underpartitioned(read_parquet(spark, path, schema)):
        return repartition_across_cores(stream, repartition_col)
    return stream


def _is_underpartitioned(df: DataFrame) -> bool:
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )
