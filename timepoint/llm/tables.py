"""Helpers for reading the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from timepoint.llm.arrays import SHARD_BYTES
from timepoint.sources.tables import spread, table_path

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the following Parquet tables, including any additional columns.

    * ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
    * ``benchmark``: ``item_id``, ``text``
    * ``pages``: ``page_id``, ``url``, ``html``
    * ``embeddings``: ``vec_id``, ``embedding``, ``label``
    """
    return spark.read.parquet(table_path(data_dir, table))


def prepare_for_python_udf(df: DataFrame, partition_col: str = "doc_id") -> DataFrame:
    """Prepare a scan for a Python UDF: distribute it over all cores, in shard-sized Arrow batches.

    Sets the session's Arrow batch size unless it is already configured. With Spark's default of
    64 MB, executors retain hundreds of megabytes of off-heap buffers.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, SHARD_BYTES)
    return spread(df, partition_col)
