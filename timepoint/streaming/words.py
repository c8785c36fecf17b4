"""Streaming word count, used as a smoke test for a text stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.storage.live import UpsertTable
from timepoint.streaming import sinks
from timepoint.streaming.runner import Stream, StreamRun


def count_words(texts: DataFrame) -> DataFrame:
    """Split the ``text`` column on single spaces and count each token, including empty tokens."""
    words = texts.select(F.explode(F.split("text", " ")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("word_count"))


def word_counts_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of running counts, keyed by word."""
    return UpsertTable(spark, path, "word string, word_count bigint", ["word"])


def start_word_counts(
    texts: DataFrame, path: str, run: StreamRun, output_mode: str = "update"
) -> Stream:
    """Start a stream that upserts running word counts after each micro-batch.

    The ``complete`` output mode rewrites all counts on every micro-batch.
    """
    table = word_counts_table(texts.sparkSession, path)
    return sinks.start_upsert_sink(
        count_words(texts), table, run, output_mode=output_mode
    )
