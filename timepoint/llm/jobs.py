"""Corpus jobs that take user-supplied weights, rules or an index in addition to an input path."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from timepoint.llm.mixing import mix_sources
from timepoint.llm.substring_dedup import MIN_BYTES, dedup_next_batch
from timepoint.llm.tables import prepare_for_python_udf
from timepoint.llm.url_filter import judge_urls


def mix(
    spark: SparkSession,
    documents: str,
    weights: Sequence[str],
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample a shuffled training mix from Parquet documents, with weights such as ``web=0.6``."""
    parsed = [weight.rpartition("=") for weight in weights]
    if not all(separator for _, separator, _ in parsed):
        raise ValueError("write each weight as source=number")
    source_weights = {source: float(value) for source, _, value in parsed}
    return mix_sources(
        spark.read.parquet(documents), source_weights, epochs=epochs, seed=seed
    )


def apply_url_rules(
    spark: SparkSession,
    pages: str,
    rules: str,
    default: Literal["allow", "block"] = "allow",
) -> DataFrame:
    """Apply URL rules from a CSV with the header ``verdict,host,path`` to Parquet pages."""
    rules_df = spark.read.csv(rules, header=True)
    return judge_urls(spark.read.parquet(pages), rules_df, default=default)


def dedup_batch(
    spark: SparkSession,
    documents: str,
    index: str,
    batch: str,
    min_bytes: int = MIN_BYTES,
) -> DataFrame:
    """Deduplicate long substrings within new Parquet documents and against earlier batches.

    The documents are added to the ``index`` directory under the name ``batch``. Safe to rerun.
    """
    docs = prepare_for_python_udf(spark.read.parquet(documents))
    return dedup_next_batch(docs, index, batch, min_bytes=min_bytes).drop("kept_bytes")
