"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.llm.rows import pack_rows, unpack_rows
from timepoint.operators.joins import Lookup
from timepoint.storage.workspace import checkpoint_with_metrics

_MANTISSA_BITS = 53


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample documents so that each ``source`` has its target share, then shuffle them globally.

    The expected output size is ``epochs`` times the input size, where ``size`` measures a document
    (by default in characters of ``text``). Sources are sampled in proportion to ``weights``, and
    unlisted sources are dropped. Without weights, a source's weight is its size to the power
    ``1 / temperature``, which upsamples small sources.

    Each document's copy count is Poisson distributed, with a mean of its source's target size
    divided by its current size. Sampling uses a hash of ``seed``, ``doc_id``, ``source`` and
    ``text``, so the result and its order are independent of partitioning and task retries.

    Adds ``repeat_rate`` (the Poisson mean), ``copy_no`` (zero-based) and ``shuffle_key`` (the
    global sort key, from 0 to 1), replacing any existing columns with those names.

    A null source is treated as a separate source. A null or negative size counts as 0, and sources
    of size 0 are dropped. Empty texts are sampled like any other, and duplicate rows get the same
    copy count. Empty input produces empty output.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, temperature positive"
        )
    packed = pack_rows(
        docs,
        source=F.struct(F.col("source").alias("name")),
        size=F.greatest(F.length("text") if size is None else size, F.lit(0)),
        draw=F.xxhash64(F.lit(seed), "doc_id", "source", "text"),
    )
    rates = Lookup(
        _compute_sampling_rates(packed, weights, temperature, epochs), ["source"]
    )
    num_copies = poisson_quantile(_hash_to_uniform(F.col("draw")), F.col("rate"))
    sampled = rates.join(packed).select(
        "row", "rate", "draw", F.posexplode(F.array_repeat(F.lit(True), num_copies))
    )
    sort_key = _hash_to_uniform(F.xxhash64("draw", "pos"))
    return _sort_globally(
        unpack_rows(
            sampled,
            repeat_rate=F.col("rate"),
            copy_no=F.col("pos"),
            shuffle_key=sort_key,
        )
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``probability``.

    Terms are computed in log space to avoid underflow for large means. The sum is truncated where
    the remaining tail is below double precision.
    """

    def add_term(acc: Column, count: Column) -> Column:
        cumulative = acc["cumulative"] + F.exp(acc["log_term"])
        return F.struct(
            (acc["log_term"] + F.log(mean / count)).alias("log_term"),
            cumulative.alias("cumulative"),
            F.when(cumulative <= probability, count)
            .otherwise(acc["count"])
            .alias("count"),
        )

    initial = F.struct(
        (-mean).alias("log_term"),
        F.lit(0.0).alias("cumulative"),
        F.lit(0).alias("count"),
    )
    counts = F.sequence(F.lit(1), (mean + 9 * F.sqrt(mean) + 12).cast("int"))
    return F.aggregate(counts, initial, add_term, lambda acc: acc["count"])


def _compute_sampling_rates(
    packed: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    source_sizes = packed.groupBy("source").agg(
        F.sum("size").cast("double").alias("size")
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    sources, totals = checkpoint_with_metrics(
        source_sizes.filter("size > 0").withColumn("weight", weight),
        size=F.sum("size"),
        weight=F.sum("weight"),
    )
    size_per_weight = (
        epochs * totals["size"] / totals["weight"] if totals["weight"] else 0.0
    )
    rate = size_per_weight * F.col("weight") / F.col("size")
    return sources.select("source", rate.alias("rate")).filter("rate > 0")


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)), F.lit(list(named_weights.values()))
    )
    name = F.col("source.name").cast("string")
    source_weight = F.try_element_at(weight_map.cast("map<string, double>"), name)
    return F.when(name.isNull(), float(weights.get(None, 0))).otherwise(source_weight)


def _hash_to_uniform(hash_col: Column) -> Column:
    return F.shiftrightunsigned(hash_col, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def _sort_globally(df: DataFrame) -> DataFrame:
    """Sort by ``shuffle_key``. Keys are uniform, so range partitioning needs no sampling scan."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = (F.col("shuffle_key") * num_partitions).cast("int")
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
