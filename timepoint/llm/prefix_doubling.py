"""Build suffix and longest common prefix (LCP) arrays with shuffles and built-in functions.

Level ``k`` ranks the first ``2**k`` symbols of every suffix by sorting the distinct rank pairs from
the previous level (Manber and Myers, 1993). Only distinct pairs are sorted, and ranks are joined
back with salted joins, so skewed symbol frequencies are safe. Fully ranked sequences are dropped
from later iterations, so a few long sequences don't force the rest to be reprocessed.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.llm.groups import join_salted_groups, add_salt, aggregate_salted
from timepoint.storage.workspace import materialize_with_metrics, materialize

# monotonically_increasing_id() stores the partition id above this many bits.
_ROW_BITS = 33

# Marks the end of a sequence. Sorts before every symbol and rank.
_END_SENTINEL = -(2**63)


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort the suffixes of sequences that are given as one row per symbol.

    Rows have ``sequence``, ``length`` (of the sequence), ``remaining`` (symbols from this one to
    the end) and a bigint ``symbol``. Adds ``slot``, which increases in lexicographic order and is
    shared by equal suffixes, and ``lcp``, the length of the longest common prefix with the previous
    slot.
    """
    suffixes, levels = _rank_by_prefix_doubling(
        add_salt(symbols, "sequence", "remaining")
    )
    slots = materialize(
        _assign_ordered_ids(aggregate_salted(suffixes, ["ranks"]), "slot", "ranks")
    )
    slots = slots.join(_compute_lcp(slots, levels), "slot", "left").fillna(0, "lcp")
    return join_salted_groups(suffixes, slots, ["ranks"]).select(
        *symbols.columns, "slot", "lcp"
    )


def with_previous_non_null(
    df: DataFrame, value: Column, name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the last non-null ``value`` among rows with the same keys and a lower ``slot``.

    Each partition of the sort that assigned the slots is scanned independently. One row per
    partition and key is broadcast to forward-fill across partition boundaries, so keys must have
    low cardinality.
    """
    df = df.withColumn("part", F.shiftright("slot", _ROW_BITS))
    frame = Window.unboundedPreceding, -1
    within_partition = (
        Window.partitionBy(*keys, "part").orderBy("slot").rowsBetween(*frame)
    )
    across_partitions = Window.partitionBy(*keys).orderBy("part").rowsBetween(*frame)
    boundary_values = (
        df.groupBy(*keys, "part")
        .agg(F.max_by(value, F.when(value.isNotNull(), F.col("slot"))).alias("carried"))
        .withColumn(
            "carried", F.last("carried", ignorenulls=True).over(across_partitions)
        )
    )
    return (
        df.withColumn(name, F.last(value, ignorenulls=True).over(within_partition))
        .join(F.broadcast(boundary_values), [*keys, "part"])
        .withColumn(name, F.coalesce(name, "carried"))
        .drop("part", "carried")
    )


def _rank_by_prefix_doubling(symbols: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the suffixes with their per-level ``ranks``, and the ranked pairs for levels 1 and up.

    A suffix's ranks stop at the level that covers its full length. Rank arrays sort in the same
    order as the suffixes.
    """
    pending = symbols.withColumns({"rank": F.col("symbol"), "ranks": F.array("symbol")})
    window = Window.partitionBy("sequence").orderBy(F.desc("remaining"))
    finished, levels = [], []
    while True:
        span = 2 ** len(levels)
        pairs = pending.withColumn(
            "back", F.lead("rank", span, _END_SENTINEL).over(window)
        )
        pairs, metrics = materialize_with_metrics(
            pairs.withColumnRenamed("rank", "front"), longest=F.max("length")
        )
        finished.append(pairs.filter(F.col("length") <= span))
        if (metrics["longest"] or 0) <= span:
            return reduce(DataFrame.unionByName, finished), levels

        pairs = pairs.filter(F.col("length") > span)
        join_keys = ["front", "back"]
        levels.append(
            materialize(
                _assign_ordered_ids(
                    aggregate_salted(pairs, join_keys), "rank", *join_keys
                )
            )
        )
        ranks = F.expr(f"if(remaining > {span}, array_append(ranks, rank), ranks)")
        pending = (
            join_salted_groups(pairs, levels[-1], join_keys)
            .withColumn("ranks", ranks)
            .drop(*join_keys)
        )


def _compute_lcp(slots: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Compute ``lcp`` for each slot that has the same first symbol as the previous slot.

    Starting at the lowest level where two adjacent suffixes differ, their ranks are expanded into
    pairs one level at a time. If the front halves match, their length is added to the LCP and the
    search continues in the back halves.
    """
    neighbours = materialize(
        with_previous_non_null(slots.select("slot", "ranks"), F.col("ranks"), "before")
        .filter("ranks[0] = before[0]")
        .withColumn("same", F.zip_with("ranks", "before", lambda a, b: a.eqNullSafe(b)))
        .withColumn("level", F.expr("int(array_position(same, false)) - 1"))
        .selectExpr(
            "slot", "level", "get(ranks, level) AS a", "get(before, level) AS b"
        )
    )
    # A suffix whose ranks run out first ends exactly at the span of the last common level.
    prefix_matches = neighbours.filter("b IS NULL").selectExpr(
        "slot", "shiftleft(1, level - 1) AS lcp"
    )
    mismatches = neighbours.filter("b IS NOT NULL").withColumn("lcp", F.lit(0))
    fronts_match = F.col("a_front") == F.col("b_front")

    def select_half(side: str) -> Column:
        """Return the next rank to compare, or a unique non-matching key past the suffix's end."""
        rank = F.when(fronts_match, F.col(f"{side}_back")).otherwise(
            F.col(f"{side}_front")
        )
        return F.greatest(rank, F.bitwise_not("slot")).alias(side)

    active = mismatches.limit(0)
    for level in range(len(levels), 0, -1):
        active = active.unionByName(mismatches.filter(F.col("level") == level))
        for side in "ab":
            rank_pairs = levels[level - 1].selectExpr(
                f"rank AS {side}", f"front AS {side}_front", f"back AS {side}_back"
            )
            active = active.join(rank_pairs, side, "left")
        lcp = F.col("lcp") + F.when(fronts_match, 2 ** (level - 1)).otherwise(0)
        active = active.select(
            "slot", "level", select_half("a"), select_half("b"), lcp.alias("lcp")
        )
    return active.select("slot", "lcp").union(prefix_matches)


def _assign_ordered_ids(df: DataFrame, name: str, *sort_cols: str) -> DataFrame:
    """Assign increasing ids to distinct rows in sort order, with gaps between partitions.

    Materialize the result before reusing it.
    """
    return df.orderBy(*sort_cols).withColumn(name, F.monotonically_increasing_id())
