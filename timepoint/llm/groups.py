"""Salted joins for attaching group aggregates to rows when keys are skewed.

Each row gets a salt, and the aggregation collects the salts present in each group. The aggregates
are then replicated once per salt, which spreads a hot key's join across many tasks while adding
little overhead for small groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 256


def add_salt(rows: DataFrame, *hash_cols: str) -> DataFrame:
    """Add ``salt`` by hashing columns that vary within a group, so it is stable across retries."""
    return rows.withColumn("salt", F.pmod(F.hash(*hash_cols), F.lit(NUM_SALTS)))


def aggregate_salted(
    rows: DataFrame, keys: Sequence[str], /, **aggregations: Column
) -> DataFrame:
    """Aggregate salted rows to one row per group with its ``salts``, using map-side aggregation."""
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    return rows.groupBy(*keys).agg(F.collect_set("salt").alias("salts"), *agg_exprs)


def join_salted_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join salted rows to their group's columns, dropping rows with no matching group."""
    replicated_groups = groups.withColumn("salt", F.explode("salts")).drop("salts")
    return rows.join(replicated_groups.hint("merge"), [*keys, "salt"])


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: str, /, **aggregations: Column
) -> DataFrame:
    """Add window-style aggregates over non-null ``keys``, salting on ``salt_by`` to handle skew."""
    rows = add_salt(rows, salt_by)
    return join_salted_groups(
        rows, aggregate_salted(rows, keys, **aggregations), keys
    ).drop("salt")
