"""Exact medians. For an even number of values, the lower of the two middle values is returned."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.operators.joins import Lookup

# The sketch's relative rank error is at most 1 / accuracy; the margin is five times that.
_SKETCH_ACCURACY = 20000
_QUANTILE_MARGIN = 5 / _SKETCH_ACCURACY


def low_cardinality_median(column: str) -> Column:
    """Return a median aggregate for integers in a small range. Stores one count per distinct value."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}`)").cast(
        "bigint"
    )


def lower_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the ``median`` and count (``values``) per key, for groups of any size and distribution.

    A mergeable quantile sketch first bounds each median. Values outside the bounds are reduced to
    counts before the shuffle, so a task sorts at most the distinct values in the middle 0.1% of a
    group. ``df`` is scanned twice; keys and values must not be null.
    """
    as_double = F.col(column).cast("double")
    quantiles = F.percentile_approx(
        as_double, [0.5 - _QUANTILE_MARGIN, 0.5 + _QUANTILE_MARGIN], _SKETCH_ACCURACY
    )
    bounds = df.groupBy(*keys).agg(
        quantiles[0].alias("low"), quantiles[1].alias("high")
    )
    side = (
        F.when(as_double < F.col("low"), -1)
        .when(as_double > F.col("high"), 1)
        .otherwise(0)
    )
    counts = (
        Lookup(bounds, keys)
        .join(df)
        .groupBy(
            *keys, side.alias("side"), F.when(side == 0, F.col(column)).alias("median")
        )
        .agg(F.count("*").alias("copies"))
    )
    window = Window.partitionBy(*keys)
    rank_columns = {
        "values": F.sum("copies").over(window),
        "last_rank": F.sum("copies").over(window.orderBy("side", "median")),
    }
    first_rank = F.col("last_rank") - F.col("copies") + 1
    return (
        counts.withColumns(rank_columns)
        .filter(F.ceil(F.col("values") / 2).between(first_rank, F.col("last_rank")))
        .select(*keys, "median", "values")
    )
