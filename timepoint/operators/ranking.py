"""Top-N ranking, globally and per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the top ``n`` rows with their ``rank_no``. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(
        "rank_no", F.row_number().over(Window.orderBy(*order_by))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], n: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank_no``.

    Spark also applies the row-number limit before the shuffle, which reduces skew from large groups.
    """
    rank_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= n)
