"""Projection helpers for columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns, evaluating each only once per row.

    Predicate pushdown inlines a projected expression into the filter, which would re-parse a
    message for every condition on its fields. Filters on a generator's output can't be pushed below
    it, while filters on the other columns are still pushed down to the scan.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return rows.select("*", F.inline(F.array(F.struct(*fields))))
