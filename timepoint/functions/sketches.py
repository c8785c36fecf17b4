"""Approximate distinct counts in bounded memory."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LOG2_REGISTERS = 14


def distinct_sketch(*columns: str) -> Column:
    """Aggregate value combinations into a mergeable HyperLogLog sketch, skipping any with a null.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    all_non_null = reduce(
        operator.and_, (F.col(column).isNotNull() for column in columns)
    )
    return F.hll_sketch_agg(
        F.when(all_non_null, F.xxhash64(*columns)), _HLL_LOG2_REGISTERS
    )
