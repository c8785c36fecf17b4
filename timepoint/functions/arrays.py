"""Search functions for sorted array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def offset_to_nearest(sorted_array: str, target: str) -> Column:
    """Return the element nearest to ``target`` in an ascending, non-empty array, minus ``target``.

    Ties go to the smaller element. Binary search keeps the cost per row at O(log n): it builds,
    bit by bit, the last index whose element is closer to the target than its predecessor.
    """
    candidate_index = "position + shiftleft(1, bit)"
    return F.expr(f"""
        aggregate(
          sequence(int(log2(size({sorted_array}))), 0, -1),
          0,
          (position, bit) -> if(
            get({sorted_array}, {candidate_index} - 1) + get({sorted_array}, {candidate_index}) < 2 * ({target}),
            {candidate_index},
            position),
          position -> {sorted_array}[position] - ({target}))
    """)
