"""Sequence alignment of observed times to scheduled times.

Each observation has a set of candidate schedule entries. The alignment selects at most one per
observation, such that the matches are strictly increasing in scheduled time, and maximises a score:

* Each match adds ``MATCH_REWARD_S``.
* The change in delay since the previous match is penalised, as delay builds up gradually. After a
  pause, such as a layover, the penalty is lower, but the delay is still carried over.
* Skipped schedule time incurs a small penalty, and moving further ahead of schedule a large one.
* A match with no predecessor within ``reach_s`` is scored as if the previous delay were zero.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

MATCH_REWARD_S = 600
PAUSE_THRESHOLD_S = 900
PAUSED_CHANGE_COST = 0.25
SKIP_COST = 0.125
EARLY_COST = 2.0

# Number of candidates whose transition costs are computed in one vectorised batch.
_ROWS_AT_ONCE = 64

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def align_to_schedule(
    candidates: DataFrame,
    keys: Sequence[str],
    reach_s: int,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add a ``picked`` flag that marks the candidates selected by the alignment.

    ``candidates`` must have the columns ``seen``, ``planned`` and ``next_planned`` (the time of the
    next schedule entry), all in seconds. Rows with a null ``planned`` are never selected.

    The delays of any two candidates must differ by at most ``reach_s``. A longer gap between
    observations then splits a key's candidates into independent segments, which are aligned in
    parallel. ``candidates`` is scanned three times.
    """
    unscheduled = candidates.where(F.col("planned").isNull()).withColumn(
        "picked", F.lit(False)
    )
    arrow_schema = to_arrow_schema(unscheduled.schema)

    def align_segment(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("seen", "planned", *tie_breakers)]
        )
        picked = np.zeros(len(table), bool)
        times = (table[name].to_numpy() for name in ("seen", "planned", "next_planned"))
        picked[find_best_chain(*times, reach_s)] = True
        result = table.append_column("picked", pa.array(picked)).select(
            arrow_schema.names
        )
        # Input timestamps use the session time zone, but the output must be in UTC.
        return result.cast(arrow_schema)

    scheduled = candidates.where(F.col("planned").isNotNull())
    scheduled = scheduled.withColumn("period", F.floor(F.col("seen") / reach_s))
    segment_id = F.col("period") - F.rank().over(
        Window.partitionBy(*keys).orderBy("period")
    )
    segments = (
        scheduled.select(*keys, "period").distinct().withColumn("stretch", segment_id)
    )
    # Use a sort-merge join: the segments grow with the fleet, and both sides are shuffled before
    # their size is known.
    return (
        scheduled.join(segments.hint("merge"), [*keys, "period"])
        .groupBy(*keys, "stretch")
        .applyInArrow(align_segment, unscheduled.schema)
        .union(unscheduled)
    )


def find_best_chain(
    seen: np.ndarray, planned: np.ndarray, next_planned: np.ndarray, reach_s: int
) -> list[int]:
    """Return the indices of the highest-scoring chain of candidates, given input sorted by ``seen``.

    Uses dynamic programming. A candidate's possible predecessors are those within the last
    ``reach_s`` seconds, plus the highest-scoring candidate before that window.
    """
    delay = seen - planned
    earliness = np.maximum(-delay, 0)
    start_gain = (
        MATCH_REWARD_S - PAUSED_CHANGE_COST * abs(delay) - EARLY_COST * earliness
    )
    window_start = np.searchsorted(seen, seen - reach_s)
    # The extra score at index -1 is a sentinel for the empty chain.
    score = np.zeros(len(seen) + 1)
    predecessor = np.full(len(seen), -1)
    best_expired_idx, expired_idx = -1, 0
    for batch_start in range(0, len(seen), _ROWS_AT_ONCE):
        batch_end = min(batch_start + _ROWS_AT_ONCE, len(seen))
        batch = np.s_[batch_start:batch_end, None]
        window = np.s_[window_start[batch_start] : batch_end]
        gap_s = seen[batch] - seen[window]
        cost = (
            np.where(gap_s > PAUSE_THRESHOLD_S, PAUSED_CHANGE_COST, 1)
            * abs(delay[batch] - delay[window])
            + SKIP_COST * np.maximum(planned[batch] - next_planned[window], 0)
            + EARLY_COST * np.maximum(earliness[batch] - earliness[window], 0)
        )
        is_valid = (gap_s > 0) & (gap_s <= reach_s) & (planned[batch] > planned[window])
        for i, gains in enumerate(
            np.where(is_valid, MATCH_REWARD_S - cost, -np.inf), batch_start
        ):
            while expired_idx < window_start[i]:
                best_expired_idx = (
                    expired_idx
                    if score[expired_idx] > score[best_expired_idx]
                    else best_expired_idx
                )
                expired_idx += 1
            extend_scores = score[window] + gains
            restart_score = score[best_expired_idx] + start_gain[i]
            best_offset = extend_scores.argmax()
            if extend_scores[best_offset] > restart_score:
                score[i], predecessor[i] = (
                    extend_scores[best_offset],
                    window_start[batch_start] + best_offset,
                )
            else:
                score[i], predecessor[i] = restart_score, best_expired_idx
    chain = []
    i = score.argmax() if score.max() > 0 else -1
    while i >= 0:
        chain.append(int(i))
        i = predecessor[i]
    return chain[::-1]
