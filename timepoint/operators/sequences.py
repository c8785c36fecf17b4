"""Time-series operators: lags, as-of joins, sessionization and runs of equal labels.

Partitioning a window by key alone would send a hot key's entire history to one task. To avoid this
skew, windows are partitioned by key *and* time period, and the per-period results are combined
exactly.

Time columns hold whole-second timestamps or numbers of seconds.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from timepoint.functions.times import DAY_S, get_time_bucket, to_epoch_seconds

_MIN_PERIOD_S = 1800


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    max_gap_s: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add ``gap_s`` since the key's previous row, and ``previous_<column>`` for each of ``carry``.

    ``order_cols`` is the time column followed by tie-breakers. The new columns are null unless the
    previous row is at most ``max_gap_s`` older. This bounded lookback lets each period be processed
    independently, after replicating the rows just before its start into it.
    """
    epoch_s = to_epoch_seconds(order_cols[0])
    period_s = _choose_period_length(max_gap_s)
    window = Window.partitionBy(*keys, "period").orderBy(*order_cols)
    gap = epoch_s - F.lag(epoch_s).over(window)
    lag_cols = {"gap_s": gap} | {
        f"previous_{name}": F.lag(name).over(window) for name in carry
    }
    return (
        df.withColumn(
            "period", _explode_periods(epoch_s, epoch_s + max_gap_s, period_s)
        )
        .withColumns(
            {name: F.when(gap <= max_gap_s, value) for name, value in lag_cols.items()}
        )
        .filter(F.col("period") == get_time_bucket(epoch_s, period_s))
        .drop("period")
    )


def find_transitions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    location_col: str,
    max_gap_s: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return rows where a key changes location 1 to ``max_gap_s`` seconds after its previous row.

    Rows must be unique by keys, time and location; ties in time are ordered by location. The result
    has the columns of :func:`with_previous`, including ``previous_<location_col>``.
    """
    lagged = with_previous(
        df, keys, (time_col, location_col), max_gap_s, (location_col, *carry)
    )
    return lagged.filter(
        (F.col("gap_s") > 0)
        & (F.col(location_col) != F.col(f"previous_{location_col}"))
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    back_s: int = 0,
    ahead_s: int = 0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Find the nearest preceding and following event for each distinct key and time in ``probes``.

    ``before`` is the latest event at most ``back_s`` earlier and ``after`` the earliest at most
    ``ahead_s`` later; an exact time match fills both. Each is a struct of the event's time and
    payload columns, or null. Ties in time resolve to the smallest payload. Probes and events are
    unioned into one sorted timeline, which avoids a range join. ``carry`` lists probe columns to
    keep, which must have one value per key and time.
    """
    epoch_s = to_epoch_seconds(time_col)
    period_s = _choose_period_length(back_s + ahead_s)
    payload_cols = [name for name in events.columns if name not in (*keys, time_col)]
    # With no payload the aggregate has only fixed-width values, so Spark avoids a sort aggregate.
    event_rows = events.select(
        *keys,
        time_col,
        (F.struct(payload_cols) if payload_cols else F.lit(0)).alias("event"),
    )
    probe_rows = probes.select(*keys, time_col, *carry, F.lit(True).alias("asked"))
    event_struct = F.struct(time_col, *(f"event.{name}" for name in payload_cols))
    timeline = (
        event_rows.unionByName(probe_rows, allowMissingColumns=True)
        .groupBy(*keys, time_col)
        .agg(*(F.min(name).alias(name) for name in ("event", "asked", *carry)))
        .withColumn("event", F.when(F.col("event").isNotNull(), event_struct))
        .withColumn(
            "period", _explode_periods(epoch_s - ahead_s, epoch_s + back_s, period_s)
        )
    )

    def find_nearest_event(order: Column, tolerance_s: int) -> Column:
        window = Window.partitionBy(*keys, "period").orderBy(order)
        event = F.last("event", ignorenulls=True).over(_running_frame(window))
        return F.when(
            F.abs(to_epoch_seconds(event[time_col]) - epoch_s) <= tolerance_s, event
        )

    nearest_events = {
        "before": find_nearest_event(F.asc(time_col), back_s),
        "after": find_nearest_event(F.desc(time_col), ahead_s),
    }
    return (
        timeline.withColumns(nearest_events)
        .filter(
            F.col("asked") & (F.col("period") == get_time_bucket(epoch_s, period_s))
        )
        .select(*keys, time_col, *carry, "before", "after")
    )


def with_nearest_events(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``before`` and ``after``: the key's nearest non-null ``event_col``, with no time limit.

    Rows must be unique by keys and time. A row's own event fills both columns. Each day is
    processed independently, and only its first and last event enter the cross-day window.
    ``num_partitions`` sets the partition count for the per-day stage.
    """

    def last_non_null(column: str, window: WindowSpec) -> Column:
        return F.last(column, ignorenulls=True).over(window)

    df = _partition_by_day(df, keys, time_col, num_partitions)
    event_time = F.when(F.col(event_col).isNotNull(), F.col(time_col))
    key_window = Window.partitionBy(*keys)
    day_window = Window.partitionBy(*keys, "period")
    cross_day_events = (
        df.groupBy(*keys, "period")
        .agg(
            F.min_by(event_col, event_time).alias("first"),
            F.max_by(event_col, event_time).alias("last"),
        )
        .select(
            *keys,
            "period",
            last_non_null("last", _preceding_frame(key_window.orderBy("period"))).alias(
                "before"
            ),
            last_non_null(
                "first", _preceding_frame(key_window.orderBy(F.desc("period")))
            ).alias("after"),
        )
    )
    if num_partitions:
        cross_day_events = cross_day_events.repartition(num_partitions, *keys, "period")
    nearest_events = {
        side: F.coalesce(
            last_non_null(event_col, _running_frame(day_window.orderBy(order))), side
        )
        for side, order in (("before", F.asc(time_col)), ("after", F.desc(time_col)))
    }
    return (
        df.join(cross_day_events, [*keys, "period"])
        .withColumns(nearest_events)
        .drop("period")
    )


def preaggregate_spans(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap_s: int
) -> DataFrame:
    """Aggregate rows into spans (``started_at``, ``ended_at``, ``rows``) too short to contain a gap.

    Aggregation starts map-side and yields at most one row per key and ``max_gap_s`` bucket, even
    for hot keys.
    """
    return (
        df.groupBy(*keys, get_time_bucket(time_col, max_gap_s).alias("period"))
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            F.count("*").alias("rows"),
        )
        .drop("period")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], max_gap_s: int) -> DataFrame:
    """Merge a key's spans that overlap or are at most ``max_gap_s`` apart, summing ``rows``.

    Spans are first merged within each day. Only those near a day boundary, at most two per day, are
    then merged across days.
    """
    start_s = to_epoch_seconds("started_at")
    end_s = to_epoch_seconds("ended_at")
    day = F.col("period")

    def merge_within_period(partial_spans: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys, "period").orderBy("started_at")
        is_new_span = start_s - F.max(end_s).over(_preceding_frame(window)) > max_gap_s
        return (
            partial_spans.withColumn("opens", is_new_span)
            .withColumn("span_no", F.count_if("opens").over(window))
            .groupBy(*keys, "period", "span_no")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("rows").alias("rows"),
            )
        )

    # Replicate each span to every day it overlaps, but count its rows on the first day only.
    daily_spans = spans.withColumn(
        "period", _explode_periods(start_s, end_s, DAY_S)
    ).withColumn(
        "rows",
        F.when(day == get_time_bucket(start_s, DAY_S), F.col("rows")).otherwise(0),
    )
    is_interior = get_time_bucket(start_s - max_gap_s, DAY_S) == get_time_bucket(
        end_s + max_gap_s, DAY_S
    )
    merged = merge_within_period(
        merge_within_period(daily_spans).withColumn("period", F.when(is_interior, day))
    )
    return merged.drop("period", "span_no")


def find_label_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    label_col: str,
    aggregations: Mapping[str, Callable[[str], Column]],
    num_partitions: int | None = None,
) -> DataFrame:
    """Group each key's consecutive rows with the same label into runs (gaps and islands).

    Rows must be unique by keys and time. Null labels are forward-filled. Each run has
    ``started_at``, ``ended_at``, its label, and ``following``: the start and label of the key's
    next run. ``aggregations`` maps columns to aggregates that can be applied in stages, like
    ``F.sum``.

    Runs are first found within each day. Only a day's first and last run, which may cross a day
    boundary, are then merged across days. ``num_partitions`` sets the partition count for the
    per-day stage.
    """

    def merge_within_period(partial_runs: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys, "period").orderBy("started_at")
        previous_label = F.last(label_col, ignorenulls=True).over(
            _preceding_frame(window)
        )
        next_run = F.lead(F.struct("started_at", label_col)).over(window)
        run_cols = {
            "opens": F.col("opens")
            | F.coalesce(F.col(label_col) != previous_label, F.lit(False)),
            "following": F.coalesce("following", next_run),
            label_col: F.coalesce(label_col, previous_label),
        }
        return (
            partial_runs.withColumns(run_cols)
            .withColumn("spell_no", F.count_if("opens").over(_running_frame(window)))
            .groupBy(*keys, "period", "spell_no", label_col)
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.max("opens").alias("opens"),
                F.max_by("following", "started_at").alias("following"),
                *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()),
            )
        )

    single_row_runs = _partition_by_day(df, keys, time_col, num_partitions).withColumns(
        {
            "started_at": F.col(time_col),
            "ended_at": F.col(time_col),
            "opens": F.lit(False),
            "following": F.lit(None),
        }
    )
    is_interior = F.col("opens") & F.col("following").isNotNull()
    merged = merge_within_period(
        merge_within_period(single_row_runs).withColumn(
            "period", F.when(is_interior, F.col("period"))
        )
    )
    return merged.drop("period", "spell_no", "opens")


def _partition_by_day(
    df: DataFrame, keys: Sequence[str], time_col: str, num_partitions: int | None
) -> DataFrame:
    bucketed = df.withColumn("period", get_time_bucket(time_col, DAY_S))
    return (
        bucketed.repartition(num_partitions, *keys, "period")
        if num_partitions
        else bucketed
    )


def _choose_period_length(overlap_s: int) -> int:
    """Choose a period length that replicates at most a quarter of the rows to adjacent periods."""
    return max(_MIN_PERIOD_S, 4 * overlap_s)


def _explode_periods(start: Column, end: Column, period_s: int) -> Column:
    return F.explode(
        F.sequence(get_time_bucket(start, period_s), get_time_bucket(end, period_s))
    )


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
