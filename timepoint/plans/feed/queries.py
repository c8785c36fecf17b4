"""Feed queries over a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from timepoint.operators.partitioning import count_rows_per_partition
from timepoint.plans.feed import line_inference, quality, reconciliation
from timepoint.sources.pings import read_pings
from timepoint.sources.tables import read_table
from timepoint.sources.timetable import read_input_timetable
from timepoint.storage.workspace import new_temp_path


def ping_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid position messages with a reason, and report daily feed quality."""
    return quality.validate(
        read_pings(spark, data_dir), new_temp_path(spark, "validated-pings")
    )


def ping_lateness_profile(
    spark: SparkSession,
    data_dir: str,
    allowances_s: Sequence[int] = (30, 60, 120, 300, 900),
) -> DataFrame:
    """Count the pings that a stream would drop as late for each watermark delay."""
    return quality.compute_lateness_profile(read_pings(spark, data_dir), allowances_s)


def hot_slots(
    spark: SparkSession, data_dir: str, min_percent: float = 1.0
) -> DataFrame:
    """Find hot message keys in the position feed."""
    return quality.find_hot_keys(
        read_table(spark, data_dir, "ping_messages"), min_percent
    )


def ping_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count position messages per input partition to detect skew in the archive."""
    return count_rows_per_partition(read_table(spark, data_dir, "ping_messages"))


def match_tolerance_sweep(
    spark: SparkSession,
    data_dir: str,
    tolerances_microdeg: Sequence[int] = (25, 50, 100, 200, 400),
) -> DataFrame:
    """Compare stop match counts across a range of position tolerances."""
    timetable = read_input_timetable(spark, data_dir)
    pings = read_pings(spark, data_dir)
    return reconciliation.sweep_tolerances(pings, timetable, tolerances_microdeg)


def slot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each slot as silent, unscheduled, never at its stops, or measured."""
    timetable = read_input_timetable(spark, data_dir)
    return reconciliation.compute_slot_coverage(read_pings(spark, data_dir), timetable)


def stop_position_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stops whose timetable position differs from where vehicles actually stop."""
    timetable = read_input_timetable(spark, data_dir)
    return reconciliation.check_stop_positions(read_pings(spark, data_dir), timetable)


def vehicle_line_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each vehicle's line from the stops it serves, regardless of its message key."""
    return line_inference.infer_lines(
        read_pings(spark, data_dir), read_input_timetable(spark, data_dir)
    )
