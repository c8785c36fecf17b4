"""End-to-end pipeline: timetable import, both delay streams, the store and the hourly report."""

from pyspark.sql import DataFrame

from timepoint.functions.codes import TRANSPORT_MODES
from timepoint.plans.reports.punctuality import (
    compute_hourly_profile,
    filter_reportable,
)
from timepoint.plans.store.documents import DelayStore
from timepoint.plans.timetable.cleaning import build_timetable
from timepoint.plans.timetable.editions import write_timetable
from timepoint.sources.payloads import Landing
from timepoint.storage import files
from timepoint.streaming.delays import start_delay_stream, start_store_sink
from timepoint.streaming.runner import StreamRun, await_streams


def run_end_to_end(
    landing: Landing, ping_source: str, output_dir: str, overwrite: bool = False
) -> DataFrame:
    """Process landed data and the pings available at ``ping_source``; return the hourly report.

    All output is written under ``output_dir``, which can then be used as a data directory.
    Rerunning with ``overwrite`` publishes a new timetable version there, and the streams resume
    from their checkpoints.
    """
    spark = landing.stops.sparkSession
    timetable_path = f"{output_dir}/timetable.parquet"
    delay_log_path = f"{output_dir}/delay_messages.parquet"

    def make_run_config(name: str) -> StreamRun:
        return StreamRun(f"{output_dir}/checkpoints/{name}", run_limit_s=None)

    write_timetable(
        build_timetable(landing, keep_repeats=False), timetable_path, overwrite
    )
    files.make_dirs(spark, delay_log_path)
    streams = [
        start_delay_stream(
            spark,
            transport,
            ping_source,
            timetable_path,
            delay_log_path,
            make_run_config(transport),
        )
        for transport in TRANSPORT_MODES
    ]
    await_streams(*streams)
    store = DelayStore(spark, f"{output_dir}/delay_docs.parquet")
    await_streams(start_store_sink(delay_log_path, store, make_run_config("store")))
    report = compute_hourly_profile(filter_reportable(store.read()))
    return report.select("store_name", "hour_of_day", "avg_delay", "minima")
