"""Timetable queries over a data directory."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.plans import DEFAULT_SERVICE_DATE
from timepoint.plans.timetable import cleaning, editions, gtfs, landing
from timepoint.sources.payloads import Landing
from timepoint.sources.tables import table_path
from timepoint.sources.timetable import read_timetable, read_input_timetable
from timepoint.storage.workspace import new_temp_path

_log = logging.getLogger(__name__)


def timetable_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the bus, tram and combined timetables; return the combined one."""
    payloads = Landing.in_folder(spark, data_dir)
    return editions.import_timetable(payloads, new_temp_path(spark, "timetable"))


def timetable_import_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the import keeps and drops, by reason."""
    return cleaning.audit_import(Landing.in_folder(spark, data_dir))


def timetable_refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new download into a copy of the current timetable and return the diff."""
    temp_dir = new_temp_path(spark, "timetable-refresh")
    editions.write_timetable(
        read_input_timetable(spark, data_dir), f"{temp_dir}/timetable"
    )
    payloads = Landing.in_folder(spark, data_dir)
    return editions.refresh_timetable(
        payloads, f"{temp_dir}/timetable", f"{temp_dir}/changes"
    )


def timetable_anchor(
    spark: SparkSession, data_dir: str, service_date: dt.date = DEFAULT_SERVICE_DATE
) -> DataFrame:
    """Convert stop times to timestamps on a service date, logging how many are malformed."""
    timetable = read_input_timetable(spark, data_dir)
    _log.info(
        "%d malformed clocks", timetable.filter(cleaning.has_invalid_clock()).count()
    )
    return cleaning.anchor(timetable, service_date)


def timetable_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, malformed stop times, lines, vehicle slots and stops per transport mode."""
    return (
        read_timetable(spark, table_path(data_dir, "timetable"))
        .groupBy("transport")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(cleaning.has_invalid_clock()).alias("bad_clocks"),
            F.count_distinct("line").alias("lines"),
            F.count_distinct("vehicle_id").alias("slots"),
            F.count_distinct("stop_id").alias("stops"),
        )
    )


def stop_list_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested stop list into one row per record and one column per key."""
    return landing.get_stop_records(Landing.in_folder(spark, data_dir))


def stop_search_by_name(
    spark: SparkSession, data_dir: str, name: str = "Velmórka"
) -> DataFrame:
    """Find stop records by exact name match."""
    return stop_list_ingest(spark, data_dir).filter(F.col("nazwa_zespolu") == name)


def stop_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the dated versions of each stop post into validity intervals."""
    return landing.build_stop_versions(Landing.in_folder(spark, data_dir))


def payload_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all responses into key-value rows, forward-filling each record's missing keys."""
    return landing.forward_fill_fields(Landing.in_folder(spark, data_dir))


def departure_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the departures for each line at each stop."""
    return landing.get_requested_departures(Landing.in_folder(spark, data_dir))


def stop_lines_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stops with their lines, keeping unmatched rows from both sides."""
    return landing.join_stops_with_lines(Landing.in_folder(spark, data_dir))


def stop_lines_code_search(
    spark: SparkSession, data_dir: str, group_part: str = "1001", post_part: str = "01"
) -> DataFrame:
    """Look up stops and their lines by literal substrings of the group code and post number."""
    post_filter = F.col("zespol").contains(group_part) & F.col("slupek").contains(
        post_part
    )
    matches = landing.join_stops_with_lines(
        Landing.in_folder(spark, data_dir), post_filter
    )
    return matches.drop("has_stop", "has_line")


def stop_line_departures_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of raw stops, lines and departures."""
    return landing.build_wide_timetable(Landing.in_folder(spark, data_dir))


def import_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending requests of an incomplete download."""
    return landing.find_pending_requests(Landing.in_folder(spark, data_dir))


def timetable_gtfs_export(
    spark: SparkSession,
    data_dir: str,
    agency_name: str = "City Transit",
    agency_url: str = "https://transit.example.org",
    first_date: dt.date = DEFAULT_SERVICE_DATE,
    last_date: dt.date = DEFAULT_SERVICE_DATE + dt.timedelta(days=365),
) -> DataFrame:
    """Write the timetable as a GTFS feed, and return its departures as read back from the files."""
    feed_dir = new_temp_path(spark, "gtfs")
    metadata = gtfs.FeedMetadata(agency_name, agency_url, first_date, last_date)
    result = gtfs.export_feed(read_input_timetable(spark, data_dir), feed_dir, metadata)
    _log.info(
        "%d rows with a malformed clock are not in the feed at %s",
        result.left_out,
        feed_dir,
    )
    return gtfs.read_departures(spark, feed_dir)
