"""Import and refresh the stored timetable.

A new version supersedes the previous one without modifying it, so running streams and interrupted
imports are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint import schemas
from timepoint.plans.timetable.cleaning import TIMETABLE_COLUMNS, build_timetable
from timepoint.sources.payloads import Landing
from timepoint.sources.tables import read_parquet
from timepoint.sources.timetable import (
    read_timetable,
    get_versioned_timetable,
    with_transport,
)
from timepoint.storage import files
from timepoint.storage.workspace import observe


def write_timetable(timetable: DataFrame, path: str, overwrite: bool = False) -> None:
    """Publish a timetable as the current version. A non-empty path requires ``overwrite``."""
    table = get_versioned_timetable(timetable.sparkSession, path)
    entries = files.list_dir(table.spark, path)
    if entries and not overwrite:
        raise FileExistsError(
            f"{path} is not empty; ask to overwrite it to publish a new edition"
        )
    if len(entries) > len(table.editions()):
        raise FileExistsError(f"{path} holds something other than timetable editions")
    table.publish(with_transport(timetable))


def import_timetable(landing: Landing, path: str, overwrite: bool = False) -> DataFrame:
    """Build the timetable from raw responses, write it, and return the stored table."""
    write_timetable(build_timetable(landing), path, overwrite)
    return read_timetable(landing.stops.sparkSession, path)


def diff_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows of both versions with ``change_kind``: added, removed or kept."""
    in_old = F.bool_or(~F.col("is_new"))
    in_new = F.bool_or("is_new")
    change_kind = F.when(~in_old, "added").when(~in_new, "removed").otherwise("kept")
    return (
        old_df.select(*TIMETABLE_COLUMNS, F.lit(False).alias("is_new"))
        .union(new_df.select(*TIMETABLE_COLUMNS, F.lit(True)))
        .groupBy(TIMETABLE_COLUMNS)
        .agg(change_kind.alias("change_kind"))
    )


def refresh_timetable(landing: Landing, path: str, changes_path: str) -> DataFrame:
    """Merge a new download into the stored timetable; write and return the diff.

    The merged version is published last, and only if something changed.
    """
    spark = landing.stops.sparkSession
    new_df = build_timetable(landing, keep_repeats=False)
    change_kind = F.col("change_kind")
    diff_df, metrics = observe(
        diff_versions(read_timetable(spark, path), new_df),
        changed=F.count_if(change_kind != "kept"),
    )
    diff_df.write.parquet(changes_path)
    changes = read_parquet(
        spark, changes_path, f"{schemas.TIMETABLE}, change_kind string"
    )
    if metrics.get["changed"]:
        write_timetable(changes.filter(change_kind != "removed"), path, overwrite=True)
    return changes
