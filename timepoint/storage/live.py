"""Tables that stay fast to open while a stream updates them every few seconds.

Rows are stored in immutable Parquet directories. A small versioned *manifest* lists the active
directories and committed batches, and a change is committed by publishing the next manifest. So
readers see each row exactly once, partial writes are never visible, and replayed batches are
detected. After each batch, small recent segments are compacted to keep the manifest short.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.storage import files
from timepoint.storage.tables import Table

BUCKETS = 16

# Opening a directory costs about as much as reading this many bytes from it.
_FILE_OPEN_COST_BYTES = 4 * 1024**2


class _Segment(NamedTuple):
    """The files added to one partition by a single write."""

    folder: str
    files: int
    size: int


# The segments of each partition, oldest first.
_SegmentsByPartition = dict[str, list[_Segment]]


def bucket_column(*keys: Column | str) -> Column:
    """Return a partition column that hashes keys into ``BUCKETS`` buckets."""
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))


@dataclass(frozen=True)
class AppendTable(Table):
    """An append-only table that supports concurrent appends and compaction.

    ``parts`` maps partition column names to expressions; each partition can be read independently.
    Compaction leaves at most ``max_files`` small files per partition.

    ``delivery`` is a batch ID: any name, or ``<writer>@<number>`` for a writer that only ever
    retries its latest batch.
    """

    parts: Mapping[str, Column] = field(default_factory=dict, kw_only=True)
    max_files: int = field(default=32, kw_only=True)

    # Segments that reach this size are never compacted again.
    _SETTLED_BYTES = 1024**3

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return files.exists(self.spark, self._listing_path(1))

    def has(self, delivery: str) -> bool:
        """Return whether a batch is already committed."""
        writer, _, batch_number = delivery.partition("@")
        return self._listing()[1].get(writer) == batch_number

    def append(self, rows: DataFrame, delivery: str, merge: bool = True) -> bool:
        """Append rows unless the batch is already committed; return whether they were added."""
        return self._add(self._stored(rows), delivery, merge=merge)

    def read(self, partition_prefix: str = "") -> DataFrame:
        """Read the current rows, optionally limited to a ``column=value/`` partition prefix.

        The result is a snapshot and is unaffected by later changes to the table.
        """
        snapshot = self._listing()[2]
        return self._current(
            {
                partition: segments
                for partition, segments in snapshot.items()
                if partition.startswith(partition_prefix)
            }
        )

    def merge_small_files(self) -> None:
        """Compact the latest segments of each partition that has accumulated too many."""
        snapshot = self._listing()[2]
        compaction_plan = {
            partition: candidates
            for partition, segments in snapshot.items()
            if (candidates := self._worth_merging(segments))
        }
        if not compaction_plan:
            return
        compacted = self._write(self._merged(compaction_plan, snapshot), rebalance=True)

        def replace_segments(current: _SegmentsByPartition) -> _SegmentsByPartition:
            for partition, candidates in compaction_plan.items():
                # A concurrent writer may have already compacted some of these segments.
                if set(candidates) <= set(segments := current.get(partition, [])):
                    start = segments.index(candidates[0])
                    segments[start : start + len(candidates)] = compacted.get(
                        partition, []
                    )
            return current

        self._commit(replace_segments)

    def superseded_folders(self) -> list[str]:
        """List directories not in the latest manifest. A retention job may expire older ones."""
        in_use = {
            segment.folder
            for segments in self._listing()[2].values()
            for segment in segments
        }
        names = files.list_dir(self.spark, f"{self.path}/_data")
        return [f"{self.path}/_data/{name}" for name in names if name not in in_use]

    def _add(
        self,
        rows: DataFrame,
        delivery: str,
        keep_others: bool = True,
        merge: bool = True,
    ) -> bool:
        if self.has(delivery):
            return False
        new_segments = self._write(rows, rebalance=bool(self.parts))

        def add_segments(current: _SegmentsByPartition) -> _SegmentsByPartition:
            retained = current if keep_others else {}
            return retained | {
                partition: retained.get(partition, []) + segments
                for partition, segments in new_segments.items()
            }

        self._commit(add_segments, delivery)
        if merge:
            self.merge_small_files()
        return True

    def _worth_merging(self, segments: list[_Segment]) -> list[_Segment]:
        """Select recent segments to compact; stop at a much larger one to limit rewrites."""
        candidates, total_bytes = [], 0
        for segment in reversed(segments):
            is_too_large = candidates and segment.size > max(
                2 * total_bytes, _FILE_OPEN_COST_BYTES
            )
            if is_too_large or segment.size >= self._SETTLED_BYTES:
                break
            candidates, total_bytes = [segment, *candidates], total_bytes + segment.size
        needs_compaction = (
            sum(segment.files for segment in candidates) > self.max_files
            or total_bytes > _FILE_OPEN_COST_BYTES
        )
        return candidates if len(candidates) > 1 and needs_compaction else []

    def _stored(self, rows: DataFrame) -> DataFrame:
        return rows.select(self.columns)

    def _current(self, snapshot: _SegmentsByPartition) -> DataFrame:
        return self._scan(snapshot, self.schema).select(self.columns)

    def _merged(
        self, compaction_plan: _SegmentsByPartition, snapshot: _SegmentsByPartition
    ) -> DataFrame:
        return self._current(compaction_plan)

    def _scan(
        self, segments_by_partition: _SegmentsByPartition, schema: str
    ) -> DataFrame:
        root = f"{self.path}/_data"
        paths = [
            f"{root}/{segment.folder}/{partition}"
            for partition, segments in segments_by_partition.items()
            for segment in segments
        ]
        return files.read_folders(self.spark, f"{schema}, write string", paths, root)

    def _write(self, rows: DataFrame, rebalance: bool) -> _SegmentsByPartition:
        name = f"write={self._listing()[0] + 1:012d}-{uuid.uuid4().hex[:8]}"
        output_dir = f"{self.path}/_data/{name}"
        rows = rows.withColumns(dict(self.parts))
        rows = rows.hint("rebalance", *self.parts) if rebalance else rows
        rows.write.partitionBy(*self.parts).parquet(output_dir)
        sizes_by_partition = files.list_file_sizes(
            self.spark, output_dir, len(self.parts)
        )
        return {
            partition: [_Segment(name, len(sizes), sum(sizes))]
            for partition, sizes in sizes_by_partition.items()
        }

    def _commit(
        self,
        update_segments: Callable[[_SegmentsByPartition], _SegmentsByPartition],
        delivery: str | None = None,
    ) -> None:
        while True:
            version, committed_batches, snapshot = self._listing()
            if delivery:
                writer, _, batch_number = delivery.partition("@")
                committed_batches[writer] = batch_number
            snapshot = {
                partition: segments
                for partition, segments in update_segments(snapshot).items()
                if segments
            }
            with suppress(FileExistsError):
                manifest_json = json.dumps(
                    {"deliveries": committed_batches, "pieces": snapshot}
                )
                return files.publish_text(
                    self.spark, self._listing_path(version + 1), manifest_json
                )

    def _listing(self) -> tuple[int, dict[str, str], _SegmentsByPartition]:
        """Load the latest manifest's version, batches and segments without a directory listing."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._listing_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        if not version:
            return 0, {}, {}
        manifest = json.loads(files.read_text(self.spark, self._listing_path(version)))
        snapshot = {
            partition: [_Segment(*segment) for segment in segments]
            for partition, segments in manifest["pieces"].items()
        }
        return version, manifest["deliveries"], snapshot

    def _listing_path(self, version: int) -> str:
        return f"{self.path}/_listings/{version:012d}.json"


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A merge-on-read table with one current row per key, for results updated by a single stream.

    Each batch appends only its changed rows, and compaction drops the superseded ones.
    ``parts`` must be integer expressions derived from the keys.
    """

    keys: Sequence[str]

    _SETTLED_BYTES = float("inf")

    def replace(self, rows: DataFrame, delivery: str) -> bool:
        """Overwrite the table with ``rows``; return whether the batch was new."""
        return self._add(self._stored(rows), delivery, keep_others=False)

    def upsert(
        self, rows: DataFrame, delivery: str, replacing: DataFrame | None = None
    ) -> bool:
        """Insert or update rows by key; return whether the batch was new.

        Keys that are in ``replacing`` but not in ``rows`` are deleted.
        """
        changes = self._stored(rows)
        if replacing is not None:
            tombstones = replacing.select(*self.keys, F.lit(False).alias("present"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self._add(changes, delivery)

    def read_parts_of(self, rows: DataFrame, onward: bool = False) -> DataFrame:
        """Read the current rows, pruned to the partitions that ``rows`` map to.

        With ``onward``, also read partitions that differ only by a higher last partition value.
        """
        snapshot = self._listing()[2]
        partition_values = (
            rows.select(*self.parts.values()).distinct().collect() if snapshot else []
        )
        lower_bounds = {
            row[:-1]: row[-1] for row in sorted(partition_values, reverse=True)
        }
        exact_matches = set(map(tuple, partition_values))

        def should_read(partition: str) -> bool:
            values = tuple(
                int(level.partition("=")[2]) for level in partition.split("/")[:-1]
            )
            return (
                values in exact_matches
                or onward
                and values[-1] > lower_bounds.get(values[:-1], values[-1])
            )

        return self._current(
            {
                partition: segments
                for partition, segments in snapshot.items()
                if should_read(partition)
            }
        )

    def _current(self, snapshot: _SegmentsByPartition) -> DataFrame:
        """Apply later changes to each partition's base (oldest) segment, which holds most rows."""
        base = self._changes(
            {partition: segments[:1] for partition, segments in snapshot.items()}
        )
        base = base.filter("present").select(self.columns)
        delta_segments = {
            partition: segments[1:]
            for partition, segments in snapshot.items()
            if segments[1:]
        }
        if not delta_segments:
            return base
        latest_changes = self._newest_changes(delta_segments)
        join_condition = [
            F.col(f"oldest.{key}").eqNullSafe(F.col(f"newest.{key}"))
            for key in self.keys
        ]
        unchanged = base.alias("oldest").join(
            latest_changes.alias("newest"), join_condition, "left_anti"
        )
        return unchanged.union(latest_changes.filter("present").select(self.columns))

    def _merged(
        self, compaction_plan: _SegmentsByPartition, snapshot: _SegmentsByPartition
    ) -> DataFrame:
        """Return compacted rows. Tombstones must be kept until merged with the base segment."""
        full_compactions = {
            partition: candidates
            for partition, candidates in compaction_plan.items()
            if candidates == snapshot[partition]
        }
        partial_compactions = {
            partition: candidates
            for partition, candidates in compaction_plan.items()
            if partition not in full_compactions
        }
        return self._stored(self._current(full_compactions)).union(
            self._newest_changes(partial_compactions)
        )

    def _newest_changes(self, segments_by_partition: _SegmentsByPartition) -> DataFrame:
        latest_change_expr = F.max(F.struct("write", "present", *self.columns)).alias(
            "change"
        )
        latest_changes = (
            self._changes(segments_by_partition)
            .groupBy(*self.keys)
            .agg(latest_change_expr)
        )
        return latest_changes.select("change.*").select(*self.columns, "present")

    def _changes(self, segments_by_partition: _SegmentsByPartition) -> DataFrame:
        return self._scan(segments_by_partition, f"{self.schema}, present boolean")

    def _stored(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.columns, F.lit(True).alias("present"))
