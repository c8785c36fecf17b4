"""An LSM-style index of sparse suffix arrays, built one batch of documents at a time.

A *level* holds the anchored suffixes of one or more batches (see :mod:`timepoint.llm.anchors`),
sorted by *head* (their leading bytes) within a fixed number of shards. Suffixes with the same head
are emitted as seeds and then deduplicated, so a frequently repeated passage causes no skew. Levels
are bucketed tables or cached DataFrames, all co-partitioned, so joining or merging two levels needs
no shuffle.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timepoint.llm.anchors import AnchorSelector
from timepoint.llm.arrays import get_parent_indices, run_start_mask, iter_shard_bounds
from timepoint.llm.rows import DOCUMENT_KEY_TYPE, document_key, to_utf8_bytes
from timepoint.operators.partitioning import estimate_sort_partitions
from timepoint.storage.workspace import (
    materialize_or_cache,
    observe,
    on_executor_disks,
    scratch_directory,
    tidies_up,
)

# Two levels are merged unless the older is larger than the newer by more than this factor.
_LEVEL_GROWTH_FACTOR = 1.5

_LEVEL_SCHEMA = f"head binary, doc {DOCUMENT_KEY_TYPE}, anchor int, leads boolean"
_ENTRY_SCHEMA = f"{_LEVEL_SCHEMA}, repeats boolean"


@dataclass
class Level:
    """One suffix array in the index. Closing ``storage`` drops its cache, table or temp files."""

    name: str
    entries: DataFrame
    size: int
    storage: ExitStack

    @property
    def suffixes(self) -> DataFrame:
        """One suffix per distinct ``head``, identified by its ``doc`` key and ``anchor``."""
        return self.entries.filter("leads").select("head", "doc", "anchor")

    def merge_scan(self, older: "Level", how: str = "inner") -> DataFrame:
        """Sort-merge join with ``older`` on ``head``, adding ``old_doc`` and ``old_anchor``."""
        older_suffixes = older.suffixes.toDF("head", "old_doc", "old_anchor")
        return self.suffixes.join(older_suffixes.hint("merge"), "head", how)


class SuffixIndex:
    """A leveled suffix index, kept in the shared directory for the duration of a ``with`` block.

    Level sizes decrease geometrically, so there are O(log n) levels and each suffix is rewritten
    O(log n) times, regardless of batch size (Bentley and Saxe, 1980).

    If ``folder`` is given, levels are persisted there instead and can be loaded by :meth:`reopen`.
    Otherwise they may be ``cached`` on executor disks, which saves one file per shard and level.
    Use caching only for a few batches: a cached level retains the lineage of every merged level.
    """

    def __init__(
        self,
        spark: SparkSession,
        anchoring: AnchorSelector,
        folder: str | None = None,
        num_shards: int | None = None,
        cached: bool = False,
    ):
        self.spark = spark
        self.anchoring = anchoring
        self.folder = folder
        self.cached = cached and not folder
        self.levels: list[Level] = []
        self.shards = num_shards or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def __enter__(self) -> "SuffixIndex":
        return self

    def __exit__(self, *_: object) -> None:
        while self.levels:
            self.levels.pop().storage.close()

    def reopen(self, name: str, size: int) -> None:
        """Register a persisted level as the newest. Its folder and shard count must match."""
        table = _generate_level_name()
        storage = ExitStack()
        self.spark.sql(
            f"CREATE TABLE {table} ({_LEVEL_SCHEMA}) USING parquet CLUSTERED BY (head) SORTED BY (head)"
            f" INTO {self.shards} BUCKETS LOCATION {{path}}",
            path=f"{self.folder}/{name}",
        )
        storage.callback(self.spark.sql, f"DROP TABLE IF EXISTS {table}")
        self.levels.append(Level(name, self.spark.table(table), size, storage))

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return its seeds: the suffixes found to share a head with another.

        Seeds have ``doc``, ``anchor`` and ``head_hash``, and come from this batch or earlier ones.
        Across all batches, every suffix with a duplicate head is returned at least once.
        """
        self._merge_equal_levels()
        return tidies_up(self._build_and_scan)(docs)

    def _build_and_scan(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(document_key().alias("doc"), to_utf8_bytes().alias("text"))
        sorted_runs = materialize_or_cache(
            texts.mapInArrow(
                partial(_sort_shard_suffixes, self.anchoring), _ENTRY_SCHEMA
            )
        )
        new_level = self._store(self._merged_runs(sorted_runs.filter("leads")))
        self.levels.append(new_level)

        matches = [sorted_runs.filter("repeats"), new_level.entries.filter("repeats")]
        unpivot_expr = "stack(2, doc, anchor, old_doc, old_anchor) AS (doc, anchor)"
        matches += [
            new_level.merge_scan(older).selectExpr("head", unpivot_expr)
            for older in self.levels[:-1]
        ]
        seed_exprs = "doc", "anchor", "xxhash64(head) AS head_hash"
        seeds = reduce(
            DataFrame.union, (suffixes.selectExpr(*seed_exprs) for suffixes in matches)
        )
        return seeds.coalesce(estimate_sort_partitions(self.spark, sorted_runs.count()))

    def _merged_runs(self, sorted_runs: DataFrame) -> DataFrame:
        """Merge the tasks' sorted runs, each unique by head, into the batch's suffix array."""
        head_window = Window.partitionBy("head").orderBy("doc", "anchor")
        is_first = F.lag("anchor").over(head_window).isNull()
        is_duplicated = ~is_first | F.lead("anchor").over(head_window).isNotNull()
        sharded = sorted_runs.repartition(self.shards, "head")
        return sharded.withColumns({"leads": is_first, "repeats": is_duplicated})

    def _merge_equal_levels(self) -> None:
        """Compact levels of similar size. Deferred to the next batch, as only its scans benefit."""
        while (
            len(self.levels) > 1
            and self.levels[-2].size <= _LEVEL_GROWTH_FACTOR * self.levels[-1].size
        ):
            older, newer = self.levels[-2:]
            self.levels[-2:] = [self._store(self._merged_levels(older, newer))]
            older.storage.close()
            newer.storage.close()

    def _merged_levels(self, older: Level, newer: Level) -> DataFrame:
        """Merge two levels, keeping the older suffix when both have the same head."""
        if self.cached:
            # Spark loses the output partitioning after a full join, but keeps it after a union.
            merged = older.suffixes.union(newer.merge_scan(older, "left_anti"))
            return merged.withColumn("leads", F.lit(True)).sortWithinPartitions("head")
        return newer.merge_scan(older, "full").selectExpr(
            "head",
            "coalesce(old_doc, doc) AS doc",
            "coalesce(old_anchor, anchor) AS anchor",
            "true AS leads",
        )

    def _store(self, entries: DataFrame) -> Level:
        return self._cache(entries) if self.cached else self._write(entries)

    def _cache(self, entries: DataFrame) -> Level:
        with ExitStack() as storage:
            entries = storage.enter_context(on_executor_disks(entries))
            return Level(
                _generate_level_name(),
                entries,
                entries.filter("leads").count(),
                storage.pop_all(),
            )

    def _write(self, entries: DataFrame) -> Level:
        entries, observation = observe(entries, size=F.count_if("leads"))
        name = _generate_level_name()
        with ExitStack() as storage:
            folder = self.folder or storage.enter_context(scratch_directory(self.spark))
            storage.callback(self.spark.sql, f"DROP TABLE IF EXISTS {name}")
            writer = entries.write.bucketBy(self.shards, "head").sortBy("head")
            writer.saveAsTable(
                name, "parquet", path=f"{folder}/{name}", compression="zstd"
            )
            return Level(
                name, self.spark.table(name), observation.get["size"], storage.pop_all()
            )


def _generate_level_name() -> str:
    return f"suffix_level_{uuid.uuid4().hex}"


def _sort_shard_suffixes(
    anchoring: AnchorSelector, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort the anchored suffixes of each shard of texts. ``leads`` flags the first per head."""
    head_length = anchoring.head
    for batch in batches:
        for start, end in iter_shard_bounds(batch["text"]):
            texts = batch["text"][start:end].to_pylist()
            anchors = [anchoring.of(text).at for text in texts]
            heads = [
                text[pos : pos + head_length]
                for text, offsets in zip(texts, anchors)
                for pos in offsets.tolist()
            ]
            sort_keys = np.array(heads, f"S{head_length}")
            order = np.argsort(sort_keys, kind="stable")
            is_first = run_start_mask(sort_keys[order])
            yield pa.record_batch(
                {
                    "head": pa.array(heads, pa.binary()).take(order),
                    "doc": batch["doc"].take(
                        start
                        + get_parent_indices([len(offsets) for offsets in anchors])[
                            order
                        ]
                    ),
                    "anchor": np.concatenate(anchors)[order].astype(np.int32),
                    "leads": is_first,
                    "repeats": ~(is_first & np.roll(is_first, -1)),
                }
            )
