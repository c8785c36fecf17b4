"""Extend suffixes with a common prefix (head) into exact duplicate byte ranges.

Each candidate suffix is joined to its *context*: the bytes of all windows that it anchors. Contexts
with the same head are shuffled to one task and sorted twice, by the bytes after the anchor and by
the bytes before it. Two windows at the same offset from their anchors are equal if adjacent rows in
both sort orders have sufficiently long common prefixes.

A skewed head with too many suffixes for one task is split into partitions. Each partition then also
emits a digest of every distinct window, which is used to find duplicates across partitions.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.llm.anchors import AnchorSelector
from timepoint.llm.arrays import (
    group_into_lists,
    get_parent_indices,
    run_start_mask,
    iter_shard_bounds,
)
from timepoint.llm.groups import (
    join_salted_groups,
    add_salt,
    aggregate_salted,
    with_group_aggregates,
)
from timepoint.llm.rows import DOCUMENT_KEY_TYPE, digest, document_key, to_utf8_bytes
from timepoint.storage.workspace import materialize_or_cache

SUFFIXES_PER_PARTITION = 32_768

_CONTEXT_SCHEMA = (
    f"doc {DOCUMENT_KEY_TYPE}, bin bigint, is_split boolean, start int, lead int, windows int, "
    "sure_end int, context binary"
)
_MATCH_RESULT_SCHEMA = f"doc {DOCUMENT_KEY_TYPE}, start int, first int, last int, context binary, unsettled array<int>"


def find_duplicate_ranges(
    docs: DataFrame,
    seeds: DataFrame,
    anchoring: AnchorSelector,
    partition_size: int = SUFFIXES_PER_PARTITION,
) -> DataFrame:
    """Return byte ranges (``doc``, ``start``, ``end``) that cover exactly the duplicate windows.

    ``seeds`` are the candidate suffixes from :class:`~timepoint.llm.suffix_index.SuffixIndex`.
    They grow with the corpus, so they are always shuffle-joined to the texts.
    """
    doc_seeds = (
        _assign_bins(seeds, partition_size)
        .groupBy("doc")
        .agg(F.collect_set("seed").alias("seeds"))
    )
    texts = docs.select(document_key().alias("doc"), to_utf8_bytes().alias("text"))
    match_results = materialize_or_cache(
        texts.join(doc_seeds.hint("merge"), "doc")
        .mapInArrow(partial(_extract_contexts, anchoring), _CONTEXT_SCHEMA)
        .groupBy("bin")
        .applyInArrow(
            lambda contexts: _compare_contexts(anchoring, contexts),
            _MATCH_RESULT_SCHEMA,
        )
    )
    window_size = anchoring.window
    local_matches = match_results.filter("first IS NOT NULL").selectExpr(
        "doc", "start + first AS start", f"start + last + {window_size} AS end"
    )
    windows = match_results.withColumn("at", F.explode("unsettled")).select(
        "doc",
        (F.col("start") + F.col("at")).alias("start"),
        digest(F.substring("context", F.col("at") + 1, F.lit(window_size))).alias(
            "digest"
        ),
    )
    windows = add_salt(windows, "doc", "start")
    duplicate_digests = aggregate_salted(
        windows, ["digest"], parts=F.count("*")
    ).filter("parts > 1")
    cross_matches = join_salted_groups(windows, duplicate_digests, ["digest"])
    return local_matches.union(
        cross_matches.selectExpr("doc", "start", f"start + {window_size}")
    )


def _assign_bins(seeds: DataFrame, partition_size: int) -> DataFrame:
    """Assign each seed to a bin. Small groups share bins; large groups get one or more each."""
    num_shared_bins = 1 + 4 * seeds.count() // partition_size
    seeds = seeds.withColumn("place", F.xxhash64("doc", "anchor"))
    seeds = with_group_aggregates(seeds, ["head_hash"], "place", size=F.count("*"))
    num_partitions = F.ceil(F.col("size") / partition_size)
    is_small = F.col("size") <= partition_size // 32
    dedicated_bin = F.xxhash64("head_hash", F.pmod("place", num_partitions))
    bin_id = F.when(is_small, F.pmod("head_hash", F.lit(num_shared_bins))).otherwise(
        dedicated_bin
    )
    seed = F.struct(
        "anchor", bin_id.alias("bin"), (num_partitions > 1).alias("is_split")
    )
    return seeds.select("doc", seed.alias("seed"))


def _extract_contexts(
    anchoring: AnchorSelector, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in iter_shard_bounds(batch["text"]):
            yield _extract_shard_contexts(anchoring, batch[start:end])


def _extract_shard_contexts(
    anchoring: AnchorSelector, shard: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each seed's context bytes, ``start``, anchor offset (``lead``) and ``windows`` count.

    Repeats found during anchor selection (``echo_end``) and contexts duplicated within the shard
    are known duplicates up to ``sure_end``. Only one copy of each context carries the bytes, and
    duplicate input rows are processed once.
    """
    keys = np.stack([field.to_numpy() for field in shard["doc"].flatten()], axis=1)
    _, unique_idx, row_counts = np.unique(
        keys, axis=0, return_index=True, return_counts=True
    )
    shard = shard.take(unique_idx)
    seeds = shard["seeds"].flatten()
    seed_counts = pc.list_value_length(shard["seeds"]).to_numpy()
    positions_by_doc = np.split(
        seeds.field("anchor").to_numpy(), np.cumsum(seed_counts)[:-1]
    )

    bounds, contexts = [], []
    for text, positions in zip(shard["text"].to_pylist(), positions_by_doc):
        anchors = anchoring.of(text)
        bounds.append(
            np.array(anchors, np.int32)[:, np.searchsorted(anchors.at, positions)]
        )
        contexts += [
            (pos - start, text[start:end])
            for pos, start, end, _ in bounds[-1].T.tolist()
        ]
    pos, start, end, echo_end = np.concatenate(bounds, axis=1)

    context_counts = Counter(contexts)
    doc_idx = get_parent_indices(seed_counts)
    is_duplicate = np.array([context_counts[context] > 1 for context in contexts])
    payloads = [
        context[1] if context_counts.pop(context, None) else None
        for context in contexts
    ]
    return pa.record_batch(
        {
            "doc": shard["doc"].take(doc_idx),
            "bin": seeds.field("bin"),
            "is_split": seeds.field("is_split"),
            "start": start,
            "lead": pos - start,
            "windows": end - start - anchoring.window + 1,
            "sure_end": np.maximum(
                echo_end, end * (is_duplicate | (row_counts[doc_idx] > 1))
            ),
            "context": pa.array(payloads, pa.binary()),
        }
    )


def _compare_contexts(anchoring: AnchorSelector, contexts: pa.Table) -> pa.Table:
    """Find each context's ``first`` and ``last`` window that is duplicated within the bin.

    A context's windows all overlap, so these two span exactly the bytes of its duplicate windows.
    """
    num_rows = len(contexts)
    max_offset = anchoring.reach
    window_size = anchoring.window
    start, lead, num_windows, sure_end, is_split = (
        contexts[name].to_numpy()
        for name in ("start", "lead", "windows", "sure_end", "is_split")
    )
    has_bytes = contexts["context"].is_valid().to_numpy()
    aligned = np.zeros((num_rows, max_offset + window_size), np.uint8)
    for row, context, column in zip(
        aligned, contexts["context"], (max_offset - lead).tolist()
    ):
        if text := context.as_py():
            row[column : column + len(text)] = np.frombuffer(text, np.uint8)
    forward = _SortedRows(aligned[:, max_offset:])
    backward = _SortedRows(aligned[:, max_offset - 1 :: -1])

    first = np.where(sure_end > 0, 0, num_windows)
    last = sure_end - window_size - start
    unresolved = np.zeros((num_rows, max_offset + 1), bool)
    for offset in range(max_offset + 1):
        rows = np.flatnonzero(
            has_bytes & (offset <= lead) & (lead - offset < num_windows)
        )
        group_ids = backward.kinds(offset, rows) * num_rows + forward.kinds(
            window_size - offset, rows
        )
        order = np.argsort(group_ids)
        rows = rows[order]
        is_first = run_start_mask(group_ids[order])
        duplicates = rows[~(is_first & np.roll(is_first, -1))]
        to_digest = rows[is_first & is_split[rows]]
        first[duplicates] = np.minimum(first[duplicates], lead[duplicates] - offset)
        last[duplicates] = np.maximum(last[duplicates], lead[duplicates] - offset)
        unresolved[to_digest, lead[to_digest] - offset] = True

    context_idx, window_idx = np.nonzero(unresolved)
    return pa.table(
        {
            "doc": contexts["doc"],
            "start": contexts["start"],
            "first": pa.array(first, pa.int32(), mask=last < 0),
            "last": pa.array(last, pa.int32(), mask=last < 0),
            "context": pc.if_else(unresolved.any(1), contexts["context"], None),
            "unsettled": group_into_lists(
                pa.array(window_idx, pa.int32()), context_idx, num_rows
            ),
        }
    )


class _SortedRows:
    """Lexicographic order of a byte matrix's rows, with common prefix lengths of adjacent rows."""

    def __init__(self, matrix: np.ndarray):
        matrix, width = np.ascontiguousarray(matrix), matrix.shape[1]
        order = np.argsort(matrix.view(f"S{width}").ravel())
        mismatches = matrix[order[1:]] != matrix[order[:-1]]
        self._common = np.append(
            width, np.where(mismatches.any(1), mismatches.argmax(1), width)
        )
        self._slot = np.argsort(order)

    def kinds(self, length: int, rows: np.ndarray) -> np.ndarray:
        """Return group ids for ``rows``, equal exactly when their first ``length`` bytes match."""
        return np.cumsum(self._common < length)[self._slot[rows]]
