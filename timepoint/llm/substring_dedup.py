"""Exact, byte-level deduplication of long substrings that occur more than once in a corpus."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.llm.anchors import AnchorSelector
from timepoint.llm.match_extension import SUFFIXES_PER_PARTITION, find_duplicate_ranges
from timepoint.llm.rows import unpack_rows, to_utf8_bytes, join_doc_results
from timepoint.llm.stored_index import StoredIndex
from timepoint.llm.suffix_index import SuffixIndex
from timepoint.operators.projection import with_columns_once
from timepoint.storage.workspace import tidies_up

MIN_BYTES = 400

# With more batches, write the index to storage: the lineage of cached levels grows with each merge.
_MAX_CACHED_BATCHES = 8


def dedup_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = MIN_BYTES,
    batches: int = 4,
    part_suffixes: int = SUFFIXES_PER_PARTITION,
) -> DataFrame:
    """Remove every duplicated substring of at least ``min_bytes`` bytes from ``text``.

    All occurrences are removed, including the first. Occurrences may overlap or be in the same
    document, and are matched against the original input. Matches never cross document boundaries.

    The corpus is added to a :class:`~timepoint.llm.suffix_index.SuffixIndex` in roughly
    ``batches`` id ranges. Suffixes that match in the index are extended to exact matches, with at
    most about ``part_suffixes`` per task. Neither parameter affects the result.

    Returns every row, with these columns added or replaced: ``n_bytes`` (the input length),
    ``removed_spans`` (maximal byte ranges from ``start`` to ``end``, exclusive), ``kept_bytes``
    (the remaining bytes) and ``text`` (those bytes decoded, with U+FFFD for split characters).

    A null text has zero bytes and stays null. Ids may be null or duplicated, and duplicate rows are
    treated like any other duplicated text. Empty input produces empty output.
    """
    return _remove_duplicate_spans(
        docs, repeated_spans(docs, min_bytes, batches, part_suffixes)
    )


def dedup_next_batch(
    docs: DataFrame, index_dir: str, batch: str, *, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Add a named batch to a stored index and deduplicate it against itself and earlier batches.

    The result, including edge cases, is what :func:`dedup_substrings` would return for this batch
    if run on all batches so far. The output of earlier batches is not updated, so a substring that
    was unique when first seen remains in that output.

    The first batch creates the index and fixes its ``min_bytes``. Rerunning a batch under the same
    name is idempotent, whether after a failure or after later batches. Reusing a batch name for
    different documents raises an error.
    """
    index = StoredIndex(docs.sparkSession, index_dir, AnchorSelector(min_bytes))
    return _remove_duplicate_spans(docs, _find_batch_spans(docs, index, batch))


@tidies_up
def repeated_spans(
    docs: DataFrame, min_bytes: int, batches: int, part_suffixes: int
) -> DataFrame:
    """Return the sorted, maximal duplicate ``spans`` for each ``doc`` key that has any."""
    anchoring = AnchorSelector(min_bytes)
    with SuffixIndex(
        docs.sparkSession, anchoring, cached=batches <= _MAX_CACHED_BATCHES
    ) as index:
        seeds = reduce(
            DataFrame.union, map(index.add, _split_by_id_range(docs, batches))
        )
    return _merge_overlapping_spans(
        find_duplicate_ranges(docs, seeds, anchoring, part_suffixes)
    )


@tidies_up
def _find_batch_spans(docs: DataFrame, index: StoredIndex, batch: str) -> DataFrame:
    index.add(docs, batch)
    return _merge_overlapping_spans(
        find_duplicate_ranges(*index.candidates(batch), index.anchoring)
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span_no", F.count_if("opens").over(doc_window))
        .groupBy("doc", "span_no")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _split_by_id_range(docs: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split the documents into similarly sized id ranges, so each scan can skip the others."""
    doc_id = F.col("doc_id")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        docs.agg(F.percentile_approx(doc_id, quantiles)).first()[0]
        if quantiles
        else None
    )
    for bound in sorted(set(bounds or ())):
        yield docs.filter(doc_id <= bound)
        docs = docs.filter((doc_id > bound) | doc_id.isNull())
    yield docs


def _remove_duplicate_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    empty_spans = F.array().cast(spans.schema["spans"].dataType)
    docs_with_spans = join_doc_results(docs, spans).select(
        "row",
        to_utf8_bytes("row.text").alias("bytes"),
        F.coalesce("spans", empty_spans).alias("spans"),
    )
    docs_with_spans = with_columns_once(
        docs_with_spans, kept=_remove_byte_ranges(F.col("bytes"), F.col("spans"))
    )
    return unpack_rows(
        docs_with_spans,
        text=F.when(
            F.col("row.text").isNotNull(),
            F.make_valid_utf8(F.col("kept").cast("string")),
        ),
        n_bytes=F.length("bytes").cast("bigint"),
        removed_spans=F.col("spans"),
        kept_bytes=F.col("kept"),
    )


def _remove_byte_ranges(data: Column, spans: Column) -> Column:
    """Remove sorted, disjoint spans from ``data``. Casts between binary and string are lossless."""

    def gap_before(span_idx: Column) -> Column:
        start = F.coalesce(F.get(spans, span_idx - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(spans, span_idx)["start"], F.length(data))
        return F.substring(data, start + 1, end - start).cast("string")

    gaps = F.transform(F.sequence(F.lit(0), F.size(spans)), gap_before)
    return F.array_join(gaps, "").cast("binary")
