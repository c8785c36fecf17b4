"""Detect benchmark text in a training corpus and remove the contaminated documents.

Each task builds word-level suffix arrays over its shards and binary-searches them for the
benchmark's suffixes, so the corpus is read once and never shuffled. Words outside the benchmark
vocabulary cannot match and act as suffix terminators.
"""

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from timepoint.llm.arrays import (
    distinct,
    group_into_lists,
    concat_ranges,
    shards,
    make_struct_array,
)
from timepoint.llm.rows import expand_struct, pack_rows, unpack_rows, to_utf8_bytes
from timepoint.llm.word_suffixes import SuffixArray
from timepoint.llm.words import TokenizedTexts
from timepoint.storage.workspace import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 16 * 1024**2

_LOW_32_BITS_MASK = 2**32 - 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find where each ``text`` matches ``window`` or more consecutive words of a benchmark item.

    Items have ``item_id`` and ``text``; those shorter than the window must match in full. Text is
    tokenized by :mod:`timepoint.llm.words`. The benchmark is sent to tasks in blocks of about
    ``block_bytes``, and each additional block costs another pass over the corpus.

    Every row is returned, with these columns added or replaced:

    * ``n_words``, ``n_hit`` (words covered by a match) and ``contaminated`` (any match found);
    * ``matches``, the maximal exact matches in order, each with its zero-based starting ``word``,
      its ``length`` in words, and the ``item_id`` and ``item_word`` of a benchmark occurrence;
    * ``longest_match`` in words, and the sorted ``item_ids`` of all matching items.

    Null and empty texts have no words in either input. Duplicate documents are checked
    independently. Items that share an id count as one, and items with a null id produce matches but
    are omitted from ``item_ids``. If several items tie for a match, only one is reported for it. An
    empty benchmark produces no matches.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    id_type = benchmark.schema["item_id"].dataType
    results_df = None
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        block_result = _find_matches(
            _BenchmarkSuffixIndex(items, id_type, window),
            id_type,
            to_utf8_bytes("row.text"),
        )
        if results_df is None:
            results_df = pack_rows(docs).select("row", expand_struct(block_result))
        else:
            results_df = materialize(results_df).withColumn("found", block_result)
            results_df = results_df.select(
                "row",
                "n_words",
                _drop_nested_matches(F.concat("matches", "found.matches")).alias(
                    "matches"
                ),
                F.concat("item_ids", "found.item_ids").alias("item_ids"),
            )
    return unpack_rows(
        results_df,
        n_words=F.col("n_words"),
        n_hit=_count_covered_words(F.col("matches")),
        contaminated=F.size("matches") > 0,
        matches=F.col("matches"),
        longest_match=F.coalesce(F.array_max("matches.length"), F.lit(0)),
        item_ids=F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    annotated_df = find_contamination(
        pack_rows(docs, text=F.col("text")), benchmark, **options
    )
    return unpack_rows(annotated_df.where(~F.col("contaminated")))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[Any, bytes]]]:
    """Fetch benchmark items to the driver in blocks. Always yields at least one block."""
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", to_utf8_bytes()).toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(text) + 1
    yield block


class _BenchmarkSuffixIndex:
    """A block of benchmark items, tokenized and dictionary-encoded for suffix search."""

    def __init__(self, items: list[tuple[Any, bytes]], id_type: DataType, window: int):
        tokens = TokenizedTexts([text for _, text in items])
        encoded = tokens.values().dictionary_encode()
        self.ids = pa.array([item_id for item_id, _ in items], to_arrow_type(id_type))
        self.vocabulary = encoded.dictionary
        self.symbols, self.item_starts = _append_sentinels(
            encoded.indices.to_numpy() + 1, tokens, -1
        )
        min_lengths = np.clip(tokens.counts, 1, window)
        suffix_counts = tokens.counts - min_lengths + 1
        self.starts = concat_ranges(self.item_starts, suffix_counts)
        self.shortest = np.repeat(min_lengths, suffix_counts)

    def find_in(self, texts: list[bytes]) -> pa.StructArray:
        """Return the word count, maximal matches and matching item ids for each text."""
        tokens = TokenizedTexts(texts)
        token_ids = (
            pc.index_in(tokens.values(), self.vocabulary).fill_null(-1).to_numpy()
        )
        symbols, doc_starts = _append_sentinels(token_ids + 1, tokens, 0)
        lengths, sources, pairs = self._longest_matches(
            SuffixArray(symbols), doc_starts
        )

        positions = np.flatnonzero(lengths)
        positions = positions[
            np.diff(np.maximum.accumulate(positions + lengths[positions]), prepend=0)
            > 0
        ]
        doc_idx = _find_text_indices(doc_starts, positions)
        item_idx = _find_text_indices(self.item_starts, sources[positions])
        matches = make_struct_array(
            word=positions - doc_starts[doc_idx],
            length=lengths[positions],
            item_id=self.ids.take(item_idx),
            item_word=sources[positions] - self.item_starts[item_idx],
        )
        return make_struct_array(
            n_words=tokens.counts,
            matches=group_into_lists(matches, doc_idx, len(texts)),
            item_ids=group_into_lists(
                self.ids.take(pairs & _LOW_32_BITS_MASK), pairs >> 32, len(texts)
            ),
        )

    def _longest_matches(
        self, suffix_array: SuffixArray, doc_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the length and benchmark offset of the longest match at each position.

        Also returns all matching (document, item) pairs, packed into 64-bit integers. Searches that
        resolve to the same suffix array range are grouped, so repetitive text does not cause the
        same occurrences to be expanded for every search.
        """
        lengths, sources = np.zeros((2, len(suffix_array.symbols)), np.int64)
        pairs = np.zeros(0, np.int64)
        for hits in suffix_array.search(self.symbols, self.starts, self.shortest):
            low, first_idx, group_ids = np.unique(
                hits.low, return_index=True, return_inverse=True
            )
            sizes = hits.high[first_idx] - low
            positions = suffix_array.order[concat_ranges(low, sizes)]
            lengths[positions], sources[positions] = hits.length, np.repeat(
                hits.start[first_idx], sizes
            )

            docs = distinct(
                np.repeat(group_ids[first_idx], sizes) << 32
                | _find_text_indices(doc_starts, positions)
            )
            items = distinct(
                group_ids << 32 | _find_text_indices(self.item_starts, hits.start)
            )
            start, end = np.searchsorted(docs >> 32, [items >> 32, (items >> 32) + 1])
            new_pairs = docs[concat_ranges(start, end - start)] << 32 | np.repeat(
                items & _LOW_32_BITS_MASK, end - start
            )
            pairs = distinct(np.concatenate([pairs, new_pairs]))
        return lengths, sources, pairs


def _find_matches(
    suffix_index: _BenchmarkSuffixIndex, id_type: DataType, text: Column
) -> Column:
    id_ddl = id_type.simpleString()
    match_ddl = (
        f"struct<word: bigint, length: bigint, item_id: {id_ddl}, item_word: bigint>"
    )

    @F.arrow_udf(
        f"n_words bigint, matches array<{match_ddl}>, item_ids array<{id_ddl}>"
    )
    def search_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(suffix_index.find_in, shards(batches))

    return search_shards(text)


def _append_sentinels(
    symbols: np.ndarray, tokens: TokenizedTexts, sentinel: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols with ``sentinel`` after each text, and each text's new start offset."""
    starts = tokens.offsets[:-1] + np.arange(len(tokens.counts))
    return np.insert(symbols, tokens.offsets[1:], sentinel), starts


def _find_text_indices(starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(starts, positions, side="right") - 1


def _match_end(match: Column) -> Column:
    return F.coalesce(match["word"] + match["length"], F.lit(0))


def _drop_nested_matches(matches: Column) -> Column:
    """Drop matches contained in another match and return the rest sorted by position."""

    def append_if_maximal(acc: Column, match: Column) -> Column:
        is_maximal = _match_end(match) > _match_end(F.try_element_at(acc, F.lit(-1)))
        return F.when(is_maximal, F.array_append(acc, match)).otherwise(acc)

    keyed_matches = F.transform(
        matches, lambda m: F.struct(m["word"], -m["length"], m.alias("match"))
    )
    return F.aggregate(
        F.sort_array(keyed_matches)["match"], F.slice(matches, 1, 0), append_if_maximal
    )


def _count_covered_words(matches: Column) -> Column:
    def count_new_words(match: Column, index: Column) -> Column:
        return _match_end(match) - F.greatest(
            match["word"], _match_end(F.get(matches, index - 1))
        )

    return F.aggregate(
        F.transform(matches, count_new_words),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
