"""Task-level operations on word n-gram sets: MinHash LSH bands and exact Jaccard similarity."""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from timepoint.llm.arrays import (
    distinct,
    sizes_to_offsets,
    get_parent_indices,
    concat_ranges,
    run_start_mask,
    splitmix64,
    shards,
    make_struct_array,
)
from timepoint.llm.words import TokenizedTexts

# Batch sizes chosen to fit n-grams in the CPU cache and keep the incidence matrix small.
_GRAM_BATCH_SIZE = 65536
_COLUMN_BATCH_SIZE = 1024


def choose_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the most selective (bands, rows per band) that reaches ``recall`` at the threshold.

    More rows per band give fewer false positives, but need more bands for the same recall.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    for rows_per_band in range(max_hashes, 0, -1):
        for num_bands in range(1, max_hashes // rows_per_band + 1):
            if math.pow(1 - threshold**rows_per_band, num_bands) <= 1 - recall:
                return num_bands, rows_per_band
    raise ValueError(f"{max_hashes} hashes can't reach a recall of {recall}")


def minhash_signature(
    text: Column, n: int, num_bands: int, rows_per_band: int
) -> Column:
    """Compute a text's ``n_grams`` count, including duplicates, and the hashes of its ``bands``."""
    factors = splitmix64(np.arange(num_bands * rows_per_band) + n).astype(
        np.uint32
    ) | np.uint32(1)

    def compute_signatures(texts: list[bytes]) -> pa.Array:
        ngrams, offsets = _hash_ngrams(texts, n)
        ngrams, text_idx = ngrams.astype(np.uint32), get_parent_indices(
            np.diff(offsets)
        )
        minima = np.full((len(factors), len(texts)), 2**32 - 1, np.uint32)
        for start in range(0, len(ngrams), _GRAM_BATCH_SIZE):
            batch, parents = (
                values[start : start + _GRAM_BATCH_SIZE]
                for values in (ngrams, text_idx)
            )
            starts = np.flatnonzero(run_start_mask(parents))
            batch_minima = [
                np.minimum.reduceat(batch * factor, starts) for factor in factors
            ]
            minima[:, parents[starts]] = np.minimum(
                minima[:, parents[starts]], batch_minima
            )
        hashes = splitmix64(np.arange(num_bands))[:, None]
        for row in minima.reshape(rows_per_band, num_bands, len(texts)):
            hashes = splitmix64(hashes ^ row)
        band_hashes = pa.FixedSizeListArray.from_arrays(
            hashes.T.ravel().view(np.int64), num_bands
        )
        return make_struct_array(
            n_grams=np.diff(offsets), bands=band_hashes.cast(pa.list_(pa.int64()))
        )

    @F.arrow_udf("n_grams bigint, bands array<bigint>")
    def min_hash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(compute_signatures, shards(batches))

    return min_hash(text)


def similar_pairs(
    n: int, threshold: float, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of a tile's pairs whose exact n-gram Jaccard similarity meets the threshold."""
    ngram_sets = list(_iter_ngram_sets(tile["text"].chunks, n))
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    intersection = np.zeros((len(left), len(right)))
    for block, weights in _iter_incidence_blocks(
        np.concatenate(ngram_sets), get_parent_indices(sizes), len(ngram_sets)
    ):
        intersection += (block[left] * weights) @ block[right].T
    return intersection / (sizes[left, None] + sizes[right] - intersection) >= threshold


def is_near_pivot(text: Column, pivot: Column, n: int, threshold: float) -> Column:
    """Check if a text is close enough to a pivot to meet the threshold with any other such text.

    The intersection of two texts includes every pivot n-gram that neither is missing, and their
    union is at most the pivot plus each text's extra n-grams. Each text may therefore use half of
    the slack between 1 and the threshold.
    """

    @F.arrow_udf("boolean")
    def near_pivot(texts: pa.Array, pivots: pa.Array) -> pa.Array:
        pivots, is_near = pivots.dictionary_encode(), []
        pivot_sets = list(_iter_ngram_sets([pivots.dictionary], n))
        for ngrams, pivot_idx in zip(
            _iter_ngram_sets([texts], n), pivots.indices.to_numpy()
        ):
            pivot_size = len(pivot_sets[pivot_idx])
            num_shared = len(
                np.intersect1d(ngrams, pivot_sets[pivot_idx], assume_unique=True)
            )
            num_missing = pivot_size - num_shared
            num_extra = len(ngrams) - num_shared
            is_near.append(
                (pivot_size - 2 * num_missing) / (pivot_size + 2 * num_extra)
                >= threshold
            )
        return pa.array(is_near, pa.bool_())

    return near_pivot(text, pivot)


def _hash_ngrams(texts: Sequence[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of all texts (at least one per text) and the per-text offsets."""
    words = TokenizedTexts(texts)
    counts = np.maximum(words.counts - n + 1, 1)
    starts = sizes_to_offsets(counts + n - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    for text_idx in np.flatnonzero(words.counts == 0):
        padded[starts[text_idx]] = xxhash.xxh3_64_intdigest(texts[text_idx])
    ngrams = np.zeros(len(padded) - n + 1, np.uint64)
    for pos, factor in enumerate(splitmix64(np.arange(n)) | np.uint64(1)):
        ngrams += factor * padded[pos : pos + len(ngrams)]
    return splitmix64(ngrams[concat_ranges(starts[:-1], counts)]), sizes_to_offsets(
        counts
    )


def _iter_ngram_sets(batches: Iterable[pa.Array], n: int) -> Iterator[np.ndarray]:
    for texts in shards(batches):
        ngrams, offsets = _hash_ngrams(texts, n)
        yield from (distinct(ngrams[start:end]) for start, end in pairwise(offsets))


def _iter_incidence_blocks(
    ngrams: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield column blocks of the incidence matrix of texts and shared n-grams, with their weights.

    N-grams that occur in the same set of texts, such as those of a common passage, are merged into
    one weighted column.
    """
    order = np.argsort(ngrams)
    text_idx = text_idx[order]
    starts = np.flatnonzero(run_start_mask(ngrams[order]))
    posting_hashes = np.add.reduceat(splitmix64(text_idx), starts)
    sizes = np.diff(starts, append=len(text_idx))
    shared = np.flatnonzero(sizes > 1)
    _, unique_idx, weights = np.unique(
        posting_hashes[shared], return_index=True, return_counts=True
    )
    for offset in range(0, len(unique_idx), _COLUMN_BATCH_SIZE):
        columns = shared[unique_idx[offset : offset + _COLUMN_BATCH_SIZE]]
        block = np.zeros((num_texts, len(columns)))
        block[
            text_idx[concat_ranges(starts[columns], sizes[columns])],
            get_parent_indices(sizes[columns]),
        ] = 1
        yield block, weights[offset : offset + _COLUMN_BATCH_SIZE]
