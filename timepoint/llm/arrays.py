"""Small array routines for the work inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHARD_BYTES = 4 * 1024**2


def iter_shard_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``SHARD_BYTES`` of whole texts each, which bounds a task's memory."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    shard = (np.cumsum(sizes) - sizes) // SHARD_BYTES
    return pairwise([*np.flatnonzero(run_start_mask(shard)).tolist(), len(texts)])


def shards(batches: Iterable[pa.Array]) -> Iterator[list[bytes]]:
    """The non-null texts of some batches, a shard at a time."""
    for texts in batches:
        for start, end in iter_shard_bounds(texts):
            yield texts[start:end].to_pylist()


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where each of some consecutive parts starts, followed by the total."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(np.asarray(sizes, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def get_parent_indices(sizes: np.ndarray | list[int]) -> np.ndarray:
    """For each element of consecutive parts, the number of its part."""
    return np.repeat(np.arange(len(sizes)), sizes)


def group_into_lists(values: pa.Array, owner: np.ndarray, count: int) -> pa.ListArray:
    """``count`` lists from values that are sorted by the number of their list."""
    offsets = np.searchsorted(owner, np.arange(count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """A struct array with the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit numbers. The constants are those of SplitMix64."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
