"""Word-level suffix array construction and search for a single shard of documents."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from timepoint.llm.arrays import run_start_mask


class Occurrences(NamedTuple):
    """Suffix array ranges ``[low, high)`` matching ``length`` pattern symbols at each ``start``."""

    length: int
    start: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """Suffixes of positive symbols, sorted in ``order``. Every text must be zero-terminated."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = order = np.flatnonzero(symbols)
        # Each zero sentinel has a unique rank below all other symbols, so comparisons stop there.
        size, rank = len(symbols), np.arange(len(symbols))
        tied = np.arange(len(order))
        keys = symbols[order]
        prefix_length = 1
        while len(tied):
            key_order = np.argsort(keys)
            order[tied] = suffixes = order[tied][key_order]
            is_group_start = run_start_mask(keys[key_order])
            rank[suffixes] = size + np.maximum.accumulate(
                np.where(is_group_start, tied, 0)
            )
            tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
            keys = rank[order[tied]] * (2 * size) + rank[order[tied] + prefix_length]
            prefix_length *= 2

    def search(
        self, pattern: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[Occurrences]:
        """Binary-search for the suffixes of ``pattern`` at ascending ``starts``, symbol by symbol.

        Yields matches of at least ``min_lengths`` symbols, shortest first, whenever some of their
        occurrences cannot be extended. A match is skipped if all its occurrences are contained in
        a match starting one symbol earlier. Every text in ``pattern``, including the last, must
        end with a negative sentinel.
        """
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        length = 0
        while len(starts):
            targets = pattern[starts + length]
            next_low = self._first_slot(low, high, length, targets)
            next_high = self._first_slot(next_low, high, length, targets + 1)
            count = high - low
            next_count = next_high - next_low

            meets_min_length = length >= min_lengths
            is_contained = meets_min_length & np.append(
                False, (np.diff(starts) == 1) & (count[1:] == next_count[:-1])
            )
            if (
                is_match_end := meets_min_length & ~is_contained & (next_count < count)
            ).any():
                yield Occurrences(
                    length, starts[is_match_end], low[is_match_end], high[is_match_end]
                )
            is_active = ~is_contained & (next_count > 0)
            starts = starts[is_active]
            min_lengths = min_lengths[is_active]
            low = next_low[is_active]
            high = next_high[is_active]
            length = length + 1

    def _first_slot(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Return each range's lower bound: the first index with symbol at ``depth`` >= target."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
        return low
