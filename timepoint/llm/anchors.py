"""Select the sparse set of suffixes to index in order to find all long repeated substrings.

A *window* is a substring of the minimum repeat length. Its *anchor* is the position of its byte
n-gram with the smallest hash (winnowing; Schleimer et al., 2003). This depends only on the window's
content, so equal windows have anchors at the same offset, and the suffixes at those anchors share a
prefix, the *head*. Adjacent windows usually share an anchor.

In periodic text, every period has an anchor whose windows equal those of the previous anchor. These
*periodic anchors* are guaranteed duplicates, so only the first of each run is returned.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_HASHED_BYTES = 8
_WINDOWS_AT_ONCE = 2**16

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Anchors(NamedTuple):
    """Ascending anchor positions (``at``) and the ``start`` to ``end`` spans their windows cover.

    ``echo_end`` is the run's end offset for the first of a run of periodic anchors, otherwise 0.
    """

    at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    echo_end: np.ndarray


@dataclass(frozen=True)
class AnchorSelector:
    """Selects anchors for sliding windows of ``window`` bytes."""

    window: int

    def __post_init__(self) -> None:
        if self.window <= _HASHED_BYTES:
            raise ValueError(f"a repeat must be longer than {_HASHED_BYTES} bytes")

    @property
    def head(self) -> int:
        """Number of bytes starting at an anchor that are guaranteed to be inside its window."""
        return max(self.window // 8, _HASHED_BYTES)

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor from the start of its window."""
        return self.window - self.head

    def of(self, text: bytes) -> Anchors:
        """Return the anchors of a text. Every omitted window duplicates a covered window."""
        positions, window_offsets = self._all(text)
        start = window_offsets[:-1]
        end = window_offsets[1:] + self.window - 1
        is_periodic = np.zeros(len(positions) + 1, bool)
        ngrams = np.ndarray(
            max(len(text) - _HASHED_BYTES + 1, 0), "<u8", text, 0, (1,)
        )[positions]
        for i in 1 + np.flatnonzero(ngrams[1:] == ngrams[:-1]):
            prev_start = start[i] - positions[i] + positions[i - 1]
            is_periodic[i] = prev_start >= 0 and text.startswith(
                text[start[i] : end[i]], prev_start
            )
        run_end = np.zeros_like(positions)
        run_bounds = np.flatnonzero(is_periodic[1:] != is_periodic[:-1])
        run_end[run_bounds[::2] + 1] = end[run_bounds[1::2]]
        keep_mask = ~is_periodic[:-1] | (run_end > 0)
        return Anchors(
            positions[keep_mask], start[keep_mask], end[keep_mask], run_end[keep_mask]
        )

    def _all(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return all anchors and their first-window offsets, with the window count appended."""
        num_windows = max(len(text) - self.window + 1, 0)
        anchors = [np.zeros(0, np.int64)]
        window_offsets = []
        prev_anchor = -1
        for start in range(0, num_windows, _WINDOWS_AT_ONCE):
            batch_anchors = self._choose(
                text, start, min(_WINDOWS_AT_ONCE, num_windows - start)
            )
            run_starts = np.flatnonzero(np.diff(batch_anchors, prepend=prev_anchor))
            anchors.append(batch_anchors[run_starts])
            window_offsets.append(start + run_starts)
            prev_anchor = batch_anchors[-1]
        return np.concatenate(anchors), np.concatenate([*window_offsets, [num_windows]])

    def _choose(self, text: bytes, start: int, count: int) -> np.ndarray:
        """Return the anchor of each of ``count`` windows, breaking ties by leftmost position."""
        size = count + self.reach
        hashes = np.ndarray(size, "<u8", text, start, (1,)) * np.uint64(
            _HASH_MULTIPLIER
        )
        rolling_min = hashes >> 32 << 32 | np.arange(size, dtype=np.uint64)
        while len(rolling_min) > count:
            width = size - len(rolling_min) + 1
            step = min(width, len(rolling_min) - count)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        return start + rolling_min.astype(np.uint32).astype(np.int64)
