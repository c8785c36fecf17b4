"""Vectorized word tokenization for batches of texts.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lowercased.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from timepoint.llm.arrays import sizes_to_offsets, concat_ranges, splitmix64

# Lowercases word bytes and maps all other bytes to zero.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


class TokenizedTexts:
    """UTF-8 texts split into words. Text ``i`` has the words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: Sequence[bytes]):
        self._folded = b"\0".join([b"", *texts, bytes(8)]).translate(
            _NORMALIZATION_TABLE
        )
        in_word = np.frombuffer(self._folded, np.uint8) != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2]
        self._lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(
            self._starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)

    def values(self) -> pa.Array:
        """Return the normalized words as an Arrow binary array."""
        word_bytes = self._folded.translate(None, b"\0")
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self._lengths)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self._starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in eight-byte chunks."""
        chunks = np.ndarray(len(self._folded) - 7, "<u8", self._folded, strides=(1,))
        hashes = splitmix64(_keep_first_bytes(chunks[self._starts], self._lengths))
        long_word_idx = np.flatnonzero(self._lengths > 8)
        num_tail_chunks = (self._lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, num_tail_chunks)
        byte_offsets = 8 * concat_ranges(np.ones_like(long_word_idx), num_tail_chunks)
        tail_chunks = _keep_first_bytes(
            chunks[self._starts[word_idx] + byte_offsets],
            self._lengths[word_idx] - byte_offsets,
        )
        np.add.at(hashes, word_idx, splitmix64(tail_chunks ^ splitmix64(byte_offsets)))
        return hashes


def _keep_first_bytes(chunks: np.ndarray, num_bytes: np.ndarray) -> np.ndarray:
    return chunks << (64 - 8 * np.minimum(num_bytes, 8)).astype(np.uint64)
