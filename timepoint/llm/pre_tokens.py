"""Split texts into pre-tokens with vectorized array operations.

A tokenizer's own pre-tokenizer costs about as much as encoding, but nearly all of its boundaries
can be detected from three bytes: before a word's leading space, between a word and its punctuation,
and at line breaks. Each split rule is validated against the tokenizer and enabled only if it
changes neither pre-tokens nor ids. Pre-tokens keep their original bytes. Those that no rule
separates, such as the parts of "it's", stay joined, which reduces deduplication but never affects
correctness.
"""

import string
from collections.abc import Sequence
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from timepoint.llm.arrays import sizes_to_offsets, get_parent_indices, run_start_mask

_ALL_BYTES = bytes(range(256))
_VISIBLE_ASCII = bytes(range(ord("!"), ord("~") + 1))
_LETTERS = string.ascii_letters.encode()

# UTF-8 lead bytes, excluding those that can start a whitespace character.
_NON_ASCII_LEAD_BYTES = bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])

# Each rule lists the allowed bytes at offsets -1, 0 and +1 from a split point.
_SPLIT_RULES = (
    (_VISIBLE_ASCII, b" ", _ALL_BYTES),
    (_ALL_BYTES, b" ", _VISIBLE_ASCII + _NON_ASCII_LEAD_BYTES),
    (_LETTERS, b',.:;!?)"', _ALL_BYTES),
    (_VISIBLE_ASCII, b"\n", _ALL_BYTES),
    (b"\n", _LETTERS + _NON_ASCII_LEAD_BYTES, _ALL_BYTES),
)

# The probe text used to validate the rules contains every sequence of three of these fragments.
_PROBE_FRAGMENTS = (
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    " ",
    "word",
    "É",
    "́",
    "'s",
    "12345",
    ".",
    ")!",
)


class PreTokenSplitter:
    """Splits texts using the rules that are compatible with a tokenizer."""

    # Prefix that the tokenizer prepends once per text, rather than to each pre-token.
    lead = b""

    def __init__(self, tokenizer: Tokenizer):
        def encode_pre_tokens(text: bytes) -> list[list[int]]:
            encoded = tokenizer.encode(text.decode(), add_special_tokens=False)
            words = groupby(zip(encoded.word_ids, encoded.ids), lambda pair: pair[0])
            return [[token_id for _, token_id in pairs] for _, pairs in words]

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        padded = (
            (pad, token, pad)
            for token in added_tokens
            for pad in ("  ", "\n\n", "word", ".")
        )
        probe = "".join(
            map("".join, [*product(_PROBE_FRAGMENTS, repeat=3), *padded])
        ).encode()
        expected, rules = encode_pre_tokens(probe), []
        for rule in _SPLIT_RULES:
            pieces = _split_texts([probe], [*rules, rule])[0].to_pylist()
            if [
                ids for piece in pieces for ids in encode_pre_tokens(piece)
            ] == expected:
                rules.append(rule)
        self.rules = rules

    def frequencies(
        self, texts: list[bytes]
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct pre-tokens, plus arrays of text index, pre-token index and count."""
        pre_tokens, text_idx = _split_texts(
            [text and self.lead + text for text in texts], self.rules
        )
        encoded = pre_tokens.dictionary_encode()
        pairs, counts = np.unique(
            text_idx << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        return (
            encoded.dictionary.cast(pa.string()),
            pairs >> 32,
            pairs & 0xFFFFFFFF,
            counts,
        )


class SentencePieceSplitter(PreTokenSplitter):
    """Splits texts for a SentencePiece model, using rules that never split a vocabulary piece."""

    def __init__(self, model: SentencePieceProcessor, lead: bytes):
        special_checks = (model.is_byte, model.is_control, model.is_unknown)
        piece_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        # Rules look one byte ahead, so append a letter, which satisfies every lookahead.
        pieces = [
            f"{piece}x".replace("▁", " ").encode()
            for piece in model.id_to_piece(piece_ids)
        ]
        sizes = np.array([len(piece) - 1 for piece in pieces])

        def preserves_pieces(rule: Sequence[bytes]) -> bool:
            parts, piece_idx = _split_texts(pieces, [rule])
            return (
                pc.binary_length(parts).to_numpy()[run_start_mask(piece_idx)] >= sizes
            ).all()

        self.lead = lead
        self.rules = list(filter(preserves_pieces, _SPLIT_RULES))


def _split_texts(
    texts: list[bytes], rules: Sequence[Sequence[bytes]]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts and return the pieces in order, with the index of each piece's source text."""
    joined = b"".join(texts)
    starts = sizes_to_offsets([len(text) for text in texts])

    def match_rules(pos: int) -> np.ndarray:
        masks = (
            sum((byte in rule[pos]) << i for i, rule in enumerate(rules))
            for byte in _ALL_BYTES
        )
        return np.frombuffer(joined.translate(bytes(masks)), np.uint8)

    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[1:-2] = match_rules(0)[:-2] & match_rules(1)[1:-1] & match_rules(2)[2:]
    # Don't split before a text's last byte, where the lookahead would read the next text.
    is_boundary[starts - 1] = False
    is_boundary[starts] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return pieces, get_parent_indices(np.diff(np.searchsorted(offsets, starts)))
