"""Test token counts computed per pre-token against full-text tokenization."""

import os
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    read_sample_rows,
    tuples,
)
from timepoint.llm.pre_tokens import PreTokenSplitter
from timepoint.llm.queries import CONTEXT_TOKENS, TOKENIZER, token_counts
from timepoint.llm.token_counts import count_tokens

# Synthetic fragments that trigger special cases in normalizers and pre-tokenizers.
TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x1c",
    "\0",
    "'s",
    "'LL",
]
TEXT_FRAGMENTS += [
    "e\u0301",
    "\u0301",
    "İ",
    "漢字",
    "🙂",
    "12",
    "½",
    "...",
    ",",
    "the",
    "Σ",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|"]


def get_tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_reference_token_counts(rows, tokenizer_path):
    encode = Tokenizer.from_file(tokenizer_path).encode
    return sort_rows(
        (
            doc_id,
            len((text or "").encode()),
            len(encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows
    )


@pytest.fixture(scope="module")
def odd_rows():
    rng = Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(600)
    ]
    texts += [None, "", " ", generate_text(rng, 2000) * 100, "x" * 50_000]
    return [*enumerate(texts), (None, "no id"), (1, "same id"), (1, "same id")]


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
@pytest.mark.parametrize("common_pre_tokens", [0, 20])
def test_counts_match_tokenizer_across_join_strategies(
    spark, odd_rows, name, common_pre_tokens
):
    path = get_tokenizer_path(name)
    result = count_tokens(
        documents(spark, odd_rows), path, common_pre_tokens=common_pre_tokens
    )
    assert tuples(
        result.toArrow(), "doc_id", "n_bytes", "n_tokens"
    ) == compute_reference_token_counts(odd_rows, path)


def test_counts_match_sentencepiece_model(spark, odd_rows):
    path = get_tokenizer_path("piece_bpe_32k.model")
    rows = [*odd_rows, (2, "<s> a▁ b ▁c</s>")]
    encode = SentencePieceProcessor(model_file=path).encode
    result = count_tokens(documents(spark, rows), path, common_pre_tokens=20).toArrow()
    expected = sort_rows((doc_id, len(encode(text or ""))) for doc_id, text in rows)
    assert tuples(result, "doc_id", "n_tokens") == expected


def test_skips_split_rules_that_would_change_tokenization(spark, odd_rows, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    path = str(tmp_path / "prepending.json")
    assert len(PreTokenSplitter(tokenizer).rules) == 5
    tokenizer.normalizer = normalizers.Prepend("start ")
    assert PreTokenSplitter(tokenizer).rules == []
    tokenizer.save(path)
    result = count_tokens(documents(spark, odd_rows), path)
    assert tuples(
        result.toArrow(), "doc_id", "n_bytes", "n_tokens"
    ) == compute_reference_token_counts(odd_rows, path)


def test_rejects_tokenizer_with_dropout(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    path = str(tmp_path / "random.json")
    tokenizer.model.dropout = 0.1
    tokenizer.save(path)
    with pytest.raises(ValueError, match="dropout"):
        count_tokens(documents(spark, []), path)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), get_tokenizer_path()).count() == 0


def test_sample_corpus_counts_match_tokenizer(spark, sample_dir):
    reference_counts = compute_reference_token_counts(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"),
        get_tokenizer_path(),
    )
    result = token_counts(spark, sample_dir).toArrow()
    expected = [(*row, row[2] > CONTEXT_TOKENS) for row in reference_counts]
    assert tuples(result, *result.column_names) == expected
