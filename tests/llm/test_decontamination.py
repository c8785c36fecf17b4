"""Test suffix-array search against a brute-force comparison of all document and item offsets."""

import re
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    run_reference_sql,
    tuples,
)
from tests.sql_check import assert_same_rows
from timepoint.llm.decontamination import decontaminate, find_contamination
from timepoint.llm.queries import benchmark_contamination
from timepoint.llm.word_suffixes import SuffixArray
from timepoint.llm.words import TokenizedTexts

BENCHMARK_SCHEMA = "item_id bigint, text string"
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def tokenize_words(text: str) -> list[bytes]:
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())


def brute_force_contamination(text, items, window):
    doc_tokens = tokenize_words(text)
    spans = set()
    item_ids = set()
    for item_id, item_text in items:
        item_tokens = tokenize_words(item_text)
        for doc_start in range(len(doc_tokens)):
            for item_start in range(len(item_tokens)):
                length = len(
                    commonprefix([doc_tokens[doc_start:], item_tokens[item_start:]])
                )
                if length >= min(window, len(item_tokens)):
                    spans.add((doc_start, doc_start + length))
                    item_ids.add(item_id)
    maximal_spans = [
        a
        for a in spans
        if not any(b != a and b[0] <= a[0] < a[1] <= b[1] for b in spans)
    ]
    matched_positions = {pos for span in spans for pos in range(*span)}
    return (
        len(doc_tokens),
        len(matched_positions),
        sorted(item_ids),
        sorted(maximal_spans),
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.text("aZ9é漢 _-\n\0", max_size=40) | st.text(max_size=20), max_size=5)
)
def test_tokenizes_and_hashes_whole_words(texts):
    actual = TokenizedTexts([text.encode() for text in texts])
    expected = [tokenize_words(text) for text in texts]
    all_tokens = sum(expected, [])
    assert actual.counts.tolist() == list(map(len, expected))
    assert actual.values().to_pylist() == all_tokens
    hashes = actual.hashes().tolist()
    assert len(set(hashes)) == len(set(all_tokens)) == len(set(zip(all_tokens, hashes)))


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 2), max_size=60))
def test_shard_suffixes_are_sorted(symbols):
    symbols = [*symbols, 0]
    order = SuffixArray(np.array(symbols)).order.tolist()
    starts = [pos for pos, symbol in enumerate(symbols) if symbol]
    assert order == sorted(starts, key=lambda pos: symbols[pos : symbols.index(0, pos)])


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_matches_brute_force_regardless_of_block_size(spark, block_bytes):
    rng = Random(1)

    def generate_small_vocab_text(count):
        return " ".join(rng.choices(["a", "B,", "c", "(é)"], [5, 3, 2, 1], k=count))

    items = list(
        enumerate(
            [
                *map(generate_small_vocab_text, (3, 4, 5, 6, 9, 14, 20, 30, 30)),
                "a " * 15,
            ]
        )
    )
    texts = [
        f"{generate_small_vocab_text(rng.randrange(40))} other {generate_small_vocab_text(9)}"
        for _ in range(60)
    ]
    texts += ["a " * 40, f"x {items[7][1].upper()} y {items[8][1]}"]
    result_df = find_contamination(
        documents(spark, enumerate(texts)),
        make_df(spark, BENCHMARK_SCHEMA, items),
        window=5,
        block_bytes=block_bytes,
    )
    rows = result_df.toArrow().to_pylist()
    assert len(rows) == len(texts)
    for row in rows:
        spans = [
            (match["word"], match["word"] + match["length"]) for match in row["matches"]
        ]
        actual = row["n_words"], row["n_hit"], row["item_ids"], spans
        assert actual == brute_force_contamination(row["text"], items, 5)
        assert row["longest_match"] == max(
            (end - start for start, end in spans), default=0
        )
        for match, (start, end) in zip(row["matches"], spans):
            item_tokens = tokenize_words(items[match["item_id"]][1])[
                match["item_word"] :
            ]
            assert item_tokens[: end - start] == tokenize_words(row["text"])[start:end]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rng = Random(2)
    leaked_text = generate_text(rng, 10)
    null_id_text = generate_text(rng, 12)
    filler = generate_text(rng, 700_000)
    items = [
        (7, leaked_text),
        (7, leaked_text),
        (None, null_id_text),
        (8, None),
        (9, "?!"),
        (10, "Short item"),
    ]
    rows = [
        (None, leaked_text),
        (1, None),
        (2, ""),
        (3, null_id_text),
        (4, f"{filler} {leaked_text}"),
    ]
    rows += [
        (5, "a SHORT, item"),
        (5, "a SHORT, item"),
        (6, leaked_text.partition(" ")[2]),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)
    result = find_contamination(docs_df, benchmark_df).toArrow()
    assert_extra_columns_preserved(result)
    assert tuples(result, "doc_id", "n_words", "n_hit", "item_ids") == sort_rows(
        [
            (None, 10, 10, [7]),
            (1, 0, 0, []),
            (2, 0, 0, []),
            (3, 12, 12, []),
            (4, 700_010, 10, [7]),
        ]
        + [(5, 3, 2, [10]), (5, 3, 2, [10]), (6, 9, 0, [])]
    )
    decontaminated = decontaminate(
        docs_df.withColumnRenamed("lines", "contaminated"), benchmark_df
    ).toArrow()
    assert tuples(decontaminated, "doc_id", "contaminated") == [
        (1, "mine"),
        (2, "mine"),
        (6, "mine"),
    ]


def test_handles_empty_documents_or_benchmark_table(spark):
    assert (
        decontaminate(
            documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
    assert (
        decontaminate(
            documents(spark, [(1, "a")]), make_df(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 1
    )


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, "benchmark_contamination")
    assert_same_rows(benchmark_contamination(spark, sample_dir), expected)
    assert any(expected["contaminated"].to_pylist())
