"""Test compression-based language ID on synthetic languages and held-out sample documents."""

import zlib
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    read_sample_rows,
    tuples,
    words,
)
from timepoint.llm.language_id import fit_dictionaries, identify_languages
from timepoint.llm.queries import language_predictions

LABELLED_SCHEMA = "text string, lang string"
VOCABULARIES = {name: words(Random(name), 300) for name in ("aa", "bb", "unlearnt")}


def generate_language_text(language: str, num_words: int, seed: int = 0) -> str:
    return " ".join(Random(seed).choices(VOCABULARIES[language], k=num_words))


@pytest.fixture(scope="module")
def labelled(spark):
    word_counts = {"aa": 50, "bb": 80}
    rows = [
        (generate_language_text(lang, count, seed), lang)
        for lang, count in word_counts.items()
        for seed in range(40)
    ]
    invalid_rows = [
        (None, "cc"),
        ("", "cc"),
        ("123", "cc"),
        (generate_language_text("unlearnt", 99), None),
    ]
    return documents(spark, rows + rows[-1:] * 100 + invalid_rows, LABELLED_SCHEMA)


def test_dictionaries_respect_size_limits_regardless_of_partitioning(labelled):
    dictionaries = fit_dictionaries(labelled, model_bytes=1000)
    assert list(dictionaries) == ["bb", "aa"]
    assert all(480 < len(content) <= 500 for content in dictionaries.values())
    assert (
        fit_dictionaries(labelled.repartition(7), dictionary_bytes=500) == dictionaries
    )
    assert len(fit_dictionaries(labelled, sample_chars=1)["aa"].split()) <= 50


def test_classifies_full_texts_and_rejects_ambiguous_ones(spark, labelled):
    texts = [
        generate_language_text("aa", 30, 99).upper(),
        f"{generate_language_text('aa', 2000)} {generate_language_text('bb', 600_000)}",
    ]
    texts += [generate_language_text("unlearnt", 200), None, "", "42 ... \u0301"]
    rows = [
        *enumerate(texts),
        (None, generate_language_text("bb", 5)),
        (None, generate_language_text("bb", 5)),
    ]
    result = identify_languages(
        documents(spark, rows), fit_dictionaries(labelled)
    ).toArrow()
    assert_extra_columns_preserved(result)
    actual = tuples(result, "doc_id", "rejected", "lang_pred")
    assert actual[2] in [(2, True, "aa"), (2, True, "bb")]
    assert actual[:2] + actual[3:] == [
        (0, False, "aa"),
        (1, False, "bb"),
        *[(doc_id, True, "und") for doc_id in (3, 4, 5)],
        *[(None, False, "bb")] * 2,
    ]
    assert all(0 <= score <= 1 for score in result["score"].to_pylist())


def test_tie_predicts_first_language_and_is_rejected(spark):
    identical_dictionaries = dict.fromkeys(
        ["zz", "aa"], generate_language_text("aa", 500).encode()
    )
    result = identify_languages(
        documents(spark, [(1, generate_language_text("aa", 20))]),
        identical_dictionaries,
    ).toArrow()
    assert tuples(result, "lang_pred", "score", "rejected") == [("zz", 0, True)]


def test_handles_empty_input_and_empty_model(spark):
    assert fit_dictionaries(documents(spark, [], LABELLED_SCHEMA)) == {}
    assert identify_languages(documents(spark, []), {}).count() == 0
    assert (
        identify_languages(documents(spark, [(1, "a text")]), {}).first()["lang_pred"]
        == "und"
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text", "lang")
    true_labels = {
        doc_id: lang for doc_id, _, lang in rows if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    mislabelled_rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "wrong" if doc_id in true_labels else lang,
        }
        for doc_id, text, lang in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(mislabelled_rows), tmp_path / "documents.parquet"
    )
    held_out = language_predictions(spark, str(tmp_path)).filter("held_out").collect()
    assert {row["doc_id"] for row in held_out} == set(true_labels)
    assert sum(
        row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out
    ) > 0.98 * len(true_labels)
    assert sum(row["rejected"] for row in held_out) < 0.02 * len(true_labels)
