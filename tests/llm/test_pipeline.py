"""Test each corpus pipeline stage on a synthetic corpus with an injected case for that stage."""

import re
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import make_arrow_table
from tests.llm.corpus import assert_extra_columns_preserved, documents, words
from timepoint.llm import queries
from timepoint.storage.workspace import materialize

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_removes_injected_cases_and_keeps_clean_documents(spark, tmp_path):
    rng = Random(1)
    vocabularies = {"aa": words(rng, 200), "bb": words(rng, 200)}

    def make_text(language="aa", count=80):
        return " ".join(rng.choices(vocabularies[language], k=count))

    clean_rows = [
        (n, make_text(lang), lang, f"s{n % 3}", 0)
        for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    benchmark_text = make_text(count=12)
    unique_line = make_text()
    injected_rows = [
        (100, None, "aa", "s", None),
        (101, "", None, None, 0),
        (102, "12 + 3", "aa", "s", 6),
        (200, clean_rows[0][1], "aa", "s", 0),
        (201, f"{unique_line}\n{clean_rows[2][1]}", "aa", "s", 0),
        (300, f"{clean_rows[1][1]} {vocabularies['bb'][0]}", "bb", "s", 0),
        clean_rows[3],
        (400, f"{make_text()} {benchmark_text} {make_text()}", "aa", "s", 0),
        (None, make_text("bb", 200_000), None, None, None),
    ]
    benchmark = make_arrow_table("item_id bigint, text string", [(1, benchmark_text)])
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    docs = documents(spark, clean_rows + injected_rows, DOCUMENT_SCHEMA)
    expected_ids = [row[0] for row in clean_rows + injected_rows]

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(
        filter_stages, ([100, 101, 102], [200], [300, 3], [400]), strict=True
    ):
        input_columns = docs.columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        filtered_table = docs.toArrow()
        assert filtered_table.column_names == input_columns
        assert_extra_columns_preserved(filtered_table)
        assert sorted(filtered_table["doc_id"].to_pylist(), key=str) == sorted(
            expected_ids, key=str
        )

    docs_by_id = {row["doc_id"]: row for row in filtered_table.to_pylist()}
    assert (docs_by_id[201]["text"], docs_by_id[201]["n_chars"]) == (
        unique_line,
        len(unique_line),
    )
    assert docs_by_id[None]["lang"] == "bb"
    mixed_table = mix_stage(spark, docs, str(tmp_path)).toArrow()
    assert_extra_columns_preserved(mixed_table)
    assert all(
        row["text"] == docs_by_id[row["doc_id"]]["text"]
        for row in mixed_table.to_pylist()
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", []),
        tmp_path / "benchmark.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("query", [queries.source_mix, queries.url_verdicts])
def test_native_query_plans_have_no_python_udfs_or_cartesian_products(
    spark, sample_dir, capsys, query
):
    query(spark, sample_dir).explain()
    assert not re.search("Python|Arrow|Pandas|Cartesian", capsys.readouterr().out)
