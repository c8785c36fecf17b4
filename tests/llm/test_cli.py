"""End-to-end tests for the corpus CLI commands."""

from random import Random

import pyarrow.parquet as pq
import pytest

from tests.builders import make_arrow_table
from tests.llm.corpus import TEXT_SCHEMA, generate_text, tuples
from timepoint.llm.cli import main


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a command and reads its output; ``ROWS`` marks the input path."""

    def run_command(schema, rows, *args):
        pq.write_table(make_arrow_table(schema, rows), tmp_path / "rows.parquet")
        resolved_args = [
            f"{tmp_path}/rows.parquet" if arg == "ROWS" else arg for arg in args
        ]
        main([*resolved_args, "--save", f"{tmp_path}/result"], spark)
        return pq.read_table(tmp_path / "result")

    return run_command


def test_mix_includes_only_weighted_sources(run):
    rows = [(n, "text", source) for n, source in enumerate(["web", "a=b", "code"] * 30)]
    args = "mix", "--documents", "ROWS", "--weights", "web=0.6", "a=b=0.4"
    result = run(f"{TEXT_SCHEMA}, source string", rows, *args)
    assert set(result["source"].to_pylist()) == {"web", "a=b"}


def test_mix_rejects_weight_without_source(run):
    with pytest.raises(ValueError, match="source=number"):
        run(TEXT_SCHEMA, [], "mix", "--documents", "ROWS", "--weights", "0.6")


def test_loads_url_rules_from_csv(run, tmp_path):
    rules_path = tmp_path / "rules.csv"
    rules_path.write_text(
        "verdict,host,path\nblock,example.org,\nallow,example.org,/docs/\n"
    )
    rows = [(1, "https://a.example.org/docs/x"), (2, "https://example.org"), (3, None)]
    args = "apply-url-rules", "--pages", "ROWS", "--rules", str(rules_path)
    result = run("page_id bigint, url string", rows, *args)
    assert tuples(result, "page_id", "verdict") == [
        (1, "allow"),
        (2, "block"),
        (3, "allow"),
    ]


def test_first_dedup_batch_creates_index(run, tmp_path):
    duplicate_text = generate_text(Random(1), 100)
    unique_text = generate_text(Random(2), 100)
    args = (
        "dedup-batch",
        "--documents",
        "ROWS",
        "--index",
        f"{tmp_path}/index",
        "--batch",
        "a",
    )
    result = run(
        TEXT_SCHEMA, [(1, duplicate_text), (2, duplicate_text), (3, unique_text)], *args
    )
    assert tuples(result, "doc_id", "text") == [(1, ""), (2, ""), (3, unique_text)]


def test_queries_are_exposed_as_subcommands(capsys):
    with pytest.raises(SystemExit):
        main(["token-counts", "--help"])
    assert "--tokenizer-dir" in capsys.readouterr().out
