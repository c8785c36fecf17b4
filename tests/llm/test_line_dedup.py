"""Test the distributed suffix array and line deduplication against brute-force references."""

from itertools import pairwise
from os.path import commonprefix
from random import Random

import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    read_sample_rows,
    tuples,
)
from timepoint.llm.line_dedup import MIN_CHARS, MIN_LINES, dedup_lines
from timepoint.llm.prefix_doubling import build_suffix_array
from timepoint.llm.queries import line_dedup


def brute_force_line_dedup(rows, min_chars=MIN_CHARS, min_lines=MIN_LINES):
    first_seen, results = {}, []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + min_lines, len(lines) + 1):
                run = tuple(lines[start:end])
                if sum(len(line) + 1 for line in run) >= min_chars:
                    if first_seen.setdefault(run, (doc_id, end)) <= (doc_id, start):
                        removed_indices.update(range(start, end))
        retained_lines = (
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append((doc_id, "\n".join(retained_lines), len(removed_indices)))
    return sort_rows(results)


def test_suffix_array_ranks_and_lcp_match_sorted_suffixes(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(1)
    sequences = [tuple(rng.choices((-5, 3), k=rng.randint(1, 14))) for _ in range(40)]
    sequences += [(3,) * 16, (3,) * 16, (3,) * 8, (7,)]
    rows = [
        (seq_id, len(symbols), len(symbols) - offset, symbol)
        for seq_id, symbols in enumerate(sequences)
        for offset, symbol in enumerate(symbols)
    ]
    schema = "sequence int, length int, remaining int, symbol bigint"
    actual = collect_sorted_rows(
        build_suffix_array(make_df(spark, schema, rows)),
        "slot",
        "lcp",
        "sequence",
        "remaining",
    )
    assert len(actual) == len(rows)
    ranked_suffixes = sorted(
        {
            (rank, sequences[seq_id][-suffix_len:], lcp)
            for rank, lcp, seq_id, suffix_len in actual
        }
    )
    expected = sorted(
        {symbols[offset:] for symbols in sequences for offset in range(len(symbols))}
    )
    assert [row[1:] for row in ranked_suffixes] == [
        (suffix, len(commonprefix([previous, suffix])))
        for previous, suffix in pairwise([(), *expected])
    ]


@pytest.mark.parametrize(("min_chars", "min_lines"), [(12, 1), (6, 3)])
def test_removes_exactly_the_later_occurrences_of_duplicate_runs(
    spark, configure, min_chars, min_lines
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = Random(min_lines)
    common_lines = [
        "",
        "}",
        "}",
        "ok",
        "hot line",
        "hot line",
        "a line that is long enough",
    ]
    texts = [
        "\n".join(
            rng.choice([*common_lines, generate_text(rng, 2)])
            for _ in range(rng.randint(1, 8))
        )
        for _ in range(150)
    ]
    rows = list(enumerate(["\n".join(["ab"] * 8), *texts, *texts[:10]]))
    result = dedup_lines(
        documents(spark, rows), min_chars=min_chars, min_lines=min_lines
    )
    actual = tuples(result.toArrow(), "doc_id", "text", "n_lines_removed")
    assert actual == brute_force_line_dedup(rows, min_chars, min_lines)


def test_handles_edge_case_rows(spark):
    notice = "This notice is repeated on every single page."
    long_text = "\n".join(map(str, range(10**5)))
    rows = [
        (None, f"{notice}\nlast"),
        (1, f"Yes.\n{notice}\nNo."),
        (1, f"Yes.\n{notice}\nNo."),
        (2, f"Yes.\nown\n{notice}\nNo.\nmore\n{notice}"),
        (3, notice),
        (4, None),
        (5, ""),
        (6, f"{long_text}\n{notice}"),
    ]
    result = dedup_lines(documents(spark, rows)).toArrow()
    assert_extra_columns_preserved(result)

    def make_runs(*bounds):
        return [{"first": first, "last": last} for first, last in bounds]

    assert tuples(result, "doc_id", "text", "n_lines", "removed_runs") == sort_rows(
        [
            (None, "last", 2, make_runs((0, 0))),
            (*rows[1], 3, []),
            (*rows[2], 3, []),
            (2, "Yes.\nown\nmore", 6, make_runs((2, 3), (5, 5))),
            (3, "", 1, make_runs((0, 0))),
            (4, None, 0, []),
            (5, "", 1, []),
            (6, long_text, 10**5 + 1, make_runs((10**5, 10**5))),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    actual = tuples(
        line_dedup(spark, sample_dir).toArrow(), "doc_id", "text", "n_lines_removed"
    )
    assert actual == brute_force_line_dedup(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
