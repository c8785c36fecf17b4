"""Test incremental deduplication with a persisted index against cumulative brute force."""

from pathlib import Path
from random import Random

import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    tuples,
)
from tests.llm.test_substring_dedup import brute_force_substring_dedup
from timepoint.llm.anchors import AnchorSelector
from timepoint.llm.stored_index import StoredIndex
from timepoint.llm.substring_dedup import dedup_next_batch

RESULT_COLUMNS = "doc_id", "removed_spans", "kept_bytes"


def test_deduplicates_within_batch_and_against_earlier_batches(
    spark, tmp_path, configure
):
    rng = Random(5)
    index_dir = f"{tmp_path}/the crawl's index"
    passage = generate_text(rng, 30)
    cross_batch_text = generate_text(rng, 20)

    def generate_fragment_rows(first_id):
        starts = rng.choices(range(len(passage)), k=12)
        return list(
            enumerate((passage[start : start + 30] for start in starts), first_id)
        )

    def dedup_batch(name):
        return dedup_next_batch(
            documents(spark, batches[name]), index_dir, name, min_bytes=24
        )

    batches = {
        "monday": [*generate_fragment_rows(100), (1, cross_batch_text), (2, None)],
        "tuesday": [
            *generate_fragment_rows(200),
            (None, "ab" * 50),
            (3, ""),
            (4, generate_text(rng, 20)),
        ],
        "friday": [*generate_fragment_rows(300), (1, cross_batch_text)],
    }
    cumulative_rows, expected = [], {}
    for num_partitions, (name, rows) in enumerate(batches.items(), 2):
        configure("spark.sql.shuffle.partitions", str(num_partitions))
        cumulative_rows += rows
        rows_by_id = {
            row[0]: row for row in brute_force_substring_dedup(cumulative_rows, 24)
        }
        expected[name] = sorted((rows_by_id[doc_id] for doc_id, _ in rows), key=repr)
        result = dedup_batch(name).toArrow()
        assert_extra_columns_preserved(result)
        assert tuples(result, *RESULT_COLUMNS) == expected[name]

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        tuples(dedup_batch("monday").toArrow(), *RESULT_COLUMNS) == expected["monday"]
    )
    superseded_dirs = StoredIndex(
        spark, index_dir, AnchorSelector(24)
    ).superseded_folders()
    assert [
        Path(level_dir).name.rpartition("_")[0] for level_dir in superseded_dirs
    ] == ["suffix_level"] * 2


def test_failed_empty_and_rejected_batches_add_no_index_entries(
    spark, tmp_path, break_writes
):
    docs_df = documents(spark, [(1, generate_text(Random(6), 200))])
    index = StoredIndex(spark, str(tmp_path), AnchorSelector(400))
    index.add(documents(spark, []), "empty")
    break_writes("before")
    with pytest.raises(OSError, match="planned"):
        index.add(docs_df, "first")
    index.add(docs_df, "first")
    assert index.candidates("first")[1].isEmpty()

    with pytest.raises(ValueError, match="other documents"):
        index.add(documents(spark, [(1, "something else")]), "first")
    with pytest.raises(ValueError, match="400 bytes"):
        dedup_next_batch(docs_df, str(tmp_path), "second", min_bytes=100)
