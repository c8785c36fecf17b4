"""Test the suffix index and its matches against a brute-force count of all byte windows."""

import re
from collections import Counter
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    read_sample_rows,
    tuples,
)
from timepoint.llm import anchors
from timepoint.llm.anchors import AnchorSelector
from timepoint.llm.queries import substring_dedup
from timepoint.llm.substring_dedup import dedup_substrings
from timepoint.llm.suffix_index import SuffixIndex


def brute_force_substring_dedup(rows, min_bytes=400):
    """Return the document ID, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(text[i : i + min_bytes]) for i in range(len(text) - min_bytes + 1)]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    results = []
    for (doc_id, _), text, doc_hashes in zip(rows, texts, window_hashes):
        duplicate_mask = bytearray(len(text))
        for i, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                duplicate_mask[i : i + min_bytes] = b"x" * min_bytes
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    b
                    for b, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return sort_rows(results)


def generate_overlapping_texts(rng, num_rows):
    """Generate rows of random text, each embedding a suffix of the same passage."""
    passage = generate_text(rng, 100)
    suffixes = (passage[rng.randrange(400) :] for _ in range(num_rows))
    return list(
        enumerate(
            generate_text(rng, 200) + suffix + generate_text(rng, 200)
            for suffix in suffixes
        )
    )


def get_cached_rdds(spark):
    """Return the persisted RDDs, keyed by ID."""
    return dict(spark.sparkContext._jsc.getPersistentRDDs())


def test_every_window_has_an_anchor_at_a_consistent_offset(monkeypatch):
    monkeypatch.setattr(anchors, "_WINDOWS_AT_ONCE", 50)
    selector = AnchorSelector(20)
    text = bytes(Random(1).choices(b"ab", [9, 1], k=5000))
    anchor_offsets = {}
    for anchor, first, end, _ in zip(*selector.of(text)):
        for start in range(first, end - 19):
            assert 0 <= anchor - start <= selector.reach
            assert (
                anchor_offsets.setdefault(text[start : start + 20], anchor - start)
                == anchor - start
            )
    assert set(anchor_offsets) == {
        text[start : start + 20] for start in range(len(text) - 19)
    }


def test_periodic_text_has_few_anchors():
    assert len(AnchorSelector(400).of(b"ab" * 100_000).at) <= 3


@pytest.mark.parametrize(("batches", "part_suffixes"), [(1, 32_768), (5, 40)])
def test_removed_bytes_match_brute_force_across_batch_and_part_sizes(
    spark, configure, batches, part_suffixes
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = Random(2)
    passage = generate_text(rng, 12)

    def generate_fragment():
        start = rng.randrange(len(passage))
        noise = "".join(rng.choices("a\0é", [8, 1, 1], k=rng.randrange(50)))
        return rng.choice(
            [passage[start : start + rng.randrange(15, 40)], noise, passage]
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randrange(4)))
        for _ in range(300)
    ]
    rows = list(enumerate([*texts, "xyz" * 30, "q" * 24, "r" * 25]))
    options = {"min_bytes": 24, "batches": batches, "part_suffixes": part_suffixes}
    result = dedup_substrings(documents(spark, rows), **options).toArrow()
    assert tuples(
        result, "doc_id", "removed_spans", "kept_bytes"
    ) == brute_force_substring_dedup(rows, 24)


def test_handles_edge_case_rows(spark):
    rng = Random(3)
    short_text, boundary_text, duplicate_text = (
        rng.randbytes(300).hex()[:size] for size in (399, 399, 500)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"<{short_text}>"),
        (4, f"[{short_text}]"),
        (5, duplicate_text),
        (5, duplicate_text),
    ]
    rows += [
        (None, f"({boundary_text}é"),
        (6, f"{generate_text(rng, 100_000)}{boundary_text}è"),
    ]
    rows += [(7, "word " * 20_000)]
    result = dedup_substrings(documents(spark, rows)).toArrow()
    assert_extra_columns_preserved(result)
    assert tuples(
        result, "doc_id", "removed_spans", "kept_bytes"
    ) == brute_force_substring_dedup(rows)
    texts = dict(tuples(result, "doc_id", "text"))
    assert [texts[doc_id] for doc_id in (1, 3, 5, 7)] == [
        None,
        f"<{short_text}>",
        "",
        "",
    ]
    assert texts[None] == "(\ufffd"


def test_empty_input_returns_no_rows(spark):
    assert dedup_substrings(documents(spark, [])).count() == 0


def test_levels_merge_geometrically_without_shuffles_or_data_loss(spark, capsys):
    rng = Random(4)
    texts = [generate_text(rng, 3000) for _ in range(6)]
    with SuffixIndex(spark, AnchorSelector(100)) as index:
        level_counts = []
        for row in enumerate(texts):
            assert index.add(documents(spark, [row])).isEmpty()
            level_counts.append(len(index.levels))
        assert level_counts == [1, 2, 2, 3, 2, 3]
        seeds_df = index.add(documents(spark, [(9, texts[1][:200])]))
        assert set(collect_sorted_rows(seeds_df, "doc.id")) == {(1,), (9,)}

        for how in ("inner", "full"):
            index.levels[1].merge_scan(index.levels[0], how).explain()
        assert "Exchange" not in capsys.readouterr().out
    assert not spark.catalog.listTables(pattern="suffix_level_*")


def test_writes_fewer_files_than_shuffle_partitions_and_releases_cache(
    spark, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "30")
    original_parquet = DataFrameWriter.parquet
    original_save_as_table = DataFrameWriter.saveAsTable
    written_files = []

    def spy_parquet(writer, path, **options):
        original_parquet(writer, path, **options)
        written_files.extend(Path(path).glob("part-*"))

    def spy_save_as_table(writer, *args, path, **options):
        original_save_as_table(writer, *args, path=path, **options)
        written_files.extend(Path(path).glob("part-*"))

    rows = generate_overlapping_texts(Random(7), 40)
    docs_df = documents(spark, rows)
    cached_before = set(get_cached_rdds(spark))
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(DataFrameWriter, "saveAsTable", spy_save_as_table)
    result = dedup_substrings(docs_df).toArrow()
    assert tuples(
        result, "doc_id", "removed_spans", "kept_bytes"
    ) == brute_force_substring_dedup(rows)
    assert 0 < len(written_files) < 30
    assert set(get_cached_rdds(spark)) <= cached_before


def test_cached_levels_match_written_levels_avoid_shuffles_and_survive_eviction(
    spark, capsys
):
    batches = [
        documents(spark, [row]) for row in generate_overlapping_texts(Random(8), 4)
    ]
    with SuffixIndex(spark, AnchorSelector(100)) as index:
        expected = [
            sort_rows(collect_sorted_rows(index.add(batch_df), "doc.id", "anchor"))
            for batch_df in batches
        ]
        expected_sizes = [level.size for level in index.levels]
    assert all(expected[1:])

    with SuffixIndex(spark, AnchorSelector(100), cached=True) as index:
        results = [index.add(batch_df) for batch_df in batches[:3]]
        merged_level, latest_level = index.levels
        latest_level.merge_scan(merged_level).explain()
        assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out

        for rdd in get_cached_rdds(spark).values():
            rdd.unpersist(True)
        results.append(index.add(batches[3]))
        assert [level.size for level in index.levels] == expected_sizes
    assert [
        sort_rows(collect_sorted_rows(seeds_df, "doc.id", "anchor"))
        for seeds_df in results
    ] == expected


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    result = substring_dedup(spark, sample_dir).toArrow()
    assert tuples(result, *result.column_names) == sort_rows(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force_substring_dedup(rows)
    )
