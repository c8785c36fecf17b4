"""Test MinHash banding against a brute-force pairwise comparison of n-gram sets."""

import re
from random import Random

import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    brute_force_components,
    generate_text,
    read_sample_rows,
    tuples,
    words,
)
from timepoint.llm.components import find_component_roots
from timepoint.llm.jaccard_join import drop_near_duplicates, jaccard_join
from timepoint.llm.queries import near_duplicate_classes
from timepoint.llm.shingles import choose_bands
from timepoint.llm.tiles import compare_in_tiles


def brute_force_jaccard_join(rows):
    def hash_shingles(text):
        tokens = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
        return {hash(tuple(tokens[i : i + 5])) for i in range(max(len(tokens) - 4, 1))}

    def is_similar(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    shingle_sets = [hash_shingles(text) for _, text in rows]
    return brute_force_components([doc_id for doc_id, _ in rows], is_similar)


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = generate_text(rng, 1)
    return " ".join(edited)


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_links_and_classes_match_brute_force_across_tile_sizes(
    spark, configure, block_rows
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = Random(1)
    base_tokens = words(rng, 120)
    passage = generate_text(rng, 60)
    long_tokens = words(rng, 400)
    texts = [apply_random_edits(rng, base_tokens, rng.randrange(5)) for _ in range(150)]
    texts += [f"{generate_text(rng, rng.randrange(25))} {passage}" for _ in range(60)]
    texts += [" ".join(long_tokens[i : i + 94]) for i in range(0, 300, 10)]
    texts += [generate_text(rng, 30) for _ in range(50)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    result = jaccard_join(
        documents(spark, rows), recall=1 - 1e-7, block_rows=block_rows
    ).toArrow()
    assert tuples(result, "doc_id", "n_links", "class_id") == brute_force_jaccard_join(
        rows
    )
    assert all(
        row["kept"] == (row["doc_id"] == row["class_id"]) for row in result.to_pylist()
    )


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    def count_and_compare(tiled_df, verify):
        tiled_row_counts.append(tiled_df.count())
        return compare_in_tiles(tiled_df, verify)

    monkeypatch.setattr(
        "timepoint.llm.jaccard_join.compare_in_tiles", count_and_compare
    )
    rng, tiled_row_counts = Random(4), []
    base_tokens = words(rng, 300)
    rows = [(doc_id, apply_random_edits(rng, base_tokens, 1)) for doc_id in range(3000)]
    result = jaccard_join(documents(spark, rows), block_rows=100)
    assert collect_sorted_rows(result.groupBy("class_id", "n_links").count()) == [
        (0, 2999, 3000)
    ]
    assert tiled_row_counts == [0]


def test_handles_edge_case_rows(spark):
    rng = Random(2)
    long_text = generate_text(rng, 700_000)
    rows = [(1, None), (2, None), (3, ""), (4, ""), (5, "?!"), (6, "?!"), (7, "!?")]
    rows += [(8, "Two words"), (8, "Two words"), (9, "two, WORDS"), (None, "two words")]
    rows += [
        (None, "alone"),
        (10, long_text),
        (11, f"{long_text} more"),
        (11, "unlike its namesake"),
    ]
    docs_df = documents(spark, rows)
    result = jaccard_join(docs_df).toArrow()
    assert tuples(result, "doc_id", "n_links", "class_id", "kept") == sort_rows(
        [(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3, 4, 7, None, 11)]
        + [(5, 1, 5, True), (6, 1, 5, False), (10, 1, 10, True), (11, 1, 10, False)]
        + [(8, 3, 8, True), (8, 3, 8, False), (9, 3, 8, False), (None, 3, 8, False)]
    )
    deduplicated = drop_near_duplicates(docs_df).toArrow()
    assert_extra_columns_preserved(deduplicated)
    assert tuples(deduplicated, "doc_id", "text") == sort_rows(
        rows[i] for i in (0, 1, 2, 3, 4, 6, 7, 11, 12, 14)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_bands_meet_target_recall_within_hash_budget(threshold):
    bands, rows_per_band = choose_bands(threshold, 0.999, 128)
    assert bands * rows_per_band <= 128
    assert (
        (1 - threshold**rows_per_band) ** bands
        <= 0.001
        < (1 - threshold**rows_per_band) ** (bands - 1)
    )
    assert (1 - threshold ** (rows_per_band + 1)) ** (
        128 // (rows_per_band + 1)
    ) > 0.001


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="can't reach"):
        choose_bands(0.1, 0.999, 8)


def test_component_root_is_smallest_node_of_shuffled_chain(spark):
    nodes = Random(3).sample(range(60), 60)
    chains = nodes[:40], nodes[40:]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert collect_sorted_rows(
        find_component_roots(make_df(spark, "node bigint, root bigint", edges))
    ) == sorted(expected)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    result = near_duplicate_classes(spark, sample_dir).toArrow()
    expected = brute_force_jaccard_join(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert tuples(result, "doc_id", "n_links", "class_id") == expected
