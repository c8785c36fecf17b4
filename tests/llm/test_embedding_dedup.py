"""Test projection forest deduplication against brute-force pairwise vector comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    sort_rows,
    brute_force_components,
    run_reference_sql,
    tuples,
    with_conflicting_columns,
)
from tests.sql_check import assert_same_rows
from timepoint.llm.embedding_dedup import find_embedding_duplicates
from timepoint.llm.projection_forest import ProjectionForest
from timepoint.llm.queries import embedding_near_duplicates

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def run_embedding_dedup(spark, rows, **options):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    vectors_df = with_conflicting_columns(spark.createDataFrame(table).repartition(3))
    result = find_embedding_duplicates(vectors_df, **options).toArrow()
    assert all(
        row["kept"] == (row["vec_id"] == row["component_id"])
        for row in result.to_pylist()
    )
    return tuples(result, "vec_id", "n_links", "component_id")


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_clusters_and_exact_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centroids = normalize_vectors(rng.normal(size=(4, 16)))
    tight_cluster = centroids[0] + 0.02 * rng.normal(size=(150, 16))
    loose_cluster = centroids[1] + 0.04 * rng.normal(size=(150, 16))
    angles = np.arange(14) * 0.15
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), ((0, 0), (0, 14))
    )
    duplicates = [centroids[2]] * 50
    noise = rng.normal(size=(99, 16))
    vectors = np.vstack(
        [tight_cluster, tight_cluster[:9], loose_cluster, chain, duplicates, noise]
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = rng.random(len(vectors)) < 0.1
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    expected = brute_force_components(ids, lambda a, b: adjacency[a, b])
    rows = zip(ids, vectors.tolist(), labels.astype(int).tolist())
    options = {"leaf_size": 40, "max_depth": 9, "recall": 1 - 1e-7, "block_rows": 32}
    assert run_embedding_dedup(spark, rows, **options) == expected


def test_deep_trees_find_pairs_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    anchors = normalize_vectors(rng.normal(size=(3000, 32)))
    orthogonal = rng.normal(size=(3000, 32))
    orthogonal = normalize_vectors(
        orthogonal - anchors * (orthogonal * anchors).sum(1, keepdims=True)
    )
    cosines = np.where(np.arange(3000) < 2000, 0.980001, 0.979999)[:, None]
    vectors = np.vstack(
        [anchors, anchors * cosines + orthogonal * np.sqrt(1 - cosines**2)]
    )
    rows = [(vec_id, vector, None) for vec_id, vector in enumerate(vectors.tolist())]
    link_counts = {
        row[0]: row[1]
        for row in run_embedding_dedup(spark, rows, within=None, leaf_size=64)
    }
    assert sum(link_counts[vec_id] for vec_id in range(2000)) / 2000 >= 0.99
    assert max(link_counts.values()) == 1
    assert not any(link_counts[vec_id] for vec_id in range(2000, 3000))


def test_sketch_quantization_does_not_cause_false_negatives(spark):
    # The small components are nearly equal, but round to 0 in one sketch and to 1 in the other.
    rows = [
        (vec_id, [127.0] + [value] * 3000, 1)
        for vec_id, value in enumerate((0.49, 0.51))
    ]
    assert run_embedding_dedup(spark, rows) == [(0, 1, 0), (1, 1, 0)]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1, 1], None),
        (21, [1, 1], None),
        (22, [1, 1], 2),
        (23, [1, 1, 0], 1),
    ]
    duplicates = [
        (31, [1, 1], 1),
        (31, [1, 1], 1),
        (30, [1e300, 1.1e300], 1),
        (None, [1e-320] * 2, 1),
    ]
    expected = [(row[0], 0, row[0]) for row in rows] + [
        (row[0], 3, 30) for row in duplicates
    ]
    assert run_embedding_dedup(
        spark, [*rows, *duplicates, (None, [1, -1], 1)]
    ) == sort_rows([*expected, (None, 0, None)])


def test_empty_input_returns_no_rows(spark):
    assert run_embedding_dedup(spark, []) == []


def test_lower_threshold_or_higher_recall_requires_more_trees():
    assert (
        ProjectionForest(1.0).trees
        < ProjectionForest(0.98).trees
        < ProjectionForest(0.98, recall=0.9999).trees
    )
    assert ProjectionForest(0.98).trees < ProjectionForest(0.9).trees
    with pytest.raises(ValueError, match="recall"):
        ProjectionForest(0.98, recall=1)


def test_sample_embeddings_match_reference_sql(spark, large_sample_dir):
    expected = run_reference_sql(large_sample_dir, "embedding_near_duplicates")
    assert_same_rows(embedding_near_duplicates(spark, large_sample_dir), expected)
