"""Find near-duplicate vectors with a random-projection forest and group them into components.

Vectors are compared within each leaf. A similar pair shares many leaves but must be counted once,
so leaves are sorted by descending size and each pair is assigned to the first leaf containing both
vectors. Members of a leaf that come from one common earlier leaf are flagged ``is_guest``, so a
cluster that stays intact in every tree is compared in only one of them.

Each vector belongs to a leaf in every tree, so it is shuffled as an int8-quantized *sketch*. The
quantization error is bounded, which prunes most pairs with no false negatives. Full-precision
vectors are joined in only for the leaves where they may have a new link.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.llm.arrays import sizes_to_offsets, get_parent_indices, make_struct_array
from timepoint.llm.components import (
    summarize_clique_links,
    collapse_exact_duplicates,
    assign_components,
)
from timepoint.llm.groups import (
    join_salted_groups,
    add_salt,
    aggregate_salted,
    with_group_aggregates,
)
from timepoint.llm.projection_forest import ProjectionForest
from timepoint.llm.rows import digest, expand_struct
from timepoint.llm.tiles import (
    BLOCK_ROWS,
    compare_in_tiles,
    assign_tiles,
    filter_tile_candidates,
)
from timepoint.storage.workspace import tidies_up, materialize_with_metrics, materialize

_LEAF_BATCH_SIZE = 2048

# Tolerance well above the floating-point error of a cosine similarity.
_EPSILON = 1e-9

# Sketches scale a vector so its largest absolute component has this value, then round to integers.
_SKETCH_SCALE = 127


def find_embedding_duplicates(
    vectors: DataFrame,
    *,
    cosine: float = 0.98,
    within: str | None = "label",
    block_rows: int = BLOCK_ROWS,
    **forest: float,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``cosine``, in double precision.

    Only rows with the same non-null value in the ``within`` column are compared; pass ``None`` to
    compare all rows. Other options go to :class:`~timepoint.llm.projection_forest.ProjectionForest`,
    which finds each qualifying pair with probability at least ``recall``. Pairs below the threshold
    are never linked.

    Returns each row's ``vec_id``, ``n_links`` (number of other rows linked directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that id is
    its own). Other input columns are not read.

    Vectors that are null, empty or zero, or that contain a null or non-finite component, are never
    linked, nor are vectors of different dimensions. Repeated rows are linked like any other exact
    duplicates. Null ids sort last. Empty input produces empty output.
    """
    return _label_duplicates(
        vectors, within, ProjectionForest(cosine, **forest), block_rows
    ).selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


@tidies_up
def _label_duplicates(
    vectors: DataFrame, within: str | None, forest: ProjectionForest, block_rows: int
) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").alias("id"),
        (F.col(within).cast("string") if within else F.lit("")).alias("label"),
        expand_struct(_build_vector_features(F.col("embedding").cast("array<double>"))),
    )
    scope = F.concat(F.array_size("unit").cast("string"), F.lit(":"), "label").cast(
        "binary"
    )
    content_hash = digest(F.concat(scope, "fingerprint"))
    rows, nodes = collapse_exact_duplicates(
        rows.select(
            "id", content_hash.alias("content"), scope.alias("scope"), "unit", "sketch"
        )
    )
    node_leaves, max_leaf_metrics = materialize_with_metrics(
        forest.leaves(nodes)
        .filter("leaf.size > 1")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list("leaf"), asc=False).alias("leaves"))
        .selectExpr("node", "leaves.id AS leaves", "leaves[0].size AS home_size"),
        size=F.max("home_size"),
    )
    nodes_with_vectors = nodes.select("node", "copies", "unit")
    cliques = None
    if (max_leaf_metrics["size"] or 0) > forest.leaf_size:
        oversized_leaf_members = node_leaves.filter(
            F.col("home_size") > forest.leaf_size
        )
        cliques = _find_cliques(
            oversized_leaf_members.join(nodes_with_vectors, "node"), forest.cosine
        )
        # Treat a clique as an already-compared leaf that sorts before all others.
        node_leaves = node_leaves.join(cliques.select("node", "clique"), "node", "left")
    else:
        node_leaves = node_leaves.withColumn("clique", F.lit(None).cast("bigint"))

    tile_assignments = assign_tiles(_explode_leaf_members(node_leaves), block_rows)
    tile_sketches = tile_assignments.join(nodes.select("node", "sketch"), "node")
    candidates = materialize(
        filter_tile_candidates(
            tile_sketches, partial(_screen_candidate_pairs, forest.cosine)
        )
    )
    candidate_vectors = candidates.join(nodes_with_vectors, "node")
    link_summaries = compare_in_tiles(
        candidate_vectors, partial(_verify_pairs, forest.cosine)
    )
    if cliques is not None:
        link_summaries = link_summaries.union(summarize_clique_links(cliques))
    return assign_components(rows, nodes, link_summaries)


def _explode_leaf_members(node_leaves: DataFrame) -> DataFrame:
    """Explode to one row per (node, leaf), listing the node's preceding leaves in ``earlier``."""
    members = node_leaves.select(
        "*", F.posexplode("leaves").alias("place", "bucket")
    ).selectExpr(
        "node",
        "bucket",
        "coalesce(clique, leaves[0]) AS home",
        "array_compact(array_prepend(slice(leaves, 1, place), clique)) AS earlier",
    )
    members = with_group_aggregates(
        members, ["bucket"], "node", usual_home=F.mode("home", True)
    )
    shares_earlier_leaf = "home = usual_home AND home <> bucket AS is_guest"
    members = materialize(
        members.selectExpr("node", "bucket", "earlier", shares_earlier_leaf)
    )
    return members.withColumns({"load": F.lit(1), "is_clique": F.lit(False)})


def _find_cliques(members: DataFrame, cosine: float) -> DataFrame:
    """Assign a ``clique`` to each vector near the centroid of its oversized first leaf.

    By the triangle inequality, two vectors within half the threshold angle of the same centroid are
    linked. A tight cluster of near-duplicates therefore takes linear time, regardless of its size.
    """
    members = members.selectExpr("node", "copies", "unit", "leaves[0] AS home")
    members = add_salt(materialize(members), "node")
    by_dimension = members.select("home", F.posexplode("unit")).groupBy("home", "pos")
    centroids = (
        by_dimension.agg(F.avg("col").alias("mean"))
        .groupBy("home")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias(
                "centre"
            ),
            F.sqrt(F.sum(F.col("mean") ** 2)).alias("norm"),
        )
        .join(aggregate_salted(members, ["home"]), "home")
    )
    products = F.zip_with("unit", "centre", lambda a, b: a * b)
    dot_product = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    is_near_centroid = dot_product > (math.sqrt((1 + cosine) / 2) + _EPSILON) * F.col(
        "norm"
    )
    clique_members = join_salted_groups(members, centroids, ["home"]).filter(
        is_near_centroid
    )
    return materialize(
        clique_members.select("node", "copies", F.xxhash64("home").alias("clique"))
    )


def _build_vector_features(vector: Column) -> Column:
    """Compute the ``unit`` vector, ``sketch`` and ``fingerprint`` (null if not normalizable)."""

    @F.arrow_udf("unit array<double>, sketch binary, fingerprint binary")
    def normalise(vectors: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(vectors).fill_null(0).to_numpy()
        values, parent_indices = vectors.flatten().to_numpy(
            zero_copy_only=False
        ), get_parent_indices(sizes)
        max_abs = np.zeros(len(vectors))
        offsets = sizes_to_offsets(sizes)
        with np.errstate(invalid="ignore", divide="ignore"):
            # Scale first to avoid overflow or underflow when squaring.
            np.maximum.at(max_abs, parent_indices, abs(values))
            values = values / max_abs[parent_indices]
            quantized = np.rint(_SKETCH_SCALE * values).astype(np.int8).tobytes()
            norms = np.sqrt(np.bincount(parent_indices, values**2, len(vectors)))
            values = values / norms[parent_indices]
        fingerprints = [
            xxhash.xxh3_128_digest(values[start:end]) if norm > 0 else None
            for start, end, norm in zip(offsets, offsets[1:], norms)
        ]
        return make_struct_array(
            unit=pa.ListArray.from_arrays(offsets.astype(np.int32), values),
            sketch=pa.array(
                [quantized[start:end] for start, end in pairwise(offsets)], pa.binary()
            ),
            fingerprint=pa.array(fingerprints, pa.binary()),
        )

    return normalise(vector)


def _screen_candidate_pairs(
    cosine: float, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of tile pairs that may be similar based on sketches and share no earlier leaf.

    Quantization changes each component by at most 0.5, which bounds the angular error.
    """
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.int8).reshape(
        len(tile), -1
    )
    norms = np.linalg.norm(sketches, axis=1, keepdims=True)
    angular_error = math.asin(min(math.sqrt(sketches.shape[1]) / 2 / norms.min(), 1))
    max_angle = min(math.acos(cosine) + 2 * angular_error, math.pi)
    return _find_new_pairs(
        sketches / norms, math.cos(max_angle) - _EPSILON, tile, left, right
    )


def _verify_pairs(
    cosine: float, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of tile pairs that meet the cosine threshold and share no earlier leaf."""
    unit_vectors = pc.list_flatten(tile["unit"]).to_numpy().reshape(len(tile), -1)
    return _find_new_pairs(unit_vectors, cosine, tile, left, right)


def _find_new_pairs(
    unit_vectors: np.ndarray,
    cosine: float,
    tile: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    pair_mask = (unit_vectors[left] @ unit_vectors[right].T >= cosine) & (
        left[:, None] != right
    )
    rows = np.flatnonzero(pair_mask.any(1))
    columns = np.flatnonzero(pair_mask.any(0))
    if not len(rows):
        return pair_mask
    earlier_leaves = tile["earlier"].take(np.concatenate([left[rows], right[columns]]))
    parent_indices = get_parent_indices(pc.list_value_length(earlier_leaves).to_numpy())
    leaves, leaf_indices = np.unique(
        pc.list_flatten(earlier_leaves).to_numpy(), return_inverse=True
    )
    for batch_start in range(0, len(leaves), _LEAF_BATCH_SIZE):
        in_batch = (batch_start <= leaf_indices) & (
            leaf_indices < batch_start + _LEAF_BATCH_SIZE
        )
        membership = np.zeros(
            (len(earlier_leaves), min(len(leaves), _LEAF_BATCH_SIZE)), np.float32
        )
        membership[parent_indices[in_batch], leaf_indices[in_batch] - batch_start] = 1
        pair_mask[np.ix_(rows, columns)] &= (
            membership[: len(rows)] @ membership[len(rows) :].T == 0
        )
    return pair_mask
