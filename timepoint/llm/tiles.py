"""Pairwise comparison within arbitrarily large buckets, using tiles of bounded size.

A bucket's primary members (``residents``) are compared with each other and with its probe-only
members (``guests``). Pairs of probe-only members are skipped because another bucket covers them.
Each kind is hash-partitioned into blocks, and a *tile* is a pair of blocks. Most buckets are a
single tile; a hot bucket is distributed across the cluster. A tile returns at most one row per
member, regardless of how many pairs match.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from timepoint.llm.groups import with_group_aggregates

BLOCK_ROWS = 1024

# Takes a tile and its left and right row indices, and returns a boolean matrix of matching pairs.
Verifier = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def assign_tiles(members: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Explode each member into one row per tile assignment, stored in the ``seat`` column.

    Requires ``bucket``, ``node``, ``is_guest`` and ``load``, the member's weight in block rows.
    Blocks of primary members are numbered first. A bucket that fits in one block is a single tile.
    If ``is_clique`` is set, the bucket's primary members are compared only with probe-only members.
    """
    members = with_group_aggregates(
        members.withColumn("load", F.least("load", F.lit(block_rows))),
        ["bucket"],
        "node",
        residents=F.expr("sum(if(is_guest, 0, load))") / block_rows,
        guests=F.expr("sum(if(is_guest, load, 0))") / block_rows,
        size=F.count("*"),
    )
    is_probe = F.col("is_guest")
    is_split = F.expr("residents + guests > 1 OR is_clique")
    num_primary_blocks = F.ceil("residents")
    num_probe_blocks = F.when(is_split, F.ceil("guests"))
    node_hash = F.xxhash64("node")
    block = (
        F.when(~is_split, 0)
        .when(is_probe, num_primary_blocks + F.pmod(node_hash, num_probe_blocks))
        .otherwise(F.pmod(node_hash, num_primary_blocks))
    )
    partner_end = num_primary_blocks + F.coalesce(
        F.when(~is_probe, num_probe_blocks), F.lit(0)
    )
    partner_start = F.when(
        F.col("is_clique") & ~is_probe, num_primary_blocks
    ).otherwise(0)
    member_block = F.col("block")
    partner_block = F.col("partner")
    assignment = F.struct(
        "bucket",
        F.least(member_block, partner_block).alias("left_block"),
        F.greatest(member_block, partner_block).alias("right_block"),
        ((member_block <= partner_block) & ~is_probe).alias("on_left"),
        (member_block >= partner_block).alias("on_right"),
    )
    return (
        members.filter("residents > 0 AND size > 1 AND (guests > 0 OR NOT is_clique)")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(partner_start, partner_end - 1)))
        .withColumn("seat", assignment)
        .drop("bucket", "is_guest", "is_clique", "load")
        .drop("residents", "guests", "size", "block", "partner")
    )


def filter_tile_candidates(assignments: DataFrame, prefilter: Verifier) -> DataFrame:
    """Keep the tile assignments where a member may have a match, based on its compact ``sketch``.

    ``prefilter`` must have no false negatives. The ``sketch`` column is dropped, and only the
    remaining assignments need the members' full features.
    """
    assignment_cols = assignments.schema["seat"].dataType.names
    schema = assignments.select("*", "seat.*").drop("seat", "sketch").schema

    def filter_tile(tile: pa.Table) -> pa.Table:
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")
        )
        is_candidate = np.zeros(len(tile), bool)
        if len(left) and len(right):
            pair_mask = prefilter(tile, left, right)
            is_candidate[left[pair_mask.any(1)]] = is_candidate[
                right[pair_mask.any(0)]
            ] = True
        return tile.select(schema.names).filter(is_candidate)

    return (
        _apply_per_tile(assignments, filter_tile, schema)
        .withColumn("seat", F.struct(*assignment_cols))
        .drop(*assignment_cols)
    )


def compare_in_tiles(assignments: DataFrame, verify: Verifier) -> DataFrame:
    """Verify the pairs in each tile. Requires ``seat``, ``node``, ``copies`` and verifier inputs.

    Returns match results in the format described in :mod:`timepoint.llm.components`.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        on_left = tile["on_left"].to_numpy()
        on_right = tile["on_right"].to_numpy()
        left = np.flatnonzero(on_left)
        right = np.flatnonzero(on_right)
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        if len(left) and len(right):
            # A pair appears twice when both members are on both sides, so count it only once.
            is_unique_pair = ~on_left[right] | (left[:, None] < right)
            is_match = verify(tile, left, right) & is_unique_pair
            link_counts[left] += is_match @ copies[right]
            link_counts[right] += copies[left] @ is_match
            src, dst = np.nonzero(is_match)
            roots = _find_local_roots(len(tile), left[src], right[dst])
        return pa.table(
            {"node": nodes, "links": link_counts, "root": nodes[roots]}
        ).filter(link_counts > 0)

    return _apply_per_tile(
        assignments, compare_tile, "node bigint, links bigint, root bigint"
    )


def _apply_per_tile(
    assignments: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    flattened = assignments.select("*", "seat.*").drop("seat")
    tile_keys = ["bucket", "left_block", "right_block"]
    # Tiles are compute-heavy for their size, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(
        assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        flattened.repartition(num_partitions, *tile_keys)
        .groupBy(tile_keys)
        .applyInArrow(func, schema)
    )


def _find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given ``(src, dst)`` edges."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
