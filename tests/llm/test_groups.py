"""Test data skew handling in salted joins and tile assignment."""

from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows
from timepoint.llm.groups import with_group_aggregates
from timepoint.llm.tiles import assign_tiles


def test_group_aggregates_spread_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    result_df = with_group_aggregates(skewed_df, ["key"], "id", size=F.count("*"))
    sizes, partition_ids = zip(
        *collect_sorted_rows(result_df.select("size", F.spark_partition_id()))
    )
    assert Counter(sizes) == {10_000: 10_000, 1: 20_000}
    assert max(Counter(partition_ids).values()) < 2 * 30_000 / 32


@pytest.mark.parametrize("is_clique", [False, True])
def test_each_candidate_pair_is_assigned_to_exactly_one_bounded_tile(spark, is_clique):
    members_df = spark.range(300).selectExpr(
        "7 AS bucket", "id AS node", "id >= 200 AS is_guest"
    )
    members_df = members_df.withColumns(
        {"is_clique": F.lit(is_clique), "load": F.lit(1)}
    )
    tiles = {}
    assignments = collect_sorted_rows(assign_tiles(members_df, 40), "node", "seat.*")
    for node, *tile_key, on_left, on_right in assignments:
        left, right = tiles.setdefault(tuple(tile_key), ([], []))
        left += [node] * on_left
        right += [node] * on_right
    actual_pairs = [
        pair
        for sides in tiles.values()
        for pair in {(min(a, b), max(a, b)) for a, b in product(*sides) if a != b}
    ]
    non_guest_pairs = [] if is_clique else list(combinations(range(200), 2))
    assert sorted(actual_pairs) == sorted(
        [*non_guest_pairs, *product(range(200), range(200, 300))]
    )
    assert max(len(side) for sides in tiles.values() for side in sides) < 60
