"""Tests comparing skew-tolerant joins and medians with their standard equivalents."""

import re
import statistics
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted_rows
from timepoint.operators import joins
from timepoint.operators.joins import BROADCAST_LIMIT_SETTING, Lookup, full_outer_join
from timepoint.operators.matching import MATCH_TOLERANCE_DEG, match_stops
from timepoint.operators.medians import lower_median
from timepoint.streaming.runner import StreamRun, start, await_streams


@pytest.fixture
def sides(spark):
    """Return two DataFrames with a hot key, null keys, duplicate rows and unmatched keys."""
    rng = Random(1)
    facts = [
        (rng.choice(["hot"] * 4 + ["a", "b", "c", None]), n % 7) for n in range(200)
    ]
    dimension = [(rng.choice(["hot", "a", "b", "d", None]), n % 5) for n in range(20)]
    return make_df(spark, "key string, n int", facts), make_df(
        spark, "key string, m int", dimension
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", ["100", "100000"])
def test_lookup_join_matches_standard_join_with_and_without_broadcast(
    configure, sides, how, limit
):
    configure(BROADCAST_LIMIT_SETTING, limit)
    facts, dimension = sides
    lookup = Lookup(dimension, ["key"])
    condition = F.col("n") < F.col("m")
    expected_df = facts.join(
        dimension, (facts["key"] == dimension["key"]) & condition, how
    )
    assert lookup.is_broadcast == (limit == "100000")
    assert collect_sorted_rows(
        lookup.join(facts, how, condition)
    ) == collect_sorted_rows(expected_df.drop(dimension["key"]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(("limit", "words"), [("0", 64), ("100000", 1), ("100000", 64)])
def test_sparse_join_is_exact_for_any_prefilter_size(
    configure, monkeypatch, sides, how, limit, words
):
    configure(BROADCAST_LIMIT_SETTING, limit)
    monkeypatch.setattr(joins, "_LARGEST_SPARSE_BROADCAST", 0)
    monkeypatch.setattr(joins, "_SCREEN_WORDS", words)
    facts, dimension = sides
    lookup = Lookup(dimension, ["key"])
    condition = F.col("n") < F.col("m")
    expected_df = facts.join(
        dimension, (facts["key"] == dimension["key"]) & condition, how
    )
    assert collect_sorted_rows(
        lookup.join_sparse(facts, how, condition)
    ) == collect_sorted_rows(expected_df.drop(dimension["key"]))


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    lookup = Lookup(spark.range(100_000).toDF("key"), ["key"])
    candidates = lookup._screen(spark.range(300_000).selectExpr("int(id) AS key"))
    assert candidates.filter("key < 100000").count() == 100_000
    assert candidates.count() < 101_000


def test_lookup_size_is_measured_in_bytes_not_rows(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, "100000")
    single_row_df = spark.range(1).selectExpr(
        "id", "array(struct(repeat('x', 100000))) AS nested"
    )
    assert not Lookup(single_row_df, ["id"]).is_broadcast


def test_large_lookup_is_not_broadcast_even_with_large_driver_heap(spark):
    lookup = Lookup(
        spark.range(100).selectExpr("id", "repeat('x', 1000000) AS text"), ["id"]
    )
    assert not lookup.is_broadcast
    assert lookup.join(spark.range(50, 150)).count() == 50


def test_shuffle_join_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "64")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    facts = spark.range(0, 300_000, 1, 16).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS key"
    )
    joined = Lookup(spark.range(5000).toDF("key"), ["key"]).join(facts)
    partition_sizes = joined.groupBy(F.spark_partition_id()).agg(
        F.count_distinct("id").alias("facts")
    )
    assert partition_sizes.agg(F.max("facts") / F.sum("facts")).first()[0] < 0.05


def test_stream_join_salts_only_hot_keys(spark, tmp_path, configure, monkeypatch):
    def prepare_and_capture(df, keys):
        prepared_dfs.append(original_prepare(df, keys))
        return prepared_dfs[0]

    original_prepare = joins._ready_to_merge
    prepared_dfs = []
    monkeypatch.setattr(joins, "_ready_to_merge", prepare_and_capture)
    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.shuffle.partitions", "32")
    facts = spark.range(0, 30_000, 1, 2).selectExpr(
        "id", "int(if(id % 3 = 0, 0, id % 999)) AS key"
    )
    facts.write.parquet(f"{tmp_path}/facts")
    stream = spark.readStream.schema(facts.schema).parquet(f"{tmp_path}/facts")
    joined = Lookup(spark.range(999).toDF("key"), ["key"]).join(stream)
    writer = joined.writeStream.option("path", f"{tmp_path}/joined")
    await_streams(start(spark, writer, StreamRun(f"{tmp_path}/checkpoint")))

    assert collect_sorted_rows(prepared_dfs[0].groupBy("key").count()) == [
        (0, 10),
        *((n, 1) for n in range(1, 999)),
    ]
    rows_per_task = (
        spark.read.parquet(f"{tmp_path}/joined").groupBy(F.input_file_name()).count()
    )
    partition_sizes = [size for (size,) in collect_sorted_rows(rows_per_task, "count")]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 5000


def test_full_outer_join_keeps_both_sides(sides):
    facts, dimension = sides
    expected_df = facts.join(dimension, "key", "full")
    assert collect_sorted_rows(
        full_outer_join(facts, dimension, ["key"])
    ) == collect_sorted_rows(expected_df)


def test_grid_join_has_no_missing_or_duplicate_matches(spark):
    rng = Random(2)

    def make_random_points(count):
        return [
            (
                n,
                rng.choice("ab"),
                rng.randrange(-90, 20) / 1e5,
                rng.randrange(-9, 9) / 1e5,
            )
            for n in range(count)
        ]

    pings = make_random_points(500)
    stops = make_random_points(80)
    matched = match_stops(
        make_df(spark, "ping int, vehicle_id string, lat double, lon double", pings),
        make_df(
            spark,
            "post int, vehicle_id string, stop_lat double, stop_lon double",
            stops,
        ),
    )
    assert collect_sorted_rows(matched, "ping", "post") == [
        (ping_id, stop_id)
        for ping_id, vehicle_id, lat, lon in pings
        for stop_id, stop_vehicle_id, stop_lat, stop_lon in stops
        if vehicle_id == stop_vehicle_id
        and max(abs(lat - stop_lat), abs(lon - stop_lon)) < MATCH_TOLERANCE_DEG
    ]


def test_match_stops_uses_sort_merge_join_for_large_network(spark, capsys):
    vehicle_id_expr = "string(id div 30) AS vehicle_id"
    stops = spark.range(400_000).selectExpr(
        vehicle_id_expr, "id / 1e4 AS stop_lat", "0d AS stop_lon"
    )
    pings = spark.range(0, 800_000, 100).selectExpr(
        "id", vehicle_id_expr, "id / 1e4 AS lat", "0d AS lon"
    )
    matched = match_stops(pings, stops)
    matched.explain()
    assert re.findall(r"(\w+Join) \[vehicle_id", capsys.readouterr().out) == [
        "SortMergeJoin"
    ]
    assert collect_sorted_rows(matched, "id") == [(n,) for n in range(0, 400_000, 100)]


def test_medians_are_exact_for_small_large_and_duplicate_heavy_groups(spark):
    rng = Random(3)
    groups = {
        "one": [5],
        "two": [9, 4],
        "copies": [7] * 5000 + [1, 2, 100],
        "beyond doubles": [2**62 + n for n in range(10)],
        "hot": [rng.randrange(10**12) for _ in range(120_000)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians = lower_median(
        make_df(spark, "key string, value bigint", rows), ["key"], "value"
    )
    assert collect_sorted_rows(medians) == sorted(
        (key, statistics.median_low(values), len(values))
        for key, values in groups.items()
    )
