"""Tests for grid-based spatial searches and graph algorithms against brute-force references."""

import itertools
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    SERVICE_DATE,
    at,
    departure,
    make_df,
    metres,
    ping,
    make_ping_and_timetable_dfs,
    collect_sorted_rows,
)
from timepoint.functions.geo import STOP, VEHICLE
from timepoint.operators import proximity
from timepoint.operators.graphs import pagerank, build_transition_edges, with_component
from timepoint.plans.operations.departures import compute_distance_at_departure

PROBE_SCHEMA = "id int, lat double, lon double"
PLACE_SCHEMA = "name int, stop_lat double, stop_lon double"


def generate_positions(count: int, seed: int) -> list[tuple[int, float, float]]:
    """Generate (id, lat, lon) rows near (0, 0), the antimeridian and the North Pole."""
    rng, points = Random(seed), []
    while len(points) < count:
        dlat = rng.uniform(-0.015, 0.015)
        dlon = rng.uniform(-0.015, 0.015)
        points += [
            (dlat, dlon),
            (dlat - 16, dlon % 360 - 180),
            (90 - abs(dlat), dlon * 12000),
        ]
    return [(point_id, *point) for point_id, point in enumerate([*points, *points[:3]])]


def find_pairs_within_radius(places, radius_m):
    pairs = itertools.combinations(places, 2)
    return [(a[0], b[0]) for a, b in pairs if metres(a[1:], b[1:]) <= radius_m]


def brute_force_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def collect_groups(labelled_nodes) -> set[frozenset]:
    groups = defaultdict(set)
    for node, label in labelled_nodes:
        groups[label].add(node)
    return set(map(frozenset, groups.values()))


def nearest(spark, probes, places, radius_m):
    probes = make_df(spark, PROBE_SCHEMA, probes)
    places = make_df(spark, PLACE_SCHEMA, places)
    result_df = proximity.find_nearest_within_radius(
        probes, ["id"], VEHICLE, places, "name", STOP, radius_m
    )
    return collect_sorted_rows(result_df)


def brute_force_nearest(probes, places, radius_m):
    for probe_id, *point in probes:
        distance, name = min((metres(point, place[1:]), place[0]) for place in places)
        match = (
            (name, pytest.approx(distance, abs=1e-6))
            if distance <= radius_m
            else (None, None)
        )
        yield probe_id, *match


def test_nearest_place_matches_brute_force(spark):
    probes = generate_positions(300, 1)
    places = generate_positions(300, 2)
    assert nearest(spark, probes, places, 150) == list(
        brute_force_nearest(probes, places, 150)
    )


def test_nearest_place_matches_brute_force_with_dense_cluster(spark):
    rng = Random(3)
    cluster = [(1000 + n, rng.gauss(0, 2e-5), rng.gauss(0, 2e-5)) for n in range(600)]
    probes = (
        generate_positions(60, 4)
        + [(n, 30 * lat, 30 * lon) for n, lat, lon in cluster[:80]]
        + cluster[-9:]
    )
    places = generate_positions(1200, 5) + cluster
    assert nearest(spark, probes, places, 100) == list(
        brute_force_nearest(probes, places, 100)
    )


def test_distance_at_departure_uses_nearest_of_simultaneous_pings_in_slot(spark):
    points = [
        point
        for _, *point in generate_positions(2 * proximity.DENSE_CELL_THRESHOLD, 11)
    ]
    pings = [ping(at("07:00:00"), position=point) for point in points]
    departures = [
        departure(clock_time, position=(0.001, 0.002))
        for clock_time in ("07:02:00", "07:02:01")
    ]
    result_df = compute_distance_at_departure(
        *make_ping_and_timetable_dfs(spark, pings, departures), SERVICE_DATE
    )
    assert collect_sorted_rows(result_df, "scheduled_at", "distance_m") == [
        (
            at("07:02:00"),
            pytest.approx(min(metres(point, (0.001, 0.002)) for point in points)),
        ),
        (at("07:02:01"), None),
    ]


def test_anti_join_returns_probes_outside_radius(spark):
    probes = generate_positions(300, 6)
    places = generate_positions(300, 7)
    unmatched_df = proximity.anti_join_within_radius(
        make_df(spark, PROBE_SCHEMA, probes),
        make_df(spark, PROBE_SCHEMA, places),
        VEHICLE,
        150,
    )
    expected = brute_force_nearest(probes, places, 150)
    assert collect_sorted_rows(unmatched_df, "id") == [
        (probe_id,) for probe_id, name, _ in expected if name is None
    ]


def test_pairs_within_returns_each_pair_once(spark):
    places = generate_positions(400, 8)
    pairs_df = proximity.pairs_within(
        make_df(spark, PLACE_SCHEMA, places), "name", STOP, 300
    )
    assert collect_sorted_rows(pairs_df, "first", "second") == find_pairs_within_radius(
        places, 300
    )


def test_proximity_graph_components_match_brute_force(spark):
    places = generate_positions(450, 9)
    nodes_df, edges_df = proximity.build_proximity_graph(
        make_df(spark, PLACE_SCHEMA, places), STOP, 300
    )
    actual = collect_groups(
        collect_sorted_rows(with_component(nodes_df, edges_df), "name", "component")
    )
    assert actual == brute_force_components(
        range(len(places)), find_pairs_within_radius(places, 300)
    )


def test_components_handle_chain_star_cycles_and_isolated_nodes(spark):
    chain = list(itertools.pairwise(range(1000)))
    star = [(1000, n) for n in range(1001, 1500)]
    edges = [*chain, *star, (1500, 1500), (1501, 1502), (1502, 1501)]
    nodes_df = spark.range(1505).select(F.col("id").alias("node"))
    labelled_df = with_component(nodes_df, make_df(spark, "a bigint, b bigint", edges))
    assert collect_groups(
        collect_sorted_rows(labelled_df, "node", "component")
    ) == brute_force_components(range(1505), edges)


def test_pagerank_matches_exact_solution_within_tolerance(spark):
    rng, num_nodes = Random(10), 120
    weights = np.zeros((num_nodes, num_nodes))
    for source in range(60):
        weights[source, 0] += 5
        weights[source, rng.randrange(100)] += rng.randrange(1, 9)
    for source in range(70, 100):
        weights[source, source + 1] = 1
    weights[100, 99] = 1
    weights[0, 20:65] += 1
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T, np.full(num_nodes, 0.15)
    )

    edges = [(int(a), int(b), weights[a, b]) for a, b in zip(*weights.nonzero())]
    scores_df = pagerank(
        spark.range(num_nodes).toDF("node"),
        make_df(spark, "source bigint, target bigint, weight double", edges),
        edges_per_part=4,
    )
    assert [score for _, score in collect_sorted_rows(scores_df)] == pytest.approx(
        expected, rel=0.01
    )


def test_transition_edges_are_salted_only_for_high_degree_nodes(spark):
    edges_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) AS source", "id AS target", "1d AS weight"
    )
    transitions_df = build_transition_edges(
        spark.range(3000).toDF("node"), edges_df, 0.85, edges_per_part=100
    )
    part_sizes = collect_sorted_rows(transitions_df.groupBy("node", "part").count())
    assert [(node, part) for node, part, _ in part_sizes if part] == [
        (0, n) for n in range(1, 10)
    ]
    assert max(size for _, _, size in part_sizes) < 150
    assert sum(size for _, _, size in part_sizes) == 6000
