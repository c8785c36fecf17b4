"""Graph algorithms implemented as iterative joins.

Intermediate results are materialized, so losing an executor only recomputes the current step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.operators.joins import Lookup
from timepoint.storage.workspace import (
    tidies_up,
    materialize_with_count,
    materialize_with_metrics,
)

EDGES_PER_PARTITION = 100_000

_PAGERANK_STEPS_PER_CHECK = 8


@tidies_up
def with_component(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each row's ``node``, given undirected edges ``a``, ``b``.

    A component is identified by one of its nodes. Each iteration contracts every node into the
    neighbour with the lowest hash. This shrinks any graph by a constant factor in expectation, so
    even a long chain takes only O(log n) iterations (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    symmetric_edges = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b")
    )
    remaining_edges, edge_count = materialize_with_count(symmetric_edges)
    mappings = []
    while edge_count:
        mappings.append(_build_contraction_mapping(remaining_edges, seed=len(mappings)))
        for endpoint in ("a", "b"):
            remaining_edges = _relabel_nodes(remaining_edges, endpoint, mappings[-1])
        contracted_edges = remaining_edges.filter(F.col("a") != F.col("b")).distinct()
        remaining_edges, edge_count = materialize_with_count(contracted_edges)

    rows = rows.withColumn("component", F.col("node"))
    # Composing the smallest mappings first keeps the total work linear in the number of nodes.
    while len(mappings) > 1:
        later_mapping = mappings.pop()
        mappings[-1] = _relabel_nodes(mappings[-1], "new", later_mapping)
    return _relabel_nodes(rows, "component", mappings[0]) if mappings else rows


@tidies_up
def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    edges_per_part: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Compute the PageRank ``score`` of each distinct ``node``.

    ``edges`` must have the columns ``source``, ``target`` and ``weight``. Scores are normalised to
    a mean of 1, and each has a relative error of at most ``tolerance``.

    The iteration solves ``x = 1 + damping * (inflow of x)``. Random walks restart uniformly from
    dangling nodes, as from any other node, so these only affect the scale, which is normalised at
    the end. If an iteration changes every score by between ``low`` and ``high``, all scores lie
    between ``1 - high`` and ``1 - low`` times the solution; this proven bound is the convergence
    criterion.

    To limit skew, a high-degree node's edges are split into buckets of about ``edges_per_part``,
    and its score is replicated to each bucket.
    """
    transitions = Lookup(
        build_transition_edges(nodes, edges, damping, edges_per_part), ["node", "part"]
    )
    bucket = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    score = F.expr("sum(share * score + restart)")
    previous_score = F.expr("sum(restart * score)")
    target = F.col("target").alias("node")
    aggregates = (
        score.alias("score"),
        previous_score.alias("earlier"),
        F.max("parts").alias("copies"),
    )
    delta = F.col("score") - F.col("earlier")

    scores = transitions.rows.filter("restart = 1").selectExpr(
        "node", "parts AS copies"
    )
    scores = scores.withColumn("score", F.lit(1 / (1 - damping)))
    while True:
        for _ in range(_PAGERANK_STEPS_PER_CHECK):
            scores = (
                transitions.join(scores.withColumn("part", bucket))
                .groupBy(target)
                .agg(*aggregates)
            )
        scores, metrics = materialize_with_metrics(
            scores,
            low=F.least(F.min(delta), F.lit(0.0)),
            high=F.greatest(F.max(delta), F.lit(0.0)),
            mean=F.coalesce(F.avg("score"), F.lit(1.0)),
        )
        if 1 - metrics["low"] <= (1 + tolerance) * (1 - metrics["high"]):
            return scores.select(
                "node", (F.col("score") / metrics["mean"]).alias("score")
            )


def build_transition_edges(
    nodes: DataFrame, edges: DataFrame, damping: float, edges_per_part: int
) -> DataFrame:
    """Return the ``share`` of its score that a ``node`` sends to each ``target``, by ``part``.

    Each node also gets a ``restart`` self-loop, which supplies each iteration with the constant 1,
    the node's previous score and its bucket count (``parts``).
    """
    source_stats = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("total"),
        F.ceil(F.count("*") / edges_per_part).alias("parts"),
    )
    source_stats = Lookup(source_stats, ["node"])
    transitions = source_stats.join(
        edges.selectExpr("source AS node", "target", "weight")
    ).selectExpr(
        "node",
        "pmod(xxhash64(target), parts) AS part",
        "target",
        f"{damping}d * weight / total AS share",
        "0 AS restart",
        "1 AS parts",
    )
    restarts = nodes.select("node").join(source_stats.rows, "node", "left")
    return transitions.union(
        restarts.selectExpr("node", "0", "node", "0d", "1", "coalesce(parts, 1)")
    )


def _build_contraction_mapping(edges: DataFrame, seed: int) -> DataFrame:
    node, neighbour = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    representative = F.min(F.least(node, neighbour))
    return edges.groupBy(F.col("a").alias("old")).agg(
        representative["node"].alias("new")
    )


def _relabel_nodes(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.select(F.col("old").alias(column), F.col("new").alias("renamed"))
    joined = rows.join(labels, column, "left")
    return joined.withColumn(column, F.coalesce("renamed", column)).drop("renamed")
