"""Label each input row with its connected component, using the links found by tasks.

Exact duplicates collapse into one *node*, which is compared once and weighted by ``copies``.
Tasks never emit pairs. For each node they emit the number of linked rows and the ``root`` of its
task-local component.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.llm.groups import (
    join_salted_groups,
    add_salt,
    aggregate_salted,
    with_group_aggregates,
)
from timepoint.storage.workspace import materialize


def collapse_exact_duplicates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize rows of ``id``, a binary ``content`` key and features, and group them into nodes.

    Returns the rows without their features, and one row per content key with ``node``, ``copies``
    and the features. Rows with null content get no node and are never linked.
    """
    feature_aggs = {
        name: F.first(name) for name in rows.columns if name not in ("id", "content")
    }
    rows = add_salt(
        materialize(rows.withColumn("row_no", F.monotonically_increasing_id())),
        "row_no",
    )
    nodes = aggregate_salted(
        rows.filter("content IS NOT NULL"),
        ["content"],
        node=F.min("row_no"),
        copies=F.count("*"),
        first=F.min(_canonical_sort_key()),
        **feature_aggs,
    )
    return rows.drop(*feature_aggs), materialize(nodes)


def summarize_clique_links(members: DataFrame) -> DataFrame:
    """Return each node's link count and root, given that its ``clique`` is fully connected."""
    members = with_group_aggregates(
        members, ["clique"], "node", total=F.sum("copies"), root=F.min("node")
    )
    return members.selectExpr("node", "total - copies AS links", "root")


def assign_components(
    rows: DataFrame, nodes: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Assign connected components to the output of :func:`collapse_exact_duplicates`.

    ``link_summaries`` has the columns ``node``, ``links`` and ``root``. Returns each row's ``id``,
    ``content``, ``n_links``, ``component_id`` (the smallest reachable id) and ``is_first``, which
    is true for exactly one row with that id.
    """
    link_summaries = materialize(link_summaries)
    edges = link_summaries.filter("root < node").select("node", "root")
    link_counts = link_summaries.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = (
        nodes.select("node", "first")
        .join(link_counts.join(find_component_roots(edges), "node", "left"), "node")
        .withColumn("root", F.coalesce("root", "node"))
    )
    linked_nodes = with_group_aggregates(
        materialize(linked_nodes), ["root"], "node", leader=F.min("first")
    ).drop("first")
    nodes = nodes.join(linked_nodes, "node", "left").select(
        "content",
        "salts",
        F.expr("coalesce(links, 0) + copies - 1 AS n_links"),
        F.coalesce("leader", "first").alias("leader"),
    )
    null_content_rows = rows.filter("content IS NULL").withColumns(
        {"n_links": F.lit(0), "leader": _canonical_sort_key()}
    )
    return (
        join_salted_groups(rows, nodes, ["content"])
        .unionByName(null_content_rows)
        .selectExpr(
            "id",
            "content",
            "n_links",
            "leader.id AS component_id",
            "leader.row_no = row_no AS is_first",
        )
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Resolve edges from a ``node`` to a smaller ``root`` to the smallest reachable node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). Tasks already emit
    stars, so this usually converges immediately. A long chain takes a number of iterations
    polylogarithmic in its length.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        symmetric_edges = edges.selectExpr(
            "stack(2, node, root, root, node) AS (centre, node)"
        )
        large_star = with_group_aggregates(
            symmetric_edges, ["centre"], "node", root=F.min(F.least("centre", "node"))
        )
        directed_edges = large_star.filter("node > centre").selectExpr(
            "node AS centre", "root AS node"
        )
        small_star = with_group_aggregates(
            directed_edges, ["centre"], "node", root=F.min("node")
        )
        small_star = small_star.selectExpr(
            "if(node = root, centre, node) AS node", "root"
        )
        edges = materialize(small_star.distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    has_extra_edges = F.max("has_root") & (F.count("*") > 1)
    return (
        not endpoints.groupBy("node")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .count()
    )


def _canonical_sort_key() -> Column:
    return F.struct(F.col("id").isNull().alias("unnamed"), "id", "content", "row_no")
