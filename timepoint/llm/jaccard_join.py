"""Find near-duplicate documents by Jaccard similarity of word n-grams, using MinHash LSH.

Documents that match in a signature band share a bucket. Near-duplicates share most of their
buckets, so sending their text to each one would multiply the shuffle size by the number of bands.
Instead, each document is assigned to its largest bucket, the *primary bucket* (the ``home``
column), and is replicated only to the larger primary buckets of documents it shares a bucket with.
Each candidate pair is therefore compared exactly once, on its full n-gram sets.

A large cluster of near-duplicates would still need a quadratic number of comparisons. However,
members close enough to a common pivot are guaranteed to match each other. They form a *clique*, a
primary bucket that is verified with one comparison per member.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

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
from timepoint.llm.rows import (
    digest,
    expand_struct,
    pack_rows,
    unpack_rows,
    to_utf8_bytes,
)
from timepoint.llm.shingles import (
    choose_bands,
    is_near_pivot,
    minhash_signature,
    similar_pairs,
)
from timepoint.llm.tiles import BLOCK_ROWS, compare_in_tiles, assign_tiles
from timepoint.operators.joins import Lookup
from timepoint.storage.workspace import tidies_up, materialize_with_metrics, materialize

# When sizing blocks, a document counts as one extra row per this many n-grams.
_GRAMS_PER_ROW = 1024


def jaccard_join(
    docs: DataFrame,
    *,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 256,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link documents whose word ``n``-gram sets have Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability at least ``recall``, and more similar
    pairs with higher probability. Pairs below the threshold are never linked. Text is tokenized by
    :mod:`timepoint.llm.words`, and each n-gram is represented by a 64-bit hash.

    Returns one row per input row with ``doc_id``, ``n_links`` (the number of other rows directly
    linked), ``class_id`` (the smallest id in the connected component) and ``kept`` (true for exactly
    one row per component, which has that id). Only ``doc_id`` and ``text`` are read.

    A text with fewer than ``n`` words is a single n-gram, and a text with no words matches only its
    exact duplicates. Null and empty texts match nothing. Duplicate rows are linked like any other
    exact duplicates. Null ids sort last, so ``class_id`` is null only if all ids in the component
    are null. Empty input produces empty output.
    """
    return _label_duplicates(
        docs, n, threshold, recall, max_hashes, block_rows
    ).selectExpr(
        "id AS doc_id", "component_id AS class_id", "n_links", "is_first AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 256,
) -> DataFrame:
    """Return the input rows that :func:`jaccard_join` keeps, unchanged: exactly one per component.

    Ties between rows with the same id and text go to the row whose JSON encoding sorts first.
    """
    labelled = _label_duplicates(
        docs, n, threshold, recall, max_hashes, BLOCK_ROWS
    ).filter("n_links > 0")
    keep_flags = labelled.groupBy(F.struct("id", "content").alias("key")).agg(
        F.max("is_first").alias("one_stays"), F.min("is_first").alias("all_stay")
    )
    key = F.struct(F.col("doc_id").alias("id"), _content_hash().alias("content"))
    packed = pack_rows(docs, key=key)
    duplicate_keys = Lookup(keep_flags.filter("NOT all_stay"), ["key"])
    deduped = duplicate_keys.join(packed, "left_anti").select("row")
    tied_keys = Lookup(duplicate_keys.rows.filter("one_stays"), ["key"])
    if tied_keys.size:
        first_row = F.min_by("row", F.to_json("row")).alias("row")
        deduped = deduped.union(
            tied_keys.join(packed).groupBy("key").agg(first_row).select("row")
        )
    return unpack_rows(deduped)


@tidies_up
def _label_duplicates(
    docs: DataFrame,
    n: int,
    threshold: float,
    recall: float,
    max_hashes: int,
    block_rows: int,
) -> DataFrame:
    docs = docs.select(
        F.col("doc_id").alias("id"), _content_hash().alias("content"), "text"
    )
    signature = expand_struct(
        minhash_signature(
            to_utf8_bytes(), n, *choose_bands(threshold, recall, max_hashes)
        )
    )
    rows, nodes = collapse_exact_duplicates(docs.select("id", "content", signature))
    assignments, metrics = materialize_with_metrics(
        _assign_primary_buckets(nodes), size=F.max("home.size")
    )

    candidates = nodes.join(assignments, "node").selectExpr(
        "node",
        "content",
        "copies",
        "popularity",
        f"1 + n_grams / {_GRAMS_PER_ROW} AS load",
    )
    texts = Lookup(candidates, ["content"]).join(
        docs.select("content", to_utf8_bytes().alias("text"))
    )
    texts = materialize(texts.dropDuplicates(["node"]))

    cliques = None
    if (metrics["size"] or 0) > block_rows:
        near_pivot = is_near_pivot(F.col("text"), F.col("pivot"), n, threshold)
        cliques = _find_cliques(assignments, texts, near_pivot, block_rows)
        assignments = assignments.join(cliques, "node", "left").withColumn(
            "home", F.coalesce("clique", "home")
        )

    members = materialize(
        _build_bucket_members(assignments).join(texts.select("node", "load"), "node")
    )
    tiled = assign_tiles(members, block_rows).join(
        texts["node", "copies", "text"], "node"
    )
    matches = compare_in_tiles(tiled, partial(similar_pairs, n, threshold))
    if cliques is not None:
        matches = matches.union(summarize_clique_links(cliques))
    return assign_components(rows, nodes, matches)


def _content_hash() -> Column:
    return digest(F.nullif("text", F.lit("")))


def _assign_primary_buckets(nodes: DataFrame) -> DataFrame:
    """Return each candidate node's primary bucket, shared ``bands`` and their total bucket size."""
    node_bands = add_salt(
        nodes.select("node", F.explode("bands").alias("band")), "node"
    )
    shared_buckets = aggregate_salted(node_bands, ["band"], size=F.count("*")).filter(
        "size > 1"
    )
    return (
        join_salted_groups(node_bands, shared_buckets, ["band"])
        .groupBy("node")
        .agg(
            F.expr("max(struct(false AS is_clique, size, band)) AS home"),
            F.collect_list("band").alias("bands"),
            F.sum("size").alias("popularity"),
        )
    )


def _find_cliques(
    assignments: DataFrame, texts: DataFrame, near_pivot: Column, size_threshold: int
) -> DataFrame:
    """Assign a ``clique`` to each node that is close to the pivot of an oversized bucket.

    A node is tested against the largest primary bucket of any node in its buckets, if that bucket
    exceeds ``size_threshold``. The pivot is the text whose bands are most widely shared, as it has
    the fewest unique edits.
    """
    target_buckets = (
        with_group_aggregates(
            _explode_bands(assignments), ["band"], "node", host=F.max("home")
        )
        .filter(F.col("host.size") > size_threshold)
        .groupBy("node")
        .agg(F.max("host").alias("host"))
    )
    candidates = add_salt(materialize(target_buckets.join(texts, "node")), "node")
    pivots = aggregate_salted(
        candidates, ["host"], pivot=F.max_by("text", F.struct("popularity", "content"))
    )
    clique_expr = "struct(true AS is_clique, host.size, ~host.band AS band) AS clique"
    clique_members = join_salted_groups(candidates, pivots, ["host"]).filter(near_pivot)
    return materialize(clique_members.selectExpr("node", "copies", clique_expr))


def _build_bucket_members(assignments: DataFrame) -> DataFrame:
    """Return the buckets each node is compared in, as member rows for :mod:`timepoint.llm.tiles`."""
    # Each member's primary bucket is at least as large as the shared bucket, so a large bucket
    # collects only a few distinct primary buckets.
    larger_buckets = F.filter("homes", lambda bucket: bucket > F.col("home"))
    replicas = (
        with_group_aggregates(
            _explode_bands(assignments), ["band"], "node", homes=F.collect_set("home")
        )
        .select(
            "node",
            F.explode(larger_buckets).alias("host"),
            F.lit(True).alias("is_guest"),
        )
        .distinct()
    )
    return replicas.union(assignments.select("node", "home", F.lit(False))).selectExpr(
        "node", "host.band AS bucket", "host.is_clique", "is_guest"
    )


def _explode_bands(assignments: DataFrame) -> DataFrame:
    return assignments.select("node", "home", F.explode("bands").alias("band"))
