"""Extracting the main text of web pages by minimum-cut labelling.

A linear classifier gives each block of a page the log-odds of being content. The cost of either
label is its negative log-probability, and only the difference of the two matters for a cut, so the
log-odds are the block's capacity from the source or, if negative, to the sink. Edges between
adjacent blocks and between blocks in one container make it costly to label those differently. A
short line in an article thus stays with it, and a sentence among links goes with them.

The classifier learns from the pages that mark their own content, and so carries what a crawl's
articles look like over to the pages that don't. Pages are labelled one by one, without a shuffle.
"""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from timepoint.llm.html_blocks import BLOCK_TYPE, extract_text_blocks
from timepoint.llm.min_cut import find_source_partition
from timepoint.llm.rows import pack_rows, unpack_rows
from timepoint.operators.projection import with_columns_once

SAMPLE_PAGES = 2000
REGULARIZATION_STRENGTH = 0.02

# Capacities are whole numbers of this part of a log-odds unit, so that flows are exact.
_LOG_ODDS_SCALE = 100

# Beyond the length of a full paragraph, more text is no more evidence.
_PARAGRAPH_CHARS = 400

_FIT_ITERATIONS = 500


@dataclass(frozen=True)
class Weights:
    """The classifier's log-odds per feature of a block, and the strength of the smoothness edges.

    The defaults, from which :func:`fit_weights` starts, let explicit markup decide where there is
    some, and length and links elsewhere. On a page that marks no content, ``with_headline`` is
    added to the blocks that stand with the headline and taken from all others.
    """

    bias: float = -2.0
    length: float = 7.0
    ends_sentence: float = 0.8
    is_heading: float = 0.6
    link_share: float = -7.0
    in_content: float = 5.0
    in_boilerplate: float = -14.0
    beside_content: float = -7.0
    with_headline: float = 2.5
    adjacency: float = 3.0
    same_container: float = 1.0


def fit_weights(
    pages: DataFrame,
    prior: Weights = Weights(),
    *,
    sample_pages: int = SAMPLE_PAGES,
    stiffness: float = REGULARIZATION_STRENGTH,
) -> Weights:
    """Learn the classifier from ``html``, by logistic regression on the pages' own markup.

    The sample is drawn by hash, and is expected to hold at most ``sample_pages`` distinct pages.
    On those that mark their content, each block not named as boilerplate is an example, labelled by
    whether it lies inside the mark. Every page counts alike, however long it is and however often
    it is repeated. ``stiffness`` is the penalty on the squared distance from ``prior``.

    The marks give the labels, so their own weights can't be learnt. They move so as to overrule the
    shortest block and a full paragraph by as much as before.

    Null, empty and unmarked pages teach nothing; without any others the result is ``prior``.
    """
    if stiffness <= 0:
        raise ValueError("the stiffness must be positive")
    html = F.make_valid_utf8(F.coalesce("html", F.lit("")))
    drawn = F.pmod(F.xxhash64("html"), F.lit(max(pages.count(), 1))) < sample_pages
    sample = pages.where(drawn).select(html.alias("html")).distinct()
    parsed = with_columns_once(sample, blocks=_parse_blocks(F.col("html")))
    features = _build_block_features(F.col("block"))
    # Rounded to tenths, the features and the label have fewer than 3,000 combinations.
    kind = [
        F.round(value, 1).cast("double").alias(name) for name, value in features.items()
    ]
    examples = (
        parsed.where(_has_content_markup(F.col("blocks")))
        .selectExpr("filter(blocks, block -> NOT block.in_boilerplate) AS blocks")
        .selectExpr("try_divide(1, size(blocks)) AS share", "explode(blocks) AS block")
        .groupBy(*kind, F.col("block.in_content").cast("double"))
        .sum("share")
        .collect()
    )
    if not examples:
        return prior
    table = np.array(sorted(examples))
    start = np.array([getattr(prior, name) for name in features])
    fitted = _fit_logistic_regression(
        table[:, :-2], table[:, -2], table[:, -1], start, stiffness
    ).round(2)
    moved = dict(zip(features, (fitted - start).tolist()))
    paragraph_moved = moved["bias"] + moved["length"] + moved["ends_sentence"]
    return replace(
        prior,
        **dict(zip(features, fitted.tolist())),
        in_content=prior.in_content - moved["bias"],
        beside_content=prior.beside_content - paragraph_moved,
        in_boilerplate=prior.in_boilerplate - paragraph_moved,
    )


def extract_main_text(pages: DataFrame, weights: Weights = Weights()) -> DataFrame:
    """Extract the article from each whole ``html``, without menus, adverts, comments and the like.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined in page order by line breaks. A ``<br>`` ends a block. Broken markup is read as far as it
    goes.

    Every row is returned. Adds ``text``, ``n_chars``, ``n_blocks`` and ``n_content_blocks``,
    replacing columns of those names. Null and empty pages, and those with boilerplate only, have
    an empty text. Blocks whose labels tie are boilerplate. Repeated rows get the same result, and
    an empty table gives an empty one.
    """
    blocks = F.col("blocks")
    parsed = pack_rows(
        pages, blocks=_parse_blocks(F.make_valid_utf8(F.coalesce("html", F.lit(""))))
    )
    leanings = F.when(
        _has_content_markup(blocks),
        F.transform(blocks, lambda block: _content_log_odds(block, True, weights)),
    ).otherwise(
        F.transform(blocks, lambda block: _content_log_odds(block, False, weights))
    )
    labelled = with_columns_once(
        parsed, content=_select_content_blocks(leanings, blocks, weights)
    )
    text = F.array_join(F.transform("content", lambda at: blocks[at]["text"]), "\n")
    return unpack_rows(
        labelled.withColumn("text", text),
        text=F.col("text"),
        n_chars=F.length("text").cast("bigint"),
        n_blocks=F.size(blocks),
        n_content_blocks=F.size("content"),
    )


def _parse_blocks(html: Column) -> Column:
    block_list = DataType.fromDDL(f"array<{BLOCK_TYPE}>")
    arrow_type = to_arrow_type(block_list)

    @F.arrow_udf(block_list)
    def cut_into_blocks(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_blocks(page.as_py()) for page in pages], arrow_type
        )

    return cut_into_blocks(html)


def _has_content_markup(blocks: Column) -> Column:
    """Whether what a page marks as content has a heading, or a fair share of the possible text."""

    def chars(some: Column) -> Column:
        return F.aggregate(
            some["text"], F.lit(0.0), lambda total, text: total + F.length(text)
        )

    marked = F.filter(blocks, lambda block: block["in_content"])
    possible = F.filter(blocks, lambda block: ~block["in_boilerplate"])
    return F.array_contains(marked["is_heading"], True) | (
        4 * chars(marked) > chars(possible)
    )


def _build_block_features(block: Column) -> dict[str, Column]:
    """What is known of a block without any marks, by the name of its weight."""
    return {
        "bias": F.lit(1),
        "length": F.sqrt(F.least(F.length(block["text"]) / _PARAGRAPH_CHARS, F.lit(1))),
        "ends_sentence": F.right(block["text"], F.lit(2))
        .rlike(r"[.!?。！？]\p{P}?$")
        .cast("int"),
        "is_heading": block["is_heading"].cast("int"),
        "link_share": block["link_share"],
        "with_headline": F.coalesce(
            2 * block["with_headline"].cast("int") - 1, F.lit(0)
        ),
    }


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    start: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """The weights with the least mean log-loss plus ``penalty`` for their distance from ``start``.

    Steps are scaled by the most curvature that the loss can have, so that each one lowers it.
    """
    weighted = features.T * counts / counts.sum()
    curvature = weighted @ features / 4 + penalty * np.eye(len(start))
    weights = start
    for _ in range(_FIT_ITERATIONS):
        chances = (1 + np.tanh(features @ weights / 2)) / 2
        slope = weighted @ (chances - labels) + penalty * (weights - start)
        weights = weights - np.linalg.solve(curvature, slope)
    return weights


def _content_log_odds(
    block: Column, page_marks_content: bool, weights: Weights
) -> Column:
    """A block's log-odds of being content, in whole units."""
    elsewhere = weights.beside_content if page_marks_content else 0.0
    weights = replace(weights, with_headline=0.0) if page_marks_content else weights
    log_odds = (
        sum(
            getattr(weights, name) * value
            for name, value in _build_block_features(block).items()
        )
        + weights.in_boilerplate * block["in_boilerplate"].cast("int")
        + F.when(block["in_content"], weights.in_content).otherwise(elsewhere)
    )
    return F.rint(_LOG_ODDS_SCALE * log_odds).cast("int")


def _select_content_blocks(
    leanings: Column, blocks: Column, weights: Weights
) -> Column:
    """The positions of the blocks that a minimum cut labels as content."""
    adjacency = _LOG_ODDS_SCALE * weights.adjacency
    same_container = round(_LOG_ODDS_SCALE * weights.same_container)

    def content_of(
        leaning: list[int], container: list[int], distance: list[int]
    ) -> list[int]:
        positions = range(len(leaning))
        edges = [
            (a, b, round(adjacency / (1 + distance[b]))) for a, b in pairwise(positions)
        ]
        siblings = pairwise(sorted(positions, key=container.__getitem__))
        edges += [
            (a, b, same_container) for a, b in siblings if container[a] == container[b]
        ]
        return sorted(find_source_partition(leaning, edges))

    @F.arrow_udf("array<int>")
    def minimum_cut(
        leaning: pa.Array, container: pa.Array, distance: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (leaning, container, distance))
        return pa.array(list(map(content_of, *columns)), pa.list_(pa.int32()))

    return minimum_cut(leanings, blocks["container"], blocks["distance"])
