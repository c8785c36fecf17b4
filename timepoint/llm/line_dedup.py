"""Deleting later copies of repeated runs of lines, with built-in functions only.

Documents become sequences of line ids. A line that occurs once can be in no repeat, so only the
stretches between such lines enter the suffix array. There, the slots that share their first ``d``
lines form an interval, which ends where the common prefix with the slot before falls below ``d``.
An interval lists all copies of one run, and all but the earliest are deleted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.llm.groups import (
    join_salted_groups,
    add_salt,
    aggregate_salted,
    with_group_aggregates,
)
from timepoint.llm.prefix_doubling import with_previous_non_null, build_suffix_array
from timepoint.llm.rows import document_key, unpack_rows, join_doc_results
from timepoint.operators.projection import with_columns_once
from timepoint.storage.workspace import tidies_up, materialize

MIN_CHARS = 40
MIN_LINES = 1


def dedup_lines(
    docs: DataFrame, *, min_chars: int = MIN_CHARS, min_lines: int = MIN_LINES
) -> DataFrame:
    """Delete from ``text`` every run of lines that has occurred before, anywhere in the corpus.

    A run counts if it has ``min_lines`` lines and ``min_chars`` characters, one line break per
    line included. Short lines such as "Yes." or "}" thus go only as part of a longer repeat. Lines
    end at ``\\n`` and must be equal in full; a 64-bit hash stands for each. Earlier means a lower
    ``doc_id``, then higher up in the document, and a copy must not overlap the first one.

    Every row is returned. Adds ``n_lines``, ``n_lines_removed`` and ``removed_runs``, the maximal
    deleted runs as ``first`` and ``last`` line numbers from 0, replacing columns of those names.

    A null text has no lines and stays null; a text that loses all lines becomes empty. Null ids
    come last, and different texts under one id go in the order of their hashes. Rows equal in id
    and text are one document and get the same result. An empty table gives an empty one.
    """
    marked = with_columns_once(
        join_doc_results(docs, later_copies(docs, min_chars, min_lines)),
        lines=F.split("row.text", "\n"),
        numbers=F.coalesce("removed", F.array().cast("array<int>")),
    )
    lines, removed = F.col("lines"), F.col("numbers")
    staying = F.array_except(F.sequence(F.lit(0), F.array_size(lines) - 1), removed)
    shortened = F.array_join(F.transform(staying, lambda line_no: lines[line_no]), "\n")
    return unpack_rows(
        marked,
        text=F.when(F.size(removed) > 0, shortened).otherwise(F.col("row.text")),
        n_lines=F.coalesce(F.array_size(lines), F.lit(0)).cast("bigint"),
        n_lines_removed=F.size(removed).cast("bigint"),
        removed_runs=_find_consecutive_runs(removed),
    )


@tidies_up
def later_copies(docs: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    """For each ``doc`` key that has lines to delete, their sorted numbers as ``removed``."""
    if min(min_chars, min_lines) < 1:
        raise ValueError("a run has at least one line and one character")
    suffixes = build_suffix_array(
        _build_line_sequences(_find_duplicate_lines(docs), min_chars, min_lines)
    )
    place = F.struct(F.col("sequence.doc").alias("doc"), "line_no")
    runs = suffixes.select(
        place.alias("place"), "slot", "lcp", F.explode("depths").alias("depth")
    )
    runs = add_salt(materialize(runs), "place")

    line_no = F.col("place.line_no")
    depth = F.col("depth")
    after_first = F.struct(
        "earliest.doc", (F.col("earliest.line_no") + depth).alias("line_no")
    )
    return (
        join_salted_groups(runs, _compute_lcp_intervals(runs), ["depth", "slot"])
        .filter(F.col("place") >= after_first)
        .select(
            "place.doc",
            F.explode(F.sequence(line_no, line_no + depth - 1)).alias("line_no"),
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed"))
    )


def _find_duplicate_lines(docs: DataFrame) -> DataFrame:
    """The places of all lines that occur more than once, with their ids and sizes."""
    lines = docs.select(document_key().alias("doc"), "text").select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.selectExpr(
        "doc", "line_no", "xxhash64(line) AS symbol", "length(line) + 1 AS chars"
    )
    lines = add_salt(materialize(lines), "doc", "line_no")
    line_id = ["symbol", "chars"]
    repeated = (
        aggregate_salted(lines, line_id, copies=F.count("*"))
        .filter("copies > 1")
        .drop("copies")
    )
    return join_salted_groups(lines, repeated, line_id).drop("salt").distinct()


def _build_line_sequences(
    lines: DataFrame, min_chars: int, min_lines: int
) -> DataFrame:
    """Sequences of consecutive repeated lines, for the suffix array.

    ``depths`` are the lengths of the runs from this line that count, but would not without their
    first line or without their last. Any longer run that counts is a union of such runs, so these
    are the only intervals to look at, and there are at most two per line on average.
    """
    gaps = F.col("line_no") - F.row_number().over(
        Window.partitionBy("doc").orderBy("line_no")
    )
    stretch = Window.partitionBy("doc", "gaps")
    forward = stretch.orderBy("line_no")
    in_reach = stretch.orderBy("chars_before").rangeBetween(0, min_chars - 1)
    lines = lines.withColumn("gaps", gaps).withColumns(
        {
            "length": F.count("*").over(stretch).cast("int"),
            "remaining": F.max("line_no").over(stretch) - F.col("line_no") + 1,
            "all_chars": F.sum("chars").over(stretch),
            "chars_before": F.sum("chars").over(forward) - F.col("chars"),
        }
    )
    fits = F.expr(
        f"all_chars - chars_before >= {min_chars} AND remaining >= {min_lines}"
    )
    shortest = F.greatest(F.count("*").over(in_reach).cast("int"), F.lit(min_lines))
    longest = F.greatest(
        "shortest", F.coalesce(F.lead("shortest").over(forward), "remaining")
    )
    return (
        lines.filter(f"all_chars >= {min_chars} AND length >= {min_lines}")
        .withColumn("shortest", F.when(fits, shortest))
        .withColumn("depths", F.sequence("shortest", longest))
        .withColumn("sequence", F.struct("doc", "gaps"))
        .select("sequence", "length", "remaining", "symbol", "line_no", "depths")
    )


def _compute_lcp_intervals(runs: DataFrame) -> DataFrame:
    """For each depth and slot, the ``earliest`` place in its longest-common-prefix interval."""
    slots = materialize(
        aggregate_salted(runs, ["depth", "slot", "lcp"], first=F.min("place"))
    )
    opening = F.when(F.col("lcp") < F.col("depth"), F.col("slot"))
    slots = with_previous_non_null(slots, opening, "opened", ["depth"])
    slots = slots.withColumn("opened", F.coalesce(opening, "opened"))
    slots = with_group_aggregates(
        slots, ["depth", "opened"], "slot", earliest=F.min("first")
    )
    return slots.select("depth", "slot", "salts", "earliest")


def _find_consecutive_runs(numbers: Column) -> Column:
    """The ``first`` and ``last`` of each run of consecutive numbers in a sorted array."""

    def ends(step: int) -> Column:
        return F.filter(
            numbers, lambda n, at: ~F.get(numbers, at + step).eqNullSafe(n + step)
        )

    return F.arrays_zip(ends(-1).alias("first"), ends(1).alias("last"))
