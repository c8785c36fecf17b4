"""URL filtering against any number of allow and block rules, using only built-in functions.

Each URL is expanded into every combination of host suffix and path prefix that could match a rule.
These candidates are prefiltered by the rules' four-byte hash prefixes, which can be broadcast even
when the rules themselves are far too large. The few that pass are confirmed by their full SHA-256.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.llm.rows import pack_rows, unpack_rows
from timepoint.operators.joins import Lookup
from timepoint.storage.workspace import checkpoint_with_metrics

_PREFIX_BYTES = 4
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of ``(verdict, host, path)`` rules."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rules_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def judge_urls(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow"
) -> DataFrame:
    """Match each ``url`` against rules with ``host``, ``path`` and ``verdict`` (allow or block).

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, and is ASCII-lowercased.
    The path runs from there to ``?``, ``#`` or the end. A rule matches its host and all subdomains
    if the URL's path starts with the rule's path. The longest rule takes precedence; ties go to
    block rules, then to the longer host.

    Returns every row, adding or replacing ``host``, ``path``, ``rule`` (the matched rule's host and
    path, or null) and ``verdict`` (the matched rule's verdict, or ``default``).

    A URL that is null or lacks ``://`` has an empty host and path, and matches no rule. Duplicate
    rows and rules do not affect verdicts. A rule without a host or verdict is ignored, and a null
    path is treated as empty. With no rules, every row gets the default. Empty input produces empty
    output.
    """
    rules, rule_stats = checkpoint_with_metrics(
        _prepare_rules(rules),
        label_counts=F.collect_set(F.size(F.split("host", r"\."))),
        path_lengths=F.collect_set(F.length("path")),
        open_lengths=F.collect_set(
            F.when(~F.col("path").endswith("/"), F.length("path"))
        ),
    )
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    urls = pack_rows(pages, host=_ascii_lower(host), path=path).withColumns(
        {
            "hosts": _host_suffixes(rule_stats["label_counts"]),
            "paths": _path_prefixes(
                rule_stats["path_lengths"], rule_stats["open_lengths"]
            ),
        }
    )
    # Deduplicate URLs with the same candidates, so a hot site is reduced before any shuffle.
    join_keys = ["hosts", "paths"]
    candidates = (
        urls.select(join_keys)
        .distinct()
        .withColumn("host", F.explode("hosts"))
        .withColumn("path", F.explode("paths"))
        .select(*join_keys, _host_path_hash().alias("digest"))
        .withColumn("prefix", _digest_prefix())
    )
    rule_prefixes = Lookup(
        rules.select(_digest_prefix().alias("prefix")).distinct(), ["prefix"]
    )
    prefix_matches = rule_prefixes.join(candidates, "left_semi")
    exact_matches = Lookup(rules.select("digest", "claim"), ["digest"]).join(
        prefix_matches
    )
    best_matches = exact_matches.groupBy(join_keys).agg(F.max("claim").alias("claim"))
    return unpack_rows(
        Lookup(best_matches, join_keys).join(urls, "left"),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("claim.rule"),
        verdict=F.coalesce("claim.verdict", F.lit(default)),
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Normalize and deduplicate the rules, adding a ``claim`` struct that sorts by precedence."""
    rules = rules.filter("host <> '' AND verdict IS NOT NULL").select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule).alias("length"),
        (F.col("verdict") == "block").alias("blocks"),
        F.length("host").alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    deduped_rules = rules.groupBy("host", "path").agg(F.max(precedence).alias("claim"))
    return deduped_rules.withColumn("digest", _host_path_hash())


def _host_suffixes(label_counts: list[int]) -> Column:
    """Return the suffixes of ``host`` that have the same label count as some rule's host."""

    def host_suffix(num_labels: Column) -> Column:
        return F.call_function(
            "substring_index", F.col("host"), F.lit("."), -num_labels
        )

    return F.array_distinct(F.transform(_sorted_int_array(label_counts), host_suffix))


def _path_prefixes(lengths: list[int], open_lengths: list[int]) -> Column:
    """Return path prefixes of the given lengths, ending in ``/`` unless in ``open_lengths``."""
    path = F.col("path")

    def is_candidate_length(length: Column) -> Column:
        ends_with_slash = F.substr(path, length, F.lit(1)) == "/"
        is_slash_optional = F.array_contains(_sorted_int_array(open_lengths), length)
        return ends_with_slash | is_slash_optional & (length <= F.length(path))

    return F.transform(
        F.filter(_sorted_int_array(lengths), is_candidate_length),
        lambda length: F.left(path, length),
    )


def _sorted_int_array(values: list[int]) -> Column:
    return F.lit(sorted(values)).cast("array<int>")


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _host_path_hash() -> Column:
    """Return the SHA-256 of host and path, delimited by ``#`` as neither URL part can contain it."""
    return F.unhex(F.sha2(F.concat("host", F.lit("#"), "path"), 256))


def _digest_prefix() -> Column:
    return F.conv(F.hex(F.substring("digest", 1, _PREFIX_BYTES)), 16, 10).cast("bigint")
