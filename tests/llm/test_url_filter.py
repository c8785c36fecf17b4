"""Test the hashed URL rule join against brute-force rule matching. All URLs are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    run_reference_sql,
    tuples,
)
from tests.sql_check import assert_same_rows
from timepoint.llm import url_filter
from timepoint.llm.queries import URL_RULES, url_verdicts
from timepoint.llm.url_filter import judge_urls, create_rules_df

RULE_SCHEMA = "verdict string, host string, path string"

URL_CASES = {
    "https://a.com/x": ("a.com", "/x", "com/", "allow"),
    "https://M.Example.COM/en/1?x=/y": (
        "m.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://www.example.com/en/#top": (
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://a.net?to=http://b.net/fr/": ("a.net", "", None, "allow"),
    "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
    "://net/es/": ("net", "/es/", "net/es/", "block"),
    "http://É.net/fr/a\nb": ("É.net", "/fr/a\nb", "net/fr/", "block"),
    f"x://{'a.' * 9999}net/fr{'/b' * 9999}": (
        f"{'a.' * 9999}net",
        f"/fr{'/b' * 9999}",
        "net/fr/",
        "block",
    ),
    "a.net/fr/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_handles_edge_case_and_duplicate_urls(spark):
    pages_df = documents(spark, zip([*URL_CASES] * 2), "url string").withColumn(
        "host", F.lit(0)
    )
    result = judge_urls(pages_df, create_rules_df(spark, URL_RULES)).toArrow()
    assert_extra_columns_preserved(result)
    expected = [
        (url, *expected_fields) for url, expected_fields in URL_CASES.items()
    ] * 2
    assert tuples(result, "url", "host", "path", "rule", "verdict") == sort_rows(
        expected
    )


@pytest.mark.parametrize(("prefix_bytes", "threshold"), [(4, "10m"), (1, "-1")])
def test_verdicts_match_brute_force_despite_hash_prefix_collisions(
    spark, monkeypatch, configure, prefix_bytes, threshold
):
    monkeypatch.setattr(url_filter, "_PREFIX_BYTES", prefix_bytes)
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    rng = Random(1)

    def generate_host_and_path(max_labels, max_path_chars):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=max_path_chars)))[: rng.randint(0, 9)],
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3, 4))
        for _ in range(200)
    ]
    expected = []
    for host, path in (generate_host_and_path(4, 8) for _ in range(600)):
        matching_rules = [
            (
                len(rule_host + path_prefix),
                verdict,
                len(rule_host),
                rule_host + path_prefix,
            )
            for verdict, rule_host, path_prefix in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "unknown", 0, None))
        expected.append((f"http://{host}{path}", rule, verdict))
    pages_df = documents(spark, [row[:1] for row in expected], "url string")
    invalid_rules = [(None, "a", "/xxxx"), ("block", None, "/"), ("block", "", "")]
    result = judge_urls(
        pages_df, make_df(spark, RULE_SCHEMA, rules + invalid_rules), default="unknown"
    )
    assert tuples(result.toArrow(), "url", "rule", "verdict") == sort_rows(expected)


def test_handles_empty_pages_or_rules(spark):
    assert (
        judge_urls(
            documents(spark, [], "url string"), create_rules_df(spark, URL_RULES)
        ).count()
        == 0
    )
    result = judge_urls(
        documents(spark, [("http://a.com/",)], "url string"), create_rules_df(spark, [])
    )
    assert tuples(result.toArrow(), "rule", "verdict") == [(None, "allow")]


def test_sample_verdicts_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        url_verdicts(spark, sample_dir), run_reference_sql(sample_dir, "url_verdicts")
    )
