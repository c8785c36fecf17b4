"""Test that source mixing follows the Poisson distribution and the target weights."""

import math
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import assert_extra_columns_preserved, documents
from timepoint.llm.mixing import mix_sources, poisson_quantile

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture
def uneven(spark):
    """Return a skewed corpus with sources of 160,000, 30,000 and 10,000 characters."""
    return spark.range(20_000).selectExpr(
        "id AS doc_id",
        "'ten chars.' AS text",
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 19000 THEN 'books' END AS source",
    )


def test_poisson_quantile_inverts_cdf_for_small_and_large_means(spark):
    def compute_reference_quantile(probability, mean):
        count, cdf = -1, 0.0
        while cdf <= probability:
            count += 1
            cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        return count

    cases = list(product((1e-9, 0.1, 0.5, 0.9, 0.999999), (1e-4, 1.0, 7.5, 3000.0)))
    result = make_df(spark, "p double, mean double", cases).withColumn(
        "count", poisson_quantile(F.col("p"), F.col("mean"))
    )
    assert collect_sorted_rows(result) == sorted(
        (*case, compute_reference_quantile(*case)) for case in cases
    )


def test_sources_match_target_weights_with_poisson_copy_counts(uneven):
    mix = mix_sources(
        uneven, {"web": 1, "books": 2, None: 1, "absent": 5}, epochs=2
    ).toArrow()
    assert Counter(mix["source"].to_pylist()) == pytest.approx(
        {"web": 10_000, "books": 20_000, None: 10_000}, rel=0.04
    )
    copy_counts = Counter(
        doc_id for doc_id in mix["doc_id"].to_pylist() if doc_id < 16_000
    )
    rate = 10_000 / 16_000
    for count in (1, 2):
        probability = math.exp(-rate) * rate**count / math.factorial(count)
        assert Counter(copy_counts.values())[count] == pytest.approx(
            16_000 * probability, rel=0.08
        )


def test_default_temperature_sampling_upsamples_small_sources(uneven):
    sqrt_sizes = {"web": 160_000**0.5, "books": 30_000**0.5, None: 10_000**0.5}
    rates = dict(
        collect_sorted_rows(
            mix_sources(uneven).select("source", "repeat_rate").distinct()
        )
    )
    total = sum(sqrt_sizes.values())
    assert rates == pytest.approx(
        {
            source: 200_000 / total / sqrt_size
            for source, sqrt_size in sqrt_sizes.items()
        }
    )


def test_shuffle_order_is_global_uniform_and_independent_of_partitioning(
    uneven, configure
):
    mix = mix_sources(uneven).toArrow()
    keys = mix["shuffle_key"].to_pylist()
    assert keys == sorted(set(keys))
    first_tenth = mix["source"].to_pylist()[: len(mix) // 10]
    assert 10 * first_tenth.count("web") == pytest.approx(
        mix["source"].to_pylist().count("web"), rel=0.1
    )
    configure("spark.sql.shuffle.partitions", "7")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert mix_sources(uneven.repartition(5)).toArrow().to_pylist() == mix.to_pylist()
    assert mix_sources(uneven, seed=1).first()["shuffle_key"] != keys[0]


def test_handles_edge_case_rows(spark):
    rows = [(None, "a", "s"), (1, None, "s"), (2, "", "s"), (3, "b" * 10**6, "s")]
    rows += [
        (4, "twice", "s"),
        (4, "twice", "s"),
        (5, "", "hollow"),
        (6, "c", "unlisted"),
    ]
    docs_df = documents(spark, rows, SCHEMA).withColumn("copy_no", F.lit("replaced"))
    mix = mix_sources(docs_df, {"s": 1, "hollow": 1}, epochs=20).toArrow()
    assert_extra_columns_preserved(mix)
    assert set(mix["doc_id"].to_pylist()) == {None, 1, 2, 3, 4}
    copy_no_counts = Counter(
        row["copy_no"] for row in mix.to_pylist() if row["doc_id"] == 4
    )
    assert copy_no_counts == dict.fromkeys(range(len(copy_no_counts)), 2)


def test_empty_input_or_empty_weights_return_no_rows(spark, uneven):
    assert mix_sources(documents(spark, [], SCHEMA)).count() == 0
    assert mix_sources(uneven, {}).count() == 0


def test_rejects_negative_weights(uneven):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(uneven, {"web": -1})
