"""Tests for each named query against its reference SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.sql_check import assert_same_rows, expected
from timepoint.catalog import get_named_queries, load_reference_sql

QUERIES = get_named_queries()

# Disable auto-broadcast on the edge-case tables to exercise the plans of a very large network.
SPARK_CONF_OVERRIDES = {"awkward_dir": {"spark.sql.autoBroadcastJoinThreshold": "-1"}}


@pytest.fixture(scope="module")
def results(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected queries, run concurrently as small ones leave cores idle."""

    def run_query(name: str, data_dir: str, conf_overrides: dict[str, str]) -> pa.Table:
        session = spark.newSession()
        for key, value in conf_overrides.items():
            session.conf.set(key, value)
        return QUERIES[name](session, data_dir).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, folder): pool.submit(
            run_query,
            name,
            request.getfixturevalue(folder),
            SPARK_CONF_OVERRIDES.get(folder, {}),
        )
        for name, folder in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if load_reference_sql(name)])
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(results, request, name, folder):
    expected_table = expected(request.getfixturevalue(folder), name)
    assert_same_rows(results[name, folder].result(), expected_table)
    assert expected_table.num_rows or folder == "empty_dir"


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not load_reference_sql(name)]
)
@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_query_without_reference_sql_handles_edge_case_and_empty_input(
    results, name, folder
):
    has_rows = results[name, folder].result().num_rows > 0
    assert has_rows == (folder == "awkward_dir" or name == "delay_stream_progress")
