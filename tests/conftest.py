"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from tests.builders import write_tables
from timepoint.schemas import TABLE_SCHEMAS
from timepoint.session import build_session, overriding
from timepoint.storage import files

pytest.register_assert_rewrite("tests.sql_check")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a DST time zone; results must not depend on the time zone."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("timepoint-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(overriding(spark, {key: value}))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the medium-sized sample dataset."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to a sample dataset large enough for model training."""
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset with ties, boundary values, duplicates and malformed records."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_data.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which every table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture
def break_writes(monkeypatch: pytest.MonkeyPatch) -> Callable[..., list[str]]:
    """Return a function that queues outcomes for upcoming table writes and returns the live queue.

    Each write succeeds (``ok``), fails ``before`` writing any data, or fails ``after`` writing it.
    """
    pending_outcomes = []

    def publish_with_fault_injection(publish, *args):
        outcome = pending_outcomes.pop(0) if pending_outcomes else "ok"
        result = None if outcome == "before" else publish(*args)
        if outcome != "ok":
            raise OSError("planned failure")
        return result

    def queue_outcomes(*outcomes: str) -> list[str]:
        pending_outcomes.extend(outcomes)
        return pending_outcomes

    for name in ("publish_folder", "publish_text"):
        monkeypatch.setattr(
            files, name, partial(publish_with_fault_injection, getattr(files, name))
        )
    return queue_outcomes


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
