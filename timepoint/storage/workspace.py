"""Intermediate results on the cluster's shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from timepoint.storage import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# The scratch directory and cached DataFrames of the innermost active @tidies_up call.
_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)
_caches: ContextVar[ExitStack | None] = ContextVar("caches", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="timepoint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's directory on shared storage."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/timepoint/{app_id}/{prefix}-{uuid.uuid4().hex[:12]}"


def scratch_directory(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a unique path on shared storage that is deleted on exit."""
    return files.temporary_folder(spark, f"{get_checkpoint_dir(spark)}/timepoint")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint rows so that downstream steps can reuse them without recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`checkpoint`, but also return aggregate metrics computed in the same pass."""
    observed, observation = observe(rows, **metrics)
    return checkpoint(observed), observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to Parquet and read them back. Use this instead of :func:`checkpoint` in loops.

    A checkpoint inherits its plan's size estimate, which every join multiplies, so in a loop the
    estimate soon becomes meaningless. A Parquet table is planned using its actual size.
    """
    spark = rows.sparkSession
    scratch_dir = _scratch_dir.get()
    path = (
        f"{scratch_dir}/{uuid.uuid4().hex[:12]}"
        if scratch_dir
        else new_temp_path(spark, "step")
    )
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def on_executor_disks(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly persist rows to executor disks and unpersist them on exit.

    This avoids a Parquet writer per task and the subprocesses Hadoop spawns for each file on a
    mounted file system. Lost partitions are recomputed, so the sources must remain available.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def materialize_or_cache(rows: DataFrame) -> DataFrame:
    """Use :func:`on_executor_disks` in a :func:`tidies_up` call, otherwise :func:`materialize`."""
    cache_stack = _caches.get()
    return (
        cache_stack.enter_context(on_executor_disks(rows))
        if cache_stack
        else materialize(rows)
    )


def tidies_up(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and clean up its intermediate data."""

    @wraps(compute)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        spark = rows.sparkSession
        outer_scratch_dir = _scratch_dir.get()
        outer_cache_stack = _caches.get()
        with scratch_directory(spark) as scratch_dir, ExitStack() as cache_stack:
            _scratch_dir.set(scratch_dir)
            _caches.set(cache_stack)
            try:
                result = compute(rows, *args, **kwargs)
            finally:
                _scratch_dir.set(outer_scratch_dir)
                _caches.set(outer_cache_stack)
            return materialize(result)

    return wrapper


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics computed in the same pass."""
    observed, observation = observe(rows, **metrics)
    return materialize(observed), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized, metrics = materialize_with_metrics(rows, rows_written=F.count("*"))
    return materialized, metrics["rows_written"]


def observe(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics that are computed during the next action on the rows."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *metric_exprs), observation
