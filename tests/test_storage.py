"""Tests for idempotent table writes, failure recovery and checkpoint directory resolution."""

from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted_rows
from timepoint.storage import files
from timepoint.storage.live import AppendTable, UpsertTable, bucket_column
from timepoint.storage.tables import BatchLog, VersionedTable
from timepoint.storage.workspace import (
    CHECKPOINT_DIR_KEY,
    new_temp_path,
    get_checkpoint_dir,
    tidies_up,
    materialize,
)

SCHEMA = "key string, value int"


@pytest.mark.parametrize("kind", [BatchLog, AppendTable])
def test_append_is_idempotent_per_batch_id(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path / "table"), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    appended = [
        table.append(make_df(spark, SCHEMA, [("a", 1)]), batch_id)
        for batch_id in ("1", "2", "1")
    ]
    assert appended == [True, True, False]
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 1)]


@pytest.mark.parametrize("kind", [BatchLog, AppendTable])
def test_failed_write_commits_no_rows_and_can_be_retried(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path), SCHEMA)
    df = spark.range(0, 4, 1, 4).selectExpr("'a' AS key", "int(id) AS value")
    failing_df = df.withColumn("key", F.expr("if(value = 3, raise_error('lost'), key)"))
    with pytest.raises(PySparkException):
        table.append(failing_df, "1")
    assert collect_sorted_rows(table.read()) == []
    assert table.append(df, "1")
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_input_file_count_stays_bounded_after_many_appends(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, max_files=3)
    snapshots = []
    for i in range(20):
        df = spark.range(i, i + 1, 1, 1).selectExpr("'a' AS key", "int(id) AS value")
        table.append(df, f"stream@{i}")
        snapshots.append(table.read())
    assert max(len(df.inputFiles()) for df in snapshots) == 3
    for num_batches in (3, 20):
        assert collect_sorted_rows(snapshots[num_batches - 1]) == [
            ("a", i) for i in range(num_batches)
        ]


@pytest.mark.parametrize("failure", ["before", "after"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, break_writes, failure
):
    table = AppendTable(spark, str(tmp_path), SCHEMA, max_files=1)
    rows = [("a", 1)]
    table.append(make_df(spark, SCHEMA, rows), "stream@0")
    break_writes("ok", failure)
    with pytest.raises(OSError, match="planned"):
        table.append(make_df(spark, SCHEMA, rows), "stream@1")
    assert not table.append(make_df(spark, SCHEMA, rows), "stream@1")
    assert collect_sorted_rows(table.read()) == rows * 2
    table.merge_small_files()
    assert (collect_sorted_rows(table.read()), len(table.read().inputFiles())) == (
        rows * 2,
        1,
    )


@pytest.mark.parametrize("overtaken", ["delivery", "merge"])
def test_commit_conflict_preserves_rows_from_both_writers(
    spark, tmp_path, monkeypatch, overtaken
):
    table = AppendTable(spark, str(tmp_path), SCHEMA, max_files=1)
    original_publish = files.publish_text
    table.append(make_df(spark, SCHEMA, [("a", 1)]), "first")
    commit_types = iter(["delivery", "merge"])

    def publish_with_conflict(*args):
        if next(commit_types) == overtaken:
            monkeypatch.setattr(files, "publish_text", original_publish)
            table.append(make_df(spark, SCHEMA, [("b", 2)]), "quick")
        original_publish(*args)

    monkeypatch.setattr(files, "publish_text", publish_with_conflict)
    table.append(make_df(spark, SCHEMA, [("c", 3)]), "slow")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2), ("c", 3)]


def test_new_version_replaces_table_or_individual_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "key")
    table.publish(make_df(spark, SCHEMA, [("a", 1), ("b", 1)]))
    first_version_df = table.read()
    table.publish(make_df(spark, SCHEMA, [("b", 2), ("c", 2)]))
    assert collect_sorted_rows(first_version_df) == [("a", 1), ("b", 1)]
    assert collect_sorted_rows(table.read()) == [("b", 2), ("c", 2)]
    assert collect_sorted_rows(table.read_newest_partitions()) == [
        ("a", 1),
        ("b", 2),
        ("c", 2),
    ]


@pytest.mark.parametrize("bucketed", [False, True])
def test_upserts_and_deletes_are_preserved_across_compactions(
    spark, tmp_path, bucketed
):
    partition_exprs, max_files = (
        ({"bucket": bucket_column("key")}, 1) if bucketed else ({}, 6)
    )
    table = UpsertTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["key"],
        parts=partition_exprs,
        max_files=max_files,
    )
    expected = {}
    batches = [
        ({"a": 5, "b": 5, None: 5}, []),
        ({"a": 1, None: 1}, []),
        ({"c": 2}, ["b", "c"]),
        ({}, [None]),
        ({"b": None}, []),
        ({"a": 0}, ["unknown"]),
    ]
    for i, (updates, deleted_keys) in enumerate(batches):
        updates_df = make_df(spark, SCHEMA, updates.items())
        deletes_df = make_df(spark, "key string", zip(deleted_keys))
        assert table.upsert(updates_df, f"d{i}", replacing=deletes_df)
        assert not table.upsert(updates_df, f"d{i}", replacing=deletes_df)
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | updates
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            make_df(spark, SCHEMA, expected.items())
        )
    active_paths = " ".join(table.read().inputFiles())
    assert table.superseded_folders()
    assert not any(folder in active_paths for folder in table.superseded_folders())


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], max_files=1)
    table.upsert(
        spark.range(200_000).selectExpr("sha(string(id)) AS key", "0 AS value"), "large"
    )
    table.upsert(make_df(spark, SCHEMA, [("a", 1)]), "small")
    assert table.superseded_folders() == []
    assert table.read().count() == 200_001

    deletes_df = spark.range(1).selectExpr("sha(string(id)) AS key")
    table.upsert(
        make_df(spark, SCHEMA, [("a", 2)]),
        "merged with the small",
        replacing=deletes_df,
    )
    assert len(table.superseded_folders()) == 2
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        (0, 199_999),
        (2, 1),
    ]


def test_cleanup_decorator_deletes_intermediate_files_and_keeps_result(spark):
    intermediate_dfs = []

    @tidies_up
    def duplicate_rows(df):
        intermediate_dfs.append(materialize(df))
        return intermediate_dfs[0].union(intermediate_dfs[0])

    assert duplicate_rows(spark.range(3)).count() == 6
    assert not any(
        files.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )


def test_temp_paths_are_unique_and_under_configured_checkpoint_dir(spark):
    first_path = new_temp_path(spark, "trial")
    second_path = new_temp_path(spark, "trial")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get(CHECKPOINT_DIR_KEY))


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(mock_spark)
