"""Tests evaluating the models on held-out days."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import MIDNIGHT, SERVICE_DATE, at, doc, make_df, collect_sorted_rows
from tests.sql_check import expected
from timepoint import jobs, schemas
from timepoint.plans.models import forecasts, profiles
from timepoint.plans.models.queries import DEFAULT_SPLIT_AT
from timepoint.plans.operations.departures import DEPARTURE_KEYS
from timepoint.plans.operations.queries import departure_adherence
from timepoint.sources.delays import read_delay_docs
from timepoint.sources.tables import table_path

SPLIT = DEFAULT_SPLIT_AT.replace(tzinfo=None)


def run_forecast(job, spark, data_dir, output_dir):
    predictions = job(
        read_delay_docs(spark, data_dir), DEFAULT_SPLIT_AT, str(output_dir)
    )
    return (
        predictions.toArrow().to_pandas(),
        spark.read.parquet(f"{output_dir}/metrics").first(),
    )


def load_valid_docs(data_dir, *required_columns):
    docs = expected(data_dir, "timed_docs").to_pandas().query("delay < 10000")
    return docs.dropna(subset=["stop_id", "observed_at", *required_columns])


@pytest.mark.parametrize(
    ("folder", "share"), [("sample_dir", 1), ("large_sample_dir", 0.9)]
)
def test_delay_forecast_beats_training_median_baseline(
    spark, request, tmp_path, folder, share
):
    data_dir = request.getfixturevalue(folder)
    scored, metrics = run_forecast(forecasts.forecast_delays, spark, data_dir, tmp_path)
    docs = load_valid_docs(data_dir, "line")
    assert sorted(scored["doc_id"]) == sorted(
        docs[docs["observed_at"] >= SPLIT]["doc_id"]
    )
    baseline_mae = (
        (scored["delay"] - docs[docs["observed_at"] < SPLIT]["delay"].median())
        .abs()
        .mean()
    )
    mae = (scored["delay"] - scored["predicted_delay"]).abs().mean(skipna=False)
    assert mae < share * baseline_mae
    assert metrics["mean_absolute_error"] == pytest.approx(mae)
    assert metrics["baseline_error"] == pytest.approx(baseline_mae, rel=0.01)


def test_saved_model_beats_median_baseline_on_observed_delays(
    spark, sample_dir, tmp_path
):
    store_path, timetable_path = (
        table_path(sample_dir, name) for name in ("delay_docs", "timetable")
    )
    jobs.train_model(spark, "delay", store_path, MIDNIGHT, str(tmp_path))
    predicted = jobs.predict_delays(spark, timetable_path, SERVICE_DATE, str(tmp_path))
    observed = departure_adherence(spark, sample_dir).withColumn(
        "delay", F.abs("signed_delay")
    )
    joined = predicted.join(observed, list(DEPARTURE_KEYS)).where("delay IS NOT NULL")
    y_pred, y_true = np.array(collect_sorted_rows(joined, "predicted_delay", "delay")).T
    assert (
        np.abs(y_pred - y_true).mean()
        < 0.95 * np.abs(np.median(y_true) - y_true).mean()
    )


@pytest.mark.parametrize(
    ("folder", "least"), [("sample_dir", 0.65), ("large_sample_dir", 0.75)]
)
def test_late_risk_forecast_meets_minimum_auc(spark, request, tmp_path, folder, least):
    data_dir = request.getfixturevalue(folder)
    scored, metrics = run_forecast(
        forecasts.forecast_late_risk, spark, data_dir, tmp_path
    )
    late_count = scored["is_late"].sum()
    row_count = len(scored)
    rank_sum = scored["late_probability"].rank()[scored["is_late"]].sum()
    auc = (rank_sum - late_count * (late_count + 1) / 2) / (
        late_count * (row_count - late_count)
    )
    assert auc >= least
    assert metrics["area_under_roc"] == pytest.approx(auc)
    assert scored["late_probability"].mean(skipna=False) == pytest.approx(
        late_count / row_count, abs=0.1
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_travel_time_forecast_beats_training_median_baseline(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    scored, _ = run_forecast(forecasts.forecast_travel_times, spark, data_dir, tmp_path)
    runs = expected(data_dir, "recorded_runs").to_pandas()
    train_runs = runs[runs["started_at"] < SPLIT]
    test_runs = runs[runs["started_at"] >= SPLIT]
    assert sorted(scored["travel_s"]) == sorted(test_runs["travel_s"])
    baseline_mae = (scored["travel_s"] - train_runs["travel_s"].median()).abs().mean()
    assert (scored["travel_s"] - scored["predicted_s"]).abs().mean(
        skipna=False
    ) <= 0.8 * baseline_mae


@pytest.mark.parametrize("training_days", [0, 1, 6])
@pytest.mark.parametrize(
    ("job", "column", "lowest", "highest"),
    [
        (forecasts.forecast_delays, "predicted_delay", 0, 10000),
        (forecasts.forecast_late_risk, "late_probability", 0, 1),
        (forecasts.forecast_travel_times, "predicted_s", 1, 900),
    ],
)
def test_unseen_stop_predictions_are_in_range_without_target_leakage(
    spark, tmp_path, job, column, lowest, highest, training_days
):
    train_docs = [
        doc(at(60 * stop**2, days=-day), 100 * stop, stop_id=f"{stop}/01")
        for day in range(1, training_days + 1)
        for stop in range(4)
    ]
    test_docs = [
        doc(at(60 * stop), 3000 * stop, "9/9", f"new {stop}") for stop in range(3)
    ]
    predictions = job(
        make_df(spark, schemas.DELAY_DOCS, train_docs + test_docs),
        MIDNIGHT,
        str(tmp_path),
    )
    ((predicted,),) = set(collect_sorted_rows(predictions, column))
    assert lowest <= predicted <= highest


@pytest.mark.parametrize("folder", ["large_sample_dir", "awkward_dir"])
def test_stops_cluster_tightly_around_saved_centroids(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    periods = list(profiles.DAY_PERIODS)
    stop_profiles = profiles.build_stop_profiles(read_delay_docs(spark, data_dir))
    clustered = profiles.cluster_profiles(stop_profiles, f"{tmp_path}/centres")
    actual = clustered.toArrow().to_pandas().set_index("stop_id").sort_index()

    docs = (
        load_valid_docs(data_dir)
        .groupby("stop_id")
        .filter(lambda group: len(group) >= 10)
    )
    stop_means = docs.groupby("stop_id")["delay"].mean()
    period_index = (np.digitize(docs["hour_of_day"], [6, 10, 15, 19]) - 1) % 4
    period_means = (
        docs.groupby(["stop_id", period_index])["delay"]
        .mean()
        .unstack()
        .reindex(columns=range(4))
    )
    features = period_means.apply(lambda period: period.fillna(stop_means)).to_numpy()
    np.testing.assert_allclose(actual[periods], features)

    centroid_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/centres"), "cluster_no", *periods
    )
    centroids = np.array(centroid_rows)[:, 1:]
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 4
    assert (squared_distances.argmin(axis=1) == actual["cluster_no"]).mean() >= 0.9
    within_cluster_sse = ((features - centroids[actual["cluster_no"]]) ** 2).sum()
    assert within_cluster_sse <= 0.65 * ((features - features.mean(axis=0)) ** 2).sum()


def test_clustering_handles_fewer_profiles_than_clusters(spark, tmp_path):
    docs = [doc(at(0), 5, stop_id=stop) for stop in "ab" for _ in range(10)]
    stop_profiles = profiles.build_stop_profiles(
        make_df(spark, schemas.DELAY_DOCS, docs)
    )
    clustered = profiles.cluster_profiles(stop_profiles, f"{tmp_path}/centres")
    assert collect_sorted_rows(clustered, "stop_id", "cluster_no") == [
        ("a", 0),
        ("b", 0),
    ]
