"""Forecasts of delay, lateness risk and travel time.

Each job trains on the data before ``split_at``, saves the model to ``<folder>/model``, scores the
remaining data with the saved model into ``<folder>/predictions``, and writes evaluation metrics to
``<folder>/metrics``. Durations are log-transformed: the mean in log space approximates the median,
which minimises the absolute error.
"""

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.times import (
    DAY_S,
    get_time_bucket,
    to_epoch_seconds,
    utc_date,
    utc_hour,
)
from timepoint.plans.models.effects import EffectModel
from timepoint.plans.network.stops import MAX_HOP_S, build_stop_hops
from timepoint.plans.operations.departures import DEPARTURE_KEYS
from timepoint.plans.timetable.cleaning import anchor
from timepoint.sources.delays import (
    ON_TIME_THRESHOLD_S,
    filter_plausible_delays,
    filter_timestamped_delays,
)
from timepoint.storage.workspace import checkpoint, observe

_log = logging.getLogger(__name__)

_DELAY_FACTORS = (
    ("weekday",),
    ("hour", "weekend"),
    ("line",),
    ("line", "stop_id"),
    ("line", "hour", "weekend"),
)
DELAY_MODEL = EffectModel(_DELAY_FACTORS, prior_rows=15)
LATE_MODEL = EffectModel(_DELAY_FACTORS, prior_rows=15, family="binomial")
TRAVEL_MODEL = EffectModel(
    (("from_stop_id", "to_stop_id"), ("hour", "weekend")), prior_rows=1
)

# Added before the log transform, so the difference between 0 and 5 seconds doesn't dominate.
_DELAY_SHIFT_S = 10

_PROBABILITY_DIGITS = 5


def forecast_delays(docs: DataFrame, split_at: dt.datetime, folder: str) -> DataFrame:
    """Return each test document's ``delay`` and ``predicted_delay`` (0 without training data)."""
    train_df, test_df = _split_by_time(
        _filter_usable_docs(docs), "observed_at", split_at
    )
    train_df, baseline = observe(train_df, median=F.percentile_approx("delay", 0.5))
    scored = _fit_and_score(DELAY_MODEL, train_df, test_df, folder, _log_delay())
    output_df = scored.select("doc_id", "delay", _predicted_delay())
    predictions = _save_and_reload(output_df, f"{folder}/predictions")
    _report_metrics(
        _compute_mae(predictions, baseline.get["median"], "delay", "predicted_delay"),
        folder,
    )
    return predictions


def predict_departure_delays(
    timetable: DataFrame, service_date: dt.date, folder: str
) -> DataFrame:
    """Return each departure on ``service_date`` with its ``predicted_delay`` from a saved model."""
    departures = (
        anchor(timetable, service_date)
        .select("line", *DEPARTURE_KEYS)
        .dropna()
        .distinct()
    )
    effects = timetable.sparkSession.read.parquet(f"{folder}/model")
    scored = DELAY_MODEL.score(
        _with_calendar_features(departures, "scheduled_at"), effects
    )
    return scored.select(*departures.columns, _predicted_delay())


def forecast_late_risk(
    docs: DataFrame, split_at: dt.datetime, folder: str
) -> DataFrame:
    """Return each test document's ``is_late`` label and predicted ``late_probability``."""
    train_df, test_df = _split_by_time(
        _filter_usable_docs(docs), "observed_at", split_at
    )
    is_late = F.col("delay") > ON_TIME_THRESHOLD_S
    scored = _fit_and_score(
        LATE_MODEL, train_df, test_df, folder, _log_delay(), is_late
    )
    probability = 1 / (1 + F.exp(-F.coalesce("score", F.lit(0.0))))
    output_df = scored.select(
        "doc_id",
        is_late.alias("is_late"),
        F.round(probability, _PROBABILITY_DIGITS).alias("late_probability"),
    )
    predictions = _save_and_reload(output_df, f"{folder}/predictions")
    _report_metrics(evaluate_classifier(predictions), folder)
    return predictions


def forecast_travel_times(
    docs: DataFrame, split_at: dt.datetime, folder: str
) -> DataFrame:
    """Return each stop-to-stop hop in the test set with its ``travel_s`` and ``predicted_s``."""
    stop_visits = filter_timestamped_delays(
        filter_plausible_delays(docs), "vehicle_id", "stop_id"
    ).select("vehicle_id", "observed_at", "stop_id")
    hops = build_stop_hops(
        stop_visits.distinct(), ["vehicle_id"], "observed_at"
    ).select(
        "vehicle_id",
        F.timestamp_seconds(to_epoch_seconds("observed_at") - F.col("gap_s")).alias(
            "started_at"
        ),
        "from_stop_id",
        "to_stop_id",
        F.col("gap_s").alias("travel_s"),
    )
    train_df, test_df = _split_by_time(checkpoint(hops), "started_at", split_at)
    train_df, baseline = observe(train_df, median=F.percentile_approx("travel_s", 0.5))
    scored = _fit_and_score(TRAVEL_MODEL, train_df, test_df, folder, F.log("travel_s"))
    predicted_s = F.least(
        F.greatest(F.exp("score"), F.lit(1.0)), F.lit(float(MAX_HOP_S))
    )
    output_df = scored.select(
        *hops.columns, F.round(predicted_s, 3).alias("predicted_s")
    )
    predictions = _save_and_reload(output_df, f"{folder}/predictions")
    _report_metrics(
        _compute_mae(predictions, baseline.get["median"], "travel_s", "predicted_s"),
        folder,
    )
    return predictions


def evaluate_classifier(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC and the actual and predicted share of late rows.

    Probabilities are rounded to five decimals, so at most 100,001 rows reach the unpartitioned
    window.
    """
    positives = F.col("late")
    negatives = F.col("punctual")
    negatives_below = (
        F.sum(negatives).over(Window.orderBy("late_probability")) - negatives / 2
    )
    row_count = F.sum(positives + negatives)
    return (
        predictions.groupBy("late_probability")
        .agg(
            F.count_if("is_late").alias("late"),
            F.count_if(~F.col("is_late")).alias("punctual"),
        )
        .withColumn("outranked", negatives_below)
        .agg(
            row_count.alias("scored_rows"),
            F.try_divide(
                F.sum(positives * F.col("outranked")),
                F.sum(positives).cast("double") * F.sum(negatives),
            ).alias("area_under_roc"),
            (F.sum(positives) / row_count).alias("late_share"),
            (
                F.sum((positives + negatives) * F.col("late_probability")) / row_count
            ).alias("mean_probability"),
        )
    )


def _filter_usable_docs(docs: DataFrame) -> DataFrame:
    usable = filter_timestamped_delays(filter_plausible_delays(docs), "line", "stop_id")
    return usable.select("doc_id", "line", "stop_id", "observed_at", "delay")


def _log_delay() -> Column:
    return F.log(F.greatest("delay", F.lit(0)) + _DELAY_SHIFT_S)


def _predicted_delay() -> Column:
    delay_s = F.greatest(F.exp("score") - _DELAY_SHIFT_S, F.lit(0.0))
    return F.round(delay_s, 3).alias("predicted_delay")


def _with_calendar_features(df: DataFrame, time_col: str) -> DataFrame:
    weekday = F.weekday(utc_date(time_col))
    return df.withColumns(
        {
            "day": get_time_bucket(time_col, DAY_S),
            "hour": utc_hour(time_col),
            "weekday": weekday,
            "weekend": weekday >= 5,
        }
    )


def _split_by_time(
    df: DataFrame, time_col: str, split_at: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """Add calendar features and split into training rows (before ``split_at``) and test rows."""
    df = _with_calendar_features(df, time_col)
    return df.filter(F.col(time_col) < split_at), df.filter(F.col(time_col) >= split_at)


def _fit_and_score(
    model: EffectModel,
    train_df: DataFrame,
    test_df: DataFrame,
    folder: str,
    signal: Column,
    label: Column | None = None,
) -> DataFrame:
    """Fit and save a model of ``label`` (default: ``signal``), then score the test set."""
    effects = model.fit(
        train_df, F.col("day"), signal, signal if label is None else label
    )
    return model.score(test_df, _save_and_reload(effects, f"{folder}/model"))


def _compute_mae(
    predictions: DataFrame,
    train_median: int | None,
    label_col: str,
    prediction_col: str,
) -> DataFrame:
    """Compute the mean absolute error of the model and of a training-median baseline."""
    return predictions.agg(
        F.count("*").alias("scored_rows"),
        F.avg(F.abs(F.col(label_col) - F.col(prediction_col))).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(F.col(label_col) - F.lit(train_median).cast("double"))).alias(
            "baseline_error"
        ),
    )


def _save_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _report_metrics(metrics: DataFrame, folder: str) -> None:
    _log.info(
        "%s: %s",
        folder,
        _save_and_reload(metrics, f"{folder}/metrics").first().asDict(),
    )
