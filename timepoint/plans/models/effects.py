"""Additive models over categorical features of any cardinality.

A factor is a tuple of columns, such as line and stop; a level is one combination of their values.
The model is a table with an ``effect`` per level, and a row's score is the sum of its levels'
effects. The table grows with the network and stays distributed during both training and scoring.

Training uses smoothed target encoding: each level is replaced by the mean signal of its rows,
shrunk towards the global mean for rare levels. A generalised linear model then weights the factors.
Training rows use out-of-fold encodings, with folds assigned by day, so a factor's weight reflects
how well it generalises to unseen days.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.operators.joins import Lookup
from timepoint.storage.workspace import checkpoint, checkpoint_with_metrics

# The ``factor`` value of the intercept row.
_BASE = "base"

_NUM_FOLDS = 5
_RIDGE_PENALTY = 1e-4

# The log-odds used when the training data contains only one class.
_MAX_LOGIT = 7.0


@dataclass(frozen=True)
class EffectModel:
    """Model specification. Each level is smoothed with ``prior_rows`` pseudo-rows of mean signal.

    Factor columns must not be null in the training data.
    """

    factors: Sequence[Sequence[str]]
    prior_rows: float
    family: str = "gaussian"

    def fit(
        self, df: DataFrame, day: Column, signal: Column, label: Column
    ) -> DataFrame:
        """Fit to ``label`` and return the effects table. The intercept is null for empty input."""
        train_df, stats = checkpoint_with_metrics(
            df.select(
                *self._columns,
                F.pmod(day, F.lit(_NUM_FOLDS)).alias("fold"),
                signal.alias("signal"),
                label.cast("double").alias("label"),
            ),
            mean=F.avg("signal"),
            lowest=F.min("label"),
            highest=F.max("label"),
        )
        encodings = checkpoint(self._level_means(train_df, stats["mean"]))
        if stats["lowest"] == stats["highest"]:
            intercept = self._score_of_only_label(stats["lowest"])
            weights = [0.0] * len(self.factors)
        else:
            encoded_df = self._look_up(
                train_df, encodings, "other_days_mean", "fold"
            ).select("label", array_to_vector("values").alias("features"))
            regression = GeneralizedLinearRegression(
                family=self.family, regParam=_RIDGE_PENALTY
            )
            model = regression.fit(checkpoint(encoded_df))
            intercept = model.intercept
            weights = model.coefficients.toArray().tolist()

        weight = F.map_from_arrays(F.lit(list(self._named)), F.lit(weights))[
            F.col("factor")
        ]
        effects = encodings.select(
            "factor", *self._columns, (weight * F.col("mean")).alias("effect")
        )
        intercept_df = df.sparkSession.range(0, 1, 1, 1).select(
            F.lit(_BASE).alias("factor"),
            F.lit(intercept).cast("double").alias("effect"),
        )
        return effects.distinct().unionByName(intercept_df, allowMissingColumns=True)

    def score(self, df: DataFrame, effects: DataFrame) -> DataFrame:
        """Add ``score``. Unseen levels contribute 0; a model trained on empty input scores null."""
        intercept = (
            effects.filter(F.col("factor") == _BASE).agg(F.max("effect")).first()[0]
        )
        terms = (F.col("values")[i] for i in range(len(self.factors)))
        scored = self._look_up(df, effects, "effect").withColumn(
            "score", sum(terms, F.lit(intercept))
        )
        return scored.drop("values")

    @property
    def _columns(self) -> list[str]:
        return sorted({column for factor in self.factors for column in factor})

    @property
    def _named(self) -> dict[str, Sequence[str]]:
        return {", ".join(sorted(factor)): factor for factor in self.factors}

    def _look_up(
        self, df: DataFrame, table: DataFrame, value_col: str, *extra_keys: str
    ) -> DataFrame:
        """Add a ``values`` array with each factor's ``value_col`` from ``table``, 0 if unmatched.

        Factors are joined separately to avoid shuffling on skewed, low-cardinality keys.
        """
        join_keys = {
            name: [*factor, *extra_keys] for name, factor in self._named.items()
        }
        lookup_cols = [f"{value_col}_{i}" for i in range(len(join_keys))]
        for name, lookup in zip(
            lookup_cols, Lookup.per_part(table, "factor", join_keys, value_col)
        ):
            df = lookup.join(df, "left").withColumnRenamed(value_col, name)
        values = F.array(*(F.coalesce(name, F.lit(0.0)) for name in lookup_cols))
        return df.withColumn("values", values).drop(*lookup_cols)

    def _level_means(self, train_df: DataFrame, global_mean: float | None) -> DataFrame:
        grouping_names = (
            F.when(F.col(column).isNotNull(), column) for column in self._columns
        )
        level_window = Window.partitionBy(self._columns)
        residual_sum, row_count = (
            F.sum(name).over(level_window) for name in ("excess", "rows")
        )
        out_of_fold_mean = (residual_sum - F.col("excess")) / (
            row_count - F.col("rows") + self.prior_rows
        )
        return (
            train_df.groupingSets(
                [[*factor, "fold"] for factor in self.factors], *self._columns, "fold"
            )
            .agg(
                F.sum(F.col("signal") - global_mean).alias("excess"),
                F.count("*").alias("rows"),
            )
            .select(
                F.concat_ws(", ", *grouping_names).alias("factor"),
                *self._columns,
                "fold",
                out_of_fold_mean.alias("other_days_mean"),
                (residual_sum / (row_count + self.prior_rows)).alias("mean"),
            )
        )

    def _score_of_only_label(self, label: float | None) -> float | None:
        if self.family == "binomial" and label is not None:
            return _MAX_LOGIT if label else -_MAX_LOGIT
        return label
