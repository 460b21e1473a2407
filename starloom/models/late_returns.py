"""Predict the probability that a rental is returned late.

The baseline is the late rate of past rentals with the same allowed duration. Weekday, film and
customer each shift the log-odds, as random effects in a logistic model. Each effect is one Newton
step from the baseline, shrunk according to the feature's estimated between-group variance. A
feature that is pure noise, or a rarely seen value, has almost no effect.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import add_days_to_timestamp
from starloom.operators.skew import HotKeys
from starloom.session import run_together
from starloom.sources.scratch import materialize

FEATURES = ("weekday", "film_id", "customer_id")


def build_labelled_examples(rentals: DataFrame) -> DataFrame:
    """Filter ``rentals_with_film`` output to returned rentals and add the ``is_late`` label."""
    is_late = F.col("return_date") > add_days_to_timestamp(
        "rental_date", "rental_duration"
    )
    return rentals.filter("return_date IS NOT NULL").withColumn("is_late", is_late)


@dataclass(frozen=True)
class LateReturnModel:
    """A fitted late-return model.

    Attributes:
        base_rate: The late rate for a row's ``rental_duration``.
        effects: For each feature, its values with their ``effect`` on the log-odds.
    """

    base_rate: Column
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, examples: DataFrame) -> LateReturnModel:
        """Fit the model on the output of ``build_labelled_examples``."""
        columns = ["rental_duration", *FEATURES, "int(is_late) AS late"]
        examples = materialize(_with_features(examples).selectExpr(*columns))
        base_rate = _late_rate_by_duration(examples)
        residuals = examples.withColumn("rate", base_rate).selectExpr(
            *FEATURES, "late - rate AS residual", "rate * (1 - rate) AS weight"
        )
        fit_jobs = [
            partial(_fit_feature_effects, feature, residuals) for feature in FEATURES
        ]
        effects = run_together(examples.sparkSession, fit_jobs)
        return cls(base_rate, dict(zip(FEATURES, effects, strict=True)))

    def score(self, rentals: DataFrame) -> DataFrame:
        """Add ``probability`` to ``rentals_with_film`` output. Return dates are never used."""
        scored = _with_features(rentals).withColumn("_shift", F.lit(0.0))
        hot_keys = HotKeys.find(scored, *self.effects)
        for feature, effects in self.effects.items():
            scored = (
                hot_keys.join(scored, effects, feature, "left")
                .withColumn("_shift", F.expr("_shift + coalesce(effect, 0)"))
                .drop("effect")
            )
        # Using odds avoids special cases for rates of exactly 0 and 1; the clamp keeps exp finite.
        late_weight = self.base_rate * F.expr("exp(greatest(least(_shift, 30), -30))")
        probability = late_weight / (late_weight + (1 - self.base_rate))
        return scored.select(*rentals.columns, probability.alias("probability"))


def _with_features(rentals: DataFrame) -> DataFrame:
    return rentals.withColumn("weekday", F.weekday(F.col("rental_date").cast("date")))


def _late_rate_by_duration(examples: DataFrame) -> Column:
    """Return the duration's late rate, the overall rate if unseen, or 0.5 with no examples."""
    counts = (
        examples.groupBy("rental_duration").agg(F.sum("late"), F.count("*")).collect()
    )
    if not counts:
        return F.lit(0.5)
    durations, late_counts, total_counts = zip(*counts, strict=True)
    rates = [
        n_late / n_total
        for n_late, n_total in zip(late_counts, total_counts, strict=True)
    ]
    rate_by_duration = F.map_from_arrays(F.lit(list(durations)), F.lit(rates))
    duration_rate = F.try_element_at(
        rate_by_duration, F.col("rental_duration").cast("int")
    )
    return F.coalesce(duration_rate, F.lit(sum(late_counts) / sum(total_counts)))


def _fit_feature_effects(feature: str, residuals: DataFrame) -> DataFrame:
    group_stats = materialize(
        residuals.groupBy(feature).agg(
            F.sum("residual").alias("residual"),
            F.sum("weight").alias("weight"),
            F.expr("sum(residual * residual) AS noise"),
        )
    )
    # Method of moments: a group's squared residual is its noise plus weight² times the variance.
    variance_sql = "try_divide(sum(residual * residual - noise), sum(weight * weight))"
    variance = max(group_stats.selectExpr(variance_sql).first()[0] or 0.0, 0.0)
    effect = F.col("residual") * variance / (F.col("weight") * variance + 1)
    return group_stats.select(feature, effect.alias("effect"))
