"""Next-year rate forecasts with prediction intervals, from a model trained across entities."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalpost.functions.numbers import clamp
from goalpost.models.features import (
    compute_area_mean_rates,
    assemble_examples,
    linear_score,
    with_smoothed_rates,
)
from goalpost.operators.series import scan_global, series_total, sum_preceding
from goalpost.sources.scratch import materialize
from goalpost.vocabulary import RATE_RANGE

INTERVAL_COVERAGE = 0.8

# Minimal regularization to keep the fit defined with collinear features, as in short histories.
_L2_PENALTY = 1e-3


def forecast_rates(rates: DataFrame, areas: DataFrame, year: int) -> DataFrame:
    """Forecast ``year`` for each entity with a prior-year rate, using earlier years only.

    The model learns how far a rate reverts towards the entity's smoothed rates and its area mean.
    The prediction interval covers 80% of training errors. Without training data, the last rate is
    carried forward and the interval spans the full range. ``actual_rate`` is for evaluation only.
    """
    rates = materialize(rates.filter(F.col("year") <= year))
    history = materialize(
        with_smoothed_rates(rates, compute_area_mean_rates(rates, areas), areas)
    )
    has_next_year = F.col("next_year") - 1 == F.col("year")
    training_df = history.filter(has_next_year & (F.col("next_year") < year))

    rate = F.col("rate")
    forecast, half_width = rate, RATE_RANGE[1]
    if not training_df.isEmpty():
        baseline_columns = ("usual_rate", "recent_rate", "area_rate")
        reversion_features = {
            f"to_{name}": F.col(name) - rate for name in baseline_columns
        }
        features = {
            **reversion_features,
            "headroom": RATE_RANGE[1] - F.col("area_rate"),
        }
        estimator = LinearRegression(solver="normal", regParam=_L2_PENALTY)
        model = estimator.fit(
            assemble_examples(training_df, features, F.col("next_rate") - rate)
        )
        predicted_change = linear_score(features, model.coefficients, model.intercept)
        forecast = clamp(rate + predicted_change, *RATE_RANGE)
        half_width = _compute_error_quantile(
            training_df.select(F.abs(F.col("next_rate") - forecast))
        )

    return history.filter(F.col("year") == year - 1).select(
        "entity_id",
        rate.alias("last_rate"),
        F.when(has_next_year, F.col("next_rate")).alias("actual_rate"),
        forecast.alias("forecast"),
        clamp(forecast - half_width, *RATE_RANGE).alias("forecast_low"),
        clamp(forecast + half_width, *RATE_RANGE).alias("forecast_high"),
    )


def _compute_error_quantile(errors: DataFrame) -> float:
    """Return the exact ``INTERVAL_COVERAGE`` quantile of the errors, without interpolation."""
    count = F.col("count")
    error_counts = errors.toDF("error").groupBy("error").count()
    cumulative_counts = scan_global(
        error_counts, ["error"], below=sum_preceding(count), total=series_total(count)
    )
    meets_coverage = F.col("below") + count >= INTERVAL_COVERAGE * F.col("total")
    return cumulative_counts.filter(meets_coverage).agg(F.min("error")).first()[0]


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """Return one row with the held-out MAE, the last-rate baseline MAE and interval coverage."""
    return forecasts.selectExpr(
        "count(actual_rate) AS entities",
        "avg(abs(actual_rate - forecast)) AS mean_error",
        "avg(abs(actual_rate - last_rate)) AS mean_error_of_last_rate",
        "avg(double(actual_rate BETWEEN forecast_low AND forecast_high)) AS coverage",
    )
