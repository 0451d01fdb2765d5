"""A model of each entity's risk of missing its next target, trained on earlier years."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalpost.models.features import (
    compute_area_mean_rates,
    assemble_examples,
    linear_score,
    with_smoothed_rates,
)
from goalpost.operators.joins import balanced_join, label_territories
from goalpost.operators.series import scan_global, sum_preceding
from goalpost.sources.scratch import materialize

# Minimal regularization to keep the weights finite when a small training set is separable.
_L2_PENALTY = 1e-3

_ENTITY_RATE_COLUMNS = ("rate", "recent_rate", "usual_rate")


def score_miss_risk(
    gaps: DataFrame, rates: DataFrame, areas: DataFrame, year: int
) -> DataFrame:
    """Predict the probability that each entity in ``gaps`` for ``year`` misses its target.

    A logistic regression is trained on earlier years, using the target's difference from the
    entity's last, recent and usual rates and its area mean. Features use no same-year results.
    ``missed`` is the actual outcome, for evaluation only. Without training data the risk is 0.5.
    """
    rates = materialize(rates.filter(F.col("year") < year))
    examples = materialize(
        _with_history(gaps.filter(F.col("year") <= year), rates, areas)
    )
    training_df = examples.filter(F.col("year") < year)
    log_odds = F.lit(0.0)
    if not training_df.isEmpty():
        features = _build_features()
        estimator = LogisticRegression(
            regParam=_L2_PENALTY, tol=1e-4, family="binomial"
        )
        model = estimator.fit(assemble_examples(training_df, features, F.col("missed")))
        log_odds = linear_score(features, model.coefficients, model.intercept)
    risk = 1 / (1 + F.exp(-log_odds))
    return examples.filter(F.col("year") == year).select(
        "entity_id", risk.alias("risk"), "missed"
    )


def _with_history(gaps: DataFrame, rates: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each row to its prior-year area mean and the entity's latest earlier record."""
    area_rates = compute_area_mean_rates(rates, areas)
    history = with_smoothed_rates(rates, area_rates, areas).selectExpr(
        "entity_id AS recorded_id",
        "year AS recorded_in",
        "next_year",
        *_ENTITY_RATE_COLUMNS,
    )
    as_of_condition = F.expr(
        "entity_id = recorded_id AND year > recorded_in AND year <= coalesce(next_year, year)"
    )
    lagged_area_rates = area_rates.withColumn("year", F.col("year") + 1)
    return (
        balanced_join(
            label_territories(gaps, areas), lagged_area_rates, ["area", "year"], "left"
        )
        .join(history, as_of_condition, "left")
        .withColumn("missed", F.col("gap") < 0)
        .select(
            "entity_id",
            "year",
            "missed",
            "year_target",
            "area_rate",
            *_ENTITY_RATE_COLUMNS,
        )
    )


def _build_features() -> dict[str, Column]:
    """Build target-minus-rate features, imputing the area mean for entities with no history."""
    required_gains = {
        f"climb_from_{name}": F.col("year_target")
        - F.coalesce(name, "area_rate", "year_target")
        for name in (*_ENTITY_RATE_COLUMNS, "area_rate")
    }
    # Compress outliers: a 40-point gain is nearly as unlikely as 80, and targets can be mistyped.
    compressed_gains = {
        name: F.asinh(gain / 10) for name, gain in required_gains.items()
    }
    return {**compressed_gains, "is_newcomer": F.isnull("rate").cast("double")}


def risk_quality(scored: DataFrame) -> DataFrame:
    """Return one row with the case count, share of missed targets, ROC AUC and Brier score."""
    missed = F.col("missed")
    stats_by_risk = scored.groupBy("risk").agg(
        F.count_if(missed).alias("misses"),
        F.count_if(~missed).alias("hits"),
        F.sum(F.pow(F.col("risk") - missed.cast("double"), 2)).alias("squared_error"),
    )
    return scan_global(
        stats_by_risk, ["risk"], hits_below=sum_preceding(F.col("hits"))
    ).selectExpr(
        "coalesce(sum(misses + hits), 0) AS cases",
        "sum(misses) / sum(misses + hits) AS share_missed",
        "try_divide(sum(misses * (hits_below + hits / 2)), 1D * sum(misses) * sum(hits)) roc_area",
        "sum(squared_error) / sum(misses + hits) AS mean_squared_error",
    )
