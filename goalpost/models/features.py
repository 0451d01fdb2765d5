"""Point-in-time features per entity and year, for models that predict one year ahead."""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalpost.operators.joins import balanced_join, label_territories
from goalpost.sources.scratch import materialize

RECENT_RESULT_COUNT = 3


def compute_area_mean_rates(rates: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the mean rate per area and year as ``area_rate``."""
    rates_with_area = label_territories(rates, areas)
    return materialize(
        rates_with_area.groupBy("area", "year").agg(F.avg("rate").alias("area_rate"))
    )


def with_smoothed_rates(
    rates: DataFrame, area_rates: DataFrame, areas: DataFrame
) -> DataFrame:
    """Add two smoothed versions of each yearly rate, neither of which uses later years.

    A single year's rate is noisy for small entities. ``usual_rate`` is the current area mean plus
    the entity's running mean deviation from it; ``recent_rate`` uses only the last few deviations.
    """
    entity_window = Window.partitionBy("entity_id").orderBy("year")
    mean_deviation = F.avg(F.col("rate") - F.col("area_rate"))
    recent_window = entity_window.rowsBetween(
        1 - RECENT_RESULT_COUNT, Window.currentRow
    )
    return balanced_join(
        label_territories(rates, areas), area_rates, ["area", "year"]
    ).select(
        "entity_id",
        "year",
        "rate",
        "area_rate",
        (F.col("area_rate") + mean_deviation.over(entity_window)).alias("usual_rate"),
        (F.col("area_rate") + mean_deviation.over(recent_window)).alias("recent_rate"),
        F.lead("year").over(entity_window).alias("next_year"),
        F.lead("rate").over(entity_window).alias("next_rate"),
    )


def assemble_examples(
    df: DataFrame, features: Mapping[str, Column], label: Column
) -> DataFrame:
    """Build the ``features`` vector and ``label`` columns for Spark ML training."""
    features_df = df.withColumns({**features, "label": label.cast("double")})
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(features_df).select("features", "label")


def linear_score(
    features: Mapping[str, Column], weights: Sequence[float], intercept: float
) -> Column:
    """Express a fitted linear model as a column expression, avoiding a vector per row."""
    terms = (
        feature * float(weight) for feature, weight in zip(features.values(), weights)
    )
    return sum(terms, F.lit(intercept))
