"""Yearly mean rates per area, adjusted for changes in the set of reporting entities.

Rates follow a two-way fixed effects model: an entity effect plus a year effect. Demeaning by
entity removes the entity effects exactly, leaving a linear system per area with one equation
per year. With few years, Spark aggregates the system in one pass and a single task solves it.
Years are not validated, so an area can have any number of them; large systems are solved by
matrix-free conjugate gradients on the rates themselves.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalpost.operators.joins import balanced_join, join_known_areas
from goalpost.session import register_module_by_value
from goalpost.sources.scratch import materialize

register_module_by_value(__name__)

MAX_DIRECT_SOLVE_YEARS = 100

_OUTPUT_SCHEMA = (
    "area string, year bigint, entities bigint, raw_mean double, adjusted_mean double"
)
_AREA_YEAR_KEY = ["area", "year"]
_RELATIVE_TOLERANCE = 1e-12


def adjust_year_means(
    rates: DataFrame, areas: DataFrame, max_direct_years: int = MAX_DIRECT_SOLVE_YEARS
) -> DataFrame:
    """Compute the raw and adjusted mean rate per area and year.

    The adjusted mean is the first year's mean plus the year effect, or null if the year is not
    connected to the area's first year through shared entities. Areas with more than
    ``max_direct_years`` years use an iterative solver, which gives the same result.
    """
    rates_with_area = join_known_areas(rates, areas).select(
        "area", "entity_id", "year", "rate"
    )
    year_counts = rates_with_area.groupBy("area").agg(
        F.count_distinct("year").alias("years")
    )
    iterative_areas = [
        row.area
        for row in year_counts.where(F.col("years") > max_direct_years).collect()
    ]
    if not iterative_areas:
        return _solve_directly(rates_with_area)
    needs_iteration = F.col("area").isin(iterative_areas)
    iterative_results = _solve_iteratively(
        materialize(rates_with_area.where(needs_iteration))
    )
    return _solve_directly(rates_with_area.where(~needs_iteration)).unionByName(
        iterative_results
    )


def _solve_directly(rates: DataFrame) -> DataFrame:
    histories = rates.groupBy("area", "entity_id").agg(
        F.sort_array(F.collect_list(F.struct("year", "rate"))).alias("history"),
        F.avg("rate").alias("own_mean"),
    )
    # Pre-aggregate entities that report in the same years, since they share the same coefficients.
    pattern_totals = (
        histories.withColumn("years", F.col("history.year"))
        .select("area", "years", "own_mean", F.inline("history"))
        .groupBy("area", "years", "year")
        .agg(
            F.count("*").alias("entities"),
            F.sum("rate").alias("rate_sum"),
            F.sum(F.col("rate") - F.col("own_mean")).alias("excess"),
        )
    )
    equations = (
        pattern_totals.withColumn("other_year", F.explode("years"))
        .groupBy("area", "year", "other_year")
        .agg(
            F.sum(F.col("entities") / F.size("years")).alias("link"),
            *[F.sum(name).alias(name) for name in ("entities", "rate_sum", "excess")],
        )
    )
    return equations.groupBy("area").applyInPandas(_solve_area, _OUTPUT_SCHEMA)


def _solve_area(equations: pd.DataFrame) -> pd.DataFrame:
    """Solve one area's linear system, given one row per pair of years that share an entity."""
    year_stats = equations[equations.year == equations.other_year].sort_values("year")
    adjacency = (
        equations.pivot(index="year", columns="other_year", values="link")
        .fillna(0)
        .to_numpy()
    )
    laplacian = np.diag(year_stats.entities) - adjacency

    is_connected = np.linalg.matrix_power(adjacency > 0, len(year_stats))[0]
    free = np.flatnonzero(is_connected)[1:]
    effects = np.where(is_connected, 0.0, np.nan)
    effects[free] = np.linalg.solve(
        laplacian[np.ix_(free, free)], year_stats.excess.to_numpy()[free]
    )

    raw_mean = year_stats.rate_sum / year_stats.entities
    return year_stats[["area", "year", "entities"]].assign(
        raw_mean=raw_mean, adjusted_mean=raw_mean.iloc[0] + effects
    )


def _solve_iteratively(rates: DataFrame) -> DataFrame:
    year_stats = materialize(
        rates.groupBy(*_AREA_YEAR_KEY)
        .agg(F.count("*").alias("entities"), F.avg("rate").alias("raw_mean"))
        .join(_sum_entity_means_by_year(rates, "rate"), _AREA_YEAR_KEY)
        .withColumn("residual", F.expr("entities * raw_mean - sum_of_means"))
        .drop("sum_of_means")
    )
    effects = _estimate_year_effects(rates, year_stats)
    baselines = effects.groupBy("area").agg(
        F.min("year").alias("base_year"),
        F.expr("min_by(raw_mean - effect, year) AS level"),
    )
    flagged_years = _flag_connected_years(
        rates, effects.join(F.broadcast(baselines), "area")
    )
    adjusted_mean = F.expr("IF(linked = 1, level + effect, NULL) AS adjusted_mean")
    return flagged_years.select(*_AREA_YEAR_KEY, "entities", "raw_mean", adjusted_mean)


def _estimate_year_effects(rates: DataFrame, year_stats: DataFrame) -> DataFrame:
    """Add each year's ``effect``, identified up to a constant shared by connected years."""

    def compute_sum(df: DataFrame, expr: str) -> float:
        return df.selectExpr(f"sum({expr})").first()[0]

    squared_residual = "residual * residual / entities"
    tolerance = _RELATIVE_TOLERANCE**2 * compute_sum(rates, "rate * rate")
    year_stats = year_stats.withColumns(
        {"effect": F.lit(0.0), "direction": F.expr("residual / entities")}
    )
    error = compute_sum(year_stats, squared_residual)
    while error > tolerance:
        matvec = F.expr("entities * direction - sum_of_means")
        year_stats = _propagate_through_entities(
            rates, year_stats, "direction", change=matvec
        )
        step = error / compute_sum(year_stats, "direction * change")
        year_stats = year_stats.withColumn(
            "effect", F.col("effect") + step * F.col("direction")
        )
        year_stats = year_stats.withColumn(
            "residual", F.col("residual") - step * F.col("change")
        )
        previous_error = error
        error = compute_sum(year_stats, squared_residual)
        next_direction = F.expr("residual / entities") + error / previous_error * F.col(
            "direction"
        )
        year_stats = year_stats.withColumn("direction", next_direction)
    return year_stats


def _flag_connected_years(rates: DataFrame, year_stats: DataFrame) -> DataFrame:
    """Add ``linked``: 1 if the year is connected to ``base_year`` through shared entities."""
    year_stats = year_stats.withColumn("linked", F.expr("int(year = base_year)"))
    previous_count = 0
    while (count := year_stats.where("linked = 1").count()) > previous_count:
        is_connected = F.expr("int(sum_of_means > 0)")
        year_stats = _propagate_through_entities(
            rates, year_stats, "linked", linked=is_connected
        )
        previous_count = count
    return year_stats


def _propagate_through_entities(
    rates: DataFrame, year_stats: DataFrame, value_column: str, **output_columns: Column
) -> DataFrame:
    """Average a yearly value per entity, sum the means per year and derive ``output_columns``."""
    entity_values = balanced_join(
        rates.drop("rate"),
        year_stats.select(*_AREA_YEAR_KEY, value_column),
        _AREA_YEAR_KEY,
        "left",
    )
    with_sums = year_stats.join(
        _sum_entity_means_by_year(entity_values, value_column), _AREA_YEAR_KEY
    )
    return materialize(with_sums.withColumns(output_columns).drop("sum_of_means"))


def _sum_entity_means_by_year(rates: DataFrame, value_column: str) -> DataFrame:
    """Average ``value_column`` per entity and sum by area and year as ``sum_of_means``."""
    entity_means = rates.groupBy("entity_id").agg(F.avg(value_column).alias("own_mean"))
    with_means = balanced_join(
        rates.select(*_AREA_YEAR_KEY, "entity_id"), entity_means, ["entity_id"], "left"
    )
    return with_means.groupBy(*_AREA_YEAR_KEY).agg(
        F.sum("own_mean").alias("sum_of_means")
    )
