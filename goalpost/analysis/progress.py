"""Year-over-year changes in rates and targets.

Rows are aggregated to one per location and year before any window function, so a window partition
has at most one row per year, regardless of duplicates in the source.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalpost.functions.numbers import clamp
from goalpost.functions.scoring import classify_trend, period_change
from goalpost.operators.rows import complete_cases, filter_slice, location_column
from goalpost.vocabulary import (
    HORIZON_YEAR,
    MUNICIPAL_SEGMENT,
    RATE_RANGE,
    TARGET_COLUMNS,
    TableSpec,
)

# A linear fit needs at least this many points to give a meaningful trend.
MIN_TREND_YEARS = 3


def compute_yearly_rates(result: DataFrame) -> DataFrame:
    """Return the highest municipal ``rate`` within the valid range for each entity and year."""
    municipal = complete_cases(
        filter_slice(result, segment_code=MUNICIPAL_SEGMENT), "entity_id", "year"
    )
    return (
        municipal.filter(F.col("observed_rate").between(*RATE_RANGE))
        .groupBy("entity_id", "year")
        .agg(F.max("observed_rate").alias("rate"))
    )


def compute_year_over_year(rates: DataFrame) -> DataFrame:
    """Compare each yearly rate with the entity's previous rate, even across missing years."""
    year_window = Window.partitionBy("entity_id").orderBy("year")
    previous_rate = F.col("previous_rate")
    rate = F.col("rate")
    return rates.withColumns(
        {
            "previous_year": F.lag("year").over(year_window),
            "previous_rate": F.lag("rate").over(year_window),
        }
    ).withColumns(
        {
            "rate_change": period_change(previous_rate, rate),
            "trend": classify_trend(previous_rate, rate),
        }
    )


def required_pace(rates: DataFrame, target: DataFrame) -> DataFrame:
    """Compare the points per year each entity needs to hit its final target with its past pace."""
    target_column = TARGET_COLUMNS[HORIZON_YEAR]
    rate_change = F.max_by("rate", "year") - F.min_by("rate", "year")
    progress_to_date = (
        rates.filter(F.col("year") < HORIZON_YEAR)
        .groupBy("entity_id")
        .agg(
            F.max("year").alias("latest_year"),
            F.max_by("rate", "year").alias("latest_rate"),
            F.try_divide(
                rate_change, F.max("year").cast("double") - F.min("year")
            ).alias("past_pace"),
        )
    )
    latest_target = (
        complete_cases(
            filter_slice(target, segment_code=MUNICIPAL_SEGMENT), "year", target_column
        )
        .groupBy("entity_id")
        .agg(F.max(F.struct("year", target_column))[target_column].alias(target_column))
    )
    pace_to_target = (F.col(target_column) - F.col("latest_rate")) / (
        float(HORIZON_YEAR) - F.col("latest_year")
    )
    outlook = (
        F.when(F.isnull(target_column), "no_target")
        .when(F.col("required_pace") == 0, "reached")
        .when(F.isnull("past_pace"), "unknown")
        .when(F.col("past_pace") >= F.col("required_pace"), "on_track")
        .otherwise("off_track")
    )
    return (
        progress_to_date.join(latest_target, "entity_id", "left")
        .withColumn(
            "required_pace", F.when(pace_to_target <= 0, 0.0).otherwise(pace_to_target)
        )
        .withColumn("outlook", outlook)
    )


def project_trends(rates: DataFrame) -> DataFrame:
    """Fit a least-squares line per entity and extrapolate it to the final target year."""
    rate = F.col("rate")
    year = F.col("year").cast("double")
    slope = F.when(F.min(rate) == F.max(rate), 0.0).otherwise(F.regr_slope(rate, year))
    latest_fit = F.avg(rate) + slope * (F.max(year) - F.avg(year))
    projected = F.avg(rate) + slope * (HORIZON_YEAR - F.avg(year))
    return (
        rates.filter(year <= HORIZON_YEAR)
        .groupBy("entity_id")
        .agg(
            F.count("*").alias("years_used"),
            slope.alias("slope"),
            latest_fit.alias("latest_fit"),
            clamp(projected, *RATE_RANGE).alias(f"projected_{HORIZON_YEAR}"),
        )
        .filter(F.col("years_used") >= MIN_TREND_YEARS)
    )


def find_target_revisions(
    target: DataFrame, spec: TableSpec, segment: int
) -> DataFrame:
    """Find targets that differ from the value last published for the same target year."""
    yearly_targets = (
        filter_slice(target, segment_code=segment)
        .groupBy(location_column(spec), "year")
        .agg(*[F.max(name).alias(name) for name in TARGET_COLUMNS.values()])
        .transform(complete_cases, "place", "year")
    )
    stack_args = ", ".join(f"{year}L, {name}" for year, name in TARGET_COLUMNS.items())
    year_window = Window.partitionBy("place", "target_year").orderBy("year")
    return (
        # Repartition before unpivoting so the window does not shuffle seven times as many rows.
        yearly_targets.repartition("place")
        .selectExpr(
            "place",
            "year",
            f"stack({len(TARGET_COLUMNS)}, {stack_args}) AS (target_year, new_target)",
        )
        .transform(complete_cases, "new_target")
        .select(
            "place",
            "target_year",
            "year",
            F.lag("year").over(year_window).alias("previous_year"),
            F.lag("new_target").over(year_window).alias("old_target"),
            "new_target",
            (F.col("year") > F.col("target_year")).alias("retroactive"),
        )
        .filter("old_target != new_target")
    )
