"""Update traffic metrics: lateness, out-of-order arrivals, active entities and rate percentiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalpost.functions import clock
from goalpost.operators.joins import label_territories
from goalpost.operators.series import OrderedSeries, max_preceding
from goalpost.vocabulary import ALL

RATE_PERCENTILES = (5, 25, 50, 75, 95)

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def daily_lateness(updates: DataFrame) -> DataFrame:
    """Count duplicate, undated, early, late and out-of-order updates per UTC arrival day."""
    arrival_day = clock.utc_day("arrived_at").alias("arrival_day")
    new_events = (
        updates.select("event_id", "arrival_no", arrival_day)
        .groupBy("event_id")
        .agg(F.min_by("arrival_day", "arrival_no").alias("arrival_day"))
        .groupBy("arrival_day")
        .agg(F.count("*").alias("new_events"))
    )
    published_at = F.col("published_at")
    delay = clock.micros_between(published_at, "arrived_at")
    metric_conditions = {
        "undated": published_at.isNull(),
        "early": delay < 0,
        "over_hour": delay > clock.MICROS_PER_HOUR,
        "over_day": delay > clock.MICROS_PER_DAY,
        "out_of_order": published_at < F.col("newest_so_far"),
    }
    daily_metrics = (
        OrderedSeries(updates, ["entity_id"], ["arrival_no"])
        .scan(updates, newest_so_far=max_preceding(published_at))
        .groupBy(arrival_day)
        .agg(
            F.count("*").alias("updates"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            ],
            clock.floor_to_units(F.max(delay), clock.MICROS_PER_SECOND).alias(
                "max_delay_seconds"
            ),
        )
    )
    return daily_metrics.join(new_events, "arrival_day", "left").selectExpr(
        "arrival_day",
        "updates",
        "updates - coalesce(new_events, 0) AS resent",
        *metric_conditions,
        "max_delay_seconds",
    )


def estimate_active_entities(updates: DataFrame, areas: DataFrame) -> DataFrame:
    """Estimate distinct entities and events per month and region, with totals under 'all'.

    Each row feeds one pair of HLL sketches. Totals union the sketches to avoid double counting.
    """
    period = F.substring(clock.utc_day("arrived_at").cast("string"), 1, len("YYYY-MM"))
    sketch_columns = {"entities_estimate": "entity_id", "events_estimate": "event_id"}
    return (
        label_territories(updates, areas)
        .groupBy(period.alias("period"), "region")
        .agg(
            F.count("*").alias("updates"),
            *[
                F.hll_sketch_agg(F.xxhash64(column), SKETCH_BITS).alias(name)
                for name, column in sketch_columns.items()
            ],
        )
        .cube("period", "region")
        .agg(
            F.sum("updates").alias("updates"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ],
        )
        .fillna(ALL, ["period", "region"])
    )


def estimate_rate_percentiles(updates: DataFrame, areas: DataFrame) -> DataFrame:
    """Estimate rate percentiles per year and area. Each is an observed rate, not interpolated."""
    quantiles = [percentile / 100 for percentile in RATE_PERCENTILES]
    return (
        label_territories(updates, areas)
        .groupBy("year", "area")
        .agg(
            F.count("*").alias("updates"),
            F.percentile_approx("rate", quantiles, PERCENTILE_ACCURACY).alias("rates"),
        )
        .withColumns(
            {f"p{p:02d}": F.col("rates")[i] for i, p in enumerate(RATE_PERCENTILES)}
        )
        .drop("rates")
    )
