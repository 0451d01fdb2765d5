"""Entry points that run the models on a folder of Parquet exports (see ``sources.exports``)."""

from pyspark.sql import DataFrame, SparkSession

from goalpost.analysis.attainment import compute_yearly_gaps
from goalpost.analysis.progress import compute_yearly_rates
from goalpost.models import forecast, outlook, peers, risk, year_effects
from goalpost.operators.rows import filter_slice
from goalpost.plans.from_exports import load_silver
from goalpost.sources.exports import Exports
from goalpost.sources.lake import Lake
from goalpost.vocabulary import FIRST_TARGET_YEAR

# Excluded from training and used to evaluate the predictive models.
HELD_OUT_YEAR = 2028


def adjusted_year_effects(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each area's yearly mean rate, raw and adjusted for which entities reported."""
    rates = compute_yearly_rates(load_silver(spark, export_dir)["entity_result"])
    return year_effects.adjust_year_means(rates, Exports(spark, export_dir).areas())


def band_outlook_2030(spark: SparkSession, export_dir: str) -> DataFrame:
    """Project 2030 entity counts per area and band, assuming past transition rates continue."""
    silver = load_silver(spark, export_dir)
    gaps = compute_yearly_gaps(silver["entity_result"], silver["entity_target"])
    return outlook.project_bands(gaps, Exports(spark, export_dir).areas())


def miss_target_risk(spark: SparkSession, export_dir: str) -> DataFrame:
    """Predict each entity's probability of missing its 2028 target from earlier years."""
    silver = load_silver(spark, export_dir)
    areas = Exports(spark, export_dir).areas()
    gaps = compute_yearly_gaps(silver["entity_result"], silver["entity_target"])
    scored = risk.score_miss_risk(
        gaps, compute_yearly_rates(silver["entity_result"]), areas, HELD_OUT_YEAR
    )
    Lake.scratch(spark).store_report("risk_quality", risk.risk_quality(scored))
    return scored


def miss_target_risk_quality(spark: SparkSession, export_dir: str) -> DataFrame:
    """Evaluate the ranking and calibration of ``miss_target_risk`` on the held-out year."""
    return risk.risk_quality(miss_target_risk(spark, export_dir))


def next_year_rate_forecast(spark: SparkSession, export_dir: str) -> DataFrame:
    """Forecast each entity's 2028 rate from earlier years, with an 80% prediction interval."""
    rates = compute_yearly_rates(load_silver(spark, export_dir)["entity_result"])
    forecasts = forecast.forecast_rates(
        rates, Exports(spark, export_dir).areas(), HELD_OUT_YEAR
    )
    Lake.scratch(spark).store_report(
        "forecast_quality", forecast.forecast_quality(forecasts)
    )
    return forecasts


def rate_forecast_quality(spark: SparkSession, export_dir: str) -> DataFrame:
    """Evaluate the error and coverage of ``next_year_rate_forecast`` on the held-out year."""
    return forecast.forecast_quality(next_year_rate_forecast(spark, export_dir))
