"""Entry points for the update analyses on a folder of Parquet exports (see ``sources.exports``)."""

from pyspark.sql import DataFrame, SparkSession

from goalpost.sources.exports import Exports
from goalpost.updates import history, outliers, traffic


def indicator_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the version history of each reported rate for point-in-time lookups."""
    return history.build_rate_history(Exports(spark, folder).updates())


def revision_vs_measurement(spark: SparkSession, folder: str) -> DataFrame:
    """Match each revision to the measurement it corrects, with the correction's size and delay."""
    return history.match_revisions(Exports(spark, folder).updates())


def update_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily metrics for late, out-of-order and duplicate updates."""
    return traffic.daily_lateness(Exports(spark, folder).updates())


def approx_active_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct entity and event counts per month and region, with totals."""
    exports = Exports(spark, folder)
    return traffic.estimate_active_entities(exports.updates(), exports.areas())


def approx_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the reported rates per year and area."""
    exports = Exports(spark, folder)
    return traffic.estimate_rate_percentiles(exports.updates(), exports.areas())


def update_outlier_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a robust rate per entity and year by removing outliers from noisy updates."""
    return outliers.screen_outliers(Exports(spark, folder).updates())
