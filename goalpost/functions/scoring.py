"""Column expressions for scoring results: target, gap, status, performance band and trend."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from goalpost.functions.numbers import percentage, round_half_away, round_half_even
from goalpost.vocabulary import (
    FIRST_TARGET_YEAR,
    HORIZON_YEAR,
    LITERACY_CUTOFF,
    TARGET_COLUMNS,
)

MET = "met"
BELOW = "below"
UNCLASSIFIED = "unclassified"
INCOMPARABLE_STATUSES = (
    "no_target",
    "before_trajectory",
    "year_target_missing",
    UNCLASSIFIED,
)

# Performance bands from best to worst, and the minimum gap for each band except the last.
PERFORMANCE_BANDS = ("far_above", "above", "slightly_below", "below", "far_below")
BAND_THRESHOLDS = (10.0, 0.0, -10.0, -25.0)


def target_for_year(columns: Iterable[str] = TARGET_COLUMNS.values()) -> Column:
    """Return the target for each row's ``year``; null if its column is not in ``columns``."""
    available = set(columns)
    cases = [
        f"WHEN {year} THEN {name}"
        for year, name in TARGET_COLUMNS.items()
        if name in available
    ]
    return F.expr(f"CASE year {' '.join(cases)} END" if cases else "double(NULL)")


def gap_to_target(observed: Column, target: Column) -> Column:
    """Return the points above (positive) or below (negative) the target, to two decimals."""
    return round_half_even(observed - target)


def classify_status(first_year: int = FIRST_TARGET_YEAR) -> Column:
    """Derive a row's status from ``has_target``, ``year``, ``year_target`` and ``gap``.

    The three missing-target cases get separate statuses because each needs a different follow-up.
    """
    return F.expr(f"""CASE WHEN NOT has_target THEN 'no_target'
                 WHEN year < {first_year} THEN 'before_trajectory'
                 WHEN year >= {first_year} AND year_target IS NULL THEN 'year_target_missing'
                 WHEN gap >= 0 THEN '{MET}'
                 WHEN gap < 0 THEN '{BELOW}'
                 ELSE '{UNCLASSIFIED}'
            END""")


def is_comparable() -> Column:
    """Check whether ``status`` indicates that the row could be compared with its target."""
    return F.col("status").isin(MET, BELOW)


def is_target_met() -> Column:
    """Check whether ``status`` indicates that the row met its target."""
    return F.col("status") == MET


def attainment_rate() -> Column:
    """Aggregate the percentage of comparable rows that met their target; null if none compare."""
    return percentage(F.count_if(is_target_met()), F.count_if(is_comparable()))


def classify_gap(gap: Column, thresholds: Sequence[float] = BAND_THRESHOLDS) -> Column:
    """Map a non-null gap to its performance band."""
    cases = [
        F.when(gap >= threshold, band)
        for band, threshold in zip(PERFORMANCE_BANDS, thresholds)
    ]
    return F.coalesce(*cases, F.lit(PERFORMANCE_BANDS[-1]))


def performance_band(thresholds: Sequence[float] = BAND_THRESHOLDS) -> Column:
    """Return the band for ``gap`` if ``status`` is comparable, otherwise 'not_comparable'."""
    return F.when(is_comparable(), classify_gap(F.col("gap"), thresholds)).otherwise(
        "not_comparable"
    )


def distance_to_final_target(observed: Column, year: int = HORIZON_YEAR) -> Column:
    """Return the points remaining to the final target; negative once it is exceeded."""
    return round_half_away(F.col(TARGET_COLUMNS[year]) - observed)


def cutoff_flag(score: Column, cutoff: float = LITERACY_CUTOFF) -> Column:
    """Check whether a mean score meets the literacy cutoff; null for a null score."""
    return score >= cutoff


def period_change(before: Column, after: Column) -> Column:
    """Return the change between two periods, rounded to two decimals."""
    return round_half_away(after - before)


def classify_trend(before: Column, after: Column) -> Column:
    """Classify the direction of the unrounded change; 'incomplete' if either value is null."""
    return (
        F.when(after > before, "improved")
        .when(after < before, "worsened")
        .when(after == before, "stable")
        .otherwise("incomplete")
    )
