"""The 41 data quality checks run on the silver layer before the marts are published."""

from dataclasses import replace

from goalpost.functions.scoring import BELOW, MET, UNCLASSIFIED
from goalpost.quality import checks
from goalpost.quality.checks import Check
from goalpost.vocabulary import (
    AREA_COUNT,
    MAX_ENTITY_COUNT,
    ENTITY_ID_WIDTH,
    INTEGRATED_LEVELS,
    RATE_RANGE,
    SCORE_RANGE,
    SOURCES,
    UNKNOWN_SEGMENT,
)

# Proficiency levels were first published for 2024.
YEAR_WITHOUT_LEVELS = 2023

# Gaps are stored to two decimal places.
GAP_TOLERANCE = 0.011


def default_suite(
    entity_ceiling: int = MAX_ENTITY_COUNT, area_count: int = AREA_COUNT
) -> list[Check]:
    """Build all checks in report order for the given maximum entity count and number of areas."""
    categories = {
        "duplicates": duplicate_checks(),
        "nulls": null_checks(),
        "keys": key_checks(),
        "consistency": consistency_checks(area_count),
        "domains": domain_checks(entity_ceiling),
        "invariants": invariant_checks(),
    }
    return [
        replace(check, category=name)
        for name, group in categories.items()
        for check in group
    ]


def duplicate_checks() -> list[Check]:
    """Build a natural key uniqueness check for each of the seven silver tables."""
    keys = {name: spec.key for name, spec in SOURCES.items()}
    keys |= {name: level.target.key for name, level in INTEGRATED_LEVELS.items()}
    return [checks.check_unique(table, key) for table, key in keys.items()]


def null_checks() -> list[Check]:
    """Build not-null checks for required columns. Missing proficiency levels are only reported."""
    required = [
        (spec.name, column) for spec in SOURCES.values() for column in spec.required
    ]
    return [
        *(checks.check_not_null(table, column) for table, column in required),
        checks.report_null_share("entity_result", "level_0", YEAR_WITHOUT_LEVELS),
    ]


def key_checks() -> list[Check]:
    """Build checks for malformed entity ids, unknown segments and results without a target."""
    table = "entity_result"
    return [
        checks.check_length("id_length", table, "entity_id", ENTITY_ID_WIDTH),
        checks.check_digits("id_digits", table, "entity_id"),
        checks.check_known_codes(
            "known_segments", table, "segment_code", UNKNOWN_SEGMENT
        ),
        checks.check_orphans(
            "entities_have_target",
            "entity_integrated",
            matched="has_target",
            key="entity_id",
        ),
    ]


def consistency_checks(area_count: int = AREA_COUNT) -> list[Check]:
    """Build checks for area coverage and cross-table consistency."""
    return [
        checks.check_coverage(
            "area_result_coverage",
            "area_presence",
            "area",
            has="result",
            expected=area_count,
        ),
        checks.check_distinct_equals(
            "area_target_coverage", "area_target", "area", area_count
        ),
        checks.check_pooled_rate_bounds("public_between_parts", "segment_rates"),
        checks.check_reconciles("reference_matches_result", "rate_pairs"),
    ]


def domain_checks(entity_ceiling: int = MAX_ENTITY_COUNT) -> list[Check]:
    """Build range checks for rates, scores and the entity count."""
    metrics = (
        ("rate", "observed_rate", RATE_RANGE),
        ("score", "mean_score", SCORE_RANGE),
    )
    range_checks = [
        checks.check_range(f"{table}.{metric}_range", table, column, bounds)
        for table in ("entity_result", "area_result")
        for metric, column, bounds in metrics
    ]
    cardinality_check = checks.check_distinct_at_most(
        "entity_ceiling", "entity_result", "entity_id", entity_ceiling
    )
    return [*range_checks, cardinality_check]


def invariant_checks() -> list[Check]:
    """Build checks that target comparisons exist, are plausible and are calculated correctly."""
    table = "entity_integrated"
    is_comparable = f"status IN ('{MET}', '{BELOW}')"
    gap_formula = "observed_rate - year_target"
    return [
        checks.check_exists("comparable_exists", table, is_comparable),
        checks.check_share_plausible(
            "attainment_plausible", table, f"status = '{MET}'", is_comparable
        ),
        checks.check_derived("gap_correct", table, "gap", gap_formula, GAP_TOLERANCE),
        checks.check_classified("all_classified", table, "status", UNCLASSIFIED),
    ]
