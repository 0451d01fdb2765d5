"""Tests that data quality checks pass on boundary values and fail on injected violations."""

import pytest
from pyspark.sql import functions as F

from goalpost.quality.checks import check_rows
from goalpost.quality.report import REPORT_TABLE, quality_report, quality_verdict
from goalpost.quality.suite import default_suite
from goalpost.vocabulary import SILVER_TABLES
from tests.support import collect_rows

CHECKS_BY_NAME = {check.test: check for check in default_suite(entity_ceiling=4)}

# (check name, table, column to override, passing SQL expression, failing SQL expression)
VIOLATION_CASES = [
    ("id_length", "entity_result", "entity_id", "'123456x'", "'12345678'"),
    ("id_digits", "entity_result", "entity_id", "'12345678'", "'12３4567'"),
    ("known_segments", "entity_result", "segment_code", "0", "-1"),
    ("entities_have_target", "entity_integrated", "has_target", "true", "year > 2023"),
    (
        "area_result_coverage",
        "area_result",
        "area",
        "lower(area)",
        "nullif(area, 'SP')",
    ),
    ("area_target_coverage", "area_target", "area", "area || 'x'", "area || year"),
    (
        "public_between_parts",
        "entity_result",
        "observed_rate",
        "decode(segment_code, 2, 40D, 3, 60D, 60.005D)",
        "decode(segment_code, 2, 40D, 3, 60D, 60.02D)",
    ),
    (
        "reference_matches_result",
        "entity_target",
        "reference_rate",
        "IF(year = 2024, NULL, reference_rate + 0.05)",
        "reference_rate + 0.07",
    ),
    ("entity_result.rate_range", "entity_result", "observed_rate", "100D", "100.01D"),
    ("entity_result.score_range", "entity_result", "mean_score", "500D", "499.9D"),
    ("area_result.rate_range", "area_result", "observed_rate", "0D", "-0.01D"),
    ("area_result.score_range", "area_result", "mean_score", "double(NULL)", "1000.1D"),
    ("entity_ceiling", "entity_result", "entity_id", "entity_id", "entity_id || year"),
    ("comparable_exists", "entity_integrated", "status", "'below'", "'no_target'"),
    ("attainment_plausible", "entity_integrated", "status", "status", "'met'"),
    ("gap_correct", "entity_integrated", "gap", "gap + 0.01", "gap + 0.02"),
    ("all_classified", "entity_integrated", "status", "'no_target'", "'unclassified'"),
]


def run_checks(tables, check_names):
    return dict(
        collect_rows(
            quality_report(tables, [CHECKS_BY_NAME[name] for name in check_names]),
            "test",
            "passed",
        )
    )


def changed(lake, table_name, **values):
    tables = lake.silver_tables()
    tables[table_name] = tables[table_name].withColumns(
        {name: F.expr(sql) for name, sql in values.items()}
    )
    return tables


@pytest.mark.parametrize("planted", VIOLATION_CASES, ids=lambda case: case[0])
def test_check_passes_at_boundary_and_fails_on_violation(published, planted):
    check_name, table_name, column, passing_sql, failing_sql = planted
    assert run_checks(
        changed(published, table_name, **{column: passing_sql}), [check_name]
    ) == {check_name: True}
    assert run_checks(
        changed(published, table_name, **{column: failing_sql}), [check_name]
    ) == {check_name: False}


def test_duplicate_null_rows_fail_all_unique_and_not_null_checks(published):
    tables = published.silver_tables()
    null_rows_df = published.spark.range(2)
    tables_with_nulls = {
        name: tables[name].unionByName(null_rows_df, True) for name in SILVER_TABLES
    }
    check_names = [
        name for name in CHECKS_BY_NAME if name.endswith((".unique", ".not_null"))
    ]
    assert run_checks(tables_with_nulls, check_names) == dict.fromkeys(
        check_names, False
    )
    untested_checks = (
        CHECKS_BY_NAME.keys() - check_names - {case[0] for case in VIOLATION_CASES}
    )
    assert untested_checks == {"entity_result.level_0.null_share"}


def test_stored_report_is_numbered_in_suite_order(published):
    report_df = published.report(REPORT_TABLE).read()
    assert sorted(collect_rows(report_df, "check_no", "test")) == list(
        enumerate(CHECKS_BY_NAME, start=1)
    )
    assert collect_rows(quality_verdict(report_df)) == [(41, 41, 0, 0, True)]


def test_inapplicable_checks_are_skipped_without_numbering_gaps(published):
    tables = changed(published, "entity_integrated", status="'no_target'")
    tables["entity_result"] = tables["entity_result"].filter("segment_code != 2")
    custom_check = check_rows(
        "second_grade", "entity_result", "grade != 2", "aren't 100% second grade"
    )
    checks = [
        CHECKS_BY_NAME["public_between_parts"],
        CHECKS_BY_NAME["attainment_plausible"],
        custom_check,
    ]
    assert collect_rows(
        quality_report(tables, checks), "check_no", "test", "detail"
    ) == [(1, "second_grade", "0 of 24 rows aren't 100% second grade")]


def test_details_list_missing_areas_and_count_orphaned_entities(published):
    tables = changed(published, "entity_integrated", has_target="entity_id > '2'")
    tables["area_result"] = tables["area_result"].filter("area NOT IN ('RR', 'DF')")
    checks = [
        CHECKS_BY_NAME["area_result_coverage"],
        CHECKS_BY_NAME["entities_have_target"],
    ]
    coverage_detail, orphan_detail = (
        detail for (detail,) in collect_rows(quality_report(tables, checks), "detail")
    )
    assert "25 of 27" in coverage_detail and "[DF, RR]" in coverage_detail
    assert orphan_detail.startswith("6 rows of 2 distinct")
