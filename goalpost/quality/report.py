"""Run a check suite in as few table scans as possible and compute the quality gate verdict."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalpost.functions.cells import sql_literal
from goalpost.operators.rows import copies, key_presence_flags, union_all
from goalpost.quality.checks import ERROR, WARN, Check
from goalpost.quality.reconciliation import count_municipal_pairs, pivot_segments
from goalpost.session import map_concurrently
from goalpost.sources.lake import Lake
from goalpost.sources.reports import create_report_df

log = logging.getLogger(__name__)

REPORT_TABLE = "quality"

# Derived tables that checks can reference like stored ones; each combines several tables or rows.
DERIVED_TABLES = {
    "area_presence": lambda silver: key_presence_flags(
        ["area"], result=silver["area_result"], target=silver["area_target"]
    ),
    "segment_rates": lambda silver: pivot_segments(silver["entity_result"]),
    "rate_pairs": lambda silver: count_municipal_pairs(
        silver["entity_target"], silver["entity_result"]
    ),
}

_OUTCOME_SCHEMA = """
    check_no int, category string, test string, severity string, passed boolean, observed double,
    detail string, applies boolean
"""

_VERDICT_COUNTS = {
    "checks": "count(*)",
    "passes": "count_if(passed)",
    "failed_warnings": f"count_if(NOT passed AND severity = '{WARN}')",
    "failed_errors": f"count_if(NOT passed AND severity = '{ERROR}')",
}

# Checks evaluated in a single aggregation, each paired with its index in the suite.
_Scan = tuple[tuple[int, Check], ...]


@dataclass(frozen=True)
class Verdict:
    """Summary of a suite run. Only failed ERROR checks block publication."""

    checks: int
    passes: int
    failed_warnings: int
    failed_errors: int

    @property
    def approved(self) -> bool:
        """Whether the marts may be published."""
        return self.failed_errors == 0


def quality_report(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per applicable check, numbered in order. Failed checks do not stop the run."""
    return _renumber_applicable_checks(
        union_all(
            _evaluate_scan(tables, scan) for scan in _group_checks_by_scan(checks)
        )
    )


def quality_verdict(report_df: DataFrame) -> DataFrame:
    """Return one row with the ``Verdict`` counts and an ``approved`` flag."""
    counts_df = report_df.selectExpr(
        *[f"{count_sql} AS {name}" for name, count_sql in _VERDICT_COUNTS.items()]
    )
    return counts_df.withColumn("approved", F.col("failed_errors") == 0)


def check_silver(lake: Lake, checks: Sequence[Check]) -> Verdict:
    """Check the stored silver tables, write the ``quality_report`` and return the verdict.

    Each scan runs as a separate job and returns one row per check, because Spark optimises a
    dozen small plans in half the time it takes to optimise their union.
    """
    tables = lake.silver_tables()
    outcomes_by_scan = map_concurrently(
        lake.spark,
        lambda scan: _evaluate_scan(tables, scan).collect(),
        _group_checks_by_scan(checks),
    )
    outcomes = sorted(
        outcome
        for scan_outcomes in outcomes_by_scan.values()
        for outcome in scan_outcomes
    )
    for outcome in outcomes:
        if outcome.applies and not outcome.passed:
            log.warning("%s %s: %s", outcome.severity, outcome.test, outcome.detail)

    report_df = create_report_df(
        lake.spark, [outcome.asDict() for outcome in outcomes], _OUTCOME_SCHEMA
    )
    metrics = {name: F.expr(count_sql) for name, count_sql in _VERDICT_COUNTS.items()}
    counts = lake.report(REPORT_TABLE).overwrite(
        _renumber_applicable_checks(report_df), **metrics
    )
    verdict = Verdict(**{name: counts[name] for name in metrics})
    log.log(logging.INFO if verdict.approved else logging.WARNING, "%s", verdict)
    return verdict


def _group_checks_by_scan(checks: Sequence[Check]) -> list[_Scan]:
    """Group the checks into one aggregation per table and distinct key.

    Multiple distinct keys in one aggregation would replicate every row per key. Checks without a
    distinct count are assigned to the scan with the shortest key, which shuffles the fewest rows.
    """
    scans = defaultdict(list)
    for check_no, check in enumerate(checks):
        distinct_keys = [
            other.distinct
            for other in checks
            if other.table == check.table and other.distinct
        ]
        key = check.distinct or min(distinct_keys, key=len, default=())
        scans[check.table, key].append((check_no, check))
    return list(map(tuple, scans.values()))


def _evaluate_scan(tables: Mapping[str, DataFrame], scan: _Scan) -> DataFrame:
    (name,) = {check.table for _, check in scan}
    df = DERIVED_TABLES[name](tables) if name in DERIVED_TABLES else tables[name]
    df = df.withColumn("_copies", copies(df))
    outcome_structs = ", ".join(
        f"""struct({check_no} AS check_no, {sql_literal(check.category)} AS category,
                   {sql_literal(check.test)} AS test, {sql_literal(check.severity)} AS severity,
                   double({check.observed}) AS observed, {check.detail} AS detail,
                   {check.applies} AS applies)""" for check_no, check in scan
    )
    when_clauses = " ".join(
        f"WHEN {check_no} THEN {check.passes}" for check_no, check in scan
    )
    metrics_df = df.selectExpr(f"array({outcome_structs}) AS outcomes").selectExpr(
        "inline(outcomes)"
    )
    return metrics_df.selectExpr(
        "check_no",
        "category",
        "test",
        "severity",
        f"coalesce(CASE check_no {when_clauses} END, false) AS passed",
        "observed",
        "detail",
        "applies",
    )


def _renumber_applicable_checks(outcomes_df: DataFrame) -> DataFrame:
    """Drop inapplicable checks and renumber the rest. The global window has one row per check."""
    check_no = F.row_number().over(Window.orderBy("check_no")).cast("bigint")
    return (
        outcomes_df.filter("applies").drop("applies").withColumn("check_no", check_no)
    )
