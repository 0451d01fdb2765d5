"""Data quality check builders. Each check is a read-only SQL aggregate over a table."""

from collections.abc import Sequence
from dataclasses import dataclass

from goalpost.functions.cells import sql_literal

ERROR = "ERROR"
WARN = "WARN"


@dataclass(frozen=True)
class Check:
    """A check on one table. A failed ERROR blocks publication; a failed WARN is only reported.

    ``observed``, ``detail`` and ``applies`` are SQL aggregates, and ``passes`` is a predicate on
    the ``observed`` metric. Checks that do not apply are omitted from the report. ``distinct``
    lists the columns used in a distinct count, which form the check's shuffle key. Rows are
    weighted by their duplicate count in ``_copies``; see ``count_if_sql``.
    """

    test: str
    table: str
    observed: str
    detail: str
    passes: str = "observed = 0"
    severity: str = ERROR
    applies: str = "true"
    distinct: tuple[str, ...] = ()
    category: str = "custom"


def _format_detail_sql(template: str, *aggregates: str) -> str:
    return f"format_string({sql_literal(template)}, {', '.join(aggregates)})"


def count_if_sql(condition: str = "true") -> str:
    """Return a SQL aggregate that counts matching rows, weighted by ``_copies``."""
    return f"coalesce(sum(IF({condition}, _copies, 0)), 0)"


def check_rows(test: str, table: str, violation_sql: str, message: str) -> Check:
    """Check that no row matches ``violation_sql``. A null result is not a violation."""
    count = count_if_sql(violation_sql)
    detail = _format_detail_sql(
        "%d of %d rows %s", count, count_if_sql(), sql_literal(message)
    )
    return Check(test, table, count, detail)


def check_unique(table: str, key: Sequence[str]) -> Check:
    """Check that the key is unique, treating nulls as equal."""
    columns = ", ".join(key)
    duplicate_count = f"{count_if_sql()} - count(DISTINCT struct({columns}))"
    detail = _format_detail_sql(f"%d surplus rows by {columns}", duplicate_count)
    return Check(f"{table}.unique", table, duplicate_count, detail, distinct=tuple(key))


def check_not_null(table: str, column: str) -> Check:
    """Check that the column contains no nulls."""
    return check_rows(
        f"{table}.{column}.not_null", table, f"{column} IS NULL", f"lack {column}"
    )


def report_null_share(table: str, column: str, year: int) -> Check:
    """Report one year's null percentage for a column introduced later. Always passes."""
    row_count = count_if_sql(f"year = {year}")
    null_count = count_if_sql(f"year = {year} AND isnull({column})")
    null_pct = f"100 * try_divide({null_count}, {row_count})"
    detail = _format_detail_sql(
        f"percent of the %d rows of {year} without {column}", row_count
    )
    return Check(f"{table}.{column}.null_share", table, null_pct, detail, "true", WARN)


def check_length(test: str, table: str, column: str, length: int) -> Check:
    """Check that every value has exactly ``length`` characters."""
    message = f"have other than {length} characters in {column}"
    return check_rows(test, table, f"length({column}) != {length}", message)


def check_digits(test: str, table: str, column: str) -> Check:
    """Check that every value contains only ASCII digits."""
    return check_rows(
        test, table, f"{column} RLIKE '[^0-9]'", f"have a non-digit in {column}"
    )


def check_known_codes(test: str, table: str, column: str, sentinel: int) -> Check:
    """Check that no row has the sentinel code for unmapped values."""
    return check_rows(
        test, table, f"{column} = {sentinel}", f"have an unmapped {column}"
    )


def check_range(
    test: str, table: str, column: str, bounds: tuple[float, float]
) -> Check:
    """Check that every value is within ``bounds``, inclusive."""
    low, high = bounds
    message = f"have {column} outside {low:g} to {high:g}"
    return check_rows(test, table, f"{column} < {low} OR {column} > {high}", message)


def check_orphans(test: str, table: str, matched: str, key: str) -> Check:
    """Warn about rows whose ``matched`` flag is false and report their distinct key count."""
    row_count = count_if_sql(f"NOT {matched}")
    key_count = f"count(DISTINCT IF({matched}, NULL, {key}))"
    detail = _format_detail_sql(
        f"%d rows of %d distinct {key} values have no target", row_count, key_count
    )
    return Check(test, table, row_count, detail, severity=WARN, distinct=(key,))


def check_coverage(
    test: str, table: str, column: str, has: str, expected: int
) -> Check:
    """Warn unless ``has`` is true for exactly ``expected`` keys in ``key_presence_flags`` output."""
    covered_count = f"count(IF({has}, {column}, NULL))"
    missing_keys = (
        f"array_join(sort_array(collect_list(IF({has}, NULL, {column}))), ', ')"
    )
    detail = _format_detail_sql(
        f"%d of {expected} covered; no {has} for: [%s]", covered_count, missing_keys
    )
    return Check(test, table, covered_count, detail, f"observed = {expected}", WARN)


def check_distinct_equals(test: str, table: str, column: str, expected: int) -> Check:
    """Check that the column has exactly ``expected`` distinct non-null values."""
    return _check_distinct(test, table, column, f"= {expected}")


def check_distinct_at_most(test: str, table: str, column: str, max_count: int) -> Check:
    """Check that the column has at most ``max_count`` distinct non-null values."""
    return _check_distinct(test, table, column, f"<= {max_count}")


def _check_distinct(test: str, table: str, column: str, comparison: str) -> Check:
    count = f"count(DISTINCT {column})"
    detail = _format_detail_sql(
        f"%d distinct {column} values; expected {comparison}", count
    )
    return Check(
        test, table, count, detail, f"observed {comparison}", distinct=(column,)
    )


def check_pooled_rate_bounds(test: str, table: str) -> Check:
    """Check that each pooled rate in ``pivot_segments`` output is between its component rates.

    Skipped if any of the three segments has only null rates.
    """
    violation_count = "count_if(NOT coherent)"
    detail = _format_detail_sql(
        "%d of %d rows with all three rates disagree",
        violation_count,
        "count(coherent)",
    )
    applies = "least(count(rate_state), count(rate_municipal), count(rate_public)) > 0"
    return Check(test, table, violation_count, detail, applies=applies)


def check_reconciles(test: str, table: str) -> Check:
    """Warn about out-of-tolerance rate pairs, given ``count_pairs`` output for one tolerance."""
    divergent_count = "coalesce(sum(beyond), 0)"
    pair_count = "coalesce(sum(pairs), 0)"
    detail = _format_detail_sql(
        "%d of %d pairs differ by more than %s",
        divergent_count,
        pair_count,
        "max(tolerance)",
    )
    return Check(test, table, divergent_count, detail, severity=WARN)


def check_exists(test: str, table: str, condition: str) -> Check:
    """Check that at least one row matches the condition."""
    count = count_if_sql(condition)
    detail = _format_detail_sql("%d of %d rows qualify", count, count_if_sql())
    return Check(test, table, count, detail, "observed > 0")


def check_share_plausible(
    test: str, table: str, subset_filter: str, base_filter: str
) -> Check:
    """Check that the subset is over 0% and under 100% of the base rows. Skipped without base rows."""
    subset_count = count_if_sql(subset_filter)
    base_count = count_if_sql(base_filter)
    return Check(
        test,
        table,
        observed=f"try_divide(100 * double({subset_count}), {base_count})",
        detail=_format_detail_sql("%d of %d rows", subset_count, base_count),
        passes="observed > 0 AND observed < 100",
        applies=f"{base_count} > 0",
    )


def check_derived(
    test: str, table: str, column: str, formula: str, tolerance: float
) -> Check:
    """Check that a derived column matches its formula within ``tolerance``."""
    violation_sql = f"abs({formula} - {column}) > {tolerance}"
    return check_rows(
        test, table, violation_sql, f"have a {column} other than {formula}"
    )


def check_classified(test: str, table: str, column: str, placeholder: str) -> Check:
    """Check that no label is null or equal to the placeholder."""
    violation_sql = f"{column} IS NULL OR {column} = '{placeholder}'"
    return check_rows(test, table, violation_sql, f"have no {column}")
