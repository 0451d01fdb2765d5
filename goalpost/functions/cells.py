"""Functions for parsing and cleaning string columns.

Each takes a column name and is passed to Spark as a single SQL expression, which keeps plan
construction fast for wide tables. Invalid input returns null instead of raising an error.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from goalpost.vocabulary import ENTITY_ID_WIDTH

# Strings that spreadsheets and statistics tools export for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Spark's built-in cast is too lenient: it also accepts '5d', '0x1p3' and 'Infinity'.
_NUMBER_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def sql_name(name: str) -> str:
    """Quote a column name so that dots and spaces in a header are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | int) -> str:
    """Format a string or an integer as a SQL literal."""
    if isinstance(value, int):
        return f"{value}L"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_if_missing(name: str, markers: Iterable[str] = MISSING_MARKERS) -> Column:
    """Replace values that exactly match a marker with null. Values are not trimmed first."""
    column_sql = sql_name(name)
    markers_sql = ", ".join(map(sql_literal, markers))
    return F.expr(
        f"IF({column_sql} IN ({markers_sql}), NULL, {column_sql})"
        if markers_sql
        else column_sql
    )


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes plain spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def parse_number(name: str) -> Column:
    """Parse a finite ASCII decimal, with optional whitespace, sign and exponent, as a double."""
    column_sql = sql_name(name)
    # Fast path: nearly all values contain only digits and dots and skip the full regex. Values
    # without a digit skip the cast, which is slow when it fails.
    needs_extraction = rf"{column_sql} NOT RLIKE r'\A[0-9.]++\z'"
    extracted = (
        f"IF({column_sql} RLIKE '[0-9]', {_extract_number_sql(column_sql)}, NULL)"
    )
    value = f"try_cast(IF({needs_extraction}, {extracted}, {column_sql}) AS DOUBLE)"
    # Zero times infinity is NaN, so overflows become null. Using the value twice also makes codegen
    # emit it as a separate method; inlined, a wide table's code would be too long for the JVM.
    return F.expr(f"nanvl({value} + 0 * {value}, NULL)")


def parse_whole_number(name: str) -> Column:
    """Parse a number whose nearest double is a 64-bit integer, e.g. '2023.0' but not '2.5'."""
    column_sql = sql_name(name)
    value = f"try_cast({_extract_number_sql(column_sql)} AS DOUBLE)"
    # The cast clamps 2**63 to the maximum BIGINT; adding one makes that case overflow to null.
    return F.expr(
        rf"""CASE WHEN {column_sql} RLIKE r'\A[0-9]{{1,15}}+\z' THEN try_cast({column_sql} AS BIGINT)
                  WHEN {value} % 1 = 0 THEN try_add(try_cast({value} AS BIGINT), 1) - 1
             END"""
    )


def _extract_number_sql(column_sql: str) -> str:
    return f"regexp_extract({column_sql}, r'{_NUMBER_PATTERN}', 1)"


def pad_identifier(name: str, width: int = ENTITY_ID_WIDTH) -> Column:
    """Restore an id's leading zeros, after any sign. Unlike ``lpad``, this never truncates."""
    column_sql = sql_name(name)
    return F.expr(f"""CASE WHEN length({column_sql}) >= {width} THEN {column_sql}
                 WHEN left({column_sql}, 1) IN ('+', '-')
                     THEN left({column_sql}, 1) || lpad(substr({column_sql}, 2), {width - 1}, '0')
                 ELSE lpad({column_sql}, {width}, '0')
            END""")


def is_entity_id(text: Column) -> Column:
    """Check whether the text is exactly seven ASCII digits."""
    return text.rlike(rf"\A[0-9]{{{ENTITY_ID_WIDTH}}}\z")


def normalize_label(name: str) -> Column:
    """Convert an abbreviation to uppercase.

    ASCII labels bypass ``upper``, whose Unicode tables take seconds to load on each executor.
    """
    column_sql = sql_name(name)
    letters = "abcdefghijklmnopqrstuvwxyz"
    ascii_upper = f"translate({column_sql}, '{letters}', '{letters.upper()}')"
    return F.expr(
        f"IF(length({column_sql}) = octet_length({column_sql}), {ascii_upper}, upper({column_sql}))"
    )


def map_column_values(name: str, mapping: Mapping, default: str | int) -> Column:
    """Map values by exact match, returning ``default`` for null and unmapped values."""
    entries = ", ".join(
        sql_literal(part) for entry in mapping.items() for part in entry
    )
    lookup_sql = f"try_element_at(map({entries}), {sql_name(name)})"
    return F.expr(f"coalesce({lookup_sql}, {sql_literal(default)})")
