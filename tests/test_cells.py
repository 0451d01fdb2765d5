"""Tests for parsing and normalizing cell values. The malformed values are synthetic."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from goalpost.functions import cells
from tests.support import create_df, collect_rows


def apply_rule(spark, rule, raw_values):
    df = create_df(spark, "`a.b` string", [(text,) for text in raw_values])
    return [value for (value,) in collect_rows(df.select(rule("a.b")))]


def check(spark, rule, expected):
    assert dict(zip(expected, apply_rule(spark, rule, expected))) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_finite_ascii_decimals(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        "55.3": 55.3,
        " 1e2\xa0": 100.0,
        "+5.": 5.0,
        "-.5": -0.5,
        "007": 7.0,
        "1E-2": 0.01,
    }
    invalid = [
        None,
        "",
        ".",
        "1,5",
        "5d",
        "5f",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "9" * 400,
        "１",
    ]
    invalid += ["1.2.3", "\x015", "5 5"]
    check(spark, cells.parse_number, valid | dict.fromkeys(invalid))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_whole_number_accepts_only_64_bit_integers(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {"2023": 2023, "2023.0": 2023, "02023\n": 2023, "2.023e3": 2023, "-4": -4}
    boundaries = {
        str(2**62): 2**62,
        str(-(2**63)): -(2**63),
        str(2**63 - 1): None,
        "1e30": None,
    }
    invalid = dict.fromkeys([None, "2.5", "20x4", "2º", "1e999"])
    check(spark, cells.parse_whole_number, valid | boundaries | invalid)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text("0123456789.+-eEd, \t\xa0", max_size=6), min_size=50, max_size=200)
)
def test_parse_number_matches_python_reference(spark, raw_values):
    def reference_parse(text):
        is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip())
        return float(text) if is_number and math.isfinite(float(text)) else None

    assert apply_rule(spark, cells.parse_number, raw_values) == list(
        map(reference_parse, raw_values)
    )


def test_pad_identifier_zero_pads_after_sign_without_truncating(spark):
    ids = ["123", "", "-12", "+12", "-", "1234567", "12345678", "12é"]
    assert apply_rule(spark, cells.pad_identifier, [*ids, None]) == [
        *(i.zfill(7) for i in ids),
        None,
    ]


def test_null_if_missing_requires_exact_marker_match(spark):
    unchanged = {text: text for text in (" NA", "na", "none", "-", " ", "n/d")}
    check(
        spark, cells.null_if_missing, dict.fromkeys(cells.MISSING_MARKERS) | unchanged
    )
    check(spark, lambda name: cells.null_if_missing(name, ()), {"NA": "NA"})
    check(
        spark,
        lambda name: cells.null_if_missing(name, ["it's\\"]),
        {"it's\\": None, "": ""},
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {f"{cells.WHITESPACE}a b{cells.WHITESPACE}": "a b", "\xa0": "", "à": "à"}
    check(spark, lambda name: cells.strip(cells.sql_name(name)), expected)


def test_normalize_label_uppercases_unicode_text(spark):
    check(
        spark, cells.normalize_label, {"ez": "EZ", "çã": "ÇÃ", "a1": "A1", None: None}
    )
