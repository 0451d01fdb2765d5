"""Tests for rounding and result classification."""

from itertools import permutations

from datetime import date, datetime

import numpy as np
from pyspark.sql import functions as F

from goalpost.functions import clock, numbers, scoring
from goalpost.operators.integrate import judge
from goalpost.operators.marts import rank_within_year
from tests.support import assert_same_rows, create_df, collect_rows


def collect_column(df, expression):
    return [value for (value,) in collect_rows(df.select(expression))]


def test_half_even_and_half_away_rounding_match_numpy(spark):
    df = spark.range(-100_000, 100_001).select((F.col("id") / 1000).alias("x"))
    values = np.arange(-100_000, 100_001) / 1000
    expected_half_away = np.copysign(np.floor(np.abs(values * 100) + 0.5), values) / 100
    assert collect_column(df, numbers.round_half_even(F.col("x"))) == list(
        values.round(2)
    )
    assert collect_column(df, numbers.round_half_away(F.col("x"))) == list(
        expected_half_away
    )


def test_rounding_never_returns_negative_zero(spark):
    for round_fn in (numbers.round_half_even, numbers.round_half_away):
        assert repr(collect_column(spark.range(1), round_fn(F.lit(-0.004)))) == "[0.0]"


def compute_exact_means(spark, groups):
    df = create_df(
        spark, "name string, x double", [(n, x) for n, xs in groups.items() for x in xs]
    )
    return (
        numbers.exact_sums(df, ["name"], "x")
        .groupBy("name")
        .agg(numbers.exact_mean("x"))
    )


def test_exact_mean_rounds_the_decimal_mean(spark):
    groups = {
        "half": [1.0, 1.01],
        "minus": [-1.0, -1.01],
        "none": [None],
        "huge": [4e20, 0.0],
    }
    assert_same_rows(
        compute_exact_means(spark, groups),
        [("half", 1.01), ("minus", -1.01), ("none", None), ("huge", 2e20)],
    )


def test_exact_mean_avoids_catastrophic_cancellation_in_any_order(spark):
    orderings = [
        values for x in (1e13, 1e20, 1.7e308) for values in permutations([50.01, x, -x])
    ]
    means_df = compute_exact_means(spark, {str(values): values for values in orderings})
    assert_same_rows(means_df, [(str(values), 16.67) for values in orderings])


def test_status_uses_first_matching_rule(spark):
    cases = [
        (2023, False, 50.0, None, "no_target"),
        (2023, True, 50.0, None, "before_trajectory"),
        (2024, True, 50.0, None, "year_target_missing"),
        (2031, True, None, None, "year_target_missing"),
        (2024, True, 59.996, 60.0, "met"),
        (2024, True, 59.99, 60.0, "below"),
        (2024, True, None, 60.0, "unclassified"),
        (None, True, 50.0, None, "unclassified"),
    ]
    schema = "year bigint, has_target boolean, rate double, year_target double, expected string"
    classified_df = judge(create_df(spark, schema, cases), "rate")
    assert collect_column(classified_df, "status") == [case[-1] for case in cases]


def test_band_lower_bounds_are_inclusive(spark):
    gaps = [10.0, 9.99, 0.0, -10.0, -25.0, -25.01]
    df = create_df(
        spark, "status string, gap double", [*(("met", g) for g in gaps), ("x", 1.0)]
    )
    assert collect_column(df, scoring.performance_band()) == (
        "far_above above above slightly_below below far_below not_comparable".split()
    )


def test_target_for_year_is_null_without_matching_column(spark):
    years = [2023, 2024, 2025, 2030, 2031, None]
    schema = "year bigint, target_2024 double, target_2030 double"
    df = create_df(spark, schema, [(year, 60.0, 80.0) for year in years])
    targets = collect_column(df, scoring.target_for_year(df.columns))
    assert targets == [None, 60.0, None, 80.0, None, None]


def test_trend_uses_unrounded_change(spark):
    df = create_df(
        spark, "a double, b double", [(5.0, 5.001), (5.0, 4.0), (5.0, 5.0), (None, 5.0)]
    )
    rates = F.col("a"), F.col("b")
    assert collect_rows(
        df.select(scoring.period_change(*rates), scoring.classify_trend(*rates))
    ) == [
        (0.0, "improved"),
        (-1.0, "worsened"),
        (0.0, "stable"),
        (None, "incomplete"),
    ]


def test_ties_share_rank_and_nulls_rank_last(spark):
    df = create_df(
        spark, "year bigint, rate double", [(1, r) for r in (70.0, 70.0, 60.0, None)]
    )
    ranked_df = df.select("rate", rank_within_year("rate"))
    assert_same_rows(ranked_df, [(70.0, 1), (70.0, 1), (60.0, 3), (None, 4)])


def test_utc_day_and_month_truncate_before_and_after_epoch(spark):
    timestamps = [
        datetime(2028, 11, 30, 23, 59, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    df = create_df(spark, "at timestamp", [(timestamp,) for timestamp in timestamps])
    assert collect_rows(df.select(clock.utc_day("at"), clock.utc_month("at"))) == [
        (date(2028, 11, 30), date(2028, 11, 1)),
        (date(1969, 12, 31), date(1969, 12, 1)),
    ]
