"""Tests for approximate aggregates and outlier screening against brute-force results."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import product

import pytest

from goalpost.sources.exports import Exports
from goalpost.streaming.queries import approx_busiest_entities
from goalpost.updates import history, outliers, queries, traffic
from tests.awkward_exports import START_TIME
from tests.support import assert_same_rows, get_data_dir, create_df, collect_rows


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward):
    return awkward if request.param == "awkward" else get_data_dir(request.param)


def build_area_lookup(exports, column):
    return defaultdict(
        lambda: "unknown", collect_rows(exports.areas(), "area_code", column)
    )


def test_approx_distinct_counts_are_within_tolerance_for_groups_and_totals(
    spark, folder
):
    exports = Exports(spark, folder)
    regions = build_area_lookup(exports, "region")
    groups = defaultdict(list)
    for arrived_at, entity, event in collect_rows(
        exports.updates(), "arrived_at", "entity_id", "event_id"
    ):
        for key in product(
            [f"{arrived_at:%Y-%m}", "all"], [regions[entity[:2]], "all"]
        ):
            groups[key].append((entity, event))
    estimates = collect_rows(queries.approx_active_entities(spark, folder))
    assert sorted(row[:3] for row in estimates) == sorted(
        (*k, len(g)) for k, g in groups.items()
    )
    for period, region, _, *approx_counts in estimates:
        for estimate, values in zip(approx_counts, zip(*groups[period, region])):
            assert estimate == pytest.approx(len(set(values)), rel=0.03)


def test_approx_percentiles_are_input_values_within_one_percent_rank_error(
    spark, folder
):
    exports = Exports(spark, folder)
    areas = build_area_lookup(exports, "area")
    groups = defaultdict(list)
    for year, entity, rate in collect_rows(
        exports.updates(), "year", "entity_id", "rate"
    ):
        groups[year, areas[entity[:2]]].append(rate)
    estimates = collect_rows(queries.approx_rate_quantiles(spark, folder))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(g) for key, g in groups.items()
    }
    for year, area, count, *percentile_values in estimates:
        rates = groups[year, area]
        for percentile, estimate in zip(traffic.RATE_PERCENTILES, percentile_values):
            assert estimate in rates
            assert (
                sum(rate < estimate for rate in rates) <= (percentile + 1) / 100 * count
            )
            assert (
                sum(rate <= estimate for rate in rates)
                >= (percentile - 1) / 100 * count
            )


def reference_sigma_clip(rates):
    remaining, passes = list(map(Fraction, rates)), 0
    while True:
        mean = sum(remaining) / len(remaining)
        squared_threshold = (
            Fraction(49, 4)
            * sum((rate - mean) ** 2 for rate in remaining)
            / len(remaining)
        )
        inliers = [
            rate for rate in remaining if (rate - mean) ** 2 <= squared_threshold
        ]
        if len(inliers) == len(remaining):
            stats = map(float, (mean, min(remaining), max(remaining)))
            return len(rates), passes, len(rates) - len(remaining), *stats
        remaining, passes = inliers, passes + 1


@pytest.mark.parametrize("max_rates_in_a_row", [outliers.MAX_RATES_PER_ROW, 10, 0])
def test_outlier_screen_matches_exact_arithmetic(spark, max_rates_in_a_row):
    rng = random.Random(3)
    groups = {
        "single": [0.1],
        "equal": [33.3] * 70,
        "at the limit": [40.0] * 49 + [47.0] * 4,
        "just beyond": [40.0] * 50 + [47.0] * 4,
        "peeled": [50.1] * 30 + [50.2, 51.0, 56.0, 100.0],
        "noisy": [rng.gauss(60, 1) for _ in range(300)]
        + [0.0, 100.0, 75.0, 52.0, 66.0],
    }
    rows = [
        (entity, 2028, 3, rate) for entity, rates in groups.items() for rate in rates
    ]
    ignored_rows = [
        ("equal", None, 3, 1.0),
        ("equal", 2028, 2, 1.0),
        ("equal", 2028, None, 1.0),
    ]
    schema = "entity_id string, year bigint, segment_code bigint, rate double"
    assert_same_rows(
        outliers.screen_outliers(
            create_df(spark, schema, rows + ignored_rows), max_rates_in_a_row
        ),
        [
            (entity, 2028, *reference_sigma_clip(rates))
            for entity, rates in groups.items()
        ],
    )


def test_as_of_returns_one_version_per_started_series(spark, awkward):
    versions_df = queries.indicator_history(spark, awkward)
    key_columns = ["entity_id", "year", "segment_code"]
    started_df = (
        versions_df.filter(versions_df.valid_from <= START_TIME)
        .select(*key_columns)
        .distinct()
    )
    assert_same_rows(
        history.as_of(versions_df, START_TIME).select(*key_columns),
        collect_rows(started_df),
    )
    assert not started_df.isEmpty()


def test_outlier_screen_covers_all_stored_municipal_series(spark, awkward):
    updates_df = (
        Exports(spark, awkward)
        .updates()
        .filter("segment_code = 3 AND year IS NOT NULL")
    )
    series = defaultdict(list)
    for *key, rate in collect_rows(updates_df, "entity_id", "year", "rate"):
        series[*key].append(rate)
    expected = [(*key, *reference_sigma_clip(rates)) for key, rates in series.items()]
    assert_same_rows(queries.update_outlier_screen(spark, awkward), expected)


def test_approx_busiest_entities_reports_heavy_hitters_within_error_bounds(
    spark, folder
):
    counts = dict(
        collect_rows(Exports(spark, folder).updates().groupBy("entity_id").count())
    )
    total = sum(counts.values())
    estimates = dict(
        collect_rows(approx_busiest_entities(spark, folder).drop("total_updates"))
    )
    assert {
        entity for entity, count in counts.items() if count >= total / 100
    } <= estimates.keys()
    for entity, estimate in estimates.items():
        assert (
            counts[entity] >= total / 200
            and abs(estimate - counts[entity]) <= total / 400
        )
