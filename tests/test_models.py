"""Tests for the models against brute-force references and on holdout years."""

import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from goalpost.analysis.attainment import compute_yearly_gaps
from goalpost.analysis.progress import compute_yearly_rates
from goalpost.models import forecast, peers, queries, risk, year_effects
from goalpost.plans.from_exports import load_silver
from tests.support import assert_same_rows, get_data_dir, create_df, collect_rows

RATE_SCHEMA = "entity_id string, year bigint, rate double"
GAP_SCHEMA = "entity_id string, year bigint, year_target double, gap double"
PROFILE_SCHEMA = "entity_id string, profile array<double>"


def brute_force_nearest_neighbors(points):
    for entity, profile in points:
        candidates = [
            (round(math.dist(profile, p), 12), e) for e, p in points if e != entity
        ]
        for rank, (distance, peer) in enumerate(sorted(candidates)[:5], start=1):
            yield entity, rank, peer, distance


@pytest.mark.parametrize("count", [0, 1, 3, 700])
def test_exact_peer_search_matches_brute_force_with_ties_duplicates_and_outliers(
    spark, count
):
    rng = random.Random(count)
    profile_factories = [
        lambda: [11.0] * 9,
        lambda: [float(rng.randint(0, 1)) for _ in range(9)],
        lambda: [rng.gauss(10, level + 1) for level in range(9)],
    ]
    points = [(f"{rng.random():.9f}", profile_factories[n % 3]()) for n in range(count)]
    points += [("far", [1e6] * 9)] * (count > 3)
    profiles_df = create_df(spark, PROFILE_SCHEMA, points)
    peers_df = peers.find_peers(profiles_df, profiles_per_cell=8, cells_visited=None)
    assert_same_rows(peers_df, brute_force_nearest_neighbors(points))


@pytest.mark.parametrize("count", [30_000, 300_000])
def test_approximate_peer_search_probes_few_cells_with_high_recall(spark, count):
    points = 100 * np.random.default_rng(0).dirichlet(
        [2, 3, 5, 8, 9, 8, 5, 3, 2], count
    )
    profiles_df = spark.createDataFrame(pa.table({"profile": list(points)}))
    tree = peers._build_kd_tree(profiles_df, count, peers.PROFILES_PER_CELL)
    _, assigned_cells = tree.reach(points, np.zeros(count))
    query_ids, probed_cells = tree.reach(
        points[:150], np.full(150, np.inf), peers.CELLS_TO_PROBE
    )
    nearest = [
        np.argpartition(((points - point) ** 2).sum(axis=1), 6)[:6]
        for point in points[:150]
    ]
    hits = [
        np.isin(assigned_cells[neighbors], probed_cells[query_ids == i]).sum() - 1
        for i, neighbors in enumerate(nearest)
    ]
    assert len(query_ids) == 150 * peers.CELLS_TO_PROBE and np.mean(hits) / 5 >= 0.95


@pytest.mark.parametrize("direct_years", [year_effects.MAX_DIRECT_SOLVE_YEARS, 1])
def test_year_effects_match_dummy_variable_least_squares(spark, areas, direct_years):
    rng = random.Random(5)
    panel = [
        (f"01000{entity:02d}", year, 40 + entity + year % 10 + rng.random())
        for entity in range(30)
        for year in range(2021, 2027)
        if rng.random() < 0.6
    ]
    sparse_panel = [
        ("0200001", 2021, 10.0),
        ("0200001", 2022, 12.0),
        ("0200002", 2022, 50.0),
    ]
    sparse_panel += [
        ("0200002", 2023, 55.0),
        ("0200003", 2025, 70.0),
        ("0200003", 2026, 71.0),
    ]
    singletons = [("6100001", 2024, 33.0), ("9900001", 2024, 1.0)]
    rates_df = create_df(spark, RATE_SCHEMA, panel + sparse_panel + singletons)
    adjusted_df = year_effects.adjust_year_means(rates_df, areas, direct_years)

    panel_pdf = pd.DataFrame(panel, columns=["entity", "year", "rate"])
    design = np.hstack(
        [
            pd.get_dummies(panel_pdf.year, drop_first=True),
            pd.get_dummies(panel_pdf.entity),
        ]
    )
    effects = [0, *np.linalg.lstsq(design.astype(float), panel_pdf.rate)[0]]
    year_stats = panel_pdf.groupby("year").rate.agg(["size", "mean"])
    expected = [
        ("AA", year, size, mean, float(year_stats["mean"].iloc[0] + effect))
        for (year, size, mean), effect in zip(year_stats.itertuples(), effects)
    ]
    expected += [
        ("BB", 2021, 1, 10.0, 10.0),
        ("BB", 2022, 2, 31.0, 12.0),
        ("BB", 2023, 1, 55.0, 17.0),
        ("BB", 2025, 1, 70.0, None),
        ("BB", 2026, 1, 71.0, None),
        ("ÇC", 2024, 1, 33.0, 33.0),
    ]
    assert_same_rows(adjusted_df, expected)


def roc_area(scores, labels):
    ranks, positives = scores.rank(), labels.sum()
    return (ranks[labels].mean() - (positives + 1) / 2) / (len(scores) - positives)


def test_risk_model_beats_prior_year_gap_baseline_on_holdout_year(spark):
    data_dir = get_data_dir("sf0.1")
    silver = load_silver(spark, data_dir)
    gaps_pdf = compute_yearly_gaps(
        silver["entity_result"], silver["entity_target"]
    ).toPandas()
    result_df = queries.miss_target_risk(spark, data_dir)
    scored_pdf = result_df.toPandas()
    assert sorted(scored_pdf.entity_id) == sorted(
        gaps_pdf[gaps_pdf.year == 2028].entity_id
    )
    assert scored_pdf.risk.between(0, 1).all()

    eval_pdf = scored_pdf.merge(gaps_pdf[gaps_pdf.year == 2027])
    base_rate = (gaps_pdf[gaps_pdf.year < 2028].gap < 0).mean()
    assert roc_area(eval_pdf.risk, eval_pdf.missed) > roc_area(
        -eval_pdf.gap, eval_pdf.missed
    )
    assert ((eval_pdf.risk - eval_pdf.missed) ** 2).mean() < (
        (base_rate - eval_pdf.missed) ** 2
    ).mean()
    metrics = queries.miss_target_risk_quality(spark, data_dir).first()
    assert metrics.roc_area == pytest.approx(
        roc_area(scored_pdf.risk, scored_pdf.missed), abs=1e-9
    )


def test_roc_auc_distinguishes_nearly_equal_scores(spark):
    scored_df = create_df(
        spark, "risk double, missed boolean", [(0.5, False), (0.5 + 1e-9, True)]
    )
    assert risk.risk_quality(scored_df).first().roc_area == 1


def test_forecast_beats_naive_baseline_with_expected_interval_coverage(spark):
    result_df = queries.next_year_rate_forecast(spark, get_data_dir("sf0.1"))
    forecast_pdf = result_df.toPandas()
    assert forecast_pdf.forecast.between(
        forecast_pdf.forecast_low, forecast_pdf.forecast_high
    ).all()
    assert (
        forecast_pdf.forecast_low.min() >= 0 and forecast_pdf.forecast_high.max() <= 100
    )

    eval_pdf = forecast_pdf.dropna()
    mae = (eval_pdf.actual_rate - eval_pdf.forecast).abs().mean()
    naive_mae = (eval_pdf.actual_rate - eval_pdf.last_rate).abs().mean()
    coverage = eval_pdf.actual_rate.between(
        eval_pdf.forecast_low, eval_pdf.forecast_high
    ).mean()
    assert mae < naive_mae and 0.7 <= coverage <= 0.92
    metrics_df = queries.rate_forecast_quality(spark, get_data_dir("sf0.1"))
    assert_same_rows(metrics_df, [(len(eval_pdf), mae, naive_mae, coverage)])


def test_holdout_year_results_do_not_leak_into_predictions(spark, awkward, areas):
    def predict(result_df):
        rates_df = compute_yearly_rates(result_df)
        gaps_df = compute_yearly_gaps(result_df, silver["entity_target"])
        risk_df = risk.score_miss_risk(gaps_df, rates_df, areas, 2027).drop("missed")
        forecast_df = forecast.forecast_rates(rates_df, areas, 2027).drop("actual_rate")
        return collect_rows(risk_df) + collect_rows(forecast_df)

    silver = load_silver(spark, awkward)
    halved_rate = F.expr("IF(year >= 2027, observed_rate / 2, observed_rate)")
    perturbed_df = silver["entity_result"].withColumn("observed_rate", halved_rate)
    assert_same_rows(predict(perturbed_df), predict(silver["entity_result"]))


@pytest.mark.parametrize(
    ("earlier", "expected"),
    [([], (50.0, 0.0, 100.0)), ([("0100001", 2026, 45.0)], (55.0, 55.0, 55.0))],
)
def test_forecast_handles_minimal_history(spark, areas, earlier, expected):
    rates_df = create_df(spark, RATE_SCHEMA, [("0100001", 2027, 50.0), *earlier])
    forecast_df = forecast.forecast_rates(rates_df, areas, 2028)
    assert_same_rows(forecast_df, [("0100001", 50.0, None, *expected)])


@pytest.mark.parametrize(
    ("earlier_gaps", "expected"), [([], 0.5), ([-1.0], 1.0), ([1.0], 0.0)]
)
def test_risk_model_handles_empty_or_single_class_history(
    spark, areas, earlier_gaps, expected
):
    gap_rows = [
        ("9900001", 2028, 70.0, -5.0),
        *(("0100001", 2027, 70.0, g) for g in earlier_gaps),
    ]
    gaps_df = create_df(spark, GAP_SCHEMA, gap_rows)
    rates_df = create_df(spark, RATE_SCHEMA, [])
    assert collect_rows(risk.score_miss_risk(gaps_df, rates_df, areas, 2028)) == [
        ("9900001", expected, True)
    ]
