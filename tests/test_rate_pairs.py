"""Tests that pair counts match double-precision brute force without materializing the pairs."""

import math
import random
from collections import defaultdict

import numpy as np

from goalpost.quality.rate_pairs import count_pairs
from tests.support import assert_same_rows, create_df, get_query_plan, collect_rows

KEY_SCHEMA = "entity_id string, year bigint, segment_code bigint"
TOLERANCES = (0.0, 0.01, 0.06, 1.0, 10.0)


def test_counts_match_brute_force_within_one_ulp_of_tolerance(spark):
    rng = random.Random(0)

    def generate_rate():
        value = rng.choice([0.0, 0.03, -0.06, 1.0, 50.01, 63.94, 1e17])
        value += rng.choice([0, 0, *TOLERANCES]) * rng.choice([1, -1])
        for _ in range(rng.choice([0, 0, 1, 2])):
            value = (
                math.nextafter(value, rng.choice([-math.inf, math.inf]))
                if value
                else 3e-18
            )
        return None if rng.random() < 0.05 else value

    def generate_rows():
        keys = [(rng.choice(["a", None]), rng.choice([2024, None])) for _ in range(900)]
        keys += [(str(rng.randrange(99)), 2025) for _ in range(150)]
        return [(*key, rng.choice([2, 3]), generate_rate()) for key in keys]

    targets = generate_rows()
    results = generate_rows()
    distances_by_group = defaultdict(list)
    for *key, target_segment, reference in targets:
        for *_, result_segment, observed in (
            row for row in results if list(row[:2]) == key
        ):
            distance = (
                None if None in (reference, observed) else abs(reference - observed)
            )
            distances_by_group[key[1], target_segment, result_segment].append(distance)
    expected = []
    for group, distances in distances_by_group.items():
        non_null = [distance for distance in distances if distance is not None]
        for tolerance in TOLERANCES:
            in_tolerance = [distance for distance in non_null if distance <= tolerance]
            counts = len(distances), len(non_null), len(non_null) - len(in_tolerance)
            expected.append(
                (
                    *group,
                    tolerance,
                    *counts,
                    max(non_null),
                    max(in_tolerance, default=None),
                )
            )
    target_df = create_df(spark, f"{KEY_SCHEMA}, reference_rate double", targets)
    result_df = create_df(spark, f"{KEY_SCHEMA}, observed_rate double", results)
    assert set(collect_rows(count_pairs(target_df, result_df, TOLERANCES))) == set(
        expected
    )


def test_skewed_key_is_sliced_without_materializing_pairs(spark):
    key_exprs = ["'a' AS entity_id", "2024L AS year", "3L AS segment_code"]
    df = spark.range(50_000).selectExpr(*key_exprs, "id / 500")
    target_df, result_df = (
        df.toDF(*df.columns[:3], n) for n in ("reference_rate", "observed_rate")
    )
    counts_df = count_pairs(target_df, result_df, [0.06])
    rates = np.arange(50_000) / 500
    num_in_tolerance = 50_000 + 2 * sum(
        int((rates[n:] - rates[:-n] <= 0.06).sum()) for n in range(1, 40)
    )
    assert_same_rows(
        counts_df.select("pairs", "beyond"), [(50_000**2, 50_000**2 - num_in_tolerance)]
    )
    assert "_slice" in get_query_plan(counts_df)
