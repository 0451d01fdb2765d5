"""Markov chain projection of performance bands to the final target year."""

import numpy as np
from numpy.linalg import matrix_power
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalpost.analysis.attainment import compute_band_transitions
from goalpost.functions.numbers import sum_if
from goalpost.functions.scoring import PERFORMANCE_BANDS
from goalpost.operators.joins import label_territories
from goalpost.operators.rows import complete_cases
from goalpost.sources.reports import create_report_df
from goalpost.sources.scratch import checkpoint_reliably
from goalpost.vocabulary import HORIZON_YEAR, TARGET_COLUMNS


def project_bands(gaps: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the current and expected final-year entity counts per area and band.

    Each entity starts in its latest band and transitions once a year, with probabilities
    estimated from the observed transitions of all entities.
    """
    transition_counts = checkpoint_reliably(
        label_territories(compute_band_transitions(gaps), areas)
        .groupBy("area", "year", "band", "next_band", "is_latest")
        .agg(F.count("*").alias("entities"))
    )
    transition_matrix = _build_transition_matrix(transition_counts)
    probabilities = [
        {
            "year": year,
            "band": PERFORMANCE_BANDS[start],
            "final_band": PERFORMANCE_BANDS[end],
            "chance": probability,
        }
        for year in TARGET_COLUMNS
        for (start, end), probability in np.ndenumerate(
            matrix_power(transition_matrix, HORIZON_YEAR - year)
        )
    ]
    schema = "year bigint, band string, final_band string, chance double"
    entity_count = F.col("entities")
    return (
        transition_counts.filter("is_latest")
        .join(
            F.broadcast(create_report_df(gaps.sparkSession, probabilities, schema)),
            ["year", "band"],
        )
        .groupBy("area", "final_band")
        .agg(
            sum_if(F.col("band") == F.col("final_band"), entity_count).alias(
                "entities_now"
            ),
            F.sum(entity_count * F.col("chance")).alias(f"expected_{HORIZON_YEAR}"),
        )
        .withColumnRenamed("final_band", "band")
    )


def _build_transition_matrix(transition_counts: DataFrame) -> np.ndarray:
    """Estimate yearly transition probabilities; a band with no observed exits is absorbing."""
    count_matrix = np.zeros((len(PERFORMANCE_BANDS), len(PERFORMANCE_BANDS)))
    pooled_counts = (
        complete_cases(transition_counts, "next_band")
        .groupBy("band", "next_band")
        .sum("entities")
    )
    for band, next_band, entity_count in pooled_counts.collect():
        count_matrix[
            PERFORMANCE_BANDS.index(band), PERFORMANCE_BANDS.index(next_band)
        ] = entity_count
    count_matrix += np.diag(count_matrix.sum(axis=1) == 0)
    return count_matrix / count_matrix.sum(axis=1, keepdims=True)
