"""Apply quality rules as a short-circuiting cascade, with cheap, selective rules first.

The order is learned from a sample. It affects the cost of a run and which rule a rejection is
attributed to, but never whether a document is kept.
"""

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalpost.llm.arrays import iter_text_slices
from goalpost.llm.corpus import normalized_text, map_text_batches
from goalpost.llm.quality_rules import QUALITY_RULES, Measured, QualityRule

SAMPLE_ROWS = 4_000


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its CPU seconds per document and rejection rate on documents that reach it."""

    rule: QualityRule
    cost: float
    rejection: float


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Profile rules on about ``sample_rows`` documents and order them by rejection rate per cost.

    Each rule is ranked on the documents that pass the earlier ones, so redundant rules come late.
    If there are no documents, the given order is preserved.
    """

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                texts = Measured(batch["text"][rows])
                reject_masks = []
                seconds = []
                for rule in rules:
                    texts.known.clear()
                    start_time = time.process_time()
                    reject_masks.append(rule.rejects(texts))
                    seconds.append(
                        (time.process_time() - start_time) / len(texts.texts)
                    )
                rejects = np.transpose(reject_masks).tolist()
                yield pa.record_batch(
                    {"rejects": rejects, "seconds": [seconds] * len(rejects)}
                )

    row_count = docs.count()
    if not rules or not row_count:
        return [CascadeStep(rule, 0.0, 0.0) for rule in rules]
    sample = docs.select(normalized_text()).sample(
        min(1.0, sample_rows / row_count), seed=0
    )
    results = sample.mapInArrow(
        profile_rules, "rejects array<boolean>, seconds array<double>"
    ).collect()
    rejects = np.array([row.rejects for row in results], bool).reshape(-1, len(rules))
    seconds = np.array([row.seconds for row in results]).reshape(-1, len(rules))
    return order_rules(rules, rejects, seconds.sum(axis=0) / max(len(results), 1))


def order_rules(
    rules: Sequence[QualityRule], rejects: np.ndarray, costs: np.ndarray
) -> list[CascadeStep]:
    """Order rules greedily by sampled rejection rate per cost, breaking ties by lowest cost."""
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejection_rates = rejects.sum(axis=0) / max(len(rejects), 1)
        scores = rejection_rates / np.maximum(costs, 1e-12)
        best = max(remaining, key=lambda index: (scores[index], -costs[index]))
        steps.append(
            CascadeStep(rules[best], float(costs[best]), float(rejection_rates[best]))
        )
        remaining.remove(best)
        rejects = rejects[~rejects[:, best]]
    return steps


def apply_cascade(
    docs: DataFrame, steps: Sequence[CascadeStep], report: Sequence[str] = ()
) -> DataFrame:
    """Add ``rejected_by`` (the first rule that rejects the full text) and ``kept``.

    No further metrics are computed for a rejected text, except those named in ``report``, which
    are added as columns. Rows are evaluated independently; a null text has no words.
    """

    def evaluate_rules(batch: pa.Array) -> list[np.ndarray]:
        texts, rows = Measured(batch), np.arange(len(batch))
        metric_columns = [texts[metric] for metric in report]
        rejected_by = np.full(len(batch), None, object)
        for step in steps:
            if len(rows) and (rejected := step.rule.rejects(texts)).any():
                rejected_by[rows[rejected]] = step.rule.name
                texts, rows = texts.only(~rejected), rows[~rejected]
        return [*metric_columns, rejected_by]

    schema = ", ".join([*(f"{metric} long" for metric in report), "rejected_by string"])
    return map_text_batches(docs, evaluate_rules, schema).withColumn(
        "kept", F.isnull("rejected_by")
    )
