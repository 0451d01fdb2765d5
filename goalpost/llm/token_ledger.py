"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch is recorded as signed entries: a positive entry for each newly counted document, and a
reversal of the current counts for each revised or deleted one. These deltas are added to the
previous totals, so updating a total never requires tokenizing a text again.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalpost.llm.corpus import map_text_batches
from goalpost.llm.journal import CommitLog
from goalpost.llm.tokenizing import ENCODING_SLICE_BYTES, Tokenizer
from goalpost.operators.joins import balanced_join
from goalpost.operators.rows import union_all
from goalpost.sources.reports import create_empty_df
from goalpost.sources.scratch import materialize

GROUP = ("source", "lang", "tokenizer")

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)
_ENTRIES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


def count_tokens(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens`` per row and tokenizer.

    Texts are counted in full, without start or end ids, so a null or empty text has 0 tokens.
    """

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            tokenizer.encode(texts).value_lengths().cast(pa.int64())
            for tokenizer in tokenizers
        ]

    columns = {
        f"count_{i}": tokenizer.version for i, tokenizer in enumerate(tokenizers)
    }
    dimensions = [F.col(name).cast("string") for name in ("source", "lang")]
    counts_df = map_text_batches(
        docs.select(F.col("doc_id").cast("long"), *dimensions, "text"),
        count_batch,
        ", ".join(f"{name} long" for name in columns),
        slice_bytes=ENCODING_SLICE_BYTES,
    )
    count_structs = [
        F.struct(F.lit(version).alias("tokenizer"), F.col(name).alias("n_tokens"))
        for name, version in columns.items()
    ]
    return counts_df.select(
        "doc_id", "source", "lang", F.inline(F.array(*count_structs))
    )


@dataclass(frozen=True)
class TokenLedger:
    """Ledger entries and totals stored at ``path``. A null source or language is its own group."""

    spark: SparkSession
    path: str

    def commit(
        self,
        batch_id: str,
        inserts: DataFrame | None = None,
        revisions: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch atomically. If ``batch_id`` is already committed, skip it and return False.

        ``inserts`` and ``revisions`` come from ``count_tokens``; every row is counted, including
        duplicates. ``deletes`` needs only ``doc_id``. A revision reverses the counts from earlier
        batches for its document and tokenizer, regardless of source and language; a delete does
        so for all tokenizers. An unknown or null id has nothing to reverse. Only revisions and
        deletes read earlier entries.
        """
        commit_log = CommitLog(self.spark, self.path)
        state = commit_log.latest()
        if batch_id in state["batches"]:
            return False
        revisions = None if revisions is None else materialize(revisions)
        additions = [
            counts.selectExpr("doc_id", *GROUP, "1L AS n_docs", "n_tokens")
            for counts in (inserts, revisions)
            if counts is not None
        ]
        reversals = self._reversals(state.get("entries", []), revisions, deletes)
        entries_dir = self._write("entries", union_all([reversals, *additions]))
        old_totals = self._read(state.get("totals", []), _TOTALS_SCHEMA)
        new_totals = _aggregate_net_counts(
            union_all([old_totals, self._read([entries_dir], _ENTRIES_SCHEMA)]), GROUP
        )
        updates = {"entries": [*state.get("entries", []), entries_dir]}
        commit_log.commit(
            state, batch_id, **updates, totals=[self._write("totals", new_totals)]
        )
        return True

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per non-empty source, language and tokenizer group."""
        return self._read(
            CommitLog(self.spark, self.path).latest().get("totals", []), _TOTALS_SCHEMA
        )

    def _reversals(
        self,
        entry_dirs: list[str],
        revisions: DataFrame | None,
        deletes: DataFrame | None,
    ) -> DataFrame:
        """Return entries that negate the current counts of revised or deleted documents."""
        changed_keys = []
        if revisions is not None:
            changed_keys.append(revisions.select("doc_id", "tokenizer"))
        if deletes is not None:
            changed_keys.append(
                deletes.selectExpr("doc_id", "string(NULL) AS tokenizer")
            )
        if not changed_keys or not entry_dirs:
            return create_empty_df(self.spark, _ENTRIES_SCHEMA)
        agg_exprs = [
            "bool_or(tokenizer IS NULL) AS gone",
            "collect_set(tokenizer) AS redone",
        ]
        changes = union_all(changed_keys).groupBy("doc_id").agg(*map(F.expr, agg_exprs))
        entries = self._read(entry_dirs, _ENTRIES_SCHEMA)
        matched = balanced_join(
            entries, materialize(changes), ["doc_id"], null_safe=False
        )
        net_counts = _aggregate_net_counts(
            matched.filter("gone OR array_contains(redone, tokenizer)"),
            ["doc_id", *GROUP],
        )
        return net_counts.withColumns(
            {name: -F.col(name) for name in ("n_docs", "n_tokens")}
        )

    def _write(self, kind: str, df: DataFrame) -> str:
        subdir = CommitLog.fresh_folder(kind)
        df.write.parquet(f"{self.path}/{subdir}")
        return subdir

    def _read(self, subdirs: list[str], schema: str) -> DataFrame:
        if not subdirs:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{subdir}" for subdir in subdirs]
        )


def _aggregate_net_counts(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_docs", "n_tokens")]
    return entries.groupBy(*key).agg(*sums).filter("n_docs != 0")
