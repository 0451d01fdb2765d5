"""Predefined corpus queries over a directory of ``documents``, ``labels`` and ``benchmark`` tables.

Tokenizer files are resolved relative to ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalpost.llm.corpus import read_table
from goalpost.llm.decontamination import flag_contamination
from goalpost.llm.line_dedup import deduplicate_lines
from goalpost.llm.near_duplicates import find_near_duplicate_groups
from goalpost.llm.personal_data import detect_pii
from goalpost.llm.pieces import SentencePieceTokenizer, encode_with_digests
from goalpost.llm.quality_cascade import apply_cascade, plan_cascade
from goalpost.llm.token_files import read_token_files, write_token_files
from goalpost.llm.tokenizing import JsonTokenizer
from goalpost.llm.toxicity import ChainClassifier, score_toxicity, train_chain
from goalpost.sources.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

_COUNTED_PII_TYPES = ("email", "ip", "card", "phone")
_REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents containing a verbatim or re-parameterised benchmark item, and identify it."""
    return flag_contamination(
        _texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "matched_tokens",
        "changed_slots",
    )


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> list[ChainClassifier]:
    """Train a classifier chain (spam, then abuse) from the ``quality`` and ``toxic`` labels."""
    categories = labels.selectExpr(
        "doc_id", "1 - int(quality) AS spam", "toxic AS abuse"
    )
    return train_chain(docs, categories, ["spam", "abuse"])


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's ``toxic`` flag and its abuse and spam probabilities."""
    docs = _texts(spark, sf_dir)
    chain = toxicity_chain(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, chain, ["abuse"]).select(
        "doc_id", "toxic", "p_abuse", "p_spam"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four main PII types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detect_pii(_texts(spark, sf_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _COUNTED_PII_TYPES
        ],
        F.sha2(format_spans(filter_spans(*_COUNTED_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = _texts(spark, sf_dir)
    tokenizer = SentencePieceTokenizer(PIECE_MODEL)
    return encode_with_digests(docs, tokenizer, keep_ids=False).drop("text")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep from each group."""
    return find_near_duplicate_groups(_texts(spark, sf_dir))


def repeated_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and a digest of the kept text."""
    return deduplicate_lines(_texts(spark, sf_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def text_quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, too-short-or-repetitive flag and filter result."""
    docs = _texts(spark, sf_dir)
    scored = apply_cascade(docs, plan_cascade(docs), report=_REPORTED_METRICS)
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return scored.select(
        "doc_id", *_REPORTED_METRICS, base_failed.alias("base_failed"), "kept"
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write compressed token files, then read back each document's offset, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        _texts(spark, sf_dir), path, JsonTokenizer(WORD_TOKENIZER), end_id=1
    )
    stored = read_token_files(spark, path, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")
