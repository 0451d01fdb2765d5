"""Convert raw documents to training token ids: filter, deduplicate, decontaminate, encode.

Each stage takes a session, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. All but the last preserve their input columns, including any
extra ones. A null or empty text passes every filter and is encoded as just the EOS id. Rows with
a null ``doc_id`` are only filtered for toxicity, rows that share a ``doc_id`` count as one
document, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalpost.llm.corpus import join_on_doc_id, read_table
from goalpost.llm.decontamination import find_benchmark_matches
from goalpost.llm.line_dedup import deduplicate_lines
from goalpost.llm.near_duplicates import drop_near_duplicates
from goalpost.llm.pieces import SentencePieceTokenizer, encode_with_digests
from goalpost.llm.queries import PIECE_MODEL, toxicity_chain
from goalpost.llm.toxicity import score_toxicity
from goalpost.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the classifier chain on the labelled documents and drop documents flagged as abusive."""
    chain = toxicity_chain(docs, read_table(spark, sf_dir, "labels"))
    # Pack the row into a struct so that columns added by the scorer cannot overwrite input columns.
    scored = score_toxicity(
        docs.select("text", F.struct("*").alias("row")), chain, ["abuse"]
    )
    return scored.filter("NOT toxic").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines that appear in five or more documents, and update ``n_chars``."""
    # Replace the text in the packed row with a not-null flag to avoid shuffling it twice.
    row_without_text = F.struct("*").withField("text", F.isnotnull("text")).alias("row")
    deduplicated = deduplicate_lines(docs.select("doc_id", "text", row_without_text))
    row = F.col("row").withField("text", F.when(F.col("row.text"), F.col("text")))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_n_chars = F.when(F.col("n_dropped") > 0, n_chars).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", updated_n_chars)
    return deduplicated.select(row.alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or re-parameterised."""
    matches = find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return join_on_doc_id(
        docs, materialize(matches.select("doc_id").distinct()), "left_anti"
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ``ids``, token count and round-trip digests."""
    texts = docs.select("doc_id", "text")
    return encode_with_digests(texts, SentencePieceTokenizer(PIECE_MODEL)).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
