"""Helpers for reading corpus tables, deriving columns from text, and filtering documents."""

from collections.abc import Callable, Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from goalpost.llm.arrays import SLICE_BYTES, iter_text_slices
from goalpost.operators.joins import is_small


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def normalized_text() -> Column:
    """Return the ``text`` column, replacing nulls with '' and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the normalized ``text`` from rows with a non-null id."""
    return docs.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), normalized_text()
    )


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def map_text_batches(
    docs: DataFrame,
    batch_fn: Callable[..., Sequence],
    schema: str,
    beside: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to Arrow arrays of normalized text.

    The columns named in ``beside`` are passed as extra arguments. Each call receives about
    ``slice_bytes`` of text, with no document split across calls, and each task has its own copy
    of ``batch_fn``. All other columns stay in the JVM.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_text_slices(batch.field(0), slice_bytes):
                results = zip(
                    batch_fn(*batch[row_slice].flatten()), fields, strict=True
                )
                columns = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(columns, fields=fields)
        # The Python worker outlives the task and would otherwise hold this memory while idle.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its output.
    udf_result = process_batches.asNondeterministic()(
        F.struct(normalized_text(), *beside)
    )
    temp_col = unique_column_name()
    output_cols = {name: F.col(temp_col)[name] for name in return_type.names}
    return docs.withColumn(temp_col, udf_result).withColumns(output_cols).drop(temp_col)


def join_on_doc_id(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join materialized results, at most one row per ``doc_id``, preserving the column order.

    ``results`` is broadcast if its measured size is small; otherwise the documents are shuffled
    once. Rows with a null id never match and are partitioned by text hash to avoid skew.
    """
    right_key = unique_column_name()
    left_key = unique_column_name()
    results = results.withColumnRenamed("doc_id", right_key)
    if is_small(results):
        return docs.join(
            F.broadcast(results), F.col("doc_id") == F.col(right_key), how
        ).drop(right_key)
    docs = docs.withColumn(left_key, F.coalesce("doc_id", F.xxhash64("text")))
    join_condition = (F.col(left_key) == F.col(right_key)) & F.isnotnull("doc_id")
    return docs.join(results.hint("merge"), join_condition, how).drop(
        right_key, left_key
    )
