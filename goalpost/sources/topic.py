"""File-based topics: append-only directories of immutable files, read as streams."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from goalpost.sources import files
from goalpost.sources.scratch import new_scratch_path

LINE_SCHEMA = "line_offset bigint, appended_at timestamp, payload string"

# Process a backlog in batches of about this size, so a failure reprocesses only one batch.
BYTES_PER_BATCH = 8 * 1024**3

# By default, Spark skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "3650000d"


@dataclass(frozen=True)
class Topic:
    """An event topic with the columns ``line_offset``, ``appended_at`` and ``payload``.

    A 'parquet' topic stores those three columns, like a broker export. A 'text' topic holds
    plain JSON Lines files. Its rows get the file's modification time and a null offset; an extra
    ``_block`` column identifies the source file and split so the consumer can assign offsets.
    Spark reads each file once, so producers must add new files, never append to existing ones.
    """

    spark: SparkSession
    path: str
    file_format: str = "text"

    def exists(self) -> bool:
        """Return whether a producer has created the topic."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all lines currently in the topic."""
        if self.file_format == "parquet":
            return self.spark.read.schema(LINE_SCHEMA).parquet(self.path)
        return _to_topic_lines(self.spark.read.text(self.path))

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the topic as a stream; the consuming query's checkpoint tracks its progress."""
        if self.file_format == "parquet":
            return stream_parquet(self.spark, self.path, LINE_SCHEMA, files_per_batch)
        if files.is_file(self.spark, self.path):
            raise NotADirectoryError(
                f"{self.path} is a single file, and lines appended to it would never be read; "
                "a topic is a folder to which producers add whole files"
            )
        reader = _stream_reader(self.spark, files_per_batch)
        return _to_topic_lines(reader.text(_to_stream_path(self.spark, self.path)))


def publish_events(events_df: DataFrame, topic_dir: str) -> None:
    """Append each row to a text topic as a UTF-8 JSON object, leaving existing files unchanged."""
    events_df.write.json(topic_dir, mode="append", ignoreNullFields=False)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a stream, oldest files first.

    Every file is read once, regardless of age. Batches are limited by ``files_per_batch`` if
    set, and by ``BYTES_PER_BATCH`` otherwise.
    """
    return (
        _stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(_to_stream_path(spark, path))
    )


def stream_in_order(
    spark: SparkSession, path: str, schema: str, order: str
) -> DataFrame:
    """Stream the existing rows at ``path`` in bounded batches, ascending by the ``order`` column.

    Input larger than one batch is first sorted and written to the shared scratch directory,
    with file modification times set to match the sort order.
    """
    df = spark.read.schema(schema).parquet(path)
    if files.total_bytes(spark, path) > BYTES_PER_BATCH:
        path = new_scratch_path(spark, "sorted-feed")
        df.orderBy(order).write.parquet(path)
        for mtime, name in enumerate(
            files.list_matching(spark, f"{path}/*.parquet"), start=1
        ):
            files.set_modification_time(spark, f"{path}/{name}", mtime)
    return stream_parquet(spark, path, schema)


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or glob."""
    if not files.is_file(spark, path):
        return path
    parent_dir, sep, name = path.rpartition("/")
    return f"{parent_dir}{sep}{{{name}}}"


def _to_topic_lines(text: DataFrame) -> DataFrame:
    return text.select(
        F.lit(None).cast("bigint").alias("line_offset"),
        F.col("_metadata.file_modification_time").alias("appended_at"),
        F.col("value").alias("payload"),
        F.struct(
            "_metadata.file_modification_time",
            "_metadata.file_path",
            "_metadata.file_block_start",
        ).alias("_block"),
    )
