"""Read and write CSV files with headers, treating every value as a raw string."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalpost.functions.cells import MISSING_MARKERS, null_if_missing, sql_name
from goalpost.functions.csv_lines import count_cells, is_complete_record


def read_csv_as_strings(
    spark: SparkSession,
    path: str,
    multiline: bool = True,
    source_column: str | None = None,
) -> DataFrame:
    """Read a CSV file, directory or glob with all columns as strings, preserving leading zeros.

    Short records are padded with nulls. Mismatched headers and records with too many fields
    fail the read, since values would be mislabelled or lost. If set, ``source_column`` names an
    extra column holding the base name of each row's source file.

    A parallel pre-scan detects files with line breaks inside fields. Each of those is read by a
    single task; all other files remain splittable. Pass ``multiline=False`` to skip the pre-scan
    when the source is known to have no multiline records.
    """
    multiline_files = _find_multiline_files(spark, path) if multiline else {}
    extra_columns = {source_column: file_name()} if source_column else {}

    def read_file_group(line_sep: str | None) -> DataFrame:
        paths = [
            file_path
            for file_path, sep in multiline_files.items()
            if line_sep in (sep, None)
        ]
        is_listed = F.col("_metadata.file_path").isin(paths)
        df = _read_validated_csv(spark, path, line_sep)
        return df.filter(is_listed if line_sep else ~is_listed).withColumns(
            extra_columns
        )

    return reduce(
        DataFrame.union,
        map(read_file_group, [None, *sorted(set(multiline_files.values()))]),
    )


def _find_multiline_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each file that needs multiline parsing to the line separator of its header."""
    lines_df = spark.read.text(path, lineSep="\n")
    is_candidate = F.col("value").contains('"') | F.col("value").like("%\r_%")
    incomplete_df = lines_df.filter(is_candidate & ~is_complete_record(F.col("value")))
    paths = [
        row[0]
        for row in incomplete_df.select("_metadata.file_path").distinct().collect()
    ]
    if not paths:
        return {}
    line_sep = F.regexp_extract(F.concat("value", F.lit("\n")), r"\r\n|\r|\n", 0)
    first_blocks_df = lines_df.filter(F.col("_metadata.file_path").isin(paths))
    first_blocks_df = first_blocks_df.filter("_metadata.file_block_start = 0").select(
        "_metadata.file_path",
        line_sep.alias("end"),
        F.monotonically_increasing_id().alias("row"),
    )
    return dict(
        first_blocks_df.groupBy("file_path").agg(F.min_by("end", "row")).collect()
    )


def _read_validated_csv(
    spark: SparkSession, path: str, line_sep: str | None
) -> DataFrame:
    """Read CSV, failing on extra fields. Set ``line_sep`` to preserve quoted line breaks."""
    reader = spark.read.options(
        header=True,
        escape='"',
        # The default is NUL, which would strip NUL characters from quoted fields.
        charToEscapeQuoteEscaping='"',
        multiLine=bool(line_sep),
        enforceSchema=False,
        columnNameOfCorruptRecord="_misfit",
    )
    schema = reader.csv(path).schema
    reader = reader.option("lineSep", line_sep) if line_sep else reader
    first_col, num_cols = schema.names[0], len(schema)
    df = reader.schema(schema.add("_misfit", "string")).csv(path)
    corrupt_record = F.btrim("_misfit", F.lit("\r\n"))
    error = F.raise_error(
        F.concat(F.lit(f"a record of {path} has too many cells: "), corrupt_record)
    )
    validated_col = F.when(count_cells(corrupt_record) > num_cols, error).otherwise(
        F.col(sql_name(first_col))
    )
    return df.withColumn(first_col, validated_col).drop("_misfit")


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file, unparsed, as one row of ``file_name``, ``delivered_at`` and ``csv_text``."""
    return spark.read.text(path, wholetext=True).select(
        file_name().alias("file_name"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.col("value").alias("csv_text"),
    )


def file_name() -> Column:
    """Return each row's source file name in a file scan, decoding Spark's percent-encoding."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def null_missing_cells(
    df: DataFrame, columns: Iterable[str], markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace missing-value markers with nulls in the given string columns."""
    return df.withColumns({name: null_if_missing(name, markers) for name in columns})


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of UTF-8 CSV files that round-trip through ``read_csv_as_strings``."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
