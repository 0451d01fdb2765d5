"""Convert raw strings to typed silver rows, without dropping, merging or imputing any.

Each rule applies only if its column exists, and unknown columns pass through unchanged.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalpost.functions import cells
from goalpost.vocabulary import (
    MEASURE_COLUMNS,
    RESULT,
    SEGMENT_NAMES,
    SEGMENT_CODE_MAPPING,
    SOURCE_AREA,
    SOURCE_ENTITY,
    SOURCE_SEGMENT,
    UNKNOWN_SEGMENT,
    INTEGER_COLUMNS,
    TableSpec,
)

_SILVER_NAMES = {
    SOURCE_ENTITY: "entity_id",
    SOURCE_AREA: "area",
    **INTEGER_COLUMNS,
    **MEASURE_COLUMNS,
}


def standardize_table(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast and rename the columns of an all-string table. This projection preserves the row count."""
    typed = (
        raw_df.transform(map_codes)
        .transform(normalize_places)
        .transform(coerce_integers, INTEGER_COLUMNS)
        .transform(coerce_measures, MEASURE_COLUMNS)
    )
    renamed = typed.toDF(*[_SILVER_NAMES.get(name, name) for name in typed.columns])
    return order_columns(rename_by_role(renamed, spec.role), spec.key)


def clean_text(name: str) -> Column:
    """Trim a string column and convert missing-value markers to null."""
    return cells.strip(cells.null_if_missing(name))


def map_codes(
    df: DataFrame,
    column: str = SOURCE_SEGMENT,
    spellings: Mapping[str, int] = SEGMENT_CODE_MAPPING,
) -> DataFrame:
    """Replace the raw segment with ``segment_code`` and ``segment_name``; code -1 if unmapped."""
    if column not in df.columns:
        return df
    return (
        df.withColumn(column, clean_text(column))
        .withColumn(
            "segment_code", cells.map_column_values(column, spellings, UNKNOWN_SEGMENT)
        )
        .withColumn(
            "segment_name",
            cells.map_column_values(
                "segment_code", SEGMENT_NAMES, SEGMENT_NAMES[UNKNOWN_SEGMENT]
            ),
        )
        .drop(column)
    )


def unmapped_codes(
    df: DataFrame,
    column: str = SOURCE_SEGMENT,
    spellings: Iterable[str] = SEGMENT_CODE_MAPPING,
) -> DataFrame:
    """Return each ``raw_value`` that ``map_codes`` cannot map, with its ``row_count``."""
    counts = df.groupBy(clean_text(column).alias("raw_value")).agg(
        F.count("*").alias("row_count")
    )
    value = F.col("raw_value")
    return counts.filter(value.isNull() | ~value.isin(*spellings))


def normalize_places(df: DataFrame) -> DataFrame:
    """Zero-pad entity IDs and uppercase area abbreviations."""
    normalizers = {
        SOURCE_ENTITY: cells.pad_identifier,
        SOURCE_AREA: cells.normalize_label,
    }
    for name in _existing_columns(df, normalizers):
        df = df.withColumn(name, clean_text(name)).withColumn(
            name, normalizers[name](name)
        )
    return df


def coerce_integers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as 64-bit integers; non-integer values become null."""
    return df.withColumns(
        {
            name: cells.parse_whole_number(name)
            for name in _existing_columns(df, columns)
        }
    )


def coerce_measures(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as doubles; unparseable values become null, never 0."""
    return df.withColumns(
        {name: cells.parse_number(name) for name in _existing_columns(df, columns)}
    )


def rename_by_role(df: DataFrame, role: str) -> DataFrame:
    """Rename ``rate`` to ``observed_rate`` for results, or ``reference_rate`` for target baselines."""
    return df.withColumnRenamed(
        "rate", "observed_rate" if role == RESULT else "reference_rate"
    )


def order_columns(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Put key columns first and audit columns (prefixed with '_') last, keeping the rest in order."""
    non_key_columns = [name for name in df.columns if name not in key]
    ordered = _existing_columns(df, key) + sorted(
        non_key_columns, key=lambda name: name.startswith("_")
    )
    return df.selectExpr(*map(cells.sql_name, ordered))


def _existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    return [name for name in names if name in df.columns]
