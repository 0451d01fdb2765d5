"""Helpers to filter, union, count and deduplicate rows by key."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalpost.vocabulary import NATION, TableSpec


def filter_slice(df: DataFrame, **values) -> DataFrame:
    """Filter to rows where each named column equals the given value or is in the given list."""
    for name, allowed in values.items():
        df = df.filter(
            is_one_of(name, allowed if isinstance(allowed, list | tuple) else [allowed])
        )
    return df


def is_one_of(column: Column | str, values: Sequence) -> Column:
    """Like ``isin``, except that a None in ``values`` matches nulls."""
    column = F.col(column) if isinstance(column, str) else column
    in_values = column.isin([value for value in values if value is not None])
    return in_values | column.isNull() if None in values else in_values


def complete_cases(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``; unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(all_not_null(*columns))


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def location_column(spec: TableSpec) -> Column:
    """Return a silver row's entity or area, or the literal 'nation', aliased as ``place``."""
    return (F.col(spec.place) if spec.place else F.lit(NATION)).alias("place")


def row_salt(column: str = "*") -> Column:
    """Return a salt for distributing rows across tasks, including duplicate rows.

    It hashes the row's values and input partition ID, without using row order or randomness, so
    a task retried after executor loss sends every row to the same partition.
    """
    return F.xxhash64(F.struct(column), F.spark_partition_id())


def copies(df: DataFrame) -> Column:
    """Return how many identical rows each row represents: ``_copies`` if pre-aggregated, else 1."""
    return F.col("_copies") if "_copies" in df.columns else F.lit(1)


def surplus_rows(key: Sequence[str]) -> Column:
    """Return an aggregate counting duplicates beyond the first row per key; nulls compare equal."""
    return F.count("*") - F.count_distinct(F.struct(*key))


def missing_keys(expected: DataFrame, actual: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of ``column`` in ``expected`` but not in ``actual``."""
    presence_flags = key_presence_flags([column], expected=expected, actual=actual)
    return complete_cases(presence_flags, column).filter("NOT actual").select(column)


def key_presence_flags(key: Sequence[str], **dfs: DataFrame) -> DataFrame:
    """Return one row per distinct key, with a flag per input showing whether it contains the key.

    Uses a single aggregation instead of a join, so duplicate keys are combined before the shuffle.
    """
    unioned = union_with_label(
        "side", {name: df.select(*key) for name, df in dfs.items()}
    )
    return unioned.groupBy(*key).agg(
        *[F.bool_or(F.col("side") == name).alias(name) for name in dfs]
    )


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the last row in ``order``; nulls sort first.

    Uses an aggregation, so each task reduces a hot key to one row before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in key]
    last_row = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_last")
    return df.groupBy(*key).agg(last_row).select(*key, "_last.*").select(*df.columns)
