"""Skew-resistant joins for data in which one key holds a large share of either side."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalpost.operators.rows import all_not_null, row_salt, union_with_label
from goalpost.session import spread_width
from goalpost.sources.scratch import checkpoint_reliably
from goalpost.vocabulary import AREA_CODE_WIDTH, UNKNOWN

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 200_000

# A broadcast join fans rows out in the task that read them, which is safe up to this factor.
_MAX_BROADCAST_KEY_REPEATS = 32
_SAMPLES_PER_CANDIDATE_KEY = 20
_MAX_SALTED_KEYS = 10_000


def is_small(df: DataFrame, key: Sequence[str] = ()) -> bool:
    """Return whether ``df`` is safe to broadcast: small in memory, with few rows per ``key``.

    Spark's size estimate is based on compressed bytes, so it can only rule a broadcast out. A
    DataFrame that passes that check is measured, unless its plan is a ``LocalRelation`` and there
    is no ``key`` to check.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    if int(plan.stats().sizeInBytes()) > BROADCAST_BYTES:
        return False
    if not key and plan.nodeName() == "LocalRelation":
        return True
    key_stats = df.groupBy(*key).agg(
        F.count("*").alias("_rows"), F.sum(_estimate_row_bytes(df)).alias("_size")
    )
    max_rows, total_bytes = (
        key_stats.agg(F.max("_rows"), F.sum("_size")) if key else key_stats
    ).first()
    return (
        not max_rows
        or total_bytes <= BROADCAST_BYTES
        and (not key or max_rows <= _MAX_BROADCAST_KEY_REPEATS)
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size of a row in a hash table, in bytes."""
    variable_sizes = [
        F.coalesce(F.octet_length(df[index].cast("string")).cast("long"), F.lit(0))
        for index, (_, dtype) in enumerate(df.dtypes)
        if dtype.startswith(("string", "binary", "array", "map", "struct", "variant"))
    ]
    return sum(variable_sizes, F.lit(16 + 8 * len(df.columns)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise return it unchanged."""
    return F.broadcast(df) if is_small(df) else df


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool = True,
) -> DataFrame:
    """Join on columns of the same name, null-safe by default, keeping the left join keys."""
    right_aliases = {name: f"_right_{name}" for name in on}
    operator = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{name} {operator} {alias}" for name, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    return joined.drop(*right_aliases.values())


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = True,
    rows_per_salt: int = ROWS_PER_SALT,
    salt_by: tuple[str, str] = ("*", "*"),
    right_is_unique: bool = False,
) -> DataFrame:
    """Run an 'inner' or 'left' join, salting keys that produce over ``rows_per_salt`` rows.

    The right side is broadcast if it passes ``is_small``. Otherwise the join keys are sampled
    eagerly and only hot keys are salted. Adaptive query execution alone is not enough: it
    cannot split the right side of a left join, and it does not account for join fan-out.

    By default the salt hashes every column, which prevents column pruning. For wide tables, set
    ``salt_by`` to one column per side that varies within a key. Set ``right_is_unique`` if the
    right side has no duplicate keys, to skip the per-key count.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a balanced join is 'inner' or 'left', not {how!r}")
    if is_small(right, () if right_is_unique else on):
        return equi_join(left, F.broadcast(right), on, how, null_safe)
    hot_keys = _find_hot_keys(left, right, on, null_safe, rows_per_salt)
    if hot_keys is None:
        # Force a sort-merge join, or Spark might broadcast the rejected side on its own estimate.
        return equi_join(left, right.hint("merge"), on, how, null_safe)

    left, right = (
        df.withColumn("_salt", row_salt(column))
        for df, column in zip((left, right), salt_by)
    )
    salt_columns = ["_left_salt", "_right_salt"]
    salt_count_columns = ["_left_salts", "_right_salts"]
    left = _salt_hot_keys(left, hot_keys, on, own="left", other="right")
    right = _salt_hot_keys(right, hot_keys, on, own="right", other="left").drop(
        *salt_count_columns
    )
    right = right.withColumn("_matched", F.lit(True))
    joined = _join_with_fixed_partitions(
        left, right, [*on, *salt_columns], how, null_safe
    )
    # A key salted on the right always has a match, so drop left replicas that hit an empty bucket.
    return joined.filter("_matched OR _right_salts = 1").drop(
        "_matched", *salt_columns, *salt_count_columns
    )


def _join_with_fixed_partitions(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Join with a fixed partition count so Spark cannot coalesce small partitions before fan-out."""
    num_partitions = spread_width(left.sparkSession)
    # Struct equality treats null fields as equal. Both sides must have exactly the same type, since
    # a cast in the join condition would trigger another shuffle.
    join_key = F.struct(*on).cast(
        left.select(*on).union(right.select(*on)).schema.toNullable()
    )
    right = right if null_safe else right.filter(all_not_null(*on))
    left, right = (
        df.withColumn("_tile", join_key).repartition(num_partitions, "_tile")
        for df in (left, right)
    )
    return left.join(right.drop(*on).hint("merge"), "_tile", how).drop("_tile")


def _find_hot_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    null_safe: bool,
    rows_per_salt: int,
) -> DataFrame | None:
    """Return the hot join keys with each side's salt bucket count, or None if there are none.

    A key's output can only exceed ``rows_per_salt`` if its row count on one side exceeds the square
    root of that threshold. Sampling finds these candidates, and only they are counted exactly. The
    limit bounds the broadcast size without losing rows: all other keys are joined unsalted.
    """
    keys = union_with_label(
        "_side", {"left": left.select(*on), "right": right.select(*on)}
    )
    if not null_safe:
        # Right rows with a null key never match, so left rows need not be replicated for them.
        keys = keys.filter((F.col("_side") == "left") | all_not_null(*on))
    fraction = min(1.0, _SAMPLES_PER_CANDIDATE_KEY / math.sqrt(rows_per_salt))
    candidate_keys = checkpoint_reliably(
        keys.sample(fraction, seed=0)
        .groupBy(*on)
        .agg(F.count("*").alias("_sampled"))
        .filter(F.col("_sampled") > fraction * math.sqrt(rows_per_salt) / 2)
        .orderBy(F.desc("_sampled"))
        .limit(_MAX_SALTED_KEYS)
    )
    if candidate_keys.isEmpty():
        return None

    def count_rows(side: str) -> Column:
        return F.greatest(F.count_if(F.col("_side") == side), F.lit(1)).cast("double")

    # Aim for about as many left rows as right rows per bucket, which minimizes replication.
    required_buckets = F.ceil(count_rows("left") * count_rows("right") / rows_per_salt)
    num_buckets = F.least(required_buckets, F.lit(spread_width(left.sparkSession)))
    left_salts = F.least(
        F.ceil(F.sqrt(num_buckets * count_rows("left") / count_rows("right"))),
        num_buckets,
    )
    hot_keys = checkpoint_reliably(
        equi_join(keys, F.broadcast(candidate_keys), on, "left_semi")
        .groupBy(*on)
        .agg(
            left_salts.alias("_left_salts"),
            F.ceil(num_buckets / left_salts).alias("_right_salts"),
        )
        .filter("_left_salts * _right_salts > 1")
    )
    return None if hot_keys.isEmpty() else hot_keys


def _salt_hot_keys(
    df: DataFrame, hot_keys: DataFrame, on: Sequence[str], own: str, other: str
) -> DataFrame:
    """Assign hot-key rows to this side's salt buckets and replicate them across the other side's."""
    exploded_salt = F.explode(F.sequence(F.lit(0), F.col(f"_{other}_salts") - 1))
    return (
        equi_join(df, F.broadcast(hot_keys), on, "left")
        .fillna(1, ["_left_salts", "_right_salts"])
        .withColumn(f"_{own}_salt", F.pmod("_salt", f"_{own}_salts"))
        .withColumn(f"_{other}_salt", exploded_salt)
        .drop("_salt")
    )


def left_join_with_match_flag(
    left: DataFrame, right: DataFrame, on: Sequence[str], flag: str, **options
) -> DataFrame:
    """Run a left ``balanced_join`` and set ``flag`` where a right row matched, even an all-null one."""
    joined = balanced_join(
        left, right.withColumn(flag, F.lit(True)), on, "left", **options
    )
    return joined.withColumn(flag, F.isnotnull(flag))


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Run a null-safe anti join of ``df`` against ``keys``, on all columns of ``keys``."""
    return (
        left_join_with_match_flag(df, keys, keys.columns, "_listed")
        .filter("NOT _listed")
        .drop("_listed")
    )


def enrich_by_prefix(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Add each entity's ``area``, ``area_name`` and ``region``; null for an unknown prefix."""
    return _join_areas(df, areas, "left")


def join_known_areas(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Like ``enrich_by_prefix``, but drop rows with no matching area."""
    return _join_areas(df, areas, "inner")


def label_territories(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Like ``enrich_by_prefix``, but default the area and region to 'unknown'."""
    return enrich_by_prefix(df, areas).fillna(UNKNOWN, ["area", "region"])


def _join_areas(df: DataFrame, areas: DataFrame, how: str) -> DataFrame:
    prefix = F.substring("entity_id", 1, AREA_CODE_WIDTH)
    return df.join(broadcast_if_small(areas), prefix == F.col("area_code"), how).drop(
        "area_code"
    )
