"""Deterministic rounding and averaging, independent of how rows are partitioned.

Both rounding functions scale the double by 100 first, as dataframe and SQL tools commonly do.
Spark's ``round(x, 2)`` rounds the decimal representation and differs on values such as 1.005.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXACT_DECIMAL_TYPE = "decimal(28, 15)"
_DECIMAL_LIMIT = 1e13


def round_half_even(value: Column) -> Column:
    """Round to two decimals, ties to even. Adding 0.0 normalizes negative zero."""
    return F.rint(value * 100) / 100 + 0.0


def round_half_away(value: Column) -> Column:
    """Round to two decimals, ties away from zero. Adding 0.0 normalizes negative zero."""
    return F.round(value * 100) / 100 + 0.0


def exact_sums(
    df: DataFrame, key: Sequence[str], *measures: str, **counts: Column
) -> DataFrame:
    """Pre-aggregate the ``counts`` and each measure's decimal sum per key, for ``exact_mean``.

    Floating-point sums depend on row order, which can push a mean across a rounding boundary and
    change a rank, so values are summed as decimals. Values too large for the decimal type are
    summed separately, grouped by power of ten, so keys with such values produce a few extra rows.
    """
    powers, aggregations = [], []
    for name in measures:
        is_large = F.abs(name) >= _DECIMAL_LIMIT
        number_parts = F.split(F.col(name).cast("string"), "E")
        exponent = F.get(number_parts, 1).cast("int")
        residual_exponent = exponent % 10 + 1
        scaled = F.concat_ws("E", number_parts[0], residual_exponent).try_cast(
            _EXACT_DECIMAL_TYPE
        )
        decimal_value = F.when(is_large, scaled).otherwise(
            F.col(name).try_cast(_EXACT_DECIMAL_TYPE)
        )
        powers.append(
            F.when(is_large, exponent - residual_exponent)
            .otherwise(0)
            .alias(f"{name}_power")
        )
        aggregations += [
            F.sum(decimal_value).alias(f"{name}_sum"),
            F.count(name).alias(f"{name}_count"),
        ]
    return df.groupBy(*key, *powers).agg(
        *aggregations, *[count.alias(n) for n, count in counts.items()]
    )


def exact_mean(measure: str) -> Column:
    """Aggregate ``exact_sums`` output into an order-independent mean, rounded to two decimals."""
    power = F.col(f"{measure}_power")
    partial_sum = F.col(f"{measure}_sum")
    count = F.sum(f"{measure}_count")
    in_range_sum = F.sum(F.when(power == 0, partial_sum))
    large_terms = F.collect_list(
        F.when((power > 0) & (partial_sum != 0), partial_sum * F.pow(10.0, power))
    )
    large_sum = F.aggregate(
        F.sort_array(large_terms), F.lit(0.0), lambda acc, x: acc + x
    )
    in_range_mean = F.try_divide(F.coalesce(in_range_sum, F.lit(0)), count)
    rounded_mean = F.round(in_range_mean, 2).cast("double")
    combined_mean = round_half_away(F.try_divide(large_sum, count) + in_range_mean)
    return F.when(large_sum == 0, rounded_mean).otherwise(combined_mean)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to an inclusive range."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def sum_if(condition: Column, weight: Column) -> Column:
    """Sum ``weight`` over matching rows (a weighted ``count_if``), returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, weight)), F.lit(0))
