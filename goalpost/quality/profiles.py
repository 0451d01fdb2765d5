"""Profile what the quality gate misses: coercion losses, trajectory defects and coverage gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalpost.functions import cells
from goalpost.operators.rows import (
    complete_cases,
    filter_slice,
    location_column,
    key_presence_flags,
)
from goalpost.vocabulary import (
    FIRST_TARGET_YEAR,
    HORIZON_TARGET,
    HORIZON_YEAR,
    RATE_RANGE,
    SOURCE_AREA,
    SOURCE_ENTITY,
    SOURCE_SEGMENT,
    TARGET_COLUMNS,
    INTEGER_COLUMNS,
    Level,
    TableSpec,
)


def profile_coercion_losses(raw_df: DataFrame) -> DataFrame:
    """Count the missing, parsed and unparseable values in each numeric source column."""
    label_columns = (SOURCE_ENTITY, SOURCE_AREA, SOURCE_SEGMENT)
    numeric_columns = [name for name in raw_df.columns if name not in label_columns]
    column = F.col("column_name")
    parsed_value = F.when(
        column.isin(*INTEGER_COLUMNS), cells.parse_whole_number("cell")
    ).otherwise(cells.parse_number("cell"))
    parsed_df = raw_df.unpivot(
        [], list(map(cells.sql_name, numeric_columns)), "column_name", "cell"
    ).select(
        column,
        cells.null_if_missing("cell").isNull().alias("missing"),
        parsed_value.alias("value"),
    )
    # Add an uncounted placeholder row per column so empty tables still appear in the profile.
    placeholder_df = raw_df.sparkSession.range(1).select(
        F.explode(F.lit(numeric_columns)).alias("column_name")
    )
    return (
        parsed_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(column)
        .agg(
            F.count_if("missing").alias("missing_cells"),
            F.count("value").alias("readable_cells"),
            F.count_if(~F.col("missing") & F.isnull("value")).alias("lost_cells"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def find_trajectory_defects(target_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per target row and ``defect``, with the first affected ``target_year``."""
    columns = list(TARGET_COLUMNS.values())
    low, high = RATE_RANGE
    any_target = f"coalesce({', '.join(columns)})"

    def first_defect_year_sql(condition: str) -> str:
        cases = []
        for position, (year, name) in enumerate(TARGET_COLUMNS.items()):
            previous_target = (
                f"coalesce({', '.join([*reversed(columns[:position]), 'NULL'])})"
            )
            cases.append(
                f"WHEN {condition.format(target=name, earlier=previous_target)} THEN {year}"
            )
        return f"CASE {' '.join(cases)} END"

    defect_exprs = {
        "empty": f"IF({any_target} IS NULL, {FIRST_TARGET_YEAR}, NULL)",
        "late_start": (
            f"IF({columns[0]} IS NULL AND {any_target} IS NOT NULL, {FIRST_TARGET_YEAR}, NULL)"
        ),
        "hole": first_defect_year_sql("{target} IS NULL AND {earlier} IS NOT NULL"),
        "falling": first_defect_year_sql("{target} < {earlier}"),
        "out_of_range": first_defect_year_sql(
            f"{{target}} < {low} OR {{target}} > {high}"
        ),
        "wrong_end": f"IF({columns[-1]} != {HORIZON_TARGET}, {HORIZON_YEAR}, NULL)",
    }
    defect_years = [
        F.expr(f"bigint({year_sql}) AS {defect}")
        for defect, year_sql in defect_exprs.items()
    ]
    return (
        target_df.select("year", location_column(spec), "segment_code", *defect_years)
        .unpivot(
            ["year", "place", "segment_code"],
            list(defect_exprs),
            "defect",
            "target_year",
        )
        .filter("target_year IS NOT NULL")
    )


def find_coverage_gaps(
    result_df: DataFrame, target_df: DataFrame, level: Level
) -> DataFrame:
    """Summarise years with only a target or only a result, per location and ``lacking`` side."""
    key = [level.place, "year"]
    side_dfs = {
        side: complete_cases(filter_slice(df, segment_code=level.segment), *key)
        for side, df in (("result", result_df), ("target", target_df))
    }

    def summarize_gaps(side: str) -> Column:
        missing_year = F.when(~F.col(side), F.col("year"))
        return F.struct(
            F.lit(side).alias("lacking"),
            F.count(missing_year).alias("years_affected"),
            F.min(missing_year).alias("first_year"),
            F.max(missing_year).alias("last_year"),
            (~F.bool_or(side)).alias("in_all_years"),
        )

    return (
        key_presence_flags(key, **side_dfs)
        .groupBy(F.col(level.place).alias("place"))
        .agg(F.array(*map(summarize_gaps, side_dfs)).alias("sides"))
        .select("place", F.inline("sides"))
        .filter("years_affected > 0")
    )
