"""Ingest late and corrected results, upsert them into silver and publish via the quality gate.

Bronze retains every file received, in one numbered table per call. Silver is always the batch
table merged with all deliveries, so the result is independent of file order and grouping. Silver
and the target mart each checkpoint the number of deliveries applied, so the next job picks up
pending deliveries after an interruption or a quality gate failure.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalpost.operators.csv_records import split_records
from goalpost.operators.integrate import integrate
from goalpost.operators.joins import balanced_join, anti_join_keys
from goalpost.operators.marts import target_vs_result
from goalpost.operators.ordering import sort_by_key
from goalpost.operators.rows import filter_slice, is_one_of, last_per_key, union_all
from goalpost.operators.standardize import standardize_table
from goalpost.plans.batch import BatchRun, validate_and_publish
from goalpost.plans.bronze import adaptive_partition_write, read_bronze
from goalpost.plans.gold import TARGET_VS_RESULT
from goalpost.plans.silver import integrate_levels
from goalpost.quality.checks import Check
from goalpost.quality.offenders import find_violations
from goalpost.session import map_concurrently, run_concurrently
from goalpost.sources import files
from goalpost.sources.csv_files import null_missing_cells
from goalpost.sources.lake import Lake
from goalpost.sources.scratch import materialize
from goalpost.sources.table import (
    Table,
    with_year_partition,
    get_partition_values,
    year_partition,
)
from goalpost.vocabulary import (
    ENTITY_LEVEL,
    ENTITY_RESULT,
    ENTITY_TARGET,
    LEVEL_COLUMNS,
    UNKNOWN_SEGMENT,
    TableSpec,
)

# Columns a re-delivered file may contain; 'observacao' is a free-text comment.
FILE_COLUMNS = (
    "ano",
    "id_municipio",
    "serie",
    "rede",
    "taxa_alfabetizacao",
    "media_portugues",
    *(f"proporcao_aluno_nivel_{level}" for level in range(len(LEVEL_COLUMNS))),
    "observacao",
)

# Each of these is a folder of numbered tables, one per delivery.
REDELIVERED_TABLE = "redelivered_result"
OVERLONG_TABLE = "overlong_records"
UNKEYED_TABLE = "unkeyed_records"

WITHHELD_TABLE = "withheld_results"

_ENTITY_YEAR_KEY = ["entity_id", "year"]
_KEY = [*_ENTITY_YEAR_KEY, "grade", "segment_code"]
_FILE_KEY = ["_source_file", "delivered_at"]
_PRECEDENCE = ["delivered_at", "_source_file", "record_no"]
_INITIAL_POSITION = {"deliveries": 0, "withholding": False}


def redeliver(
    lake: Lake,
    result_files: DataFrame,
    areas: DataFrame,
    checks: Sequence[Check],
    withhold: bool = False,
) -> BatchRun:
    """Load new files into bronze and silver, then republish all marts if the quality gate passes.

    If the gate fails, gold is unchanged; check ``published`` and ``verdict`` on the returned run.
    See ``upsert_redeliveries`` for ``withhold``.
    """
    run = BatchRun()
    with run.stage("bronze"):
        land_result_files(lake, result_files)
    with run.stage("standardize"):
        upsert_redeliveries(lake, withhold)
    with run.stage("integrate") as stage:
        stage.row_counts = integrate_levels(lake, [ENTITY_LEVEL.table])
    return validate_and_publish(lake, areas, checks, run)


def land_result_files(lake: Lake, result_files: DataFrame) -> None:
    """Ingest CSV files (``file_name``, ``delivered_at``, ``csv_text``) into bronze as one delivery.

    Files already ingested with the same name and delivery time are skipped. Records with more
    fields than their header cannot be mapped to columns and are quarantined instead. Records
    without a valid key are written to bronze and also quarantined with a reject reason.
    """
    delivery_number = _delivery_count(lake) + 1
    new_files_df = result_files.withColumnRenamed("file_name", "_source_file")
    if delivery_number > 1:
        ingested_df = union_all(
            [
                _read_valid_records(lake),
                *(
                    read_quarantined(lake, name)
                    for name in (OVERLONG_TABLE, UNKEYED_TABLE)
                ),
            ]
        )
        new_files_df = anti_join_keys(
            new_files_df, ingested_df.select(*_FILE_KEY).distinct()
        )
    records_df = split_records(new_files_df, FILE_COLUMNS)
    records_df = materialize(
        records_df.withColumn("record", F.when(F.col("overlong"), F.col("record")))
    )
    lineage_columns = ["_source_file", "record_no", "delivered_at"]
    overlong_df = records_df.filter("overlong").select(*lineage_columns, "record")
    bronze_df = (
        records_df.filter("NOT overlong")
        .select(
            *lineage_columns,
            *FILE_COLUMNS,
            F.lit(datetime.now(UTC)).alias("_ingested_at"),
        )
        .transform(null_missing_cells, FILE_COLUMNS)
    )
    flagged_df = materialize(
        _with_reject_reason(standardize_table(bronze_df, ENTITY_RESULT))
    )
    invalid_key_df, valid_df = (
        flagged_df.filter(f"reason IS {null_check}")
        for null_check in ("NOT NULL", "NULL")
    )
    run_concurrently(
        lake.spark,
        lambda: lake.quarantine(
            _delivery_table_name(OVERLONG_TABLE, delivery_number)
        ).overwrite(overlong_df),
        lambda: lake.quarantine(
            _delivery_table_name(UNKEYED_TABLE, delivery_number)
        ).overwrite(invalid_key_df),
        lambda: lake.silver(
            _delivery_table_name(REDELIVERED_TABLE, delivery_number)
        ).overwrite(valid_df.drop("reason")),
    )
    # Write the bronze table last, because its existence marks the delivery as committed.
    adaptive_partition_write(
        bronze_df, lake.bronze(_delivery_table_name(REDELIVERED_TABLE, delivery_number))
    )


def read_landed_records(lake: Lake) -> DataFrame:
    """Read all raw re-delivered records from bronze, with their source file and record number."""
    return union_all(
        read_bronze(lake.bronze(table_name))
        for table_name in _list_delivery_tables(lake, REDELIVERED_TABLE)
    )


def upsert_redeliveries(lake: Lake, withhold: bool = False) -> None:
    """Upsert the latest re-delivered record for each key into the silver entity results.

    Only year partitions with pending records are rewritten, in one atomic revision. With
    ``withhold``, a re-delivered (year, entity) that would violate an ERROR rule keeps its batch
    rows and is listed with the violated rules in the ``withheld_results`` report. Its records
    remain in bronze and are re-evaluated on each upsert.
    """
    table = lake.silver(ENTITY_RESULT.name)
    checkpoint = {"deliveries": _delivery_count(lake), "withholding": withhold}
    pending_df = _get_pending_records(lake, table, checkpoint)
    if pending_df is None:
        return
    affected_partitions = get_partition_values(pending_df, year_partition())
    partition_filter = is_one_of(year_partition(), affected_partitions)
    base_df = table.read(revised=False).filter(partition_filter)
    latest_df = materialize(
        last_per_key(
            _read_valid_records(lake).filter(partition_filter), _KEY, _PRECEDENCE
        )
    )

    def upsert_into_base(updates_df: DataFrame) -> DataFrame:
        return union_all(
            [anti_join_keys(base_df, updates_df.select(*_KEY)), updates_df]
        ).to(base_df.schema)

    merged_df = upsert_into_base(latest_df)
    if withhold or lake.report(WITHHELD_TABLE).exists():
        violations_df = find_violations(
            {ENTITY_RESULT.name: merged_df}, [ENTITY_RESULT.name]
        )
        violations_df = violations_df.selectExpr(
            "year", "place AS entity_id", "rule", "offences"
        )
        delivered_keys_df = (
            latest_df.select(*_ENTITY_YEAR_KEY).distinct().filter(F.lit(withhold))
        )
        lake.store_report(
            WITHHELD_TABLE,
            balanced_join(violations_df, delivered_keys_df, _ENTITY_YEAR_KEY),
        )
        merged_df = upsert_into_base(_exclude_withheld(lake, latest_df))
    sorted_df = sort_by_key(
        with_year_partition(merged_df), [F.asc("year"), *ENTITY_RESULT.key[1:]]
    )
    table.revise(sorted_df, checkpoint, emptied=affected_partitions)


def result_changes(lake: Lake) -> DataFrame:
    """Return the latest record's ``delivery_file`` and merge ``action`` for each re-delivered key.

    The action is 'inserted' if the key has no batch rows, 'confirmed' if all its batch rows already
    had the delivered rate and score, and 'updated' otherwise.
    """
    latest_df = materialize(last_per_key(_read_valid_records(lake), _KEY, _PRECEDENCE))
    base_df = lake.silver(ENTITY_RESULT.name).read(revised=False)
    metrics = F.struct("observed_rate", "mean_score")
    comparison_df = (
        balanced_join(
            base_df.select(*_KEY, metrics.alias("stored")),
            latest_df.select(*_KEY, metrics.alias("delivered")),
            _KEY,
        )
        .groupBy(*_KEY)
        .agg(F.expr("bool_and(stored = delivered) AS agrees"))
    )
    if lake.report(WITHHELD_TABLE).exists():
        latest_df = _exclude_withheld(lake, latest_df)
    return latest_df.join(comparison_df, _KEY, "left").selectExpr(
        *_KEY,
        "IF(agrees IS NULL, 'inserted', IF(agrees, 'confirmed', 'updated')) AS action",
        "_source_file AS delivery_file",
    )


def merged_results(lake: Lake) -> DataFrame:
    """Return the silver entity results with each row's merge action and delivery file."""
    silver_df = lake.silver(ENTITY_RESULT.name).read()
    results_df = silver_df.select(
        *ENTITY_RESULT.key, "observed_rate", "mean_score", *LEVEL_COLUMNS
    )
    return balanced_join(results_df, result_changes(lake), _KEY, "left").fillna(
        "kept", "action"
    )


def read_quarantined(lake: Lake, name: str) -> DataFrame:
    """Read the records in ``OVERLONG_TABLE`` or ``UNKEYED_TABLE`` across all deliveries."""
    return _read_in_single_scan(
        [
            lake.quarantine(table_name)
            for table_name in _list_delivery_tables(lake, name)
        ]
    )


def unused_records(lake: Lake) -> DataFrame:
    """Return the file, record number and ``reason`` for each rejected re-delivered record."""
    overlong_df = read_quarantined(lake, OVERLONG_TABLE).withColumn(
        "reason", F.lit("too_many_cells")
    )
    rejected_df = union_all([overlong_df, read_quarantined(lake, UNKEYED_TABLE)])
    return rejected_df.selectExpr(
        "_source_file AS delivery_file", "record_no", "reason"
    )


def refresh_target_mart(lake: Lake, areas: DataFrame) -> None:
    """Recompute the target mart for the (year, entity) keys upserted since its last refresh.

    The quality gate is not run. The result matches a full rebuild, and other year partitions are
    left untouched. A changed year missing from the mart is recomputed in full, which also recovers
    from a refresh interrupted between deleting a partition's old files and moving in the new ones.
    """
    table = TARGET_VS_RESULT.table(lake)
    silver = lake.silver_tables()
    checkpoint = lake.silver(ENTITY_RESULT.name).position() or _INITIAL_POSITION
    pending_df = _get_pending_records(lake, table, checkpoint)
    if pending_df is None:
        return
    changes_df = filter_slice(pending_df, segment_code=ENTITY_LEVEL.segment)
    affected_partitions = get_partition_values(changes_df, year_partition())
    partition_filter = is_one_of(year_partition(), affected_partitions)
    missing_partition_filter = is_one_of(
        year_partition(),
        [year for year in affected_partitions if not table.has_partition(year)],
    )
    stale_df = union_all(
        [changes_df, silver[ENTITY_RESULT.name].filter(missing_partition_filter)]
    )
    changed_keys_df = materialize(stale_df.select(*_ENTITY_YEAR_KEY).distinct())

    def load_changed_rows(spec: TableSpec) -> DataFrame:
        return materialize(
            balanced_join(
                silver[spec.name].filter(partition_filter),
                changed_keys_df,
                _ENTITY_YEAR_KEY,
            )
        )

    results_df, targets_df = map_concurrently(
        lake.spark, load_changed_rows, [ENTITY_RESULT, ENTITY_TARGET]
    ).values()
    recomputed_df = target_vs_result(
        integrate(results_df, targets_df, ENTITY_LEVEL), areas
    )
    existing_df = table.read().filter(partition_filter)
    refreshed_df = anti_join_keys(existing_df, changed_keys_df).unionByName(
        recomputed_df
    )
    emptied_years_df = existing_df.select("year").subtract(refreshed_df.select("year"))
    if checkpoint["withholding"] and not emptied_years_df.isEmpty():
        # Withholding removed every row of a year, and only a full overwrite drops its partition.
        unaffected_df = table.read().filter(~partition_filter.eqNullSafe(True))
        table.overwrite(
            TARGET_VS_RESULT.arrange(
                materialize(unaffected_df.unionByName(refreshed_df))
            )
        )
    else:
        table.overwrite_partitions(TARGET_VS_RESULT.arrange(refreshed_df), checkpoint)


def _with_reject_reason(df: DataFrame) -> DataFrame:
    reason = F.coalesce(
        *[F.when(F.isnull(name), f"null_{name}") for name in ENTITY_RESULT.key],
        F.when(F.col("segment_code") == UNKNOWN_SEGMENT, "unknown_segment"),
    )
    return df.withColumn("reason", reason)


def _exclude_withheld(lake: Lake, df: DataFrame) -> DataFrame:
    return anti_join_keys(
        df, lake.report(WITHHELD_TABLE).read().select(*_ENTITY_YEAR_KEY).distinct()
    )


def _get_pending_records(
    lake: Lake, table: Table, desired_checkpoint: dict
) -> DataFrame | None:
    """Return records whose keys may need updating to reach ``desired_checkpoint``, or ``None``."""
    current_checkpoint = table.position() or _INITIAL_POSITION
    if current_checkpoint == desired_checkpoint or not desired_checkpoint["deliveries"]:
        return None
    # Withholding depends on all records and can change for any delivery, so reprocess them all.
    after_delivery = (
        0
        if current_checkpoint["withholding"] or desired_checkpoint["withholding"]
        else current_checkpoint["deliveries"]
    )
    return _read_valid_records(lake, after_delivery)


def _delivery_table_name(name: str, delivery_number: int) -> str:
    return f"{name}/delivery-{delivery_number:06d}"


def _delivery_count(lake: Lake) -> int:
    return len(
        files.list_matching(
            lake.spark, f"{lake.bronze(REDELIVERED_TABLE).path}/*/_manifest-*"
        )
    )


def _list_delivery_tables(lake: Lake, name: str, after_delivery: int = 0) -> list[str]:
    return [
        _delivery_table_name(name, index + 1)
        for index in range(after_delivery, _delivery_count(lake))
    ]


def _read_valid_records(lake: Lake, after_delivery: int = 0) -> DataFrame:
    return _read_in_single_scan(
        [
            lake.silver(table_name)
            for table_name in _list_delivery_tables(
                lake, REDELIVERED_TABLE, after_delivery
            )
        ]
    )


def _read_in_single_scan(tables: list[Table]) -> DataFrame:
    """Read plain Parquet tables that share a schema in one scan, keeping the plan size constant."""
    reader = tables[0].spark.read.schema(tables[0].read().schema)
    return reader.parquet(*[table.path for table in tables])
