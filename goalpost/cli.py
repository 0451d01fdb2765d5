"""Run a job on a lake. The exit code is 1 if the quality gate or the job fails."""

import logging
import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from threading import Event

from pyspark.sql import DataFrame

from goalpost.catalog import discover_queries
from goalpost.plans import batch, bronze, gold, redelivery, silver, volume
from goalpost.quality.report import REPORT_TABLE, check_silver
from goalpost.quality.suite import default_suite
from goalpost.session import get_session
from goalpost.sources.areas import build_area_dimension, read_areas
from goalpost.sources.csv_files import read_whole_files
from goalpost.sources.lake import Lake
from goalpost.sources.topic import Topic
from goalpost.streaming import compaction, consumer, health, producer
from goalpost.streaming.provisional import ProvisionalMarts
from goalpost.vocabulary import MAX_ENTITY_COUNT, FIRST_TARGET_YEAR

_MAX_DISPLAY_ROWS = 100
_QUERIES = discover_queries()


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected job and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("goalpost").setLevel(logging.INFO)
    gate_failed = options.job(Lake(get_session(options.local), options.lake), options)
    return 1 if gate_failed else 0


def _batch(lake: Lake, options: Namespace) -> bool:
    """Process a CSV delivery end to end, publishing the marts if the quality gate passes."""
    run = batch.run_batch(
        lake.spark,
        _resolve_sources(lake, options),
        lake.root,
        _load_areas(lake, options),
        options.entity_ceiling,
        multiline=not options.single_line,
        require_all=options.require_all,
    )
    _show(run.summary(lake.spark))
    return not run.published


def _ingest(lake: Lake, options: Namespace) -> None:
    """Ingest a CSV delivery into bronze."""
    sources = _resolve_sources(lake, options)
    ingest_results = bronze.ingest_sources(
        lake, sources, not options.single_line, options.require_all
    )
    _show(volume.compression_report(lake, sources, ingest_results))


def _standardize(lake: Lake, _: Namespace) -> None:
    """Convert the bronze tables to typed silver tables."""
    silver.standardize_sources(lake)
    _show(silver.standardization_report(lake))


def _integrate(lake: Lake, _: Namespace) -> None:
    """Join the silver results to their targets."""
    silver.integrate_levels(lake)
    _show(silver.integration_report(lake.silver_tables()))
    _show(silver.areas_without_result(lake.silver_tables()).toDF("area_without_result"))


def _check(lake: Lake, options: Namespace) -> bool:
    """Run the quality checks on silver."""
    gate_result = check_silver(lake, default_suite(options.entity_ceiling))
    _show(lake.report(REPORT_TABLE).read().orderBy("check_no"))
    return not gate_result.approved


def _build_marts(lake: Lake, options: Namespace) -> None:
    """Build the marts from silver, bypassing the quality gate."""
    gold.build_marts(lake, _load_areas(lake, options))
    _show(gold.mart_report(lake))


def _redeliver(lake: Lake, options: Namespace) -> bool:
    """Merge newly redelivered result files into silver, and republish if the quality gate passes."""
    files = read_whole_files(lake.spark, options.delivery)
    checks = default_suite(options.entity_ceiling)
    run = redelivery.redeliver(
        lake, files, _load_areas(lake, options), checks, options.withhold
    )
    _show(redelivery.result_changes(lake).groupBy("action").count())
    return not run.published


def _run_sql(lake: Lake, options: Namespace) -> None:
    """Query the silver tables and area_dim and show the first rows; --store saves all rows."""
    silver.register_views(lake.silver_tables(), _load_areas(lake, options))
    result = lake.spark.sql(options.query)
    if options.store:
        lake.store_report(options.store, result, logging.INFO)
        result = lake.report(options.store).read()
    _show(result)


def _run_report(lake: Lake, options: Namespace) -> None:
    """Run a built-in query on the silver tables or on exports, and save it under reports/."""
    result = _QUERIES[options.name](lake.spark, options.exports or lake.root)
    lake.store_report(options.name, result, logging.INFO)
    _show(lake.report(options.name).read())


def _show_storage_usage(lake: Lake, _: Namespace) -> None:
    """Show each layer's file count and size in kilobytes."""
    _show(volume.layer_volume(lake))


def _publish(lake: Lake, options: Namespace) -> None:
    """Append a year's municipal results to a topic as events."""
    producer.publish_baseline(lake, options.topic, options.year)


def _consume(lake: Lake, options: Namespace) -> None:
    """Ingest a topic's valid events into bronze and quarantine the rest. Ctrl-C stops gracefully."""
    topic = Topic(lake.spark, options.topic, options.format)
    stop_event = Event()
    previous_handler = signal.signal(signal.SIGINT, lambda *_: stop_event.set())
    try:
        settings = {
            name: vars(options)[name]
            for name in ("batch_size", "idle_seconds", "replay")
        }
        if options.provisional:
            ProvisionalMarts(lake, _load_areas(lake, options)).follow(
                topic, stop=stop_event, **settings
            )
        else:
            consumer.consume(topic, lake, stop=stop_event, **settings)
    finally:
        signal.signal(signal.SIGINT, previous_handler)
    _show(consumer.read_run_metrics(lake))


def _recover(lake: Lake, options: Namespace) -> None:
    """Repair quarantined events whose only problem is a badly formatted id or rate."""
    attempts = health.recover_quarantine(lake, _load_areas(lake, options))
    _show(attempts.groupBy("reason", "recovered").count())


def _compact(lake: Lake, _: Namespace) -> None:
    """Compact the ingested events into monthly files and list the folders no longer read."""
    for folder in compaction.compact(consumer.landed_events(lake), "_ingested_at"):
        print(folder)


def _list_superseded(lake: Lake, _: Namespace) -> None:
    """List superseded table revisions that are eligible for retention cleanup."""
    for layer in ("bronze", "silver", "provisional", "dimensions"):
        for table in lake.tables_in(layer):
            for folder in table.superseded():
                print(folder)


_ARGUMENTS = {
    "lake": {"help": "root folder of the lake"},
    "delivery": {"help": "folder with the delivered CSV files"},
    "topic": {"help": "folder of the topic"},
    "query": {"help": "Spark SQL"},
    "name": {"choices": _QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "--local": {"type": int, "metavar": "CORES", "help": "run on this machine"},
    "--source": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "FILE"),
        "help": "a source whose file in the delivery is not called NAME.csv",
    },
    "--exports": {
        "metavar": "FOLDER",
        "help": "read these Parquet exports instead of the lake",
    },
    "--store": {"metavar": "NAME", "help": "store the whole result under reports/NAME"},
    "--withhold": {
        "action": "store_true",
        "help": "hold back records that would shut the gate",
    },
    "--provisional": {
        "action": "store_true",
        "help": "keep the provisional marts up to date",
    },
    "--single-line": {
        "action": "store_true",
        "help": "skip the search for quoted line breaks",
    },
    "--require-all": {
        "action": "store_true",
        "help": "fail instead of skipping a missing source",
    },
    "--areas": {
        "metavar": "PARQUET",
        "help": "the area dimension (default: Brazil's states)",
    },
    "--entity-ceiling": {
        "type": int,
        "default": MAX_ENTITY_COUNT,
        "help": "entities that exist",
    },
    "--year": {"type": int, "default": FIRST_TARGET_YEAR},
    "--format": {"choices": ("text", "parquet"), "default": "text"},
    "--batch-size": {
        "type": int,
        "default": consumer.EVENTS_PER_FILE,
        "help": "events per file",
    },
    "--idle-seconds": {
        "type": float,
        "default": consumer.IDLE_SECONDS,
        "help": "0 never stops",
    },
    "--replay": {
        "action": "store_true",
        "help": "read the topic again from its first line",
    },
}

_DELIVERY_ARGS = ("delivery", "--source", "--single-line", "--require-all")
_CONSUMER_ARGS = ("topic", "--format", "--batch-size", "--idle-seconds", "--replay")

_JOBS = {
    "batch": (_batch, *_DELIVERY_ARGS, "--areas", "--entity-ceiling"),
    "ingest": (_ingest, *_DELIVERY_ARGS),
    "standardize": (_standardize,),
    "integrate": (_integrate,),
    "check": (_check, "--entity-ceiling"),
    "marts": (_build_marts, "--areas"),
    "redeliver": (_redeliver, "delivery", "--areas", "--entity-ceiling", "--withhold"),
    "sql": (_run_sql, "query", "--areas", "--store"),
    "report": (_run_report, "name", "--exports"),
    "volume": (_show_storage_usage,),
    "publish": (_publish, "topic", "--year"),
    "consume": (_consume, *_CONSUMER_ARGS, "--provisional", "--areas"),
    "recover": (_recover, "--areas"),
    "compact": (_compact,),
    "superseded": (_list_superseded,),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="goalpost", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, *arguments) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in ("lake", *arguments, "--local"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _resolve_sources(lake: Lake, options: Namespace) -> dict[str, str]:
    overrides = {name: f"{options.delivery}/{file}" for name, file in options.source}
    return bronze.find_sources(lake.spark, options.delivery) | overrides


def _load_areas(lake: Lake, options: Namespace) -> DataFrame:
    return (
        read_areas(lake.spark, options.areas)
        if options.areas
        else build_area_dimension(lake.spark)
    )


def _show(report: DataFrame) -> None:
    report.show(_MAX_DISPLAY_ROWS, truncate=False)
