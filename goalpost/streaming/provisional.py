"""Provisional marts that merge the latest streamed results over the batch results.

They are stored under ``<root>/provisional``, skip quality gates, and never modify published gold.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalpost.functions import clock
from goalpost.operators import marts
from goalpost.operators.integrate import integrate
from goalpost.operators.joins import anti_join_keys
from goalpost.operators.rows import (
    complete_cases,
    filter_slice,
    last_per_key,
    union_all,
)
from goalpost.plans.gold import AREA_INDICATOR, TARGET_VS_RESULT
from goalpost.sources.lake import Lake
from goalpost.sources.live_table import LiveTable
from goalpost.sources.scratch import materialize
from goalpost.sources.table import Table
from goalpost.sources.topic import Topic
from goalpost.streaming.consumer import Tally, consume, landed_events
from goalpost.vocabulary import ENTITY_LEVEL, MUNICIPAL_SEGMENT

_KEY = ["entity_id", "year"]

# batch_no only breaks ties between an event and its duplicate from a topic replay.
_RECENCY_ORDER = ["instant", "line_offset", "batch_no"]
_BATCHES_PER_RUN = 10**10


@dataclass(frozen=True)
class ProvisionalMarts:
    """A lake's provisional marts. Requires results, targets and area results in silver."""

    lake: Lake
    areas: DataFrame

    def follow(self, topic: Topic, **options) -> Tally:
        """Run ``consume`` on a topic, refreshing both marts after each micro-batch."""
        if not self._table("area_indicator").exists():
            self._start()
        metrics = consume(topic, self.lake, after_batch=self.refresh, **options)
        # Apply previously ingested events even if no new lines arrived.
        self.refresh()
        return metrics

    def area_indicator(self) -> DataFrame:
        """Return the area mart, where ``streamed_rows`` counts each area's rows from events."""
        return self._table("area_indicator").read()

    def target_vs_result(self) -> DataFrame:
        """Return the target mart, with streamed rows replacing batch rows by entity and year."""
        batch_rows = self._table("batch_rows").read()
        streamed = self._streamed().read()
        unmatched_rows = anti_join_keys(batch_rows, streamed.select(*_KEY).distinct())
        return unmatched_rows.unionByName(streamed.select(*batch_rows.columns))

    def refresh(self) -> None:
        """Apply unprocessed bronze events to the marts. This operation is idempotent.

        The target mart is updated incrementally. The area mart has only a few hundred rows
        and is replaced atomically.
        """
        streamed = self._streamed()
        area_mart = self._table("area_indicator")
        events = landed_events(self.lake).read()
        events = events.withColumn(
            "batch_no", F.col("_run") * _BATCHES_PER_RUN + F.col("_batch")
        )
        last_run, last_batch = divmod(streamed.position(), _BATCHES_PER_RUN)
        new_events = events.filter(
            f"_run > {last_run} OR _run = {last_run} AND _batch > {last_batch}"
        )
        if batch_no := new_events.agg(F.max("batch_no")).first()[0]:
            streamed.append(
                self._compared(materialize(_latest_municipal_results(new_events))),
                batch_no,
            )
        if area_mart.position() != streamed.position():
            self._rank_areas(streamed)

    def _start(self) -> None:
        """Initialize both marts from the batch results."""
        silver = self.lake.silver_tables()
        integrated = integrate(
            silver["entity_result"], silver["entity_target"], ENTITY_LEVEL
        )
        batch_rows = TARGET_VS_RESULT.arrange(
            marts.target_vs_result(integrated, self.areas)
        )
        self._table("batch_rows").overwrite(batch_rows)
        self._rank_areas(self._streamed())

    def _compared(self, results: DataFrame) -> DataFrame:
        integrated = integrate(
            results, self.lake.silver("entity_target").read(), ENTITY_LEVEL
        )
        return marts.target_vs_result(
            integrated, self.areas, "mean_score", *_RECENCY_ORDER
        )

    def _rank_areas(self, streamed: LiveTable) -> None:
        silver = self.lake.silver_tables()
        columns = [*_KEY, "observed_rate", "mean_score"]
        latest = materialize(streamed.read().select(*columns).distinct())
        municipal = filter_slice(
            silver["entity_result"], segment_code=MUNICIPAL_SEGMENT
        ).select(*columns)
        merged = union_all(
            [
                anti_join_keys(municipal, latest.select(*_KEY)),
                latest.withColumn("live", F.lit(1)),
            ]
        ).withColumn("segment_code", F.lit(MUNICIPAL_SEGMENT))
        counts = {"streamed_rows": F.count("live")}
        ranked = marts.area_indicator(
            merged, silver["area_result"], self.areas, **counts
        )
        self._table("area_indicator").revise(
            AREA_INDICATOR.arrange(ranked), streamed.position()
        )

    def _table(self, name: str) -> Table:
        return Table(
            self.lake.spark, self.lake.path("provisional", name), compression="zstd"
        )

    def _streamed(self) -> LiveTable:
        """Return the target mart's streamed rows. Duplicate targets yield several rows per key."""

        def keep_latest(df: DataFrame) -> DataFrame:
            rank = F.rank().over(
                Window.partitionBy(*_KEY).orderBy(*map(F.desc, _RECENCY_ORDER))
            )
            return df.withColumn("place", rank).filter("place = 1").drop("place")

        extra_columns = [
            "0D AS mean_score",
            *(f"0L AS {name}" for name in _RECENCY_ORDER),
        ]
        schema = self._table("batch_rows").read().selectExpr("*", *extra_columns).schema
        path = self.lake.path("provisional", "streamed_rows")
        return LiveTable(self.lake.spark, path, schema, keep_latest)


def _latest_municipal_results(events: DataFrame) -> DataFrame:
    """Return the most recently published municipal event per entity and year as a result row.

    Events without a year or a valid publication timestamp are ignored.
    """
    parsed = events.withColumn("instant", _parse_epoch_micros(F.col("published_at")))
    valid_events = complete_cases(
        filter_slice(parsed, segment_code=MUNICIPAL_SEGMENT), "year", "instant"
    )
    results = valid_events.selectExpr(
        *_KEY, "segment_code", "rate observed_rate", "mean_score", *_RECENCY_ORDER
    )
    return last_per_key(results, _KEY, _RECENCY_ORDER)


def _parse_epoch_micros(text: Column) -> Column:
    """Parse an RFC 3339 timestamp to epoch microseconds, returning null for invalid input."""
    hour_re = "(?:[01][0-9]|2[0-3])"
    min_sec_re = "[0-5][0-9]"
    local_re = rf"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{hour_re}:{min_sec_re}:{min_sec_re}(?:\.[0-9]++)?"
    pattern = rf"\A({local_re})(?:Z|([+-])({hour_re}):({min_sec_re}))\z"
    local_time, sign, hours, minutes = (
        F.regexp_extract(text, pattern, n) for n in range(1, 5)
    )
    # Apply the UTC offset manually, since Spark does not support offsets beyond 18 hours.
    offset = (
        hours.try_cast("long") * clock.MICROS_PER_HOUR
        + minutes.try_cast("long") * clock.MICROS_PER_MINUTE
    )
    signed_offset = F.when(sign == "+", offset).when(sign == "-", -offset).otherwise(0)
    return (
        F.unix_micros(F.concat(local_time, F.lit("Z")).try_cast("timestamp"))
        - signed_offset
    )
