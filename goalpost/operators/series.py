"""Window functions over ordered series, one of which may hold a third of all rows.

A plain window sorts a whole series in one task. Here a long series is cut into slices at
points taken from a sample. Each slice gets its own window, and what lies beyond its ends comes
from a table with one summary row per slice. Short series are not cut and cost nothing extra.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from goalpost.operators.joins import equi_join
from goalpost.session import spread_width
from goalpost.sources.scratch import materialize, checkpoint_reliably

MIN_SLICE_ROWS = 20_000

_SAMPLES_PER_SLICE = 40


@dataclass(frozen=True)
class Scan:
    """A window function that can be put together from slices.

    ``over`` computes it along rows, or along slice summaries. ``summarize`` reduces a slice, given
    the value and the row position. ``combine`` merges a row's own slice with the others.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_preceding(value: Column) -> Scan:
    """The sum of the value over all earlier rows; 0 for the first."""
    return Scan(
        value,
        over=lambda value, window: F.coalesce(
            F.sum(value).over(_preceding_rows(window)), F.lit(0)
        ),
        summarize=lambda value, _: F.sum(value),
        combine=lambda own, others: own + F.coalesce(others, F.lit(0)),
    )


def series_total(value: Column) -> Scan:
    """The sum of the value over the whole series."""
    everything = (Window.unboundedPreceding, Window.unboundedFollowing)
    return Scan(
        value,
        over=lambda value, window: F.sum(value).over(window.rowsBetween(*everything)),
        summarize=lambda value, _: F.sum(value),
        combine=lambda own, all_slices: F.coalesce(all_slices, own),
    )


def max_preceding(value: Column) -> Scan:
    """The highest value among all earlier rows."""
    return Scan(
        value,
        over=lambda value, window: F.max(value).over(_preceding_rows(window)),
        summarize=lambda value, _: F.max(value),
        combine=F.greatest,
    )


def last_non_null_preceding(value: Column) -> Scan:
    """The value in the nearest earlier row that has one."""
    return Scan(
        value,
        over=lambda value, window: F.last(value, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summarize=lambda value, position: F.max_by(
            value, F.when(value.isNotNull(), position)
        ),
        combine=F.coalesce,
    )


def next_value(value: Column) -> Scan:
    """The value, which must never be null, in the next row."""
    return Scan(
        value,
        over=lambda value, window: F.lead(value).over(window),
        summarize=F.min_by,
        combine=F.coalesce,
    )


class OrderedSeries:
    """The series of a table: rows with an equal ``key``, ascending in an ``order`` without ties.

    Creating it counts and samples ``rows``, so they should be cheap to scan. The cuts only
    spread the work: wherever they fall, the results are those of a plain window.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        min_slice_rows: int | None = None,
    ):
        self._key, self._order = list(key), list(order)
        self._max_cuts = spread_width(rows.sparkSession)
        self._cuts = self._find_cuts(rows, min_slice_rows or MIN_SLICE_ROWS)

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add a column per scan to any rows of these series.

        The result may have helper columns, with which a further scan needs no new shuffle.
        """
        if self._cuts is None:
            return rows.withColumns(self._along_rows(scans, self._key))
        sliced = rows if "_slice" in rows.columns else self._with_slice(rows)
        slice_key = [*self._key, "_slice"]
        position = F.struct(*self._order)
        along_slices = Window.partitionBy(*self._key).orderBy("_slice")
        beyond = (
            sliced.filter(F.isnotnull("_cut_count"))
            .groupBy(*slice_key)
            .agg(
                *[
                    s.summarize(s.value, position).alias(name)
                    for name, s in scans.items()
                ]
            )
            .withColumns(
                {name: s.over(F.col(name), along_slices) for name, s in scans.items()}
            )
            .withColumnsRenamed({name: f"_beyond_{name}" for name in scans})
        )
        within = sliced.withColumns(self._along_rows(scans, slice_key))
        # At most two summaries per cut, so the broadcast grows with the cluster, not the data.
        both = equi_join(within, F.broadcast(beyond), slice_key, "left")
        combined = {
            name: scan.combine(F.col(name), F.col(f"_beyond_{name}"))
            for name, scan in scans.items()
        }
        return both.withColumns(combined).select(*within.columns)

    def _along_rows(
        self, scans: dict[str, Scan], key: Sequence[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*key).orderBy(*self._order)
        return {name: scan.over(scan.value, window) for name, scan in scans.items()}

    def _find_cuts(self, rows: DataFrame, min_slice_rows: int) -> DataFrame | None:
        """The sorted ``_cuts`` of each series that is longer than a slice, if any is."""
        row_count = rows.count()
        if row_count <= min_slice_rows:
            return None
        slice_rows = max(min_slice_rows, row_count // self._max_cuts)
        step = min(_SAMPLES_PER_SLICE, slice_rows)
        sampled_no = F.row_number().over(
            Window.partitionBy(*self._key).orderBy(*self._order)
        )
        cuts = checkpoint_reliably(
            rows.select(*self._key, *self._order)
            .sample(step / slice_rows, seed=0)
            .withColumn("_is_cut", sampled_no % step == 0)
            .filter("_is_cut")
            .groupBy(*self._key)
            .agg(
                F.sort_array(F.collect_list(F.struct(*self._order))).alias("_cuts"),
                F.count("*").alias("_cut_count"),
            )
        )
        return None if cuts.isEmpty() else cuts

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add the series' ``_cut_count``, null if it is uncut, and each row's ``_slice``.

        The binary search is written out step by step, which keeps it in compiled code.
        """
        position = f"struct({', '.join(self._order)})"
        rows = equi_join(rows, F.broadcast(self._cuts), self._key, "left")
        rows = rows.selectExpr("*", "0 AS _slice")
        for power in reversed(range(self._max_cuts.bit_length() + 1)):
            ahead = f"_slice + {2**power}"
            step = f"IF(try_element_at(_cuts, {ahead}) <= {position}, {ahead}, _slice)"
            rows = rows.withColumn("_slice", F.expr(step))
        return rows.drop("_cuts")


def scan_global(rows: DataFrame, order: Sequence[str], **scans: Scan) -> DataFrame:
    """Store a table and scan it as one series, which is still spread over many tasks."""
    stored = materialize(rows.withColumn("_series", F.lit(0)))
    scanned = OrderedSeries(stored, ["_series"], order).scan(stored, **scans)
    return scanned.select(*rows.columns, *scans)
