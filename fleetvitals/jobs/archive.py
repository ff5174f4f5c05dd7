"""Archive expired snapshots as hourly rollups to preserve trends beyond the retention period."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.concurrency import run_concurrently
from fleetvitals.functions.clock import HOUR, MINUTE, date_of, floor_time
from fleetvitals.functions.numbers import exact_sum, int_div
from fleetvitals.history import StoredHistory
from fleetvitals.jobs.retention import apply_retention
from fleetvitals.operators import memory, waits
from fleetvitals.operators.counter_rules import NAMES
from fleetvitals.operators.intervals import WIDTH_COLUMN
from fleetvitals.operators.joins import tasks_for_scans
from fleetvitals.operators.snapshots import RETENTION_DAYS, retention_cutoff_date
from fleetvitals.partitioning import with_min_shuffle_partitions
from fleetvitals.reports import Reports
from fleetvitals.sources.folders import Folder
from fleetvitals.sources.period import Period
from fleetvitals.store.layout import HEADER_TABLE, Store
from fleetvitals.store.table import Table
from fleetvitals.workspace import checkpointed

# Data is archived per server-hour: the intervals that start in that hour, plus the wait samples taken in it.
_ARCHIVE_KEY = ["server_id", "source_hour"]


@dataclass(frozen=True)
class _Rollup:
    """An hourly report stored as sums and counts, which unlike means are additive across the archive and the store."""

    facts: str
    rows_of: Callable[[Reports], DataFrame]
    names: list[str]
    integers: list[str]
    doubles: tuple[str, ...] = ()

    def sums(self, reports: Reports) -> DataFrame:
        width = F.col(WIDTH_COLUMN) if WIDTH_COLUMN in self.integers else F.lit(0)
        source_hour = floor_time(
            F.col("report_time") - width * F.lit(MINUTE), HOUR
        ).alias("source_hour")
        report_hour = floor_time("report_time", HOUR).alias("report_time")
        grouped = self.rows_of(reports).groupBy(
            "server_id", source_hour, report_hour, *self.names
        )
        return grouped.agg(
            *(exact_sum(measure).alias(f"{measure}_sum") for measure in self.integers),
            *(F.sum(measure).alias(f"{measure}_sum") for measure in self.doubles),
            *(
                F.count(measure).alias(f"{measure}_count")
                for measure in [*self.integers, *self.doubles]
            ),
        )

    def means(self, sums: DataFrame) -> DataFrame:
        def mean(measure: str) -> Column:
            total = F.sum(f"{measure}_sum")
            count = F.nullifzero(F.sum(f"{measure}_count"))
            value = total / count if measure in self.doubles else int_div(total, count)
            return (value.cast("int") if measure == WIDTH_COLUMN else value).alias(
                measure
            )

        return sums.groupBy("server_id", "report_time", *self.names).agg(
            *map(mean, [*self.doubles, *self.integers])
        )


ROLLUPS = {
    "memory": _Rollup(
        "process_memory",
        Reports.memory_report,
        ["report_name"],
        [*memory.MEASURES, WIDTH_COLUMN],
    ),
    "performance_counters": _Rollup(
        "perf_counters",
        Reports.counter_report,
        [*NAMES, "report_name"],
        [WIDTH_COLUMN],
        ("cntr_value",),
    ),
    "waits": _Rollup(
        "wait_stats",
        Reports.wait_rollup,
        ["wait_type", "category_name", "is_ignored"],
        waits.MEASURES,
    ),
}


class Archive:
    """A folder with one table of hourly sums per report, plus an ``hours`` table of the archived server-hours.

    An hour is committed once it is recorded in ``hours``. From then on its reports come only from the archive,
    which prevents double counting even if its snapshots are still in the store or are redelivered.
    """

    def __init__(self, store: Store, location: str):
        self._store = store
        self._folder = Folder(store.spark, location)
        self._covered = self._table("hours").create(
            "server_id bigint, source_hour timestamp_ntz"
        )

    def take_expired(
        self, as_of: datetime, retention_days: int = RETENTION_DAYS
    ) -> None:
        """Archive expired snapshots, and only then delete them from the store.

        An interrupted run is completed by the next run.
        """
        cutoff_date = retention_cutoff_date(as_of, retention_days)
        if any(day < cutoff_date for day in self._store[HEADER_TABLE].dates()):
            self._add_hours_before(cutoff_date)
        apply_retention(self._store, as_of, retention_days)

    def report(self, name: str) -> DataFrame:
        """Return one of the hourly ``ROLLUPS`` across the archive and the store, as if nothing had expired."""
        rollup = ROLLUPS[name]
        archived_hours = self._covered.read()
        sums = rollup.sums(Reports(StoredHistory(self._store))).join(
            archived_hours, _ARCHIVE_KEY, "left_anti"
        )
        if self._table(name).exists():
            sums = sums.unionByName(
                self._table(name).read().join(archived_hours, _ARCHIVE_KEY, "left_semi")
            )
        return rollup.means(sums)

    def tasks(self, *names: str) -> int:
        """Return the number of tasks needed for the stored and archived source rows of the named reports."""
        store_tables = [
            self._store[table]
            for table in [HEADER_TABLE, *(ROLLUPS[name].facts for name in names)]
        ]
        archive_tables = [table for table in map(self._table, names) if table.exists()]
        return tasks_for_scans(
            table.read() for table in [*store_tables, *archive_tables]
        )

    def _add_hours_before(self, cutoff_date: date) -> None:
        # Read past the cutoff: an interval that starts before it may end after it, or depend on a snapshot at it.
        widths = StoredHistory(self._store).widths()
        scan_end = (
            datetime.combine(cutoff_date, datetime.min.time()) + max(widths) * MINUTE
        )
        reports = Reports(
            StoredHistory(self._store, Period.between(datetime.min, scan_end)), widths
        )
        start_times = reports.history.headers.select("server_id", "snapshot_time")
        start_times = start_times.union(
            reports.intervals.select("server_id", "interval_start")
        )
        hours = start_times.select(
            "server_id", floor_time("snapshot_time", HOUR).alias("source_hour")
        ).distinct()
        pending_hours = checkpointed(hours.filter(date_of("source_hour") < cutoff_date))
        period = Period.of(pending_hours, "source_hour")
        pending_hours = pending_hours.join(
            self._covered.read(period), _ARCHIVE_KEY, "left_anti"
        )

        def write_rollup(name: str) -> None:
            rollup = ROLLUPS[name]
            sums = with_min_shuffle_partitions(
                rollup.sums(reports), reports.history.tasks(rollup.facts)
            ).join(pending_hours, _ARCHIVE_KEY, "left_semi")
            self._table(name).create(sums.schema).reconcile(sums, pending_hours, period)

        run_concurrently(
            self._store.spark, (partial(write_rollup, name) for name in ROLLUPS)
        )
        self._covered.append(pending_hours)

    def _table(self, name: str) -> Table:
        return Table(self._folder / name, dated_by="source_hour")
