"""Monitoring reports built from telemetry history."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame

from fleetvitals.history import History
from fleetvitals.operators import counters, intervals, memory, waits
from fleetvitals.operators.intervals import ROLLUP_MINUTES


class Reports:
    """The four reports and their rollups, as lazy DataFrames. ``widths`` overrides the configured interval widths."""

    def __init__(
        self,
        history: History,
        widths: Sequence[int] | None = None,
        keep_lone_starts: bool = False,
    ):
        self.history = history
        self.widths = (
            history.widths()
            if widths is None
            else intervals.resolve_report_widths(widths)
        )
        self._keep_lone_starts = keep_lone_starts

    @cached_property
    def intervals(self) -> DataFrame:
        return intervals.time_intervals(
            self.history.headers, self.widths, self._keep_lone_starts
        )

    def facts(self, table: str) -> DataFrame:
        return self.history.facts(table)

    def time_intervals(self, as_of: datetime) -> DataFrame:
        return intervals.list_intervals(self.intervals, as_of)

    def memory_report(self, with_endpoints: bool = False) -> DataFrame:
        report = memory.memory_report(
            self.facts("process_memory"), self.intervals, self.widths
        )
        return (
            report
            if with_endpoints
            else report.drop("first_snapshot_time", "last_snapshot_time")
        )

    def counter_endpoints(self) -> DataFrame:
        return self.history.counter_endpoints(self.intervals, self.widths)

    def counter_report(self) -> DataFrame:
        return counters.counter_report(self.counter_endpoints())

    def categorised_waits(self) -> DataFrame:
        return waits.categorise_waits(
            self.facts("wait_stats"), self.history.wait_categories()
        )

    def memory_rollup(self, minutes: int = ROLLUP_MINUTES) -> DataFrame:
        return memory.memory_rollup(self.memory_report(), minutes)

    def counter_rollup(self, minutes: int = ROLLUP_MINUTES) -> DataFrame:
        return counters.counter_rollup(self.counter_report(), minutes)

    def wait_rollup(self, minutes: int = ROLLUP_MINUTES) -> DataFrame:
        return waits.wait_rollup(
            self.facts("wait_stats"), self.history.wait_categories(), minutes
        )

    def covered_buckets(self, minutes: int = ROLLUP_MINUTES) -> DataFrame:
        return intervals.covered_buckets(self.intervals, minutes)

    def views(self, as_of: datetime) -> dict[str, Callable[[], DataFrame]]:
        """Return the four report builders, keyed by SQL view name."""
        return {
            "time_intervals": partial(self.time_intervals, as_of),
            "memory_report": self.memory_report,
            "counter_report": self.counter_report,
            "categorised_waits": self.categorised_waits,
        }

    def register_views(self, as_of: datetime) -> None:
        """Register the four reports as temporary SQL views, replacing any existing ones."""
        for name, build_report in self.views(as_of).items():
            build_report().createOrReplaceTempView(name)
