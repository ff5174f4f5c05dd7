"""Snapshot history for reports, either read from the store or derived directly from the feeds.

A history lists its headers once, at construction, and filters all facts by them. Everything computed from
it therefore sees the same snapshots, even if more data lands or is stored in the meantime.
"""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from fleetvitals.operators import clerks, counters, cpu, files, memory, waits
from fleetvitals.operators.intervals import (
    DEFAULT_WIDTHS,
    MAX_WIDTHS,
    WIDTH_COLUMN,
    resolve_report_widths,
)
from fleetvitals.operators.joins import (
    filter_by_keys,
    filter_to_snapshots,
    apply_bloom_filter,
    tasks_for_scans,
)
from fleetvitals.operators.snapshots import distinct_headers
from fleetvitals.operators.wait_rules import all_categories
from fleetvitals.partitioning import exceeds_task_capacity, tasks_for
from fleetvitals.sources.period import Period
from fleetvitals.sources.schemas import HEADER_FEED, SNAPSHOT_KEY
from fleetvitals.store.layout import HEADER_TABLE, Store

# Source feeds for each fact table, in addition to the header feed.
_SOURCES = {
    "perf_counters": ["counter_samples", "ring_buffers"],
    "process_memory": [],
    "memory_clerks": ["memory_clerks"],
    "file_stats": ["file_io", "master_files"],
    "wait_stats": ["wait_stats"],
}


class History(Protocol):
    """Data source interface for reports. ``headers`` may contain more than one row per snapshot."""

    headers: DataFrame

    def facts(self, table: str) -> DataFrame:
        """Return the rows of one of the five fact tables."""

    def counter_endpoints(
        self, intervals: DataFrame, widths: Sequence[int]
    ) -> DataFrame:
        """Return the counter values at the start and end of each interval."""

    def wait_categories(self) -> DataFrame:
        """Return every wait type with its matching rules."""

    def widths(self) -> list[int]:
        """Return the configured interval widths."""

    def tasks(self, *tables: str) -> int:
        """Return the number of tasks needed for the headers and the source rows of the given fact tables."""


class FeedHistory:
    """History computed on demand from the feeds, matching what the collection job stores.

    ``counter_rules`` overrides the rules feed, and ``snapshots`` restricts the history to the given snapshots.
    """

    def __init__(
        self,
        feeds: Mapping[str, DataFrame],
        counter_rules: DataFrame | None = None,
        snapshots: DataFrame | None = None,
    ):
        self._feeds = feeds
        self._counter_rules = counter_rules
        self._is_limited = snapshots is not None
        self.headers = (
            feeds[HEADER_FEED]
            if snapshots is None
            else filter_to_snapshots(feeds[HEADER_FEED], snapshots)
        )
        self._snapshots = (
            distinct_headers(self.headers) if snapshots is None else snapshots
        )

    def facts(self, table: str) -> DataFrame:
        match table:
            case "perf_counters":
                samples, num_tasks = self._counter_samples()
                encoder = counters.build_series_encoder(
                    self._feeds["counter_samples"], num_tasks
                )
                return counters.collect_counters(
                    samples, self._snapshots, self._rules(), num_tasks, encoder
                )
            case "process_memory":
                return memory.process_memory(self.headers)
            case "memory_clerks":
                node_totals = clerks.clerk_node_totals(
                    self._candidates("memory_clerks"), self.headers, with_limit=True
                )
                return clerks.bucket_clerks(node_totals)
            case "file_stats":
                return files.file_stats(
                    self._candidates("file_io"),
                    self._candidates("master_files"),
                    self._snapshots,
                )
            case "wait_stats":
                return waits.deduplicate_waits(
                    filter_by_keys(
                        self._feeds["wait_stats"], self._snapshots.select(SNAPSHOT_KEY)
                    )
                )
        raise KeyError(table)

    def counter_endpoints(
        self, intervals: DataFrame, widths: Sequence[int]
    ) -> DataFrame:
        samples, num_tasks = self._counter_samples()
        encoder = counters.build_series_encoder(
            self._feeds["counter_samples"], num_tasks
        )
        return counters.endpoints_from_samples(
            samples, intervals, self._rules(), widths, num_tasks, encoder
        )

    def wait_categories(self) -> DataFrame:
        return all_categories(self._feeds["wait_stats"], self._feeds["wait_rules"])

    def widths(self) -> list[int]:
        return list(DEFAULT_WIDTHS)

    def tasks(self, *tables: str) -> int:
        feed_names = [
            HEADER_FEED,
            *(name for table in tables for name in _SOURCES[table]),
        ]
        return tasks_for_scans(self._feeds[name] for name in feed_names)

    def _candidates(self, feed_name: str) -> DataFrame:
        """Return a feed, Bloom-filtered if it is large to avoid shuffling most rows of unselected snapshots."""
        df = self._feeds[feed_name]
        return (
            apply_bloom_filter(df, self._snapshots.select(SNAPSHOT_KEY))
            if self._is_limited and exceeds_task_capacity(df)
            else df
        )

    def _counter_samples(self) -> tuple[DataFrame, int]:
        """Return the samples with CPU gauges added, and a task count estimated without parsing health records."""
        samples = self._candidates("counter_samples")
        readings = cpu.latest_cpu(self._candidates("ring_buffers"))
        return counters.with_cpu_counters(samples, readings), tasks_for(samples)

    def _rules(self) -> DataFrame:
        return (
            self._feeds["counter_rules"]
            if self._counter_rules is None
            else self._counter_rules
        )


class StoredHistory:
    """History read from a store. Partially written snapshots have no header yet and are not visible.

    With a ``period``, other date partitions are pruned before file listing.
    """

    def __init__(self, store: Store, period: Period | None = None):
        self._store, self._period = store, period
        self.headers = self._read(HEADER_TABLE)

    def facts(self, table: str) -> DataFrame:
        return filter_by_keys(self._read(table), self.headers.select(SNAPSHOT_KEY))

    def counter_endpoints(
        self, intervals: DataFrame, widths: Sequence[int]
    ) -> DataFrame:
        rules = self._store["counter_catalog"].read()
        return counters.counter_endpoints(
            self._read("perf_counters"), intervals, rules, widths
        )

    def wait_categories(self) -> DataFrame:
        return all_categories(
            self._read("wait_stats"), self._store["wait_catalog"].read()
        )

    def widths(self) -> list[int]:
        width_rows = (
            self._store["report_widths"].read().orderBy(WIDTH_COLUMN).take(MAX_WIDTHS)
        )
        return resolve_report_widths(row[WIDTH_COLUMN] for row in width_rows)

    def tasks(self, *tables: str) -> int:
        return tasks_for_scans([self.headers, *map(self._read, tables)])

    def _read(self, table: str) -> DataFrame:
        return self._store[table].read(self._period)
