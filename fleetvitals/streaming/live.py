"""Streaming report tables for fleet monitoring."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetvitals.functions.clock import width_of
from fleetvitals.history import FeedHistory
from fleetvitals.operators import blocking, files, intervals, memory, requests, waits
from fleetvitals.operators.counter_insights import latest_counters
from fleetvitals.operators.counter_rules import CounterCatalog
from fleetvitals.operators.cpu import health_records
from fleetvitals.operators.wait_rules import all_categories
from fleetvitals.reports import Reports
from fleetvitals.sources.feeds import Feeds
from fleetvitals.sources.period import Period
from fleetvitals.sources.schemas import HEADER_FEED, SNAPSHOT_KEY
from fleetvitals.store.table import Table
from fleetvitals.streaming.live_report import LiveReport, Projection
from fleetvitals.streaming.runner import AVAILABLE_NOW, Pace
from fleetvitals.workspace import persisted


def memory_report(feeds: Feeds, location: str, minutes: int = 5) -> LiveReport:
    """Report mean process memory per interval, including intervals whose only snapshot is at their start."""

    def select_readings(snapshots: DataFrame) -> DataFrame:
        return snapshots.filter(F.col(memory.MEMORY_IN_USE_COLUMN).isNotNull()).select(
            *SNAPSHOT_KEY, *memory.REQUIRED_READINGS
        )

    def compute(feed_dfs: Mapping[str, DataFrame]) -> DataFrame:
        deduplicated = select_readings(feed_dfs[HEADER_FEED]).dropDuplicates(
            SNAPSHOT_KEY
        )
        observed_intervals = intervals.time_intervals(
            deduplicated, [minutes], keep_lone_starts=True
        )
        return memory.memory_report(deduplicated, observed_intervals, [minutes]).drop(
            "first_snapshot_time", "last_snapshot_time"
        )

    return LiveReport(
        feeds, location, {HEADER_FEED: select_readings}, compute, width_of(minutes)
    )


def counter_report(feeds: Feeds, location: str, minutes: int = 5) -> LiveReport:
    """Report counter values per interval. A late header shifts interval bounds, so all three feeds are streamed."""

    def compute(feed_dfs: Mapping[str, DataFrame]) -> DataFrame:
        history = FeedHistory(feed_dfs, feeds["counter_rules"])
        return Reports(history, [minutes], keep_lone_starts=True).counter_report()

    def select_required_counters(samples: DataFrame) -> DataFrame:
        return CounterCatalog.of_enabled(feeds["counter_rules"]).needed(samples)

    inputs = {
        HEADER_FEED: _make_projection(),
        "counter_samples": select_required_counters,
        "ring_buffers": health_records,
    }
    return LiveReport(feeds, location, inputs, compute, width_of(minutes))


def wait_rollup(
    feeds: Feeds, location: str, minutes: int = intervals.ROLLUP_MINUTES
) -> LiveReport:
    """Report mean wait measures per time bucket, wait type and category. Samples do not require a header."""

    def compute(feed_dfs: Mapping[str, DataFrame]) -> DataFrame:
        samples = feed_dfs["wait_stats"]
        return waits.wait_rollup(
            waits.deduplicate_waits(samples),
            all_categories(samples, feeds["wait_rules"]),
            minutes,
        )

    inputs = {"wait_stats": _make_projection("wait_type", *waits.MEASURES)}
    return LiveReport(
        feeds, location, inputs, compute, width_of(minutes), named_by_start=True
    )


def slow_read_alerts(
    feeds: Feeds, location: str, minutes: int = 5, limit_ms: int = 20
) -> LiveReport:
    """Report files with high read latency per interval. Alerts invalidated by late data are retracted."""

    def compute(feed_dfs: Mapping[str, DataFrame]) -> DataFrame:
        return files.slow_read_alerts(feed_dfs["file_io"], width_of(minutes), limit_ms)

    inputs = {
        "file_io": _make_projection(
            "database_id", "file_id", "num_of_reads", "io_stall_read_ms"
        )
    }
    return LiveReport(feeds, location, inputs, compute, width_of(minutes))


def load_by_program(feeds: Feeds, location: str, minutes: int = 5) -> LiveReport:
    """Report user requests per interval and client program. Requests and sessions may arrive in any order."""

    def compute(feed_dfs: Mapping[str, DataFrame]) -> DataFrame:
        return requests.load_by_program(
            feed_dfs["request_samples"], feed_dfs["session_samples"], width_of(minutes)
        )

    def make_user_projection(*columns: str) -> Projection:
        return lambda df: df.filter(requests.is_user_session()).select(
            *requests.CONNECTION_KEY, *columns
        )

    inputs = {
        "request_samples": make_user_projection("request_id", "wait_type"),
        "session_samples": make_user_projection("program_name"),
    }
    return LiveReport(feeds, location, inputs, compute, width_of(minutes))


class BlockingEpisodes(LiveReport):
    """Episodes of continuous blocking per server. A late blocked sample can extend an episode or merge two."""

    time_column = "started_at"
    schema = """server_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, blocked_samples bigint,
        oldest_start_time timestamp_ntz"""

    def __init__(
        self, feeds: Feeds, location: str, max_gap: timedelta = blocking.MAX_GAP
    ):
        def select_blocked_requests(samples: DataFrame) -> DataFrame:
            return samples.filter(blocking.is_blocked_request()).select(
                *requests.REQUEST_KEY, "blocking_session_id", "start_time"
            )

        def compute(feed_dfs: Mapping[str, DataFrame]) -> DataFrame:
            return blocking.blocking_episodes(feed_dfs["request_samples"], max_gap)

        super().__init__(
            feeds,
            location,
            {"request_samples": select_blocked_requests},
            compute,
            max_gap,
        )

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute each server's time range in the batch, extended to cover stored episodes within the maximum gap."""
        range_start = F.col("first")
        range_end = F.col("last")
        max_gap = F.lit(self.window)
        snapshot_time = F.col("snapshot_time")
        max_duration = self._longest_episode()
        search_period = Period.of(
            batch_df,
            snapshot_time - F.lit(max_duration) - max_gap,
            snapshot_time + max_gap,
        )
        bounding_period = (
            Period.between(search_period.spans[0][0], search_period.spans[-1][1])
            if search_period
            else search_period
        )
        stored_episodes = self.result.create(StructType.fromDDL(self.schema)).read(
            bounding_period, before_batch=batch_id
        )
        range_aggs = F.min(range_start).alias("first"), F.max(range_end).alias("last")
        sample_ranges = batch_df.selectExpr(
            "server_id", "snapshot_time AS first", "snapshot_time AS last"
        )
        batch_ranges = sample_ranges.groupBy("server_id").agg(*range_aggs)
        is_within_gap = (F.col("ended_at") >= range_start - max_gap) & (
            F.col("started_at") <= range_end + max_gap
        )
        affected_episodes = (
            stored_episodes.join(batch_ranges, "server_id")
            .filter(is_within_gap)
            .select("server_id", "started_at", "ended_at")
        )
        with persisted(
            batch_ranges.union(affected_episodes).groupBy("server_id").agg(*range_aggs)
        ) as affected_ranges:
            ledger_df = self.ledger.read(
                Period.of(affected_ranges, range_start, range_end)
            ).join(affected_ranges, "server_id")
            with persisted(
                self._report_on(
                    ledger_df.filter(snapshot_time.between(range_start, range_end))
                )
            ) as episodes:
                self.folder.write_note(
                    "longest",
                    {
                        "seconds": max(
                            max_duration, _max_episode_duration(episodes)
                        ).total_seconds()
                    },
                )
                self.result.revise(affected_episodes, episodes, batch_id)

    def _longest_episode(self) -> timedelta:
        """Return an upper bound on stored episode duration, which limits the lookback needed for new samples."""
        if metadata := self.folder.read_note("longest"):
            return timedelta(**metadata)
        return (
            _max_episode_duration(self.result.read())
            if self.result.table.exists()
            else timedelta()
        )


def _max_episode_duration(episodes: DataFrame) -> timedelta:
    return (
        episodes.agg(F.max(F.col("ended_at") - F.col("started_at"))).first()[0]
        or timedelta()
    )


def stream_latest_counters(
    feeds: Feeds, target_table: Table, trigger: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that upserts the latest raw value of each counter into ``target_table``.

    The table grows with the number of series, not the length of the history. The upsert is idempotent
    and independent of batch order, so it needs no additional state.
    """

    def upsert(batch_df: DataFrame, _batch_id: int) -> None:
        target_table.replace(latest_counters(batch_df, target_table.read()))

    samples = feeds.stream("counter_samples", trigger.files_per_batch)
    target_table.create(latest_counters(samples).schema)
    return trigger.start(samples, target_table.folder / "checkpoint", upsert)


def _make_projection(*columns: str) -> Projection:
    return lambda df: df.select(*SNAPSHOT_KEY, *columns)
