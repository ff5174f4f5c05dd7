"""Streaming reports that stay correct with late or duplicate data.

A watermark would bound streaming state by dropping late rows. Instead, state is stored in a ledger table:
each micro-batch appends only the columns the report needs, then recomputes just the affected windows of
each server, using the same operator as the batch report.
"""

from collections.abc import Callable, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetvitals.functions.clock import MICROSECOND, floor_time
from fleetvitals.jobs.maintenance import compact_table
from fleetvitals.operators.joins import filter_by_keys, union_all
from fleetvitals.sources.feeds import Feeds
from fleetvitals.sources.folders import Folder
from fleetvitals.sources.period import Period
from fleetvitals.store.table import Table
from fleetvitals.streaming.revisions import RevisedTable
from fleetvitals.streaming.runner import AVAILABLE_NOW, Pace
from fleetvitals.workspace import persisted, enable_concurrent_writers

Projection = Callable[[DataFrame], DataFrame]
ComputeFunction = Callable[[Mapping[str, DataFrame]], DataFrame]


class LiveReport:
    """A streaming report per server and window, with its ledger, results and checkpoint under one location.

    ``inputs`` maps each streamed feed to the projection the report needs. ``compute`` builds the report from
    those rows, keyed by feed name, and must deduplicate them. ``report_time`` is the window end, or the window
    start if ``named_by_start``. Small files and old revisions are compacted every ``compact_every`` batches.
    """

    time_column = "report_time"

    def __init__(
        self,
        feeds: Feeds,
        location: str,
        inputs: Mapping[str, Projection],
        compute: ComputeFunction,
        window: timedelta,
        named_by_start: bool = False,
        compact_every: int = 240,
    ):
        self.feeds = feeds
        self.inputs = inputs
        self.compute = compute
        self.window = window
        self.named_by_start = named_by_start
        self.tidy_every = compact_every
        self.folder = Folder(feeds.spark, location)
        self.ledger = Table(self.folder / "ledger", dated_by="snapshot_time")
        self.result = RevisedTable(self.folder / "report", self.time_column)

    def start(self, trigger: Pace = AVAILABLE_NOW) -> StreamingQuery:
        stream = union_all(
            projection(self.feeds.stream(name, trigger.files_per_batch)).withColumn(
                "feed", F.lit(name)
            )
            for name, projection in self.inputs.items()
        )
        self.ledger.create(stream.schema)
        return trigger.start(stream, self.folder / "checkpoint", self._take_in)

    def catch_up(self, trigger: Pace = AVAILABLE_NOW) -> DataFrame:
        """Process all available input and return the report."""
        self.start(trigger).awaitTermination()
        return self.read()

    def read(self, period: Period | None = None) -> DataFrame:
        """Return the current report rows."""
        if not self.result.table.exists():
            return self._report_on(self.ledger.read().limit(0))
        return self.result.read(period)

    def drop_before(self, cutoff_date: date) -> None:
        """Drop dates before ``cutoff_date``. Call only while the stream is stopped, for dates that get no more rows."""
        self.result.table.drop_before(cutoff_date)
        self.ledger.drop_before(cutoff_date)

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.tidy_every == 0:
            compact_table(self.ledger)
            self.result.fold(batch_id)
        # A streaming query runs in a cloned SparkSession, so configure the batch's own session.
        enable_concurrent_writers(batch_df.sparkSession)
        with persisted(batch_df):
            self.ledger.append(batch_df, rebalance=False)
            self._revise(batch_df, batch_id)

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        window_start = F.col("window_start")
        window_start_expr = floor_time("snapshot_time", self.window).alias(
            "window_start"
        )
        with persisted(
            batch_df.select("server_id", window_start_expr).distinct()
        ) as affected_windows:
            period = Period.of(
                affected_windows,
                window_start,
                window_start + F.lit(self.window - MICROSECOND),
            )
            ledger_df = filter_by_keys(
                self.ledger.read(period).select("*", window_start_expr),
                affected_windows,
            )
            report_df = self._report_on(ledger_df)
            report_time = (
                window_start
                if self.named_by_start
                else window_start + F.lit(self.window)
            )
            self.result.create(report_df.schema).revise(
                affected_windows.withColumn(self.time_column, report_time),
                report_df,
                batch_id,
            )

    def _report_on(self, ledger_df: DataFrame) -> DataFrame:
        return self.compute(
            {name: ledger_df.filter(F.col("feed") == name) for name in self.inputs}
        )
