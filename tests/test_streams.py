"""Test that streaming results match batch results regardless of arrival order, batching and restarts."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetvitals.jobs.collect import summarize_snapshots
from fleetvitals.plans import streams
from fleetvitals.plans.store import COLLECT_SNAPSHOTS_SQL
from fleetvitals.sources.folders import Folder
from fleetvitals.sources.schemas import FEED_SCHEMAS, HEADER_FEED
from fleetvitals.store.layout import HEADER_TABLE
from fleetvitals.store.table import Table
from fleetvitals.streaming import history, live
from fleetvitals.streaming.runner import Pace
from tests import rows
from tests.support import (
    assert_same_rows,
    at,
    land,
    run_sql,
    sample_data,
    stopping,
    values,
)


@pytest.fixture
def output(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))


def land_in_batches(landing, streamed_feeds):
    """Land ``streamed_feeds`` in two random, overlapping batches, yielding after each. Other feeds land up front."""
    rng, batches = np.random.default_rng(1), {}
    for feed in FEED_SCHEMAS:
        table = pq.read_table(f"{sample_data('sf0.001')}/{feed}.parquet")
        if feed in streamed_feeds:
            draws = rng.random(table.num_rows)
            batches[feed] = [
                table.filter(pa.array(draws < 0.6)),
                table.filter(pa.array(draws > 0.5)),
            ]
        else:
            land(landing, feed, table)
    for batch_index in range(2):
        for feed in batches:
            land(landing, feed, batches[feed][batch_index])
        yield batch_index


@pytest.mark.parametrize(
    ("make_report", "sql"),
    [
        (live.memory_report, streams.STREAM_MEMORY_REPORT_SQL),
        (live.counter_report, streams.STREAM_COUNTER_REPORT_SQL),
        (live.wait_rollup, streams.STREAM_WAIT_ROLLUP_SQL),
        (live.slow_read_alerts, streams.STREAM_SLOW_IO_ALERTS_SQL),
        (live.load_by_program, streams.STREAM_LOAD_BY_PROGRAM_SQL),
        (live.BlockingEpisodes, streams.STREAM_BLOCKING_EPISODES_SQL),
    ],
    ids=["memory", "counters", "waits", "slow_reads", "programs", "blocking"],
)
def test_live_reports_match_batch_after_restart(
    landing, feeds, output, make_report, sql
):
    for batch_index in land_in_batches(landing, make_report(feeds, output.path).inputs):
        if batch_index == 1:
            with stopping("append", "report", after=True):
                make_report(feeds, output.path).catch_up()
        report_df = make_report(feeds, output.path).catch_up()
    assert_same_rows(report_df, run_sql(sql, landing))


def test_stream_snapshots_matches_batch_after_restart(landing, feeds, store):
    for batch_index in land_in_batches(landing, [HEADER_FEED]):
        if batch_index == 1:
            with stopping("append", HEADER_TABLE):
                history.stream_snapshots(feeds, store).awaitTermination()
        history.stream_snapshots(feeds, store).awaitTermination()
    assert_same_rows(
        summarize_snapshots(store), run_sql(COLLECT_SNAPSHOTS_SQL, landing)
    )


def test_stream_requests_matches_batch_with_interval_trigger(landing, feeds, store):
    query = history.stream_requests(feeds, store, Pace(every=timedelta(seconds=0.5)))
    try:
        query.processAllAvailable()
        for _ in land_in_batches(landing, [HEADER_FEED]):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        store["request_history"].read(),
        run_sql(streams.STREAM_SAMPLE_REQUESTS_SQL, landing),
    )


def test_stream_latest_counters_matches_batch(landing, feeds, output):
    list(land_in_batches(landing, ["counter_samples"]))
    live.stream_latest_counters(
        feeds, Table(output), Pace(files_per_batch=1)
    ).awaitTermination()
    assert_same_rows(
        Table(output).read(), run_sql(streams.STREAM_LATEST_COUNTERS_SQL, landing)
    )


def test_late_row_retracts_alert(landing, feeds, output):
    alerts = live.slow_read_alerts(feeds, output.path)
    land(
        landing,
        "file_io",
        [rows.file_io("12:02:12", 1000, 1000), rows.file_io("12:04:12", 1010, 1500)],
    )
    assert values(alerts.catch_up(), "read_latency_ms") == [(50,)]
    land(landing, "file_io", [rows.file_io("12:00:12", 0, 0)])
    assert alerts.catch_up().isEmpty()


def test_late_sample_merges_blocking_episodes_and_compaction_preserves_results(
    landing, feeds, output
):
    episodes = live.BlockingEpisodes(feeds, output.path)
    episodes.tidy_every = 2
    before_midnight = at("23:58:00", "2024-02-29")
    after_midnight = at("00:03:00")
    land(
        landing,
        "request_samples",
        [rows.request(time, 60, 61) for time in (before_midnight, after_midnight)],
    )
    assert episodes.catch_up().count() == 2
    for time in ("00:00:30", "09:00:00"):
        land(landing, "request_samples", [rows.request(time, 60, 61)])
    assert values(
        episodes.catch_up(Pace(files_per_batch=1)),
        "started_at",
        "ended_at",
        "blocked_samples",
    ) == [
        (before_midnight, after_midnight, 3),
        (at("09:00:00"), at("09:00:00"), 1),
    ]
    assert episodes.result.table.read().filter("is_row").count() == 2
