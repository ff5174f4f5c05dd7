"""Tests for store jobs: output, idempotency and recovery after an interruption."""

from datetime import date, timedelta

import pytest
from fleetvitals.history import FeedHistory, StoredHistory
from fleetvitals.jobs import collect, ingest, maintenance, retention, sample, setup
from fleetvitals.reports import Reports
from fleetvitals.store.layout import FACT_TABLES, HEADER_TABLE
from fleetvitals.store.table import Table
from tests import rows
from tests.support import at, land, stopping, values

OLD = at("23:59:59", "2024-02-26")
NEW = at("00:00:12", "2024-02-27")
AS_OF = at("00:00:20", "2024-03-05")


@pytest.fixture(autouse=True)
def two_snapshots(landing):
    for time in (OLD, NEW, NEW):
        land(
            landing,
            "server_snapshots",
            [rows.header(time, physical_memory_in_use_kb=2048)],
        )
        land(
            landing,
            "counter_samples",
            [rows.counter(time, "hits", 5), rows.counter(time, "misses", 6)],
        )
        land(landing, "wait_stats", [rows.wait(time, "W", 7)])
        land(
            landing, "file_io", [rows.file_io(time), rows.file_io(time, database_id=2)]
        )
        land(
            landing,
            "master_files",
            [rows.master_file(time), rows.master_file(time, None, database_id=2)],
        )
        land(
            landing,
            "session_samples",
            [rows.session(time, session_id) for session_id in (50, 51, 99)],
        )
        land(
            landing,
            "request_samples",
            [rows.request(time, session_id) for session_id in (50, 51, 99)],
        )
    land(
        landing,
        "sql_texts",
        [{"sql_handle": "h", "batch_text": "select 1; select 2  "}],
    )
    land(landing, "counter_rules", [rows.counter_rule("hits")])


def test_setup_resumes_after_interruption_and_is_noop_once_complete(
    landing, feeds, store
):
    with stopping("_declare", "database_list"):
        setup.setup_store(feeds, store)
    setup.setup_store(feeds, store)
    land(landing, "counter_rules", [rows.counter_rule("misses")])
    setup.setup_store(feeds, store)
    assert values(store["database_list"].read()) == [
        (1, "mssqlsystemresource"),
        (1, "sales"),
    ]
    assert values(store["counter_catalog"].read(), "counter_name") == [("hits",)]


def test_interrupted_collection_hides_partial_writes_and_rerun_is_idempotent(
    landing, feeds, store
):
    land(landing, "wait_stats", [rows.wait("09:00:00", "ORPHAN", 1)] * 2)
    with stopping("append", "file_stats"):
        collect.collect_snapshots(feeds, store)
    assert store["wait_stats"].read().count() == 2
    assert Reports(StoredHistory(store), [5]).facts("wait_stats").isEmpty()

    collect.collect_snapshots(feeds, store)
    collect.collect_snapshots(feeds, store)
    assert values(collect.summarize_snapshots(store)) == [
        (1, time, 1, 1, 0, 1, 1, 7) for time in (OLD, NEW)
    ]
    assert values(store["snapshot_quarantine"].read(), "feed", "reason") == [
        ("master_files", "no_database_name"),
        ("master_files", "no_database_name"),
        ("wait_stats", "no_header"),
    ]


def test_collection_uses_updated_counter_catalog(feeds, store, frame):
    catalog = store["counter_catalog"].create_from(feeds["counter_rules"])
    changes_df = frame(
        "counter_rules",
        [rows.counter_rule("HITS", collected=False), rows.counter_rule("misses")],
    )
    for _ in range(2):
        setup.upsert_catalog(catalog, changes_df)
    assert values(catalog.read(), "counter_name", "is_collected") == [
        ("hits", False),
        ("misses", True),
    ]
    collect.collect_snapshots(feeds, store)
    assert values(store["perf_counters"].read(), "counter_name") == [("misses",)] * 2


def test_sampling_keeps_one_user_request_per_session_and_quarantines_the_rest(
    landing, feeds, store
):
    land(
        landing,
        "request_samples",
        [rows.request(NEW, 51, request_id=1, statement_start_offset=20)],
    )
    for _ in range(2):
        sample.sample_requests(feeds, store)
    history = values(
        store["request_history"].read(),
        "runtime",
        "session_id",
        "db_name",
        "individual_query",
    )
    assert history == [
        (time, 51, "sales", "select 1; select 2 ") for time in (OLD, NEW)
    ]
    [(reason, record)] = values(store["request_quarantine"].read(), "reason", "record")
    assert (
        reason == sample.ADDITIONAL_REQUEST_REASON
        and '"individual_query":"select 2 "' in record
    )


def test_retention_resumes_after_interruption_and_preserves_request_history(
    feeds, store
):
    collect.collect_snapshots(feeds, store)
    sample.sample_requests(feeds, store)
    with stopping("drop_before", "wait_stats"):
        retention.apply_retention(store, AS_OF)
    assert values(
        Reports(StoredHistory(store), [5]).facts("wait_stats"), "snapshot_time"
    ) == [(NEW,)]
    retention.apply_retention(store, AS_OF)
    assert {
        day for name in [HEADER_TABLE, *FACT_TABLES] for day in store[name].dates()
    } == {NEW.date()}
    assert store["request_history"].dates() == [OLD.date(), NEW.date()]


def test_constraint_check_counts_duplicates_and_normalized_key_collisions(
    landing, feeds, store
):
    land(landing, "wait_stats", [rows.wait(OLD, "w ", 8)])
    land(
        landing,
        "counter_samples",
        [rows.counter("09:00:00", "hits", 1, instance=None)] * 3,
    )
    for _ in range(2):
        ingest.check_constraints(feeds, store)
    violations_df = store["violations"].read_dates([OLD.date(), date(2024, 3, 1)])
    assert values(violations_df, "feed", "violation", "row_count") == [
        ("counter_samples", "duplicate_key", 2),
        ("counter_samples", "no_header", 3),
        ("counter_samples", "null_required", 3),
        ("master_files", "null_required", 1),
        ("wait_stats", "duplicate_key", 1),
    ]


def test_backfill_merge_inserts_only_missing_rows(feeds, store, frame):
    history = store.ensure("wait_stats")
    headers_df = feeds["server_snapshots"]
    maintenance.merge_waits(history, feeds["wait_stats"], headers_df)
    files_before = set(history.read().inputFiles())
    backfill_records = [
        rows.wait(NEW, "W", 7),
        rows.wait(NEW, "w", 1),
        rows.wait("09:00:00", "ORPHAN", 1),
    ]
    backfill_df = frame("wait_stats", backfill_records * 2)
    for _ in range(2):
        maintenance.merge_waits(history, backfill_df, headers_df)
    assert values(history.read(), "snapshot_time", "wait_type") == [
        (OLD, "W"),
        (NEW, "W"),
        (NEW, "w"),
    ]
    assert files_before < set(history.read().inputFiles())


def test_rollup_refresh_recomputes_only_hours_affected_by_new_data(
    landing, feeds, store
):
    rollup = Table(store.folder / "rollup", dated_by="report_time")
    land(landing, "server_snapshots", [rows.header(AS_OF)])
    maintenance.refresh_wait_rollup(feeds, rollup)
    unaffected_files = rollup.read_dates([NEW.date()]).inputFiles()
    for late_time in (OLD - timedelta(minutes=1), OLD - timedelta(minutes=2)):
        land(landing, "server_snapshots", [rows.header(late_time, shipped_at=AS_OF)])
        land(landing, "wait_stats", [rows.wait(late_time, "W", 1)])

    with stopping("upsert", "rollup", after=True):
        maintenance.refresh_wait_rollup(feeds, rollup)
    maintenance.refresh_wait_rollup(feeds, rollup)
    assert values(rollup.read(), "report_time", "wait_time_ms") == [
        (at("23:00:00", "2024-02-26"), 3),
        (at("00:00:00", "2024-02-27"), 7),
    ]
    assert rollup.read_dates([NEW.date()]).inputFiles() == unaffected_files

    files_before_rerun = set(rollup.read().inputFiles())
    maintenance.refresh_wait_rollup(feeds, rollup)
    assert set(rollup.read().inputFiles()) == files_before_rerun


def test_rollup_refresh_includes_data_arriving_thirty_hours_late(landing, feeds, store):
    rollup = Table(store.folder / "rollup", dated_by="report_time")
    late_time = NEW - timedelta(hours=30)
    maintenance.refresh_wait_rollup(feeds, rollup)
    land(landing, "server_snapshots", [rows.header(late_time)])
    land(landing, "wait_stats", [rows.wait(late_time, "W", 1)])
    maintenance.refresh_wait_rollup(feeds, rollup)
    expected_df = Reports(FeedHistory(feeds)).wait_rollup()
    assert (
        values(rollup.read(), *expected_df.columns) == values(expected_df)
        and expected_df.count() == 3
    )
