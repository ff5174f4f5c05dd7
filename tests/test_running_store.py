"""Integration tests for the store lifecycle: incremental collection, queries, reconfiguration and archiving."""

from datetime import timedelta
from pathlib import Path

import pytest

from fleetvitals import cli
from fleetvitals.history import StoredHistory
from fleetvitals.jobs import collect, ingest, retention, setup
from fleetvitals.jobs.archive import Archive
from fleetvitals.operators.counter_rules import BASE_TYPE, RATIO_TYPE
from fleetvitals.reports import Reports
from fleetvitals.sources.feeds import Feeds
from fleetvitals.store.layout import FACT_TABLES, HEADER_TABLE, Store
from fleetvitals.streaming import history, live
from fleetvitals.views import query_store
from tests import rows
from tests.support import assert_same_rows, at, land, stopping, values

AS_OF = at("00:00:20", "2024-03-09")


def test_incremental_load_of_out_of_order_headers_and_facts_matches_full_load(
    spark, landing, feeds, store, tmp_path
):
    first_time = "12:00:12"
    second_time = at("12:00:12", "2024-03-02")
    land(landing, "counter_rules", [rows.counter_rule("share", base="whole")])
    batches = [
        {
            "server_snapshots": [rows.header(first_time)],
            "counter_samples": [rows.counter(first_time, "share", 1, RATIO_TYPE)],
            "memory_clerks": [rows.clerk(first_time, "SMALL", 1)],
            "wait_stats": [rows.wait(second_time, "BEFORE_ITS_HEADER", 1)],
        },
        {
            "server_snapshots": [rows.header(second_time)],
            "counter_samples": [rows.counter(first_time, "whole", 4, BASE_TYPE)],
            "memory_clerks": [rows.clerk(first_time, "LARGE", 99)],
            "wait_stats": [rows.wait(first_time, "AFTER_ITS_HEADER", 2)],
        },
    ]
    for batch, expected_violations in zip(batches, [1, 0]):
        for feed, records in batch.items():
            land(landing, feed, records)
        collect.collect_snapshots(feeds, store)
        ingest.check_constraints(feeds, store)
        assert (
            store["snapshot_quarantine"].read().count()
            == store["violations"].read().count()
            == expected_violations
        )

    full_load_store = Store(spark, str(tmp_path / "at_once"))
    collect.collect_snapshots(feeds, full_load_store)
    for name in [HEADER_TABLE, *FACT_TABLES]:
        assert values(store[name].read()) == values(full_load_store[name].read()), name
    assert values(store["memory_clerks"].read(), "clerk_name") == [
        ("LARGE",),
        ("other",),
    ]
    assert store["wait_stats"].read().count() == 2


def test_incremental_load_does_not_scan_old_partitions(spark, store, tmp_path):
    landing = tmp_path / "dated"
    episodes_dir = tmp_path / "episodes"
    feeds = Feeds(spark, str(landing))
    land(landing, "counter_rules", [rows.counter_rule("hits")])
    land(landing, "sql_texts", [{"sql_handle": "h", "batch_text": "select 1"}])

    def land_snapshot(time):
        snapshot = {
            "counter_samples": rows.counter(time, "hits", 1),
            "ring_buffers": rows.cpu(time, 5),
            "memory_clerks": rows.clerk(time, "CACHE", 1),
            "file_io": rows.file_io(time),
            "master_files": rows.master_file(time),
            "wait_stats": rows.wait(time, "W", 1),
            "session_samples": rows.session(time, 60),
            "request_samples": rows.request(time, 60, 61),
            "server_snapshots": rows.header(time),
        }
        for feed, row in snapshot.items():
            land(landing, feed, [row], f"snapshot_date={time.date()}")

    def run_streams():
        history.stream_snapshots(feeds, store).awaitTermination()
        history.stream_requests(feeds, store).awaitTermination()
        live.BlockingEpisodes(feeds, str(episodes_dir)).start().awaitTermination()

    for day in range(10, 20):
        land_snapshot(at("12:00:12", f"2024-02-{day}"))
    collect.collect_snapshots(feeds, store)
    run_streams()
    for old_file in tmp_path.rglob("snapshot_date=2024-02-*/*.parquet"):
        old_file.write_bytes(bytes(old_file.stat().st_size))

    new_time = at("12:00:12")
    land_snapshot(new_time)
    run_streams()
    collect.collect_snapshots(feeds, store)
    for name in (HEADER_TABLE, "wait_stats", "request_history"):
        assert store[name].read_dates([new_time.date()]).count() == 1
    assert (
        episodes_dir / "report" / "data" / f"snapshot_date={new_time.date()}"
    ).exists()


def test_views_reflect_config_changes_and_retention_without_rewriting_history(
    spark, landing, feeds, store, tmp_path
):
    def land_snapshot(time):
        land(landing, "server_snapshots", [rows.header(time)])
        readings = {"share": (1, RATIO_TYPE), "whole": (4, BASE_TYPE), "hits": (9,)}
        land(
            landing,
            "counter_samples",
            [rows.counter(time, name, *value) for name, value in readings.items()],
        )

    def run_cli(*args):
        cli.run(cli.parse([*map(str, args), "--store", store.folder.path]), spark)

    first_time = at("12:00:12")
    second_time = at("12:00:12", "2024-03-02")
    # The more specific ratio rule stays disabled, so the stored sample must keep the other rule's base counter.
    ratio_rules = [
        rows.counter_rule("share", "whole"),
        rows.counter_rule("share", "none", False, obj="Engine:Cache"),
    ]
    land(landing, "counter_rules", [*ratio_rules, rows.counter_rule("whole")])
    land_snapshot(first_time)
    setup.setup_store(feeds, store)
    collect.collect_snapshots(feeds, store)

    changes_path = tmp_path / "changes.csv"
    csv_header = "object_name,instance_name,counter_name,base_counter_name,is_collected"
    changes_path.write_text(
        f'{csv_header}\nCache,"",share,whole,false\nCache,"",hits,,true\n'
    )
    with pytest.raises(ValueError, match="positive"):
        run_cli("configure", "--counter-rules", changes_path, "--widths", 5, 0)
    assert store["counter_catalog"].read().count() == 3
    run_cli("configure", "--counter-rules", changes_path, "--widths", 15)
    with pytest.raises(ValueError, match="other widths"):
        setup.setup_store(feeds, store, [5])

    for time in (first_time, second_time):
        land_snapshot(time)
    collect.collect_snapshots(feeds, store)
    query = "WITH r AS (TABLE counter_report) SELECT report_time, counter_name, cntr_value FROM r -- {all};"
    expected = [
        (at("12:15:00"), "share", 25),
        (at("12:15:00", "2024-03-02"), "hits", 9),
    ]
    assert values(query_store(store, query, AS_OF)) == expected
    retention.apply_retention(store, AS_OF)
    assert values(query_store(store, query, AS_OF)) == expected[1:]
    run_cli(
        "query",
        "--sql",
        "SELECT count(*) n FROM perf_counters",
        "--as-of",
        AS_OF,
        "--output",
        tmp_path / "answer",
    )
    assert [part.read_text() for part in Path(tmp_path / "answer").glob("*.csv")] == [
        '"n"\n"2"\n'
    ]


def test_collection_stores_memory_columns_added_to_feed_schema(
    landing, feeds, store, frame
):
    land(
        landing,
        "server_snapshots",
        [rows.header("12:00:12", physical_memory_in_use_kb=1)],
    )
    collect.collect_snapshots(feeds, store)
    new_df = frame(
        "server_snapshots", [rows.header("12:01:12", physical_memory_in_use_kb=2)]
    )
    land(
        landing,
        "server_snapshots",
        new_df.selectExpr("*", "64L AS large_page_allocations_kb").toArrow(),
    )
    collect.collect_snapshots(feeds, store)
    stored_df = store["process_memory"].read()
    assert values(
        stored_df, "physical_memory_in_use_kb", "large_page_allocations_kb"
    ) == [(1, None), (2, 64)]


def test_archiving_preserves_report_results_even_when_interrupted(
    landing, feeds, store, tmp_path
):
    # A day is not a multiple of seven minutes, so one seven-minute interval has snapshots on both sides of the cutoff.
    times = [at("23:41:00") + timedelta(minutes=2 * step) for step in range(20)]
    land(landing, "counter_rules", [rows.counter_rule("hits")])
    land(
        landing,
        "server_snapshots",
        [rows.header(t, physical_memory_in_use_kb=t.minute**3) for t in times],
    )
    land(
        landing,
        "counter_samples",
        [rows.counter(time, "hits", time.minute) for time in times],
    )
    land(landing, "wait_stats", [rows.wait(time, "W", time.minute) for time in times])
    setup.setup_store(feeds, store, [5, 7])
    collect.collect_snapshots(feeds, store)
    reports = Reports(StoredHistory(store))
    archive = Archive(store, str(tmp_path / "archive"))
    expected_reports = {
        "memory": reports.memory_rollup().toArrow(),
        "performance_counters": reports.counter_rollup().toArrow(),
        "waits": reports.wait_rollup().toArrow(),
    }

    for method, table in [("append", "hours"), ("drop_before", HEADER_TABLE)]:
        with stopping(method, table):
            archive.take_expired(AS_OF)
        assert_same_rows(archive.report("memory"), expected_reports["memory"])
    archive.take_expired(AS_OF)
    assert store[HEADER_TABLE].dates() == [times[-1].date()]
    for name, expected in expected_reports.items():
        assert_same_rows(archive.report(name), expected)
