"""Test query boundary conditions against hand-calculated results."""

from datetime import date

import pytest
from pytest import approx

from fleetvitals.operators.counter_rules import BASE_TYPE, CounterCatalog
from fleetvitals.operators.wait_rules import pattern_coverage
from fleetvitals.plans import (
    counters,
    cpu,
    files,
    gauges,
    inventory,
    memory,
    overview,
    requests,
    snapshots,
    waits,
)
from tests import rows
from tests.rows import (
    counter,
    counter_rule,
    file_io,
    header,
    master_file,
    request,
    wait,
    wait_rule,
)
from tests.support import at, land, values

NOON, TODAY = at("12:00:00"), date(2024, 3, 1)


@pytest.fixture
def given(spark, landing):
    """``given(feed=rows, ...)`` lands the rows, duplicating those in snapshot feeds, and returns a query runner."""

    def land_feeds(**feeds):
        for feed, records in feeds.items():
            land(landing, feed, records if feed.endswith("_rules") else records * 2)
        return lambda query, *columns, **options: values(
            query(spark, str(landing), **options), *columns
        )

    return land_feeds


def test_snapshot_headers_list_missing_feeds(given):
    run = given(
        server_snapshots=[header("12:00:12")],
        wait_stats=[wait(t, "W", 1) for t in ("12:00:12", "12:00:12.1")],
    )
    missing_feeds = "counter_samples,file_io,master_files,memory_clerks,request_samples,ring_buffers,{}session_samples"
    assert run(snapshots.snapshot_headers) == [
        (1, at("12:00:12"), True, 2, missing_feeds.format("")),
        (1, at("12:00:12.1"), False, 1, missing_feeds.format("server_snapshots,")),
    ]


def test_age_and_gaps_count_minute_boundaries_and_five_minute_delay_is_not_late(given):
    run = given(
        server_snapshots=[
            header("10:03:12", shipped_at=at("10:08:12")),
            header("10:01:58", shipped_at=at("10:06:58.001")),
            header("10:00:12", product_version="15.0"),
        ]
    )
    assert run(snapshots.latest_snapshots, as_of=at("10:04:00")) == [
        (1, at("10:03:12"), None, 1, 3, 1)
    ]
    assert run(snapshots.collection_gaps) == [(1, at("10:01:58"), at("10:03:12"), 1)]


def test_restart_is_detected_only_when_page_fault_count_decreases(given):
    run = given(
        server_snapshots=[
            header("08:00:00", page_fault_count=9),
            header(
                "09:00:00", page_fault_count=9, product_version="14", physical_name="a"
            ),
            header("10:00:00"),
            header("11:00:00", page_fault_count=8, product_version="15"),
        ]
    )
    assert run(snapshots.server_restarts) == [
        (1, at("11:00:00"), at("09:00:00"), "14", "15", True, False)
    ]


def test_inventories_use_earliest_snapshot_with_required_data(given):
    run = given(
        master_files=[
            *(master_file("12:00:12", name) for name in ("sales", "Sales ")),
            master_file("12:01:12", "new"),
        ],
        server_snapshots=[
            header(f"12:0{minute}:12", servername=f"s{minute}") for minute in range(3)
        ],
        session_samples=[
            rows.session("12:00:12", 99, connection_id=None),
            *(
                rows.session("12:01:12", 99, connection_id=name, local_tcp_port=80)
                for name in "ab"
            ),
            rows.session("12:02:12", 99),
        ],
    )
    assert run(inventory.database_inventory) == [
        (1, "Sales "),
        (1, "mssqlsystemresource"),
    ]
    assert run(inventory.server_inventory) == [(1, None, "s1", None, None, "80")] * 2


def test_reverted_setting_starts_new_validity_period(given):
    configs = {
        "08": [("Cap ", "1"), ("cap", "9")],
        "09": [],
        "10": [("CAP", "1")],
        "11": [("cap", None)],
    }
    configs["12"] = [("cap", "1")]
    run = given(
        server_snapshots=[
            header(f"{hour}:00:00", configurations=entries)
            for hour, entries in configs.items()
        ]
    )
    assert run(inventory.configuration_history) == [
        (1, "cap", at("08:00:00"), at("11:00:00"), "1", 2),
        (1, "cap", at("11:00:00"), NOON, None, 1),
        (1, "cap", NOON, None, "1", 1),
    ]


def test_counter_names_uncollected_counters_and_rule_coverage(given, feeds):
    samples = [
        counter("12:00:12", name, 1) for name in ("apples", "Pears", "off", "unknown ")
    ]
    samples += [
        counter("12:00:12", "apples", 1, server_id=2),
        counter("12:00:12", "base", 1, BASE_TYPE),
    ]
    run = given(
        server_snapshots=[header("12:00:12", server_id=server) for server in (1, 2)],
        counter_samples=[*samples, counter("12:00:12", "apples", 1, instance=None)],
        counter_rules=[
            *map(counter_rule, ["APPLES", "pears", "base"]),
            counter_rule("off", collected=None),
        ],
    )
    assert run(counters.counter_names) == [("Pears", 1, 1), ("apples", 2, 2)]
    reasons = {"apples": "no_rule", "off": "switched_off", "unknown": "no_rule"}
    assert run(counters.uncollected_counters) == [
        ("cache", name, reason, 1, 1) for name, reason in reasons.items()
    ]
    coverage_df = CounterCatalog(feeds["counter_rules"]).coverage(
        feeds["counter_samples"]
    )
    assert values(coverage_df, "counter_name", "sample_rows") == [
        ("APPLES", 2),
        ("base", 1),
        ("off", 1),
        ("pears", 1),
    ]


def test_percentile_threshold_is_inclusive(given):
    calls = {
        "Calls >=00000ms & <00010ms": 50,
        "Calls >=00010ms": 45,
        "Calls >=00050ms": 3,
        "Calls >=01000ms": 2,
    }
    histogram = {"instance": "Wall clock:Calls", "obj": "Batch Resp Statistics"}
    times = ["12:00:12", "12:04:12"]
    totals = [
        counter(time, name, 7 + n * calls[name], **histogram)
        for n, time in enumerate(times)
        for name in calls
    ]
    run = given(
        server_snapshots=list(map(header, times)),
        counter_rules=[counter_rule(name, **histogram) for name in calls],
        counter_samples=totals,
    )
    assert run(counters.response_time_percentiles) == [(1, NOON, 100, 0, 10, 1000)]


def test_correlation_requires_three_pairs_and_nonzero_variance(given):
    times = ["12:00:12", "12:05:12", "12:10:12"]
    series = {
        "half": [1, 3, 2],
        "opposite": [9, 8, 7],
        "flat": [4, 4, 4],
        "short": [1, 2],
    }
    run = given(
        server_snapshots=list(map(header, times)),
        ring_buffers=list(map(rows.cpu, times, [10, 20, 30])),
        counter_rules=[rows.cpu_rule("sql"), *map(counter_rule, series)],
        counter_samples=[
            counter(time, name, value)
            for name in series
            for time, value in zip(times, series[name])
        ],
    )
    expected = [("half", 3, 0.5), ("opposite", 3, -1)]
    assert (
        run(counters.counter_correlations, "counter_name", "intervals", "correlation")
        == expected
    )


def test_chart_min_and_max_break_ties_by_earliest_time(given):
    run = given(
        counter_samples=[
            counter(f"12:0{n}:00", "g", value)
            for n, value in enumerate([1, 9, 5, 9, 1])
        ]
    )
    assert run(
        gauges.gauge_chart_points,
        "snapshot_time",
        "is_first",
        "is_last",
        "is_lowest",
        "is_highest",
    ) == [
        (NOON, True, False, True, False),
        (at("12:01:00"), False, False, False, True),
        (at("12:04:00"), False, True, False, False),
    ]


def test_fleet_median_averages_middle_values_for_even_server_count(given):
    readings = [
        rows.cpu("12:00:12", load, server_id=server)
        for server, load in enumerate([5, 20, 30, 95])
    ]
    run = given(
        ring_buffers=[
            *readings,
            rows.cpu("12:59:12", 15, server_id=0),
            rows.cpu("13:00:00", 50),
        ]
    )
    expected = [
        (server, 25, 10, score) for server, score in enumerate([-1.5, -0.5, 0.5, 7])
    ]
    assert (
        run(
            cpu.fleet_cpu_outliers,
            "server_id",
            "fleet_median",
            "fleet_mad",
            "outlier_score",
        )
        == expected
    )


def test_memory_series_interpolates_gaps_up_to_ten_minutes(given):
    readings = {"12:00:01": 999, "12:00:59": 100, "12:11:00": 210, "12:23:00": 0}
    run = given(
        server_snapshots=[
            header(time, physical_memory_in_use_kb=kb) for time, kb in readings.items()
        ]
    )
    filled_rows = [
        (1, at(f"12:{minute:02}:00"), approx(100 + 10 * minute), 0 < minute < 11)
        for minute in range(12)
    ]
    assert run(memory.memory_series_filled) == [
        *filled_rows,
        (1, at("12:23:00"), 0, False),
    ]


def test_memory_pressure_utilization_and_gap_thresholds_are_inclusive(given):
    readings = {
        "12:00:00": 9216,
        "12:05:00": 10240,
        "12:06:00": 9216,
        "12:11:00.001": 9216,
        "12:12:00": 9216,
    }
    readings |= {"12:13:00": 9215, "12:14:00": 9216}
    headers = [
        header(time, physical_memory_in_use_kb=kb, physical_memory_kb=10240)
        for time, kb in readings.items()
    ]
    assert given(server_snapshots=headers)(memory.memory_pressure_episodes) == [
        (1, NOON, at("12:06:00"), 3, 1)
    ]


def test_clerk_grouped_into_other_counts_as_zero_in_its_own_average(given):
    usage_kb = {"12:00:00": (95, 5), "12:01:00": (50, 50), "12:02:00": (0, 0)}
    run = given(
        server_snapshots=list(map(header, usage_kb)),
        memory_clerks=[
            rows.clerk(time, name, kb)
            for time in usage_kb
            for name, kb in zip("AB", usage_kb[time])
        ],
    )
    expected = [
        ("A", 2, 72.5, 95, 0.725),
        ("B", 1, 25, 50, 0.25),
        ("other", 1, 2.5, 5, 0.025),
    ]
    assert run(memory.memory_clerk_breakdown) == [(1, NOON, *row) for row in expected]


def test_io_deltas_exclude_restarts_and_gaps_over_ten_minutes(given):
    totals = {"11:50:00": (10, 100), "12:00:00": (14, 200), "12:11:00": (99, 999)}
    totals |= {"12:12:00": (1, 1), "12:13:00": (2, 6)}
    run = given(
        server_snapshots=list(map(header, totals)),
        master_files=list(map(master_file, totals)),
        file_io=[file_io(time, *total) for time, total in totals.items()],
    )
    assert run(files.volume_io_latency) == [(1, NOON, "C:", 1, 5, 0, 0, 0, 21, None)]


def test_storage_sizes_use_last_snapshot_of_period(given):
    later = at("12:00:00", "2024-03-04")
    log_file = {"file_id": 2, "type_desc": "log ", "physical_name": "d:\\log.ldf"}
    sizes = {at("08:00:00"): 999, NOON: 100, later: 60}
    run = given(
        server_snapshots=list(map(header, sizes)),
        master_files=[
            *map(master_file, sizes),
            master_file(later, "renamed", **log_file),
        ],
        file_io=[
            *(file_io(time, size=size) for time, size in sizes.items()),
            file_io(later, size=10, file_id=2),
        ],
    )
    assert run(files.database_growth) == [
        (1, 1, TODAY, "sales", 1, 100, None, None),
        (1, 1, later.date(), "renamed", 2, 70, -30, 3),
    ]
    assert run(files.fleet_storage_totals) == [
        ("fleet", None, None, 2, 1, 70, 10),
        ("server", 1, None, 2, 1, 70, 10),
        ("volume", 1, "C:", 1, 1, 60, 0),
        ("volume", 1, "D:", 1, 1, 10, 10),
    ]


def test_database_cpu_usage_counts_only_increase_over_running_max(given):
    cpu_usage = {"09:59:00": (1, 30), "10:00:00": (1, 10), "12:00:00": (2, 40)}
    start = at("09:00:00")
    samples = [
        request(t, 51, start_time=start, database_id=db, cpu_time_ms=ms)
        for t, (db, ms) in cpu_usage.items()
    ]
    run = given(
        request_samples=[*samples, request("12:00:00", 50, cpu_time_ms=999)],
        file_io=[
            file_io("12:00:00"),
            file_io("12:10:00", num_of_bytes_read=5, num_of_bytes_written=2),
        ],
        master_files=[
            master_file("08:00:00", "earlier"),
            master_file("09:00:00"),
            master_file("10:00:00", None),
        ],
    )
    expected = [
        (1, TODAY, 1, "sales", 30, 7, 0.75, 1),
        (1, TODAY, 2, None, 10, 0, 0.25, 0),
    ]
    assert run(files.database_resource_usage) == expected


def test_top_waits_break_ties_by_name_and_report_share_of_total(given, feeds):
    deltas = {
        "a": 10,
        "B": 10,
        "C": 50,
        "D": 10,
        "E": 10,
        "F": 10,
        "IDLE": 900,
        "STILL": 0,
    }
    run = given(
        wait_stats=[
            wait(time, name, n * deltas[name])
            for n, time in enumerate([NOON, "12:01:00"])
            for name in deltas
        ],
        wait_rules=[
            wait_rule("ID%", "Idle", ignored=True),
            wait_rule("_", "Letter"),
            wait_rule("none", "None"),
        ],
    )
    expected = [
        (rank, name, deltas[name] / 100) for rank, name in enumerate("CBDEF", 1)
    ]
    assert run(waits.top_waits, "wait_rank", "wait_type", "wait_share") == expected
    coverage_df = pattern_coverage(feeds["wait_rules"], feeds["wait_stats"])
    assert values(coverage_df, "wait_pattern", "sample_rows", "servers") == [
        ("ID%", 2, 1),
        ("_", 12, 1),
        ("none", 0, 0),
    ]


def test_period_comparison_normalizes_by_observed_time(given):
    totals = {"11:58:00": 0, "11:59:00": 60, "12:01:00": 420, "18:00:00": 9999}
    run = given(wait_stats=[wait(time, "W", total) for time, total in totals.items()])
    assert run(waits.wait_period_comparison, current_from=NOON) == [
        (1, "W", "Uncategorised", 1, 3, 3)
    ]


def test_sixty_second_long_running_threshold_is_exclusive(given):
    near_threshold = [
        request(NOON, 1, start_time=at("11:59:00")),
        request(NOON, 2, start_time=at("11:58:59.999")),
    ]
    blocked = [
        request(NOON, 3, 4),
        request(NOON, 3, 4, request_id=1),
        request(NOON, 4),
        request(NOON, 5, 5),
    ]
    run = given(request_samples=near_threshold + blocked)
    expected = [
        (2, 0, True),
        (3, 0, False),
        (3, 0, False),
        (4, 1, False),
        (5, 0, False),
    ]
    assert (
        run(
            requests.long_or_blocked_sessions,
            "session_id",
            "blocked_session_count",
            "is_long",
        )
        == expected
    )


def test_reused_session_starts_new_request_and_wait_ties_break_by_name(given):
    start = at("11:59:59.0005")
    run = given(
        request_samples=[
            request(NOON, 51, 60, start_time=start, wait_type="DISK", cpu_time_ms=9),
            request("12:01:00", 51, start_time=start, cpu_time_ms=4),
            request("12:02:00", 51),
        ]
    )
    assert run(requests.request_lifetimes) == [
        (1, 51, 0, start, 2, 1, NOON, at("12:01:00"), 60999, 9, "CPU")
    ]


def test_average_load_includes_idle_snapshots(given):
    types = {
        50: None,
        51: None,
        52: "lock_x",
        53: "preemptive_lock",
        54: "odd",
        99: None,
    }
    run = given(
        server_snapshots=[header(f"12:0{minute}:00") for minute in range(4)],
        request_samples=[
            *(request(NOON, s, wait_type=name) for s, name in types.items()),
            request("12:30:00", 51),
        ],
        wait_rules=[
            wait_rule("%LOCK", "Short"),
            wait_rule("LOCK%", "Short"),
            wait_rule("LOCK_X", "Long", True),
        ],
    )
    expected = [
        (1, NOON, name, 1, 0.25)
        for name in ("CPU", "Long", "PREEMPTIVE", "Uncategorised")
    ]
    assert run(requests.active_load_by_category) == expected


def test_eighty_percent_cpu_peak_threshold_is_inclusive(given):
    samples = [
        (NOON, "hot"),
        ("12:01:00", "hot"),
        ("12:01:00", "calm"),
        ("12:01:00", "calm"),
        ("12:02:00", "hot"),
    ]
    run = given(
        ring_buffers=[rows.cpu(NOON, 80), rows.cpu("12:01:00", 79)],
        request_samples=[
            request(time, session, sql_handle=name)
            for session, (time, name) in enumerate(samples, 51)
        ],
    )
    assert run(requests.batches_during_cpu_peaks) == [("hot", 2, 1, 1, 2)]


def test_overviews_combine_metrics_across_feeds_for_one_hour(given):
    first, last = "12:00:12", "12:01:12"
    deltas = {"B": 5, "A": 5, "IDLE": 90}
    run = given(
        server_snapshots=[
            header(first, physical_memory_in_use_kb=2047),
            header(last, physical_memory_in_use_kb=4096),
        ],
        ring_buffers=[rows.cpu(first, 10), rows.cpu(last, 15)],
        counter_rules=[counter_rule("some"), counter_rule("none")],
        counter_samples=[counter(last, "some", 3), counter(last, "none", 0)],
        wait_rules=[
            wait_rule(name, f"of {name}", ignored=name == "IDLE") for name in deltas
        ],
        wait_stats=[
            wait(time, name, n * deltas[name])
            for n, time in enumerate([first, last])
            for name in deltas
        ],
        master_files=[master_file(first), master_file(last)],
        file_io=[file_io(first), file_io(last, reads=4, stall=10)],
        request_samples=[request(first, 51, 52), request(first, 53, 53)],
    )
    assert run(overview.report_views_sql) == [(1, at("12:05:00"), 2, 2, 1, 2)]
    assert run(overview.server_health_hourly) == [
        (1, NOON, 2, 4, 12.5, 15, 10, "of A", 2.5, 1)
    ]
