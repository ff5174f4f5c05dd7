"""Tests for report intervals and the memory reports built on them."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetvitals.operators import clerks, intervals, memory, snapshots
from tests import rows
from tests.support import at, values


def test_time_intervals_group_snapshots_and_drop_single_snapshot_on_start_boundary(
    frame,
):
    times_by_server = {
        1: ["12:00:12", "12:04:12", "12:04:12"],
        2: ["12:04:12", "12:05:00", "12:06:00"],
        3: ["12:10:00", "12:10:00"],
        4: ["12:20:00", "12:25:00"],
        5: ["12:15:00", "12:20:00.001"],
    }
    headers_df = frame(
        "server_snapshots",
        [
            rows.header(t, server_id=s)
            for s, times in times_by_server.items()
            for t in times
        ],
    )
    columns = [
        "server_id",
        "interval_start",
        "first_snapshot_time",
        "last_snapshot_time",
    ]
    assert values(intervals.time_intervals(headers_df), *columns) == [
        (1, at("12:00:00"), at("12:00:12"), at("12:04:12")),
        (2, at("12:00:00"), at("12:04:12"), at("12:04:12")),
        (2, at("12:05:00"), at("12:05:00"), at("12:06:00")),
        (4, at("12:20:00"), at("12:20:00"), at("12:20:00")),
        (5, at("12:20:00"), at("12:20:00.001"), at("12:20:00.001")),
    ]
    assert intervals.time_intervals(headers_df, keep_lone_starts=True).count() == 8


@given(st.lists(st.integers(1, 255), min_size=1))
def test_report_widths_are_limited_to_five_smallest_entries(configured):
    active_widths = intervals.resolve_report_widths(configured)
    assert active_widths == [
        w for w in sorted(set(configured)) if sum(other < w for other in configured) < 5
    ]


@pytest.mark.parametrize(
    "configured", [[0], [5, -1], [None], [1, 2, 3, 4, 5, None], [2.5], []]
)
def test_invalid_widths_are_rejected(configured):
    with pytest.raises(ValueError):
        intervals.resolve_report_widths(configured)


def test_memory_is_truncated_to_mb_before_averaging_and_rolled_up_by_interval_end(
    frame,
):
    readings = {
        "12:50:12": 2047,
        "12:51:12": 2048,
        "12:52:12": 3071,
        "12:55:12": 20480,
        "13:00:12": 31744,
    }
    records = [
        rows.header(time, physical_memory_in_use_kb=kb) for time, kb in readings.items()
    ]
    records.append(rows.header("14:00:12"))
    headers_df = frame("server_snapshots", records + records[2:3] * 5)
    intervals_df = intervals.time_intervals(headers_df)
    report_df = memory.memory_report(memory.process_memory(headers_df), intervals_df)
    assert values(report_df, "report_time", "physical_memory_mb", "page_faults") == [
        (at("12:55:00"), 1, None),
        (at("13:00:00"), 20, None),
        (at("13:05:00"), 31, None),
    ]
    rollup_df = memory.memory_rollup(report_df)
    assert values(rollup_df, "report_time", "physical_memory_mb") == [
        (at("12:00:00"), 1),
        (at("13:00:00"), 25),
    ]
    assert values(intervals.covered_buckets(intervals_df, 120), "report_time") == [
        (at("12:00:00"),),
        (at("14:00:00"),),
    ]


def test_memory_limits_use_product_version_and_first_matching_setting(frame):
    def make_snapshot(server_id, version, *limits):
        settings = [
            {"setting_name": "Max Server Memory (MB) ", "setting_value": limit}
            for limit in limits
        ]
        sizes = {"physical_memory_in_bytes": 2**30, "physical_memory_kb": 4096 * 1024}
        return rows.header(
            "12:00:12",
            server_id=server_id,
            product_version=version,
            configurations=settings,
            **sizes,
        )

    records = [
        make_snapshot(1, "15.0.1.1", " 8192 "),
        make_snapshot(2, "10.50.1.1", "512", "64"),
        make_snapshot(3, None, None, "64"),
        make_snapshot(4, "15.0.1.1", "2147483648"),
        make_snapshot(5, "15.0.1.1", "-1"),
        make_snapshot(6, "15.0.1.1"),
    ]
    assert values(
        memory.memory_limits(frame("server_snapshots", records)).drop("snapshot_time")
    ) == [
        (1, 8192, 4096, 4096),
        (2, 512, 1024, 512),
        *((server_id, None, 4096, 4096) for server_id in (3, 4, 5, 6)),
    ]


def test_clerks_at_five_percent_or_less_are_grouped_as_other(frame):
    def make_clerk(clerk_type, node, pages_kb, virtual_kb=0, shared_kb=0, server_id=1):
        allocations = dict.fromkeys(clerks.ALLOCATION_COLUMNS, 0)
        allocations |= {
            "virtual_memory_committed_kb": virtual_kb,
            "shared_memory_committed_kb": shared_kb,
        }
        keys = {
            "server_id": server_id,
            "clerk_address": f"{clerk_type}{node}",
            "clerk_type": clerk_type,
            "memory_node_id": node,
        }
        return {**keys, "pages_kb": pages_kb, "single_pages_kb": 1, **allocations}

    records = [
        make_clerk(clerks.BUFFER_POOL, 0, 700, virtual_kb=999),
        *[make_clerk("a ", 0, 100, virtual_kb=60, shared_kb=10)] * 2,
        make_clerk("A", 1, 40),
        make_clerk("B", 0, 50),
        make_clerk("C", 0, 40),
        make_clerk("A", 0, 0, server_id=2),
    ]
    headers_df = frame(
        "server_snapshots",
        [rows.header("12:00:12", server_id=server_id) for server_id in (1, 1, 2)],
    )
    buckets_df = clerks.bucket_clerks(
        clerks.clerk_node_totals(frame("memory_clerks", records), headers_df),
        headers_df,
    )
    assert values(
        buckets_df,
        "server_id",
        "clerk_name",
        "total_kb",
        "allocated_kb",
        "total_kb_all_clerks",
    ) == [
        (1, "A", 170, 100, 1000),
        (1, clerks.BUFFER_POOL, 700, 700, 1000),
        (1, "other", 130, 130, 3000),
        (2, "other", 0, 0, 0),
    ]


def test_retention_is_measured_in_calendar_days(frame):
    expired = at("23:59:59.999", "2024-01-02")
    retained = at("00:00:00", "2024-01-03")
    headers_df = frame(
        "server_snapshots", [rows.header(expired), rows.header(retained)]
    )
    assert values(
        snapshots.expired_snapshots(headers_df, at("00:00:20", "2024-01-10")),
        "snapshot_time",
    ) == [(expired,)]
