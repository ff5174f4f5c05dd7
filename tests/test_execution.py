"""Physical plan properties that determine whether a job scales on a large cluster."""

import re
from datetime import date
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from fleetvitals import workspace
from fleetvitals.operators import joins
from fleetvitals.plans import (
    counters,
    files,
    gauges,
    memory,
    overview,
    requests,
    snapshots,
    waits,
)
from fleetvitals.sources.feeds import Feeds
from fleetvitals.sources.folders import Folder
from fleetvitals.sources.period import MAX_SPANS, Period
from fleetvitals.streaming.runner import Pace
from tests import rows
from tests.support import at, land, sample_data, settings, values

# Simulate a cluster where every table exceeds the broadcast threshold.
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_keys(df: DataFrame) -> list[str]:
    return [
        re.sub(r"#\w+", "", key)
        for key in re.findall(r"hashpartitioning\((.*), \d+\)", physical_plan(df))
    ]


@pytest.mark.parametrize(
    "query",
    [
        counters.counter_rollup,
        counters.counter_correlations,
        counters.uncollected_counters,
        files.fleet_storage_totals,
        gauges.gauge_anomalies,
        gauges.gauge_change_points,
        memory.collect_memory_clerks,
        memory.memory_report_multi_width,
        memory.memory_smoothed_forecast,
        overview.server_health_hourly,
        requests.batches_during_cpu_peaks,
        requests.top_statements,
        snapshots.server_restarts,
        waits.wait_rollup,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cartesian_product_unbounded_broadcast_python_udf_or_global_window(
    spark, query
):
    with settings(spark, NO_AUTO_BROADCAST_CONF), mock.patch.object(
        joins, "MAX_BROADCAST_ROWS", 0
    ):
        plan = physical_plan(query(spark, sample_data("sf0.001")))
    assert not re.search("CartesianProduct|Broadcast|EvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize("few_intervals", [True, False])
def test_counter_report_shuffles_samples_once(spark, few_intervals):
    is_small_patch = mock.patch(
        "fleetvitals.operators.counters.is_small", return_value=few_intervals
    )
    with settings(spark, NO_AUTO_BROADCAST_CONF), is_small_patch:
        report = counters.counter_report(spark, sample_data("sf0.001"))
        keys = shuffle_keys(report)
    sample_and_interval_keys = [
        "server_id, report_time_interval_minutes, interval_number"
    ] * 2
    assert [key for key in keys if "interval_number" in key] == sample_and_interval_keys
    assert (
        bool(
            re.search(
                r"BroadcastHashJoin [^\n]*first_snapshot_time", physical_plan(report)
            )
        )
        == few_intervals
    )


def test_clerk_history_joins_and_aggregations_share_one_partitioning(spark):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        keys = shuffle_keys(memory.collect_memory_clerks(spark, sample_data("sf0.001")))
    assert set(keys) == {"server_id, snapshot_time"}


def test_period_filter_is_pushed_down_to_parquet_scan(spark):
    feeds = Feeds(spark, sample_data("sf0.001")).during(
        Period.between(at("12:00:00"), at("13:00:00"))
    )
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(snapshot_time",
        physical_plan(feeds["wait_stats"]),
    )


def test_date_partitioned_feed_is_pruned_and_streamed_with_declared_schema(
    spark, frame, tmp_path
):
    source_df = frame(
        "wait_stats",
        [
            rows.wait(at("12:00:12", day), "W", 1)
            for day in ("2024-03-01", "2024-03-02")
        ],
    )
    feeds = Feeds(spark, str(tmp_path))
    dated_df = source_df.selectExpr("*", "date(snapshot_time) AS snapshot_date")
    dated_df.write.partitionBy("snapshot_date").parquet(feeds.path("wait_stats"))

    recent_df = feeds.during(Period.since(date(2024, 3, 2)))["wait_stats"]
    assert values(recent_df) == values(source_df)[1:]
    assert all("snapshot_date=2024-03-02" in file for file in recent_df.inputFiles())
    batches = []
    Pace().start(
        feeds.stream("wait_stats"),
        Folder(spark, str(tmp_path / "checkpoint")),
        lambda b, _: batches.append(values(b)),
    ).awaitTermination()
    assert batches == [values(source_df)]


@given(
    st.lists(
        st.tuples(st.datetimes(), st.datetimes()).map(sorted).map(tuple), max_size=60
    )
)
def test_period_covers_all_input_spans_within_max_spans(spans):
    points = [(start, start) for start, _ in spans]
    for input_spans in (spans, points):
        period = Period.covering(input_spans)
        assert len(period.spans) <= MAX_SPANS
        assert all(
            any(low <= start and end <= high for low, high in period.spans)
            for start, end in input_spans
        )


def test_batch_texts_are_semi_joined_to_running_requests_before_first_shuffle(spark):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = physical_plan(requests.request_statements(spark, sample_data("sf0.001")))
    plan_above_scan = re.split(r"FileScan parquet \[sql_handle#\d+,batch_text", plan)[0]
    first_stage = plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    assert re.search(r"BroadcastHashJoin \[sql_handle.*LeftSemi", first_stage)


def test_wait_category_lookup_adds_no_scan_or_shuffle(spark):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        for query in (waits.categorised_waits, waits.wait_rollup, waits.wait_deltas):
            result = query(spark, sample_data("sf0.001"))
            assert (
                len(
                    re.findall(
                        r"FileScan parquet \[[^\]]*wait_type", physical_plan(result)
                    )
                )
                == 1
            )
            assert "wait_type" not in shuffle_keys(result)


def test_single_date_load_uses_multiple_partitions_before_coalescing(
    spark, store, frame
):
    headers = frame(
        "server_snapshots",
        [rows.header("12:00:12", server_id=server) for server in range(100)],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store.ensure("snapshot_header").append(headers)
    assert len(store["snapshot_header"].read().inputFiles()) > 2


@pytest.mark.parametrize("broadcast_bound", [0, 1000])
def test_hot_sql_handle_is_split_by_skew_join(spark, landing, broadcast_bound):
    land(
        landing,
        "sql_texts",
        [{"sql_handle": f"h{i}", "batch_text": "select 1"} for i in range(50)],
    )
    handles = [f"h{i % 50 if i % 3 == 0 else 0}" for i in range(30000)]
    land(
        landing,
        "request_samples",
        [rows.request("12:00:12", i, sql_handle=h) for i, h in enumerate(handles)],
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    broadcast_limit_patch = mock.patch.object(
        joins, "MAX_BROADCAST_ROWS", broadcast_bound
    )
    with settings(
        spark, NO_AUTO_BROADCAST_CONF | skew_join_conf
    ), broadcast_limit_patch:
        statements = requests.request_statements(spark, str(landing))
        assert len(statements.collect()) == len(handles)
    assert "skew=true" in physical_plan(statements)


def test_lookup_is_broadcast_only_within_row_limit(spark):
    with settings(spark, NO_AUTO_BROADCAST_CONF), mock.patch.object(
        joins, "MAX_BROADCAST_ROWS", 5
    ):
        plans = [
            physical_plan(
                spark.range(9).join(joins.broadcast_if_small(spark.range(n)), "id")
            )
            for n in (5, 6)
        ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.new_scratch_path(
        spark, "x"
    )


def test_materialized_table_has_accurate_size_statistics(spark):
    ids = spark.range(1000)
    table = workspace.materialize(ids.join(ids, "id").join(ids, "id"), "joined")
    assert table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**5


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    session = mock.Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = (
        session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(session)
