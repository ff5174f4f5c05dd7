"""Reading and maintaining large stored tables."""

import re
from unittest import mock

import pytest

from fleetvitals.history import StoredHistory
from fleetvitals.jobs import maintenance
from fleetvitals.plans import counters
from fleetvitals.sources.folders import Folder
from fleetvitals.store.layout import HEADER_TABLE
from fleetvitals.store.table import Table
from fleetvitals.streaming import live
from tests.bulk import (
    land_fleet,
    physical_plan,
    explicit_shuffle_partitions,
    patch_rows_per_task,
)
from tests.support import assert_same_rows, settings, values


def test_stored_facts_are_filtered_by_headers_without_shuffle_join(
    spark, landing, feeds, store
):
    land_fleet(landing)
    store.ensure(HEADER_TABLE).append(feeds["server_snapshots"])
    store.ensure("wait_stats").append(feeds["wait_stats"].distinct())
    with patch_rows_per_task(), settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        facts = StoredHistory(store).facts("wait_stats")
        assert not re.search("SortMergeJoin|ShuffledHashJoin", physical_plan(facts))
        assert facts.count() == 78


def test_bulk_compaction_writes_one_file_per_date_and_aborts_on_data_loss(
    spark, landing, feeds, tmp_path
):
    land_fleet(landing)
    samples = feeds["counter_samples"]
    table = Table(
        Folder(spark, str(tmp_path / "archive")), dated_by="snapshot_time"
    ).create(samples.schema)
    table.append(samples.repartition(5), rebalance=False)
    original_replace = table.replace

    def lossy_replace(rows, confirm, rebalance):
        original_replace(rows.filter("cntr_value > 0"), confirm, rebalance=rebalance)

    with patch_rows_per_task(), mock.patch.object(
        table, "_laid_out", side_effect=AssertionError("shuffled again")
    ):
        with mock.patch.object(table, "replace", lossy_replace), pytest.raises(
            RuntimeError, match="nothing was replaced"
        ):
            maintenance.compact_table(table)
        assert values(table.read()) == values(samples)
        maintenance.compact_table(table)
    assert values(table.read()) == values(samples.distinct())
    assert len(table.read().inputFiles()) == 1


def test_rollup_refresh_scales_partitions_with_sample_count(landing, feeds):
    land_fleet(landing)
    snapshots = feeds["server_snapshots"].select(
        "*", maintenance.rollup_time("snapshot_time")
    )
    with patch_rows_per_task(12):
        hourly = maintenance._aggregate_hourly_waits(feeds, snapshots)
    assert max(explicit_shuffle_partitions(hourly)) >= 160 / 12
    assert_same_rows(hourly, maintenance._aggregate_hourly_waits(feeds, snapshots))


def test_large_batch_finds_affected_windows_without_shuffle_join(
    spark, landing, feeds, tmp_path
):
    land_fleet(landing)
    report = live.counter_report(feeds, str(tmp_path / "report"))
    report_patch = mock.patch.object(
        report, "_report_on", side_effect=report._report_on
    )
    with patch_rows_per_task(), settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), report_patch as spy:
        result = report.catch_up()
        assert not re.search(
            "SortMergeJoin|ShuffledHashJoin", physical_plan(spy.call_args.args[0])
        )
    assert_same_rows(result, counters.counter_report(spark, str(landing)))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
