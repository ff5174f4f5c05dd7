"""Loads that are too large for one task store the same rows as small ones, and move them only once."""

from itertools import pairwise
from unittest import mock

import pytest
from pyspark.sql import functions as F

from fleetvitals import partitioning
from fleetvitals.jobs import collect
from fleetvitals.operators import joins
from fleetvitals.plans.store import COLLECT_SNAPSHOTS_SQL
from fleetvitals.store.layout import FACT_TABLES, HEADER_TABLE, Store
from fleetvitals.store.table import Table
from tests import rows
from tests.bulk import (
    implicit_shuffle_partitions,
    land_fleet,
    physical_plan,
    patch_rows_per_task,
    patch_default_parallelism,
)
from tests.support import assert_same_rows, land, run_sql, values


@pytest.mark.parametrize("count", [10**6, 10**8, 10**11])
def test_a_task_holds_a_bounded_number_of_rows(spark, count):
    tasks = partitioning.tasks_for(mock.Mock(sparkSession=spark, count=lambda: count))
    assert count / tasks <= 4 * partitioning.ROWS_PER_TASK


@pytest.mark.parametrize("broadcast_bound", [0, 1000])
def test_keys_that_slip_through_a_full_sieve_are_still_dropped(spark, broadcast_bound):
    numbers = spark.range(-1, 600).select(F.nullif("id", F.lit(-1)).alias("id"))
    keys = spark.range(0, 600, 3).selectExpr(
        "explode(array(int(id), int(id), NULL)) AS id"
    )
    with patch_rows_per_task(), mock.patch.multiple(
        joins, SIEVE_WORDS=2, MAX_BROADCAST_ROWS=broadcast_bound
    ):
        assert joins.apply_bloom_filter(numbers, keys).count() > 201
        assert values(joins.filter_by_keys(numbers, keys)) == [
            (number,) for number in range(0, 600, 3)
        ]


def test_stray_keys_are_found_without_sorting_the_key_of_every_row(spark):
    repeated = spark.range(600).selectExpr("id % 6 AS id")
    keys = spark.range(3)
    with patch_rows_per_task(), mock.patch.object(
        joins, "checkpointed", side_effect=joins.checkpointed
    ) as kept:
        assert joins.filter_by_keys(repeated, keys).count() == 300
    steps = physical_plan(kept.call_args.args[0]).splitlines()
    shuffled = [
        below for step, below in pairwise(steps) if "Exchange hashpartitioning" in step
    ]
    assert shuffled
    assert all("HashAggregate" in step for step in shuffled)


def test_announced_snapshots_are_derived_again_only_when_they_gain_rows(
    spark, landing, feeds, store, tmp_path
):
    land_fleet(landing)
    laying_out = mock.patch.object(
        Table, "_laid_out", autospec=True, side_effect=Table._laid_out
    )
    with patch_rows_per_task(), laying_out as laid_out:
        collect.store_snapshots(feeds["server_snapshots"], feeds, store)
    shuffled_again = {
        call.args[0].folder.path.rpartition("/")[2] for call in laid_out.call_args_list
    }
    assert not shuffled_again & {"perf_counters", "file_stats", "wait_stats"}

    land(landing, "memory_clerks", [rows.clerk("12:00:12", "LARGE", 10**6)])
    with patch_rows_per_task(), mock.patch.object(
        collect, "_derive", side_effect=collect._derive
    ) as derive:
        collect.collect_snapshots(feeds, store)
    assert derive.call_args.args[0].filter("has_header").count() == 1

    at_once = Store(spark, str(tmp_path / "at_once"))
    collect.collect_snapshots(feeds, at_once)
    for name in [HEADER_TABLE, *FACT_TABLES, "snapshot_quarantine"]:
        assert values(store[name].read()) == values(at_once[name].read()) != [], name


def test_steps_with_a_row_per_snapshot_run_in_sized_tasks(landing, feeds, store):
    land_fleet(landing)
    tallying = mock.patch.object(
        collect, "checkpointed", side_effect=collect.checkpointed
    )
    writing = mock.patch.object(
        Table, "reconcile", autospec=True, side_effect=Table.reconcile
    )
    with patch_default_parallelism(), patch_rows_per_task(
        100
    ), tallying as tally, writing as write:
        collect.collect_snapshots(feeds, store)
        contents = collect.summarize_snapshots(store)
    written = {
        call.args[0].folder.path.rpartition("/")[2]: call.args[1]
        for call in write.call_args_list
    }
    for step in (
        tally.call_args.args[0],
        written["process_memory"],
        written["snapshot_quarantine"],
        contents,
    ):
        assert min(implicit_shuffle_partitions(step)) > 4
    assert_same_rows(contents, run_sql(COLLECT_SNAPSHOTS_SQL, landing))
