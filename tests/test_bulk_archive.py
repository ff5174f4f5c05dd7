"""Archive aggregations scale their shuffle partitions with the row count without changing the results."""

from datetime import datetime
from unittest import mock

from fleetvitals.jobs.archive import ROLLUPS
from fleetvitals.partitioning import with_min_shuffle_partitions
from fleetvitals.plans import store
from fleetvitals.plans.defaults import LATER_AS_OF
from fleetvitals.store.table import Table
from tests.bulk import (
    implicit_shuffle_partitions,
    land_fleet,
    patch_rows_per_task,
    patch_default_parallelism,
)
from tests.rows import header
from tests.support import assert_same_rows, at, land, run_sql, values


def test_min_shuffle_partitions_applies_upstream_and_downstream_without_changing_session(
    spark,
):
    original_conf = spark.conf.getAll
    with patch_default_parallelism():
        counts = with_min_shuffle_partitions(
            spark.range(60).selectExpr("id % 3 AS id").groupBy("id").count(), 9
        ).orderBy("id")
    assert implicit_shuffle_partitions(counts) == {9}
    assert values(counts) == [(0, 20), (1, 20), (2, 20)]
    assert spark.conf.getAll == original_conf
    assert (
        spark.sql("SHOW VIEWS IN global_temp")
        .filter("namespace = 'global_temp'")
        .isEmpty()
    )


def test_hourly_archive_and_summary_scale_partitions_with_row_count(spark, landing):
    land_fleet(landing)
    as_of = datetime(2024, 3, 20)
    land(
        landing,
        "server_snapshots",
        [header(at("12:00:12", "2024-03-19"), server_id=n) for n in range(156)],
    )
    reconcile_patch = mock.patch.object(
        Table, "reconcile", autospec=True, side_effect=Table.reconcile
    )
    with patch_default_parallelism(), patch_rows_per_task(
        25
    ), reconcile_patch as reconcile_spy:
        summary = store.archive_expired_history(spark, str(landing), [as_of])
    written = {
        call.args[0].folder.path.rpartition("/")[2]: call.args[1]
        for call in reconcile_spy.call_args_list
    }
    for df in [summary, *(written[name] for name in ROLLUPS)]:
        assert min(implicit_shuffle_partitions(df)) >= 156 / 25
    assert_same_rows(
        summary,
        run_sql(
            store.ARCHIVED_HISTORY_SQL.replace(str(LATER_AS_OF), str(as_of)), landing
        ),
    )
