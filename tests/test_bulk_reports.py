"""Reports handle more rows with more partitions rather than larger ones, without changing the results."""

from unittest import mock

import pytest

from fleetvitals.operators import joins
from fleetvitals.plans import counters, cpu, files, gauges, memory, overview, waits
from tests.bulk import (
    implicit_shuffle_partitions,
    land_fleet,
    explicit_shuffle_partitions,
    patch_rows_per_task,
    patch_default_parallelism,
)
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query",
    [
        files.collect_file_stats,
        memory.clerk_node_totals,
        memory.collect_memory_clerks,
        memory.memory_clerk_breakdown,
        waits.wait_rollup,
        waits.categorised_waits,
        gauges.gauge_change_points,
        counters.counter_endpoints,
        overview.report_views_sql,
        counters.counter_rollup,
        cpu.latest_cpu,
    ],
    ids=lambda query: query.__name__,
)
def test_partitions_scale_with_row_count(spark, landing, query):
    land_fleet(landing)
    expected = query(spark, str(landing)).toArrow()
    with patch_rows_per_task(12), mock.patch.object(joins, "MAX_BROADCAST_ROWS", 10):
        result = query(spark, str(landing))
    rows_with_header = 156
    assert max(explicit_shuffle_partitions(result)) >= rows_with_header / 12
    assert expected.num_rows
    assert_same_rows(result, expected)


def test_view_query_scales_aggregation_and_join_partitions_with_row_count(
    spark, landing
):
    land_fleet(landing)
    with patch_default_parallelism(), patch_rows_per_task():
        result = overview.report_views_sql(spark, str(landing))
    assert min(implicit_shuffle_partitions(result)) >= 636 / 50
    assert_same_rows(result, run_sql(overview.REPORT_VIEWS_SQL, landing))
    assert spark.table("time_intervals").count() == 16
