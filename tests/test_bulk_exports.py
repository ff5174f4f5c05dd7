"""Export rollups and sorts scale their shuffle partitions with the row count without changing the results."""

from unittest import mock

from fleetvitals.plans import exports
from tests.bulk import (
    implicit_shuffle_partitions,
    land_fleet,
    patch_rows_per_task,
    patch_default_parallelism,
)
from tests.support import assert_same_rows, run_sql


def test_chart_rollup_export_and_sort_scale_partitions_with_row_count(spark, landing):
    land_fleet(landing)
    write_patch = mock.patch.object(
        exports, "write_report", side_effect=exports.write_report
    )
    with patch_default_parallelism(), patch_rows_per_task(), write_patch as write_spy:
        series = exports.dashboard_counter_series(spark, str(landing), "hits")
    assert (
        min(
            implicit_shuffle_partitions(write_spy.call_args.args[0])
            | implicit_shuffle_partitions(series)
        )
        >= 476 / 50
    )
    points = series.toArrow()
    times = points["report_time"].to_pylist()
    assert times == sorted(times) != []
    expected = run_sql(
        exports.DASHBOARD_COUNTER_SERIES_SQL.replace("Active Temp Tables", "hits"),
        landing,
    )
    assert_same_rows(points, expected)
