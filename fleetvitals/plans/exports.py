"""Queries that export the reports and read the files back, as the dashboard does."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.jobs import cycle, export
from fleetvitals.operators import charts
from fleetvitals.partitioning import with_min_shuffle_partitions
from fleetvitals.plans.counters import COUNTER_ROLLUP_SQL
from fleetvitals.plans.defaults import AS_OF
from fleetvitals.plans.inputs import build_reports_from_feeds, create_temp_store
from fleetvitals.plans.memory import MEMORY_ROLLUP_SQL
from fleetvitals.plans.snapshots import COVERED_BUCKETS_SQL, TIME_INTERVALS_SQL
from fleetvitals.plans.waits import WAIT_ROLLUP_SQL
from fleetvitals.sources.feeds import Feeds
from fleetvitals.sources.report_files import read_report, write_report
from fleetvitals.workspace import new_scratch_path


def export_reports_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five hourly reports as CSV and summarise the files per report and server."""
    return _export_and_summarise(spark, data_dir, "csv")


def export_reports_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five hourly reports as XML and summarise the files per report and server."""
    return _export_and_summarise(spark, data_dir, "xml")


EXPORT_SUMMARY_SQL = f"""
SELECT report, server_id, count(*) AS row_count, min(report_time) AS first_time, max(report_time) AS last_time,
    sum(value) AS value_sum
FROM (
    SELECT 'memory' AS report, server_id, report_time, physical_memory_mb::DOUBLE AS value FROM ({MEMORY_ROLLUP_SQL})
    UNION ALL SELECT 'performance_counters', server_id, report_time, cntr_value FROM ({COUNTER_ROLLUP_SQL})
    UNION ALL SELECT 'waits', server_id, report_time, wait_time_ms FROM ({WAIT_ROLLUP_SQL})
    UNION ALL SELECT 'all_snapshots', server_id, interval_start, snapshot_age_hours FROM ({TIME_INTERVALS_SQL})
    UNION ALL SELECT 'snapshots', server_id, report_time, NULL FROM ({COVERED_BUCKETS_SQL}))
GROUP BY 1, 2
"""


def run_monitor_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run setup, collection, retention and export on a new store, then summarise the exported files."""
    export_path = new_scratch_path(spark, "export")
    cycle.run_monitor_cycle(
        Feeds(spark, data_dir), create_temp_store(spark), export_path, as_of
    )
    return export.export_summary(spark, export_path)


# Facts are joined to their snapshot header, so filtering out expired headers also excludes all expired facts.
MONITOR_CYCLE_SQL = f"""
WITH server_snapshots AS (
    SELECT * FROM main.server_snapshots WHERE date_diff('day', snapshot_time, TIMESTAMP '{AS_OF}') <= 7)
{EXPORT_SUMMARY_SQL}
"""


def dashboard_counter_series(
    spark: SparkSession, data_dir: str, name: str | None = charts.DEFAULT_COUNTER
) -> DataFrame:
    """Return one counter's hourly chart series, read from the exported CSV."""
    reports = build_reports_from_feeds(spark, data_dir)
    rollup = with_min_shuffle_partitions(
        reports.counter_rollup(), reports.history.tasks("perf_counters")
    )
    return charts.get_counter_series(
        _round_trip_csv(rollup, "performance_counters"), name
    )


DASHBOARD_COUNTER_SERIES_SQL = f"""
SELECT server_id, report_time, object_name, instance_name, counter_name, cntr_value
FROM ({COUNTER_ROLLUP_SQL}) WHERE counter_name = 'Active Temp Tables'
"""


def dashboard_memory_series(
    spark: SparkSession, data_dir: str, metric: str | None = None
) -> DataFrame:
    """Return the memory metrics as hourly chart series, read from the exported CSV."""
    reports = build_reports_from_feeds(spark, data_dir)
    rollup = with_min_shuffle_partitions(
        reports.memory_rollup(), reports.history.tasks("process_memory")
    )
    return charts.get_memory_series(_round_trip_csv(rollup, "memory"), metric)


DASHBOARD_MEMORY_SERIES_SQL = f"""
SELECT server_id, report_time,
    unnest(['Physical memory in use (MB)', 'Locked page allocations (MB)', 'Page faults', 'Memory utilisation %'])
        AS metric,
    unnest([physical_memory_mb, locked_pages_mb, page_faults, memory_utilisation_pct]) AS metric_value
FROM ({MEMORY_ROLLUP_SQL})
"""


def _export_and_summarise(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    export_path = new_scratch_path(spark, "export")
    export.export_reports(
        build_reports_from_feeds(spark, data_dir), export_path, AS_OF, file_format
    )
    return export.export_summary(spark, export_path, file_format)


def _round_trip_csv(df: DataFrame, report: str) -> DataFrame:
    export_path = new_scratch_path(df.sparkSession, "export")
    write_report(df, report, export_path)
    return read_report(df.sparkSession, report, export_path)
