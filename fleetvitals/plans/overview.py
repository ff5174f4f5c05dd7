"""Queries across several kinds of telemetry."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.operators import health
from fleetvitals.partitioning import with_min_shuffle_partitions
from fleetvitals.plans.blocking import BLOCKS_SQL
from fleetvitals.plans.counters import COUNTER_REPORT_SQL
from fleetvitals.plans.cpu import LATEST_CPU_SQL, latest_cpu
from fleetvitals.plans.defaults import AS_OF
from fleetvitals.plans.files import VOLUME_IO_LATENCY_SQL, volume_io_latency
from fleetvitals.plans.inputs import build_reports_from_feeds
from fleetvitals.plans.memory import MEMORY_REPORT_SQL
from fleetvitals.plans.snapshots import TIME_INTERVALS_SQL
from fleetvitals.plans.waits import CATEGORISED_WAITS_SQL, WAIT_DELTAS_SQL, wait_deltas
from fleetvitals.sources.feeds import Feeds
from fleetvitals.sources.schemas import HEADER_FEED

# Spark SQL over the four report views.
INTERVAL_OVERVIEW = """
SELECT i.server_id, i.interval_end AS report_time, m.physical_memory_mb,
    coalesce(c.counter_rows, 0) AS counter_rows, coalesce(c.nonzero_counters, 0) AS nonzero_counters,
    coalesce(w.wait_categories, 0) AS wait_categories
FROM time_intervals i
LEFT JOIN memory_report m ON m.server_id = i.server_id AND m.report_time = i.interval_end
LEFT JOIN (
    SELECT server_id, report_time, count(*) AS counter_rows,
        count(*) FILTER (WHERE cntr_value <> 0) AS nonzero_counters
    FROM counter_report GROUP BY server_id, report_time
) c ON c.server_id = i.server_id AND c.report_time = i.interval_end
LEFT JOIN (
    SELECT server_id, snapshot_time, count(DISTINCT category_name) AS wait_categories
    FROM categorised_waits WHERE is_ignored IS NOT TRUE GROUP BY server_id, snapshot_time
) w ON w.server_id = i.server_id AND w.snapshot_time = i.last_snapshot_time
"""


def report_views_sql(
    spark: SparkSession,
    data_dir: str,
    query: str = INTERVAL_OVERVIEW,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Register the four reports as temporary views and run ``query``, which defaults to a per-interval summary.

    The views remain registered in ``spark``. The minimum number of shuffle partitions is based on the size of the
    underlying tables, regardless of the query's aggregations and joins.
    """
    reports = build_reports_from_feeds(spark, data_dir)
    reports.register_views(as_of)
    return with_min_shuffle_partitions(
        spark.sql(query), reports.history.tasks("perf_counters", "wait_stats")
    )


REPORT_VIEWS_SQL = f"""
WITH time_intervals AS ({TIME_INTERVALS_SQL}), memory_report AS ({MEMORY_REPORT_SQL}),
    counter_report AS ({COUNTER_REPORT_SQL}), categorised_waits AS ({CATEGORISED_WAITS_SQL})
{INTERVAL_OVERVIEW}
"""


def server_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly scorecard per server covering CPU, memory, waits, file latency and blocking."""
    feeds = Feeds(spark, data_dir)
    return health.server_health_hourly(
        feeds[HEADER_FEED],
        latest_cpu(spark, data_dir),
        wait_deltas(spark, data_dir),
        volume_io_latency(spark, data_dir),
        feeds["request_samples"],
    )


_SERVER_HOUR_SQL = "server_id, date_trunc('hour', snapshot_time) AS report_time"
SERVER_HEALTH_HOURLY_SQL = f"""
SELECT * REPLACE (coalesce(blocked_samples, 0) AS blocked_samples)
FROM (
    SELECT {_SERVER_HOUR_SQL}, count(DISTINCT snapshot_time) AS snapshots,
        max(physical_memory_in_use_kb) // 1024 AS peak_memory_mb
    FROM server_snapshots GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT {_SERVER_HOUR_SQL}, avg(process_pct) AS mean_cpu, max(process_pct) AS peak_cpu
    FROM ({LATEST_CPU_SQL}) GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT server_id, report_time, sum(ms)::BIGINT AS wait_ms,
        first(category_name ORDER BY ms DESC, category_name) FILTER (ms > 0) AS top_category
    FROM (SELECT server_id, report_time, category_name, sum(wait_ms) AS ms
        FROM ({WAIT_DELTAS_SQL}) WHERE NOT is_ignored GROUP BY ALL)
    GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT server_id, report_time, sum(read_latency_ms * read_count) / nullif(sum(read_count), 0) AS read_latency_ms
    FROM ({VOLUME_IO_LATENCY_SQL}) GROUP BY 1, 2)
NATURAL LEFT JOIN (SELECT {_SERVER_HOUR_SQL}, count(*) AS blocked_samples FROM ({BLOCKS_SQL}) GROUP BY ALL)
"""
