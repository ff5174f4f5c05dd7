"""Process memory and memory clerk queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.models import forecasts
from fleetvitals.operators import clerks, memory
from fleetvitals.operators.intervals import WIDTH_COLUMN
from fleetvitals.partitioning import tasks_for
from fleetvitals.plans.inputs import build_reports_from_feeds
from fleetvitals.plans.snapshots import TIME_INTERVALS_SQL, intervals_sql
from fleetvitals.sources.feeds import Feeds
from fleetvitals.sources.schemas import HEADER_FEED

_IS_LEGACY_SQL = r"regexp_matches(product_version, '^0*([0-9]|10)\.[0-9]')"


def truncated_mean_sql(value: str, name: str | None = None) -> str:
    return f"(sum({value}) // nullif(count({value}), 0))::BIGINT AS {name or value}"


def memory_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configured memory limit and physical memory for each snapshot."""
    return memory.memory_limits(Feeds(spark, data_dir)[HEADER_FEED])


MEMORY_LIMITS_SQL = f"""
SELECT DISTINCT server_id, snapshot_time,
    CASE WHEN regexp_full_match(configured, ' *[0-9]+ *') THEN try_cast(configured AS INT) END AS memory_available,
    CASE WHEN {_IS_LEGACY_SQL} THEN physical_memory_in_bytes // 1048576 ELSE physical_memory_kb // 1024 END
        AS os_memory_mb,
    least(memory_available, os_memory_mb) AS effective_memory_mb
FROM (
    SELECT *, [e.setting_value FOR e IN configurations
        IF lower(rtrim(e.setting_name, ' ')) = 'max server memory (mb)'][1] AS configured
    FROM server_snapshots)
"""


def memory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the process memory metrics per server and 5-minute interval."""
    return build_reports_from_feeds(spark, data_dir).memory_report()


def _memory_means_sql(intervals_query: str) -> str:
    return f"""
SELECT t.server_id, report_time_interval_minutes, interval_end AS report_time, first_snapshot_time,
    last_snapshot_time, 'process memory' AS report_name,
    {truncated_mean_sql("physical_memory_in_use_kb // 1024", "physical_memory_mb")},
    {truncated_mean_sql("locked_page_allocations_kb // 1024", "locked_pages_mb")},
    {truncated_mean_sql("page_fault_count", "page_faults")},
    {truncated_mean_sql("memory_utilization_percentage", "memory_utilisation_pct")}
FROM ({intervals_query}) t
JOIN (SELECT DISTINCT * FROM server_snapshots WHERE physical_memory_in_use_kb IS NOT NULL) s
    ON s.server_id = t.server_id AND s.snapshot_time BETWEEN first_snapshot_time AND last_snapshot_time
GROUP BY 1, 2, 3, 4, 5
"""


def memory_report_sql(intervals_query: str) -> str:
    return f"""
SELECT server_id, report_time, report_name, {", ".join(memory.MEASURES)}, report_time_interval_minutes
FROM ({_memory_means_sql(intervals_query)})
"""


MEMORY_REPORT_SQL = memory_report_sql(TIME_INTERVALS_SQL)


def memory_report_multi_width(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = (15, 5, 240, 60, 5, 11)
) -> DataFrame:
    """Build the memory report for multiple interval widths. Only the five smallest ``widths`` entries are used."""
    report = build_reports_from_feeds(spark, data_dir, widths).memory_report(
        with_endpoints=True
    )
    return report.select(
        "server_id", WIDTH_COLUMN, *report.drop("server_id", WIDTH_COLUMN).columns
    )


MEMORY_REPORT_MULTI_WIDTH_SQL = _memory_means_sql(
    " UNION ALL ".join(map(intervals_sql, (5, 11, 15, 60)))
)


def memory_rollup(spark: SparkSession, data_dir: str, minutes: int = 60) -> DataFrame:
    """Roll up the 5-minute memory report to per-server means, hourly by default."""
    return build_reports_from_feeds(spark, data_dir).memory_rollup(minutes)


MEMORY_ROLLUP_SQL = f"""
SELECT server_id, date_trunc('hour', report_time) AS report_time, report_name,
    {", ".join(map(truncated_mean_sql, memory.MEASURES))}, 5 AS report_time_interval_minutes
FROM ({MEMORY_REPORT_SQL}) GROUP BY 1, 2, 3
"""


def memory_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each server's memory usage to one-minute intervals, linearly interpolating short collection gaps."""
    return memory.memory_series_filled(Feeds(spark, data_dir)[HEADER_FEED])


MEMORY_SERIES_FILLED_SQL = """
WITH minutes AS (
    SELECT server_id, date_trunc('minute', snapshot_time) AS minute_start,
        arg_max(physical_memory_in_use_kb, snapshot_time)::DOUBLE AS in_use_kb
    FROM server_snapshots WHERE physical_memory_in_use_kb IS NOT NULL GROUP BY ALL),
gaps AS (
    SELECT *, date_diff('minute', minute_start, lead(minute_start) OVER w) AS span,
        lead(in_use_kb) OVER w - in_use_kb AS rise
    FROM minutes WINDOW w AS (PARTITION BY server_id ORDER BY minute_start))
SELECT *, false AS is_filled FROM minutes
UNION ALL
SELECT server_id, minute_start + to_minutes(step), in_use_kb + rise * step / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM gaps WHERE span <= 11)
"""


def memory_pressure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a server's memory usage stayed at or above 90% of its effective limit."""
    return memory.memory_pressure_episodes(Feeds(spark, data_dir)[HEADER_FEED])


MEMORY_PRESSURE_EPISODES_SQL = f"""
WITH fills AS (
    SELECT DISTINCT server_id, snapshot_time, physical_memory_in_use_kb / (1024 * effective_memory_mb) AS fill
    FROM server_snapshots JOIN ({MEMORY_LIMITS_SQL}) USING (server_id, snapshot_time)
    WHERE physical_memory_in_use_kb IS NOT NULL AND effective_memory_mb > 0),
marked AS (
    SELECT *, lag(fill) OVER w >= 0.9 AND snapshot_time <= lag(snapshot_time) OVER w + INTERVAL 5 MINUTE AS goes_on
    FROM fills WINDOW w AS (PARTITION BY server_id ORDER BY snapshot_time)),
numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY server_id ORDER BY snapshot_time) AS episode
    FROM marked WHERE fill >= 0.9)
SELECT server_id, min(snapshot_time) AS started_at, max(snapshot_time) AS ended_at, count(*) AS snapshots,
    max(fill) AS peak_fill
FROM numbered GROUP BY server_id, episode HAVING count(*) >= 3
"""


def memory_smoothed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each server's memory usage with Holt's linear trend method and forecast one hour ahead."""
    return forecasts.memory_smoothed_forecast(memory_report(spark, data_dir))


MEMORY_SMOOTHED_FORECAST_SQL = f"""
WITH RECURSIVE points AS MATERIALIZED (
    SELECT server_id, report_time, physical_memory_mb AS x,
        row_number() OVER (PARTITION BY server_id ORDER BY report_time) AS step
    FROM ({MEMORY_REPORT_SQL})),
smoothed AS (
    SELECT *, x::DOUBLE AS level, 0::DOUBLE AS trend FROM points WHERE step = 1
    UNION ALL
    SELECT p.*, 0.3 * p.x::DOUBLE + 0.7 * (s.level + s.trend) AS new_level, 0.1 * (new_level - s.level) + 0.9 * s.trend
    FROM smoothed s JOIN points p ON p.server_id = s.server_id AND p.step = s.step + 1)
SELECT server_id, report_time, x AS physical_memory_mb, level AS smoothed_mb, level + 12 * trend AS forecast_mb
FROM smoothed
"""


def clerk_node_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum memory clerk allocations by type and node, and compute each group's memory footprint."""
    feeds = Feeds(spark, data_dir)
    return clerks.clerk_node_totals(feeds["memory_clerks"], feeds[HEADER_FEED])


CLERK_NODE_TOTALS_SQL = f"""
SELECT *, pages_kb + shared_memory_committed_kb
    + CASE clerk_type WHEN 'MEMORYCLERK_SQLBUFFERPOOL' THEN 0 ELSE virtual_memory_committed_kb END AS total_kb
FROM (
    SELECT server_id, snapshot_time, upper(rtrim(clerk_type, ' ')) AS clerk_type, memory_node_id,
        sum(CASE WHEN {_IS_LEGACY_SQL} THEN single_pages_kb ELSE pages_kb END)::BIGINT AS pages_kb,
        {", ".join(f"sum({col})::BIGINT AS {col}" for col in clerks.ALLOCATION_COLUMNS)}
    FROM (SELECT DISTINCT * FROM memory_clerks)
    JOIN (SELECT DISTINCT * FROM server_snapshots) USING (server_id, snapshot_time)
    GROUP BY 1, 2, 3, 4)
"""


def collect_memory_clerks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clerk history, grouping clerks with at most 5% of a snapshot's memory under ``other``."""
    return build_reports_from_feeds(spark, data_dir).facts("memory_clerks")


COLLECT_MEMORY_CLERKS_SQL = f"""
SELECT server_id, snapshot_time,
    CASE WHEN overall > 0 AND 20 * total_kb::HUGEINT > overall THEN clerk_type ELSE 'other' END AS clerk_name,
    sum(total_kb)::BIGINT AS total_kb, sum(pages_kb)::BIGINT AS allocated_kb,
    (min(overall) * count(*))::BIGINT AS total_kb_all_clerks, min(overall)::BIGINT AS snapshot_total_kb,
    min(memory_available) AS memory_available
FROM (SELECT *, sum(total_kb) OVER (PARTITION BY server_id, snapshot_time) AS overall FROM ({CLERK_NODE_TOTALS_SQL}))
JOIN ({MEMORY_LIMITS_SQL}) USING (server_id, snapshot_time)
GROUP BY 1, 2, 3
"""


def memory_clerk_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each server's hourly memory usage by clerk, for a stacked chart."""
    num_tasks = tasks_for(Feeds(spark, data_dir)["memory_clerks"])
    return clerks.clerk_breakdown(collect_memory_clerks(spark, data_dir), num_tasks)


MEMORY_CLERK_BREAKDOWN_SQL = f"""
WITH used AS (
    SELECT *, date_trunc('hour', snapshot_time) AS report_time
    FROM ({COLLECT_MEMORY_CLERKS_SQL}) WHERE snapshot_total_kb > 0),
hours AS (SELECT server_id, report_time, count(DISTINCT snapshot_time) AS n, sum(total_kb) AS kb FROM used GROUP BY ALL)
SELECT server_id, report_time, clerk_name, count(*) AS snapshots, sum(coalesce(total_kb, 0)) / n AS mean_kb,
    max(coalesce(total_kb, 0)) AS peak_kb, sum(coalesce(total_kb, 0)) / kb AS memory_share
FROM used NATURAL JOIN hours GROUP BY 1, 2, 3, n, kb
"""
