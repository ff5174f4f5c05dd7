"""Performance counter queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.operators import charts, counter_insights, counter_rules
from fleetvitals.operators.intervals import INTERVAL_KEY, interval_report_time
from fleetvitals.plans.cpu import LATEST_CPU_SQL
from fleetvitals.plans.inputs import build_reports_from_feeds
from fleetvitals.plans.snapshots import TIME_INTERVALS_SQL, intervals_sql
from fleetvitals.sources.feeds import Feeds

# Normalised object, instance and counter names, and the join condition between sample ``s`` and rule ``r``.
NAME_KEYS_SQL = """lower(rtrim(object_name, ' ')) AS o, lower(rtrim(instance_name, ' ')) AS i,
    lower(rtrim(counter_name, ' ')) AS c"""
RULE_MATCH_SQL = "s.c = r.c AND ends_with(s.o, r.o) AND (s.i = r.i OR (r.i = '<* !_total>' AND s.i <> '_total'))"


def collect_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counter history: samples and CPU gauges that match an enabled rule, with their base values."""
    return (
        build_reports_from_feeds(spark, data_dir).facts("perf_counters").drop("rule_id")
    )


SELECTED_COUNTERS_SQL = f"""
WITH cpu AS ({LATEST_CPU_SQL}),
gauges AS (
    SELECT *, 'Processor Time %' AS counter_name, 'sql' AS instance_name, process_pct AS cntr_value FROM cpu
    UNION ALL SELECT *, 'Idle Time %', '_total', idle_pct FROM cpu
    UNION ALL SELECT *, 'Processor Time %', 'system', other_pct FROM cpu),
candidates AS (
    SELECT *, {NAME_KEYS_SQL} FROM (
        SELECT * FROM counter_samples
        UNION ALL BY NAME
        SELECT server_id, snapshot_time, 'win32_perfformatteddata_perfos_processor' AS object_name, counter_name,
            instance_name, cntr_value, 65792 AS cntr_type FROM gauges)
    SEMI JOIN server_snapshots USING (server_id, snapshot_time)),
rules AS (SELECT {NAME_KEYS_SQL}, lower(rtrim(base_counter_name, ' ')) AS base FROM counter_rules WHERE is_collected),
selected AS (
    SELECT s.*, r.base, r.o AS rule_object FROM candidates s JOIN rules r ON {RULE_MATCH_SQL}
    QUALIFY row_number() OVER (
        PARTITION BY server_id, snapshot_time, s.o, s.i, s.c
        ORDER BY cntr_value DESC, object_name, counter_name, instance_name, s.i <> r.i, length(r.o) DESC, r.base) = 1)
SELECT *, (
    SELECT max(b.cntr_value) FROM candidates b
    WHERE b.cntr_type = 1073939712 AND b.server_id = s.server_id AND b.snapshot_time = s.snapshot_time
        AND b.o = s.o AND b.i = s.i AND b.c = s.base) AS base_cntr_value
FROM selected s
"""
COLLECT_COUNTERS_SQL = f"""
SELECT server_id, snapshot_time, object_name, instance_name, counter_name, cntr_value, base_cntr_value, cntr_type
FROM ({SELECTED_COUNTERS_SQL})
"""


def counter_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter's raw and base values at the first and last snapshot of every 5-minute interval."""
    endpoints = build_reports_from_feeds(spark, data_dir).counter_endpoints()
    return endpoints.select(
        "server_id",
        interval_report_time(),
        *endpoints.drop(*INTERVAL_KEY, "is_histogram").columns,
    )


def _endpoints_sql(
    intervals_query: str, counters_query: str = SELECTED_COUNTERS_SQL
) -> str:
    return f"""
WITH stored AS MATERIALIZED ({counters_query})
SELECT t.server_id, t.interval_end AS report_time, l.object_name, l.instance_name, l.counter_name, l.cntr_type,
    f.cntr_value AS value_at_first, l.cntr_value AS value_at_last,
    f.base_cntr_value AS base_at_first, b.cntr_value AS base_at_last,
    date_diff('second', t.first_snapshot_time, t.last_snapshot_time) AS elapsed_seconds, l.rule_object,
    t.report_time_interval_minutes
FROM ({intervals_query}) t
JOIN stored l ON l.server_id = t.server_id AND l.snapshot_time = t.last_snapshot_time
LEFT JOIN stored f ON f.server_id = t.server_id AND f.snapshot_time = t.first_snapshot_time
    AND f.o = l.o AND f.i = l.i AND f.c = l.c
LEFT JOIN stored b ON b.server_id = t.server_id AND b.snapshot_time = t.last_snapshot_time
    AND b.o = l.o AND b.i = l.i AND b.c = l.base AND b.cntr_type = 1073939712
"""


COUNTER_ENDPOINTS_SQL = f"""
SELECT * EXCLUDE (rule_object, report_time_interval_minutes) FROM ({_endpoints_sql(TIME_INTERVALS_SQL)})
"""


def counter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counter values per 5-minute interval by counter type: histogram delta, gauge, rate, ratio or mean."""
    return build_reports_from_feeds(spark, data_dir).counter_report()


def counter_report_sql(
    intervals_query: str, counters_query: str = SELECTED_COUNTERS_SQL
) -> str:
    return f"""
SELECT server_id, report_time, trim(object_name, ' ') AS object_name, trim(instance_name, ' ') AS instance_name,
    trim(counter_name, ' ') AS counter_name, 'Performance Counters' AS report_name,
    max(coalesce(CASE
        WHEN rule_object = 'batch resp statistics' THEN rise
        WHEN cntr_type = 65792 THEN value_at_last
        WHEN cntr_type = 272696576 THEN rise / nullif(elapsed_seconds, 0)
        WHEN cntr_type = 537003264 THEN 100 * value_at_last::DOUBLE / nullif(base_at_last, 0)
        ELSE (rise // nullif(base_at_last::HUGEINT - base_at_first, 0)) / nullif(elapsed_seconds, 0)
    END, 0))::DOUBLE AS cntr_value,
    report_time_interval_minutes
FROM (
    SELECT *, greatest(value_at_last::HUGEINT - value_at_first, 0) AS rise FROM ({_endpoints_sql(intervals_query, counters_query)}))
WHERE cntr_type IN (65792, 272696576, 537003264, 1073874176)
GROUP BY 1, 2, 3, 4, 5, 8
"""


COUNTER_REPORT_SQL = counter_report_sql(TIME_INTERVALS_SQL)


def counter_report_multi_width(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = (5, 15)
) -> DataFrame:
    """Build the counter report for multiple interval widths, each from its own interval endpoints."""
    return build_reports_from_feeds(spark, data_dir, widths).counter_report()


COUNTER_REPORT_MULTI_WIDTH_SQL = counter_report_sql(
    " UNION ALL ".join(map(intervals_sql, (5, 15)))
)


def counter_rollup(spark: SparkSession, data_dir: str, minutes: int = 60) -> DataFrame:
    """Compute the mean value per server and counter, hourly by default."""
    return build_reports_from_feeds(spark, data_dir).counter_rollup(minutes)


COUNTER_ROLLUP_SQL = f"""
SELECT server_id, date_trunc('hour', report_time) AS report_time, object_name, instance_name, counter_name,
    report_name, avg(cntr_value) AS cntr_value, 5 AS report_time_interval_minutes
FROM ({COUNTER_REPORT_SQL}) GROUP BY 1, 2, 3, 4, 5, 6
"""


def counter_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the counter names available in the dashboard, with their sort positions."""
    return charts.counter_names(counter_report(spark, data_dir))


COUNTER_NAMES_SQL = f"""
SELECT counter_name, row_number() OVER (ORDER BY counter_name) AS sort_position,
    count(DISTINCT server_id) AS servers
FROM ({COUNTER_ROLLUP_SQL}) GROUP BY 1
"""


def compare_counters(
    spark: SparkSession,
    data_dir: str,
    primary: str | None = charts.DEFAULT_COUNTER,
    secondary: str | None = "Processor Time %",
) -> DataFrame:
    """Return the hourly series of two counters, each tagged with its chart axis."""
    rule_filter = counter_rules.matches_counter_names([primary, secondary])
    rollup = build_reports_from_feeds(
        spark, data_dir, wanted_rules=rule_filter
    ).counter_rollup()
    return charts.compare_counters(rollup, primary, secondary)


COMPARE_COUNTERS_SQL = f"""
SELECT axis, server_id, report_time, object_name, instance_name, counter_name, cntr_value
FROM ({COUNTER_ROLLUP_SQL})
JOIN (VALUES ('primary', 'Active Temp Tables'), ('secondary', 'Processor Time %')) axes(axis, counter_name)
    USING (counter_name)
"""


def uncollected_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the counters in the feed that match no enabled catalogue rule, with the reason."""
    feeds = Feeds(spark, data_dir)
    return counter_rules.CounterCatalog(feeds["counter_rules"]).uncollected(
        feeds["counter_samples"]
    )


UNCOLLECTED_COUNTERS_SQL = f"""
WITH rules AS (SELECT {NAME_KEYS_SQL}, is_collected FROM counter_rules)
SELECT substr(o, instr(o, ':') + 1) AS object_key, c AS counter_key,
    CASE WHEN EXISTS (SELECT 1 FROM rules r WHERE {RULE_MATCH_SQL}) THEN 'switched_off' ELSE 'no_rule' END AS reason,
    count(*) AS sample_rows, count(DISTINCT server_id) AS servers
FROM (SELECT DISTINCT *, {NAME_KEYS_SQL} FROM counter_samples) s
WHERE NOT EXISTS (SELECT 1 FROM rules r WHERE r.is_collected AND {RULE_MATCH_SQL})
GROUP BY 1, 2, 3
"""


def response_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly p50, p95 and p99 response times per server from the histogram counters."""
    reports = build_reports_from_feeds(
        spark, data_dir, wanted_rules=counter_insights.may_match_histogram()
    )
    return counter_insights.response_time_percentiles(reports.counter_report())


RESPONSE_TIME_PERCENTILES_SQL = f"""
WITH buckets AS (
    SELECT server_id, date_trunc('hour', report_time) AS report_time, cntr_value::HUGEINT AS calls,
        try_cast(regexp_extract(counter_name, '[0-9]+') AS BIGINT) AS bucket
    FROM ({COUNTER_REPORT_SQL})
    WHERE object_name ILIKE '%Batch Resp Statistics' AND instance_name ILIKE 'Wall clock:Calls'
        AND bucket IS NOT NULL),
reached AS (
    SELECT *, sum(calls) OVER (w ORDER BY bucket) * 100 AS so_far, sum(calls) OVER w AS total
    FROM buckets WINDOW w AS (PARTITION BY server_id, report_time))
SELECT server_id, report_time, sum(calls)::BIGINT AS calls, min(bucket) FILTER (so_far >= 50 * total) AS p50_ms,
    min(bucket) FILTER (so_far >= 95 * total) AS p95_ms, min(bucket) FILTER (so_far >= 99 * total) AS p99_ms
FROM reached WHERE total > 0 GROUP BY 1, 2
"""


def counter_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's correlation with process CPU per server."""
    return counter_insights.counter_correlations(counter_report(spark, data_dir))


COUNTER_CORRELATIONS_SQL = f"""
WITH report AS MATERIALIZED (
    SELECT *, [object_name, instance_name, counter_name]
        = ['win32_perfformatteddata_perfos_processor', 'sql', 'Processor Time %'] AS is_cpu
    FROM ({COUNTER_REPORT_SQL}))
SELECT server_id, s.object_name, s.instance_name, s.counter_name, count(*) AS intervals,
    round(corr(s.cntr_value, cpu.cntr_value), 9) AS correlation
FROM report s JOIN report cpu USING (server_id, report_time)
WHERE cpu.is_cpu AND NOT s.is_cpu
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 3 AND count(DISTINCT s.cntr_value) > 1 AND count(DISTINCT cpu.cntr_value) > 1
"""
