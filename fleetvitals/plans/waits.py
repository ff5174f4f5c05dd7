"""Queries about wait statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.functions.clock import timestamp_ntz_lit
from fleetvitals.jobs import maintenance
from fleetvitals.operators import waits
from fleetvitals.plans.defaults import CURRENT_PERIOD_FROM, FIRST_LOAD_BEFORE
from fleetvitals.plans.inputs import build_reports_from_feeds, create_temp_folder
from fleetvitals.plans.memory import truncated_mean_sql
from fleetvitals.sources.feeds import Feeds
from fleetvitals.store.table import Table

PATTERN_MATCH_SQL = "lower(rtrim(wait_type, ' ')) LIKE lower(rtrim(wait_pattern, ' '))"
WAIT_MEANS_SQL = ", ".join(map(truncated_mean_sql, waits.MEASURES))


def categories_sql(feed: str) -> str:
    """Build SQL that selects all matching rules for each wait type in a feed."""
    return f"""
SELECT wait_type, wait_pattern,
    CASE WHEN wait_type ILIKE 'PREEMPTIVE%' THEN 'PREEMPTIVE' ELSE category_name END AS category_name, is_ignored
FROM (SELECT DISTINCT wait_type FROM {feed}) LEFT JOIN wait_rules ON {PATTERN_MATCH_SQL}
"""


def best_category_sql(feed: str) -> str:
    """Build SQL that selects the rule with the longest matching pattern for each wait type in a feed."""
    return f"""
SELECT wait_type, coalesce(category_name, 'Uncategorised') AS category_name,
    coalesce(is_ignored, false) AS is_ignored
FROM ({categories_sql(feed)})
QUALIFY row_number() OVER (PARTITION BY wait_type ORDER BY length(wait_pattern) DESC, wait_pattern) = 1
"""


def categorised_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored wait sample with its category and ignore flag, once per matching pattern."""
    return build_reports_from_feeds(spark, data_dir).categorised_waits()


CATEGORISED_WAITS_SQL = f"""
SELECT server_id, snapshot_time, wait_type, wait_pattern, category_name, is_ignored, {", ".join(waits.MEASURES)}
FROM (SELECT DISTINCT * FROM wait_stats) JOIN ({categories_sql("wait_stats")}) USING (wait_type)
SEMI JOIN server_snapshots USING (server_id, snapshot_time)
"""


def wait_rollup(spark: SparkSession, data_dir: str, minutes: int = 60) -> DataFrame:
    """Average the four raw wait measures per server, wait type, category and time bucket (hourly by default)."""
    return build_reports_from_feeds(spark, data_dir).wait_rollup(minutes)


WAIT_ROLLUP_SQL = f"""
SELECT server_id, date_trunc('hour', snapshot_time) AS report_time, wait_type, category_name, is_ignored,
    {WAIT_MEANS_SQL}
FROM ({CATEGORISED_WAITS_SQL}) GROUP BY 1, 2, 3, 4, 5
"""


def refresh_wait_rollup(
    spark: SparkSession, data_dir: str, first_load_before: datetime = FIRST_LOAD_BEFORE
) -> DataFrame:
    """Run an initial load and a refresh of the wait rollup, and label each row as kept, updated or inserted."""
    feeds = Feeds(spark, data_dir)
    rollup = Table(create_temp_folder(spark, "wait_rollup"), dated_by="report_time")
    maintenance.refresh_wait_rollup(feeds, rollup, shipped_before=first_load_before)
    maintenance.refresh_wait_rollup(feeds, rollup)
    change_kind = (
        F.when(F.col("last_shipped_at") < timestamp_ntz_lit(first_load_before), "kept")
        .when(
            F.col("first_shipped_at") < timestamp_ntz_lit(first_load_before), "updated"
        )
        .otherwise("inserted")
    )
    return rollup.read().select(
        *waits.ROLLUP_KEY, *waits.MEASURES, change_kind.alias("change_kind")
    )


REFRESH_WAIT_ROLLUP_SQL = f"""
SELECT server_id, date_trunc('hour', snapshot_time) AS report_time, wait_type, category_name, is_ignored,
    {WAIT_MEANS_SQL},
    CASE WHEN bool_and(came_first) THEN 'kept' WHEN bool_or(came_first) THEN 'updated' ELSE 'inserted' END
        AS change_kind
FROM ({CATEGORISED_WAITS_SQL})
JOIN (SELECT DISTINCT server_id, snapshot_time, shipped_at < '{FIRST_LOAD_BEFORE}' AS came_first
    FROM server_snapshots) USING (server_id, snapshot_time)
GROUP BY 1, 2, 3, 4, 5
"""


def wait_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum wait time deltas per server, hour and wait type, excluding those that span restarts or long gaps."""
    feeds = Feeds(spark, data_dir)
    return waits.wait_deltas(feeds["wait_stats"], feeds["wait_rules"])


WAIT_DELTAS_SQL = f"""
WITH steps AS (
    SELECT server_id, snapshot_time, wait_type, waiting_tasks_count - lag(waiting_tasks_count) OVER w AS waits,
        wait_time_ms - lag(wait_time_ms) OVER w AS wait_ms,
        signal_wait_time_ms - lag(signal_wait_time_ms) OVER w AS signal_ms,
        epoch_us(snapshot_time) - epoch_us(lag(snapshot_time) OVER w) AS micros
    FROM (SELECT DISTINCT * FROM wait_stats) WINDOW w AS (PARTITION BY server_id, wait_type ORDER BY snapshot_time))
SELECT server_id, date_trunc('hour', snapshot_time) AS report_time, wait_type, category_name, is_ignored,
    sum(waits)::BIGINT AS waits, sum(wait_ms)::BIGINT AS wait_ms, sum(signal_ms)::BIGINT AS signal_ms,
    sum(micros) / 1e6 AS observed_seconds
FROM steps JOIN ({best_category_sql("wait_stats")}) USING (wait_type)
WHERE micros <= 600e6 AND least(steps.waits, steps.wait_ms, steps.signal_ms) >= 0
GROUP BY 1, 2, 3, 4, 5
"""


def top_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five wait types by wait time per server and day, excluding benign waits."""
    return waits.top_waits(wait_deltas(spark, data_dir))


TOP_WAITS_SQL = f"""
SELECT server_id, report_date, (row_number() OVER (w ORDER BY wait_ms DESC, wait_type))::INT AS wait_rank,
    wait_type, category_name, waits, wait_ms, wait_ms / sum(wait_ms) OVER w AS wait_share,
    wait_ms / nullif(waits, 0) AS mean_wait_ms
FROM (
    SELECT server_id, report_time::DATE AS report_date, wait_type, category_name, sum(waits)::BIGINT AS waits,
        sum(wait_ms)::BIGINT AS wait_ms
    FROM ({WAIT_DELTAS_SQL}) WHERE NOT is_ignored GROUP BY 1, 2, 3, 4)
WHERE wait_ms > 0
WINDOW w AS (PARTITION BY server_id, report_date)
QUALIFY wait_rank <= 5
"""


def wait_period_comparison(
    spark: SparkSession, data_dir: str, current_from: datetime = CURRENT_PERIOD_FROM
) -> DataFrame:
    """Compare each server's wait rates since ``current_from`` with the earlier baseline to find regressions."""
    return waits.wait_period_comparison(wait_deltas(spark, data_dir), current_from)


WAIT_PERIOD_COMPARISON_SQL = f"""
SELECT server_id, wait_type, category_name,
    sum(wait_ms) FILTER (is_baseline) / sum(observed_seconds) FILTER (is_baseline) AS baseline_rate,
    sum(wait_ms) FILTER (NOT is_baseline) / sum(observed_seconds) FILTER (NOT is_baseline) AS current_rate,
    current_rate / nullif(baseline_rate, 0) AS rate_ratio
FROM (SELECT *, report_time < '{CURRENT_PERIOD_FROM}' AS is_baseline FROM ({WAIT_DELTAS_SQL}))
WHERE NOT is_ignored GROUP BY 1, 2, 3
"""
