"""Queries about snapshots and their report intervals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.operators import snapshots
from fleetvitals.plans.defaults import AS_OF
from fleetvitals.plans.inputs import build_reports_from_feeds
from fleetvitals.sources.feeds import Feeds
from fleetvitals.sources.schemas import HEADER_FEED, SNAPSHOT_FEEDS


def snapshot_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every snapshot found in any feed, with the feeds it is missing from."""
    feeds = Feeds(spark, data_dir)
    return snapshots.feed_coverage({name: feeds[name] for name in SNAPSHOT_FEEDS})


_FEED_SNAPSHOTS_SQL = " UNION ".join(
    f"SELECT '{name}' AS feed, server_id, snapshot_time FROM {name}"
    for name in SNAPSHOT_FEEDS
)
SNAPSHOT_HEADERS_SQL = f"""
SELECT server_id, snapshot_time, list_contains(feeds, 'server_snapshots') AS has_header,
    len(feeds)::INT AS feeds_present,
    coalesce(array_to_string([f FOR f IN {sorted(SNAPSHOT_FEEDS)} IF NOT list_contains(feeds, f)], ','), '')
        AS missing_feeds
FROM (SELECT server_id, snapshot_time, list(feed) AS feeds FROM ({_FEED_SNAPSHOTS_SQL}) GROUP BY ALL)
"""


def latest_snapshots(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each server's latest snapshot, its age and the number of late-arriving snapshots."""
    return snapshots.latest_snapshots(Feeds(spark, data_dir)[HEADER_FEED], as_of)


LATEST_SNAPSHOTS_SQL = f"""
SELECT server_id, snapshot_time AS latest_snapshot_time, product_version,
    date_diff('minute', snapshot_time, TIMESTAMP '{AS_OF}') AS age_minutes,
    count(*) OVER server AS snapshots,
    count(*) FILTER (shipped_at > snapshot_time + INTERVAL 5 MINUTE) OVER server AS late_snapshots
FROM (SELECT DISTINCT * FROM server_snapshots)
WINDOW server AS (PARTITION BY server_id)
QUALIFY snapshot_time = max(snapshot_time) OVER server
"""


def expired_snapshots(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Return the snapshots that retention would delete (dry run)."""
    return snapshots.expired_snapshots(
        snapshots.distinct_headers(Feeds(spark, data_dir)[HEADER_FEED]), as_of, days
    )


EXPIRED_SNAPSHOTS_SQL = f"""
SELECT DISTINCT server_id, snapshot_time FROM server_snapshots
WHERE date_diff('day', snapshot_time, TIMESTAMP '{AS_OF}') > 7
"""


def time_intervals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each server's 5-minute report intervals with their first and last snapshot and their age."""
    return build_reports_from_feeds(spark, data_dir).time_intervals(as_of)


def intervals_sql(minutes: int = 5, keep_lone_starts: bool = False) -> str:
    return f"""
SELECT * FROM (
    SELECT server_id, time_bucket(INTERVAL {minutes} MINUTE, snapshot_time, TIMESTAMP '1900-01-01') AS interval_start,
        interval_start + INTERVAL {minutes} MINUTE AS interval_end,
        min(snapshot_time) AS first_snapshot_time, max(snapshot_time) AS last_snapshot_time,
        date_diff('hour', interval_end, TIMESTAMP '{AS_OF}') AS snapshot_age_hours,
        {minutes} AS report_time_interval_minutes
    FROM server_snapshots GROUP BY 1, 2) i
WHERE {keep_lone_starts} OR EXISTS (
    SELECT 1 FROM server_snapshots s
    WHERE s.server_id = i.server_id AND s.snapshot_time > i.interval_start AND s.snapshot_time <= i.interval_end)
"""


TIME_INTERVALS_SQL = intervals_sql()


def covered_buckets(spark: SparkSession, data_dir: str, minutes: int = 60) -> DataFrame:
    """Return the time buckets (hourly by default) in which each server has report intervals."""
    return build_reports_from_feeds(spark, data_dir).covered_buckets(minutes)


COVERED_BUCKETS_SQL = f"""
SELECT DISTINCT server_id, date_trunc('hour', interval_start) AS report_time FROM ({TIME_INTERVALS_SQL})
"""


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps of one or more minutes in which a server delivered no snapshot."""
    return snapshots.collection_gaps(Feeds(spark, data_dir)[HEADER_FEED])


COLLECTION_GAPS_SQL = """
SELECT server_id, lag(snapshot_time) OVER (PARTITION BY server_id ORDER BY snapshot_time) AS last_before,
    snapshot_time AS first_after, date_diff('minute', last_before, first_after) - 1 AS missed_minutes
FROM (SELECT DISTINCT server_id, snapshot_time FROM server_snapshots)
QUALIFY missed_minutes > 0
"""


def server_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect restarts from cumulative counter resets, and flag version or machine changes."""
    return snapshots.server_restarts(Feeds(spark, data_dir)[HEADER_FEED])


SERVER_RESTARTS_SQL = """
SELECT server_id, snapshot_time AS detected_at, lag(snapshot_time) OVER w AS previous_snapshot_time,
    lag(product_version) OVER w AS version_before, product_version AS version_after,
    coalesce(version_before <> version_after, false) AS version_changed,
    coalesce(lag(physical_name) OVER w <> physical_name, false) AS machine_changed
FROM (SELECT DISTINCT * FROM server_snapshots WHERE page_fault_count IS NOT NULL)
WINDOW w AS (PARTITION BY server_id ORDER BY snapshot_time)
QUALIFY page_fault_count < lag(page_fault_count) OVER w
"""
