"""Queries about running requests and their statements."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.jobs import sample
from fleetvitals.operators import requests, sketches
from fleetvitals.plans.cpu import LATEST_CPU_SQL, latest_cpu
from fleetvitals.plans.inputs import create_temp_store
from fleetvitals.plans.waits import best_category_sql
from fleetvitals.sources.feeds import Feeds
from fleetvitals.sources.schemas import HEADER_FEED


def request_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each running statement from its batch text by byte offsets, with a preview of the batch."""
    feeds = Feeds(spark, data_dir)
    return requests.request_statements(feeds["request_samples"], feeds["sql_texts"])


# Pad each character outside the Basic Multilingual Plane so that positions count UTF-16 code units.
_REQUESTS_WITH_TEXT_SQL = r"""
WITH batches AS (
    SELECT DISTINCT *, regexp_replace(batch_text, '([\x{10000}-\x{10FFFF}])', '\1' || chr(57344), 'g') AS units
    FROM sql_texts),
located AS (
    SELECT *, statement_start_offset::BIGINT AS start,
        CASE statement_end_offset WHEN -1 THEN 2 * length(rtrim(units, ' ')) ELSE statement_end_offset END AS stop,
        (stop - start) // 2 + 1 AS taken
    FROM (SELECT DISTINCT * FROM request_samples) JOIN batches USING (sql_handle))
SELECT *, left(batch_text, 200) AS parent_query,
    CASE WHEN start >= 0 AND taken >= 0 THEN replace(
        regexp_replace(substr(units, start // 2 + 1, taken), '[\x{10000}-\x{10FFFF}]$', ''), chr(57344), '')
    END AS individual_query
FROM located
"""
REQUEST_STATEMENTS_SQL = f"""
SELECT server_id, snapshot_time, session_id, request_id, individual_query, parent_query
FROM ({_REQUESTS_WITH_TEXT_SQL})
"""


def sample_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sampler and return its request history: who was running which statement at each snapshot."""
    store = create_temp_store(spark)
    sample.sample_requests(Feeds(spark, data_dir), store)
    return store["request_history"].read()


SAMPLE_REQUESTS_SQL = f"""
SELECT server_id, snapshot_time AS runtime, session_id, login_name, host_name,
    (SELECT min(database_name) FROM master_files f
        WHERE f.server_id = r.server_id AND f.snapshot_time = r.snapshot_time AND f.database_id = r.database_id)
        AS db_name,
    individual_query, parent_query, request_status, start_time, wait_type, program_name
FROM ({_REQUESTS_WITH_TEXT_SQL}) r JOIN session_samples USING (server_id, snapshot_time, session_id, connection_id)
WHERE session_id > 50 AND NOT EXISTS (
    SELECT 1 FROM server_snapshots s
    WHERE s.server_id = r.server_id AND s.snapshot_time = r.snapshot_time AND s.collector_session_id = r.session_id)
QUALIFY row_number() OVER (PARTITION BY server_id, snapshot_time, session_id ORDER BY request_id) = 1
"""


def long_or_blocked_sessions(
    spark: SparkSession, data_dir: str, min_age_seconds: int = 60
) -> DataFrame:
    """Return sampled requests that have run longer than ``min_age_seconds``, are blocked, or block others."""
    return requests.long_or_blocked_sessions(
        Feeds(spark, data_dir)["request_samples"], min_age_seconds
    )


LONG_OR_BLOCKED_SESSIONS_SQL = """
SELECT * FROM (
    SELECT DISTINCT server_id, snapshot_time, session_id, request_id, start_time, request_status, wait_type,
        sql_handle, blocking_session_id,
        (SELECT count(DISTINCT v.session_id) FROM request_samples v
            WHERE v.server_id = r.server_id AND v.snapshot_time = r.snapshot_time
                AND v.blocking_session_id = r.session_id AND v.session_id <> r.session_id) AS blocked_session_count,
        start_time < snapshot_time - INTERVAL 60 SECOND AS is_long
    FROM request_samples r)
WHERE is_long OR blocking_session_id IS NOT NULL OR blocked_session_count > 0
"""


def request_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the lifetime of each long-running request from its samples."""
    return requests.request_lifetimes(Feeds(spark, data_dir)["request_samples"])


REQUEST_LIFETIMES_SQL = """
SELECT server_id, session_id, request_id, start_time, count(*) AS samples,
    count(blocking_session_id) AS blocked_samples, min(snapshot_time) AS first_seen, max(snapshot_time) AS last_seen,
    (epoch_us(last_seen) - epoch_us(start_time)) // 1000 AS observed_ms, max(cpu_time_ms) AS cpu_time_ms,
    first(wait ORDER BY times DESC, wait) AS main_wait
FROM (
    SELECT *, coalesce(wait_type, 'CPU') AS wait,
        count(*) OVER (PARTITION BY server_id, session_id, request_id, start_time, wait) AS times
    FROM (SELECT DISTINCT * FROM request_samples WHERE session_id > 50))
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""


def top_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently sampled statements per server and day."""
    return requests.top_statements(_build_request_history(spark, data_dir))


TOP_STATEMENTS_SQL = f"""
SELECT server_id, sample_date, (row_number() OVER (w ORDER BY samples DESC, individual_query))::INT AS sample_rank,
    individual_query, samples, logins, samples / sum(samples) OVER w AS sample_share
FROM (
    SELECT server_id, runtime::DATE AS sample_date, individual_query, count(*) AS samples,
        count(DISTINCT login_name) AS logins
    FROM ({SAMPLE_REQUESTS_SQL}) WHERE individual_query <> '' GROUP BY 1, 2, 3)
WINDOW w AS (PARTITION BY server_id, sample_date)
QUALIFY sample_rank <= 5
"""


def statement_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the fleet's sampled statements by fingerprint to find expensive query patterns."""
    return requests.statement_fingerprints(_build_request_history(spark, data_dir))


STATEMENT_FINGERPRINTS_SQL = rf"""
SELECT fingerprint, count(*) AS samples, count(wait_type) AS waiting_samples,
    count(DISTINCT individual_query) AS variants, count(DISTINCT server_id) AS servers
FROM (
    SELECT *, translate(individual_query, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_replace(regexp_replace(lowered, '''[^'']*''', '?', 'g'), '\b[0-9]+\b', '?', 'g') AS masked,
        trim(regexp_replace(masked, '[ \t\r\n]+', ' ', 'g'), ' ') AS spaced,
        regexp_replace(spaced, '\?([,. ]*\?)+', '?', 'g') AS fingerprint
    FROM ({SAMPLE_REQUESTS_SQL}))
WHERE fingerprint <> '' GROUP BY 1
"""


def active_load_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of active requests per server, hour and wait category."""
    feeds = Feeds(spark, data_dir)
    return requests.active_load_by_category(
        feeds["request_samples"], feeds[HEADER_FEED], feeds["wait_rules"]
    )


ACTIVE_LOAD_BY_CATEGORY_SQL = f"""
WITH headers AS (
    SELECT *, date_trunc('hour', snapshot_time) AS report_time,
        count(*) OVER (PARTITION BY server_id, report_time) AS snapshots
    FROM (SELECT DISTINCT * FROM server_snapshots))
SELECT server_id, report_time, CASE WHEN wait_type IS NULL THEN 'CPU' ELSE category_name END AS category_name,
    count(*) AS samples, count(*) / min(snapshots) AS average_active
FROM (SELECT DISTINCT * FROM request_samples) JOIN headers USING (server_id, snapshot_time)
LEFT JOIN ({best_category_sql("request_samples")}) USING (wait_type)
WHERE session_id > 50 AND session_id <> collector_session_id
GROUP BY 1, 2, 3
"""


def batches_during_cpu_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batches that are sampled disproportionately often during their server's CPU peaks."""
    return requests.batches_during_cpu_peaks(
        Feeds(spark, data_dir)["request_samples"], latest_cpu(spark, data_dir)
    )


BATCHES_DURING_CPU_PEAKS_SQL = f"""
WITH used AS (
    SELECT *, process_pct >= 80 AS at_peak
    FROM (SELECT DISTINCT * FROM request_samples) JOIN ({LATEST_CPU_SQL}) USING (server_id, snapshot_time)
    WHERE session_id > 50 AND sql_handle IS NOT NULL)
SELECT sql_handle, count(*) AS samples, count(*) FILTER (at_peak) AS peak_samples,
    count(DISTINCT server_id) FILTER (at_peak) AS peak_servers,
    peak_samples / samples / (SELECT avg(at_peak::INT) FROM used) AS lift
FROM used GROUP BY 1 HAVING peak_samples > 0
"""


def approx_distinct_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct batch counts per server, per day and fleet-wide to detect spikes in ad hoc queries."""
    return sketches.approx_distinct_batches(Feeds(spark, data_dir)["request_samples"])


def approx_heavy_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batches that account for at least 1% of the fleet's sampled user requests."""
    feeds = Feeds(spark, data_dir)
    return sketches.approx_heavy_batches(feeds["request_samples"], feeds["sql_texts"])


def _build_request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.request_history(sample.read_landed_requests(Feeds(spark, data_dir)))
