"""Session blocking queries."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.operators import blocking
from fleetvitals.sources.feeds import Feeds

BLOCKS_SQL = (
    "SELECT DISTINCT * FROM request_samples WHERE blocking_session_id <> session_id"
)


def blocking_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each blocked session to its head blocker and flag deadlock cycles."""
    return blocking.blocking_chains(Feeds(spark, data_dir)["request_samples"])


BLOCKING_CHAINS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT server_id, snapshot_time, session_id, arg_min(blocking_session_id, request_id) AS blocking_session_id
    FROM ({BLOCKS_SQL}) GROUP BY ALL),
walks AS (
    SELECT *, blocking_session_id AS reached, [session_id] AS passed FROM links
    UNION ALL
    SELECT w.* REPLACE (l.blocking_session_id AS reached, list_append(w.passed, w.reached) AS passed)
    FROM walks w JOIN links l
        ON l.server_id = w.server_id AND l.snapshot_time = w.snapshot_time AND l.session_id = w.reached
    WHERE NOT list_contains(w.passed, w.reached))
SELECT server_id, snapshot_time, session_id, blocking_session_id,
    CASE WHEN NOT loops THEN reached END AS head_session_id,
    CASE WHEN NOT loops THEN len(passed)::INT END AS chain_depth,
    CASE WHEN NOT loops THEN 'chain' WHEN reached = session_id THEN 'cycle' ELSE 'behind_cycle' END AS chain_state
FROM (SELECT *, list_contains(passed, reached) AS loops FROM walks)
QUALIFY row_number() OVER (PARTITION BY server_id, snapshot_time, session_id ORDER BY len(passed) DESC) = 1
"""


def head_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate blocking by the head blocker's login, per server and day."""
    feeds = Feeds(spark, data_dir)
    return blocking.head_blockers(
        blocking_chains(spark, data_dir),
        feeds["request_samples"],
        feeds["session_samples"],
    )


HEAD_BLOCKERS_SQL = f"""
WITH heads AS (
    SELECT server_id, snapshot_time, head_session_id AS session_id, count(*) AS victims, max(chain_depth) AS depth
    FROM ({BLOCKING_CHAINS_SQL}) WHERE chain_state = 'chain' GROUP BY 1, 2, 3)
SELECT server_id, snapshot_time::DATE AS sample_date, coalesce(login, '(unknown)') AS login_name,
    count(*) AS head_samples, count(*) FILTER (running IS NULL) AS sleeping_samples,
    sum(victims)::BIGINT AS victim_samples, max(victims) AS most_victims, max(depth) AS max_depth
FROM heads
NATURAL LEFT JOIN (
    SELECT server_id, snapshot_time, session_id, min(login_name) AS login FROM session_samples GROUP BY ALL)
NATURAL LEFT JOIN (SELECT DISTINCT server_id, snapshot_time, session_id, true AS running FROM request_samples)
GROUP BY 1, 2, 3
"""


def blocking_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group blocked and blocking sessions across consecutive snapshots into incidents."""
    return blocking.blocking_incidents(Feeds(spark, data_dir)["request_samples"])
