"""Queries that run a stream until all available feed data is processed, then return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.jobs.collect import summarize_snapshots
from fleetvitals.plans.blocking import BLOCKS_SQL
from fleetvitals.plans.counters import counter_report_sql
from fleetvitals.plans.inputs import create_temp_folder, create_temp_store
from fleetvitals.plans.memory import memory_report_sql
from fleetvitals.plans.requests import SAMPLE_REQUESTS_SQL
from fleetvitals.plans.snapshots import intervals_sql
from fleetvitals.plans.waits import WAIT_MEANS_SQL, categories_sql
from fleetvitals.sources.feeds import Feeds
from fleetvitals.store.table import Table
from fleetvitals.streaming import history, live
from fleetvitals.workspace import new_scratch_path


def stream_collect_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming snapshot collection and return one row per snapshot with its row count in each fact table."""
    store = create_temp_store(spark)
    history.stream_snapshots(Feeds(spark, data_dir), store).awaitTermination()
    return summarize_snapshots(store)


def stream_sample_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming sampler and return the stored request history."""
    store = create_temp_store(spark)
    history.stream_requests(Feeds(spark, data_dir), store).awaitTermination()
    return store["request_history"].read()


STREAM_SAMPLE_REQUESTS_SQL = f"""
SELECT * FROM ({SAMPLE_REQUESTS_SQL}) r
SEMI JOIN server_snapshots s ON s.server_id = r.server_id AND s.snapshot_time = r.runtime
"""


def stream_memory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 5-minute memory report incrementally from the stream of snapshots."""
    return live.memory_report(
        Feeds(spark, data_dir), new_scratch_path(spark, "memory_report")
    ).catch_up()


STREAM_MEMORY_REPORT_SQL = memory_report_sql(intervals_sql(keep_lone_starts=True))


def stream_counter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 5-minute counter report incrementally from the stream of counter samples."""
    return live.counter_report(
        Feeds(spark, data_dir), new_scratch_path(spark, "counter_report")
    ).catch_up()


STREAM_COUNTER_REPORT_SQL = counter_report_sql(intervals_sql(keep_lone_starts=True))


def stream_wait_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly wait rollup incrementally from the stream of wait samples."""
    return live.wait_rollup(
        Feeds(spark, data_dir), new_scratch_path(spark, "wait_rollup")
    ).catch_up()


STREAM_WAIT_ROLLUP_SQL = f"""
SELECT server_id, date_trunc('hour', snapshot_time) AS report_time, wait_type, category_name, is_ignored,
    {WAIT_MEANS_SQL}
FROM (SELECT DISTINCT * FROM wait_stats) JOIN ({categories_sql("wait_stats")}) USING (wait_type)
GROUP BY 1, 2, 3, 4, 5
"""


def stream_latest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the latest raw value per server and counter into a table and return its contents."""
    table = Table(create_temp_folder(spark, "latest_counters"))
    live.stream_latest_counters(Feeds(spark, data_dir), table).awaitTermination()
    return table.read()


STREAM_LATEST_COUNTERS_SQL = """
SELECT * FROM (
    SELECT server_id, lower(rtrim(object_name, ' ')) AS object_name,
        coalesce(lower(rtrim(instance_name, ' ')), '') AS instance_name,
        lower(rtrim(counter_name, ' ')) AS counter_name, snapshot_time, cntr_value, cntr_type
    FROM counter_samples)
QUALIFY row_number() OVER (PARTITION BY server_id, object_name, instance_name, counter_name
    ORDER BY snapshot_time DESC, cntr_value DESC, cntr_type DESC) = 1
"""


def stream_slow_io_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for files whose average read latency exceeded 20 ms in a 5-minute interval."""
    return live.slow_read_alerts(
        Feeds(spark, data_dir), new_scratch_path(spark, "slow_reads")
    ).catch_up()


STREAM_SLOW_IO_ALERTS_SQL = """
SELECT *, stall_ms / read_count AS read_latency_ms
FROM (
    SELECT server_id, database_id, file_id,
        time_bucket(INTERVAL 5 MINUTE, snapshot_time) + INTERVAL 5 MINUTE AS report_time,
        arg_max(num_of_reads, snapshot_time) - arg_min(num_of_reads, snapshot_time) AS read_count,
        arg_max(io_stall_read_ms, snapshot_time) - arg_min(io_stall_read_ms, snapshot_time) AS stall_ms
    FROM file_io GROUP BY ALL)
WHERE read_count > 0 AND stall_ms > 20 * read_count::HUGEINT
"""


def stream_blocking_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream of blocked requests into episodes of continuous blocking per server."""
    return live.BlockingEpisodes(
        Feeds(spark, data_dir), new_scratch_path(spark, "blocking_episodes")
    ).catch_up()


STREAM_BLOCKING_EPISODES_SQL = f"""
WITH marked AS (
    SELECT *, snapshot_time > lag(snapshot_time) OVER (PARTITION BY server_id ORDER BY snapshot_time)
        + INTERVAL 150 SECOND AS after_pause
    FROM ({BLOCKS_SQL}))
SELECT server_id, min(snapshot_time) AS started_at, max(snapshot_time) AS ended_at, count(*) AS blocked_samples,
    min(start_time) AS oldest_start_time
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY server_id ORDER BY snapshot_time) AS episode
    FROM marked)
GROUP BY server_id, episode
"""


def stream_load_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's load by client program by joining the request and session streams."""
    return live.load_by_program(
        Feeds(spark, data_dir), new_scratch_path(spark, "load_by_program")
    ).catch_up()


STREAM_LOAD_BY_PROGRAM_SQL = """
SELECT server_id, time_bucket(INTERVAL 5 MINUTE, snapshot_time) + INTERVAL 5 MINUTE AS report_time,
    coalesce(nullif(lower(trim(program_name, ' ')), ''), '(none)') AS program_name,
    count(*) AS samples, count(wait_type) AS waiting_samples
FROM (SELECT DISTINCT * FROM request_samples)
JOIN (SELECT DISTINCT * FROM session_samples) USING (server_id, snapshot_time, session_id, connection_id)
WHERE session_id > 50 GROUP BY 1, 2, 3
"""
