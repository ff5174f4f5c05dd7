"""Queries that run jobs against a temporary store and return its resulting contents."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.concurrency import run_concurrently
from fleetvitals.jobs import collect, ingest, retention, sample, setup
from fleetvitals.jobs.archive import ROLLUPS, Archive
from fleetvitals.jobs.export import CONTROL_TOTALS
from fleetvitals.operators.constraints import count_violations
from fleetvitals.operators.intervals import rollup_time
from fleetvitals.operators.joins import union_all
from fleetvitals.partitioning import with_min_shuffle_partitions
from fleetvitals.plans.counters import COLLECT_COUNTERS_SQL, COUNTER_ROLLUP_SQL
from fleetvitals.plans.defaults import AS_OF, LATER_AS_OF
from fleetvitals.plans.files import COLLECT_FILE_STATS_SQL
from fleetvitals.plans.inputs import create_temp_store
from fleetvitals.plans.inventory import DATABASE_INVENTORY_SQL, SERVER_INVENTORY_SQL
from fleetvitals.plans.memory import COLLECT_MEMORY_CLERKS_SQL, MEMORY_ROLLUP_SQL
from fleetvitals.plans.requests import SAMPLE_REQUESTS_SQL
from fleetvitals.plans.waits import WAIT_ROLLUP_SQL
from fleetvitals.sources.feeds import Feeds
from fleetvitals.store.layout import HEADER_TABLE, HISTORY_TABLES, SETUP_TABLES
from fleetvitals.workspace import new_scratch_path


def setup_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run store setup twice and return the row count of each table; setup must be idempotent."""
    store = create_temp_store(spark)
    for _ in range(2):
        setup.setup_store(Feeds(spark, data_dir), store)
    return union_all(
        store[name]
        .read()
        .agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name in [*HISTORY_TABLES, *SETUP_TABLES]
    )


SETUP_STORE_SQL = f"""
SELECT unnest({list(HISTORY_TABLES)}) AS table_name, 0::BIGINT AS row_count
UNION ALL SELECT 'counter_catalog', count(*) FROM counter_rules
UNION ALL SELECT 'wait_catalog', count(*) FROM wait_rules
UNION ALL SELECT 'report_widths', 1
UNION ALL SELECT 'database_list', count(*) FROM ({DATABASE_INVENTORY_SQL})
UNION ALL SELECT 'server_list', count(*) FROM ({SERVER_INVENTORY_SQL})
"""


def collect_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run snapshot collection and return one row per snapshot with its row count in each fact table."""
    store = create_temp_store(spark)
    collect.collect_snapshots(Feeds(spark, data_dir), store)
    return collect.summarize_snapshots(store)


_STORED_ROWS_SQL = f"""
SELECT 'wait_stats' AS table_name, server_id, snapshot_time, wait_time_ms
FROM (SELECT DISTINCT * FROM wait_stats) SEMI JOIN server_snapshots USING (server_id, snapshot_time)
UNION ALL SELECT DISTINCT 'snapshot_header', server_id, snapshot_time, NULL FROM server_snapshots
UNION ALL SELECT DISTINCT 'process_memory', server_id, snapshot_time, NULL FROM server_snapshots
    WHERE physical_memory_in_use_kb IS NOT NULL
UNION ALL SELECT 'perf_counters', server_id, snapshot_time, NULL FROM ({COLLECT_COUNTERS_SQL})
UNION ALL SELECT 'memory_clerks', server_id, snapshot_time, NULL FROM ({COLLECT_MEMORY_CLERKS_SQL})
UNION ALL SELECT 'file_stats', server_id, snapshot_time, NULL FROM ({COLLECT_FILE_STATS_SQL})
"""
COLLECT_SNAPSHOTS_SQL = f"""
SELECT server_id, snapshot_time, count(*) FILTER (table_name = 'perf_counters') AS counter_rows,
    count(*) FILTER (table_name = 'process_memory') AS memory_rows,
    count(*) FILTER (table_name = 'memory_clerks') AS clerk_rows,
    count(*) FILTER (table_name = 'file_stats') AS file_rows,
    count(*) FILTER (table_name = 'wait_stats') AS wait_rows, sum(wait_time_ms)::BIGINT AS wait_time_ms
FROM ({_STORED_ROWS_SQL}) GROUP BY 1, 2
"""


def apply_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Populate a store, apply retention and count the remaining rows per table, server and date."""
    feeds = Feeds(spark, data_dir)
    store = create_temp_store(spark)
    run_concurrently(
        spark,
        (
            partial(job, feeds, store)
            for job in (collect.collect_snapshots, sample.sample_requests)
        ),
    )
    retention.apply_retention(store, as_of, days)
    return retention.count_history_rows(store)


APPLY_RETENTION_SQL = f"""
SELECT table_name, server_id, snapshot_time::DATE AS snapshot_date, count(*) AS row_count
FROM ({_STORED_ROWS_SQL}) WHERE date_diff('day', snapshot_time, TIMESTAMP '{AS_OF}') <= 7 GROUP BY ALL
UNION ALL SELECT 'request_history', server_id, runtime::DATE, count(*) FROM ({SAMPLE_REQUESTS_SQL}) GROUP BY ALL
"""


def archive_expired_history(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = (AS_OF, LATER_AS_OF),
    days: int = 7,
) -> DataFrame:
    """Summarize the three hourly reports across archive and store, with each hour's retained snapshot count."""
    feeds = Feeds(spark, data_dir)
    store = create_temp_store(spark)
    setup.setup_store(feeds, store)
    collect.collect_snapshots(feeds, store)
    archive = Archive(store, new_scratch_path(spark, "archive"))
    for as_of in run_times:
        archive.take_expired(as_of, days)

    def select_control_values(report: str) -> DataFrame:
        value = F.col(CONTROL_TOTALS[report]).cast("double").alias("value")
        return archive.report(report).select(
            F.lit(report).alias("report"), "server_id", "report_time", value
        )

    join_keys = ["server_id", "report_time"]
    snapshot_counts = (
        store[HEADER_TABLE]
        .read()
        .groupBy("server_id", rollup_time("snapshot_time"))
        .count()
    )
    return (
        with_min_shuffle_partitions(
            union_all(map(select_control_values, ROLLUPS)), archive.tasks(*ROLLUPS)
        )
        .groupBy("report", *join_keys)
        .agg(F.count("*").alias("row_count"), F.sum("value").alias("value_sum"))
        .join(snapshot_counts, join_keys, "left")
        .select(
            "report",
            *join_keys,
            "row_count",
            "value_sum",
            F.zeroifnull("count").alias("stored_snapshots"),
        )
    )


ARCHIVED_HISTORY_SQL = f"""
SELECT *, (
    SELECT count(DISTINCT snapshot_time) FROM server_snapshots s
    WHERE s.server_id = hours.server_id AND date_trunc('hour', snapshot_time) = hours.report_time
        AND date_diff('day', snapshot_time, TIMESTAMP '{LATER_AS_OF}') <= 7) AS stored_snapshots
FROM (
    SELECT report, server_id, report_time, count(*) AS row_count, sum(value) AS value_sum FROM (
        SELECT 'memory' AS report, server_id, report_time, physical_memory_mb::DOUBLE AS value
        FROM ({MEMORY_ROLLUP_SQL})
        UNION ALL SELECT 'performance_counters', server_id, report_time, cntr_value FROM ({COUNTER_ROLLUP_SQL})
        UNION ALL SELECT 'waits', server_id, report_time, wait_time_ms FROM ({WAIT_ROLLUP_SQL}))
    GROUP BY ALL) hours
"""


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys, missing required values and fact rows without a header, per feed and server."""
    store = create_temp_store(spark)
    ingest.check_constraints(Feeds(spark, data_dir), store)
    return count_violations(store["violations"].read())


CONSTRAINT_VIOLATIONS_SQL = """
WITH delivered AS (
    SELECT 'server_snapshots' AS feed, server_id, snapshot_time, []::VARCHAR[] AS key, false AS lacks_value
        FROM server_snapshots
    UNION ALL SELECT 'counter_samples', server_id, snapshot_time, [object_name, instance_name, counter_name],
        instance_name IS NULL FROM counter_samples
    UNION ALL SELECT 'wait_stats', server_id, snapshot_time, [wait_type], false FROM wait_stats
    UNION ALL SELECT 'memory_clerks', server_id, snapshot_time, [clerk_address], false FROM memory_clerks
    UNION ALL SELECT 'file_io', server_id, snapshot_time, [database_id, file_id]::VARCHAR[], false FROM file_io
    UNION ALL SELECT 'master_files', server_id, snapshot_time, [database_id, file_id]::VARCHAR[],
        database_name IS NULL FROM master_files
    UNION ALL SELECT 'request_samples', server_id, snapshot_time, [session_id::VARCHAR], false FROM request_samples),
counted AS (
    SELECT feed, server_id,
        count(*) - count(DISTINCT (snapshot_time, [lower(rtrim(part, ' ')) FOR part IN key])) AS duplicate_key,
        count(*) FILTER (lacks_value) AS null_required,
        count(*) FILTER (has_header IS NULL AND feed <> 'request_samples') AS no_header
    FROM delivered
    NATURAL LEFT JOIN (SELECT DISTINCT server_id, snapshot_time, true AS has_header FROM server_snapshots)
    GROUP BY 1, 2)
SELECT * FROM (UNPIVOT counted ON duplicate_key, null_required, no_header INTO NAME violation VALUE row_count)
WHERE row_count > 0
"""
