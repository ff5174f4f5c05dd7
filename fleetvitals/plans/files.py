"""Database file and volume queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.models import forecasts
from fleetvitals.operators import database_usage, files
from fleetvitals.plans.defaults import FORECAST_AT
from fleetvitals.plans.inputs import build_reports_from_feeds
from fleetvitals.sources.feeds import Feeds


def collect_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file history: cumulative I/O per file, with its database, logical name and drive or share."""
    return build_reports_from_feeds(spark, data_dir).facts("file_stats")


COLLECT_FILE_STATS_SQL = r"""
SELECT server_id, snapshot_time, database_id, file_id, database_name, file_name AS logical_file_name, type_desc,
    left(CASE
        WHEN starts_with(p, '\\') THEN array_to_string(split(p, '\')[1:4], '\')
        WHEN contains(p[3:], '\') THEN upper(left(p, instr(p[3:], '\') + 1))
        ELSE physical_name END, 255) AS logical_disk,
    num_of_reads, num_of_bytes_read, io_stall_read_ms, num_of_writes, num_of_bytes_written, io_stall_write_ms,
    size_on_disk_bytes
FROM (SELECT DISTINCT * FROM file_io)
JOIN (SELECT DISTINCT *, ltrim(physical_name, ' ') AS p FROM master_files)
    USING (server_id, snapshot_time, database_id, file_id)
SEMI JOIN server_snapshots USING (server_id, snapshot_time)
WHERE database_name IS NOT NULL
"""


def volume_io_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly I/O counts, bytes and mean latency per server and drive or network share."""
    return files.volume_io_latency(collect_file_stats(spark, data_dir))


VOLUME_IO_LATENCY_SQL = f"""
WITH steps AS (
    SELECT * REPLACE ({", ".join(f"{col} - lag({col}) OVER w AS {col}" for col in files.CUMULATIVE_IO_COLUMNS)}),
        lag(snapshot_time) OVER w AS previous_time
    FROM ({COLLECT_FILE_STATS_SQL}) WINDOW w AS (PARTITION BY server_id, database_id, file_id ORDER BY snapshot_time))
SELECT server_id, date_trunc('hour', snapshot_time) AS report_time, logical_disk,
    count(DISTINCT (database_id, file_id)) AS files,
    sum(num_of_reads)::BIGINT AS read_count, sum(num_of_bytes_read)::BIGINT AS bytes_read,
    sum(num_of_writes)::BIGINT AS write_count, sum(num_of_bytes_written)::BIGINT AS bytes_written,
    sum(io_stall_read_ms) / nullif(read_count, 0) AS read_latency_ms,
    sum(io_stall_write_ms) / nullif(write_count, 0) AS write_latency_ms
FROM steps
WHERE snapshot_time <= previous_time + INTERVAL 10 MINUTE AND least({", ".join(files.CUMULATIVE_IO_COLUMNS)}) >= 0
GROUP BY 1, 2, 3
"""


def database_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each database's end-of-day size and its growth since the previous observed day."""
    return files.database_growth(collect_file_stats(spark, data_dir))


DATABASE_GROWTH_SQL = f"""
SELECT *, size_bytes - lag(size_bytes) OVER w AS growth_bytes,
    (snapshot_date - lag(snapshot_date) OVER w)::INT AS days_since_previous
FROM (
    SELECT server_id, database_id, snapshot_time::DATE AS snapshot_date, min(database_name) AS database_name,
        count(*) AS files, sum(size_on_disk_bytes)::BIGINT AS size_bytes
    FROM (
        SELECT * FROM ({COLLECT_FILE_STATS_SQL})
        QUALIFY snapshot_time = max(snapshot_time) OVER (PARTITION BY server_id, database_id, snapshot_time::DATE))
    GROUP BY 1, 2, 3)
WINDOW w AS (PARTITION BY server_id, database_id ORDER BY snapshot_date)
"""


def fleet_storage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current storage at volume, server and fleet level, with a subtotal for log files."""
    return files.fleet_storage_totals(collect_file_stats(spark, data_dir))


FLEET_STORAGE_TOTALS_SQL = f"""
SELECT CASE grouping(server_id, logical_disk) WHEN 0 THEN 'volume' WHEN 1 THEN 'server' ELSE 'fleet' END
        AS total_level,
    server_id, logical_disk, count(*) AS files, count(DISTINCT database_key) AS database_count,
    coalesce(sum(size_on_disk_bytes), 0)::BIGINT AS size_bytes,
    coalesce(sum(size_on_disk_bytes) FILTER (upper(rtrim(type_desc, ' ')) = 'LOG'), 0)::BIGINT AS log_bytes
FROM (
    SELECT *, [server_id, database_id] AS database_key FROM ({COLLECT_FILE_STATS_SQL})
    QUALIFY snapshot_time = max(snapshot_time) OVER (PARTITION BY server_id))
GROUP BY ROLLUP (server_id, logical_disk)
"""


def file_growth_forecast(
    spark: SparkSession, data_dir: str, forecast_at: datetime = FORECAST_AT
) -> DataFrame:
    """Fit a linear trend to each database file's size and forecast the size at ``forecast_at``."""
    return forecasts.file_growth_forecast(
        Feeds(spark, data_dir)["file_io"], forecast_at
    )


FILE_GROWTH_FORECAST_SQL = f"""
SELECT server_id, database_id, file_id, count(*) AS readings,
    arg_max(size_on_disk_bytes, snapshot_time) AS latest_bytes, regr_slope(size_on_disk_bytes, x) AS bytes_per_day,
    greatest(regr_intercept(size_on_disk_bytes, x), 0) AS forecast_bytes
FROM (SELECT DISTINCT *, epoch(snapshot_time - TIMESTAMP '{FORECAST_AT}') / 86400 AS x FROM file_io)
GROUP BY 1, 2, 3
HAVING count(*) >= 5 AND max(snapshot_time) >= min(snapshot_time) + INTERVAL 12 HOUR
"""


def database_resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sampled CPU and file I/O per server and database to identify the top resource consumers."""
    feeds = Feeds(spark, data_dir)
    return database_usage.database_resource_usage(
        feeds["request_samples"], feeds["file_io"], feeds["master_files"]
    )


DATABASE_RESOURCE_USAGE_SQL = f"""
WITH charges AS (
    SELECT server_id, snapshot_time, database_id, 0 AS io_bytes,
        greatest(cpu_time_ms - coalesce(max(cpu_time_ms) OVER (
            PARTITION BY server_id, session_id, request_id, start_time ORDER BY snapshot_time
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS cpu_ms
    FROM (SELECT DISTINCT * FROM request_samples WHERE session_id > 50)
    UNION ALL
    SELECT a.server_id, a.snapshot_time, a.database_id,
        a.num_of_bytes_read - b.num_of_bytes_read + a.num_of_bytes_written - b.num_of_bytes_written, 0
    FROM (SELECT DISTINCT * FROM file_io) a ASOF JOIN file_io b ON a.server_id = b.server_id
        AND a.database_id = b.database_id AND a.file_id = b.file_id AND a.snapshot_time > b.snapshot_time
    WHERE a.snapshot_time <= b.snapshot_time + INTERVAL 10 MINUTE
        AND {" AND ".join(f"a.{col} >= b.{col}" for col in files.CUMULATIVE_IO_COLUMNS)}),
totals AS (
    SELECT server_id, snapshot_time::DATE AS usage_date, database_id,
        sum(cpu_ms)::BIGINT AS cpu_ms, sum(io_bytes)::BIGINT AS io_bytes
    FROM charges GROUP BY ALL),
names AS (
    SELECT server_id, snapshot_time::DATE AS usage_date, database_id,
        first(database_name ORDER BY snapshot_time DESC, database_name) AS database_name
    FROM master_files WHERE database_name IS NOT NULL GROUP BY 1, 2, 3)
SELECT server_id, usage_date, database_id, database_name, cpu_ms, io_bytes,
    cpu_ms / nullif(sum(cpu_ms) OVER server_day, 0) AS cpu_share,
    io_bytes / nullif(sum(io_bytes) OVER server_day, 0) AS io_share
FROM totals NATURAL LEFT JOIN names WINDOW server_day AS (PARTITION BY server_id, usage_date)
"""
