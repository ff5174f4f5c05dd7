"""CPU utilisation queries."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.operators import cpu
from fleetvitals.sources.feeds import Feeds


def latest_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract process, idle and other CPU percentages from each snapshot's latest XML health record."""
    return cpu.latest_cpu(Feeds(spark, data_dir)["ring_buffers"])


# This query has no XML parser, so it treats a record as well-formed if it ends with its closing tag.
LATEST_CPU_SQL = """
SELECT server_id, snapshot_time,
    try_cast(regexp_extract(record_xml, '<ProcessUtilization>(-?[0-9]+)<', 1) AS INT) AS process_pct,
    try_cast(regexp_extract(record_xml, '<SystemIdle>(-?[0-9]+)<', 1) AS INT) AS idle_pct,
    100 - idle_pct - process_pct AS other_pct
FROM (
    SELECT * FROM ring_buffers
    WHERE upper(rtrim(ring_buffer_type, ' ')) = 'RING_BUFFER_SCHEDULER_MONITOR'
        AND record_xml ILIKE '%<SystemHealth>%'
    QUALIFY row_number() OVER (PARTITION BY server_id, snapshot_time ORDER BY ms_ticks DESC, record_xml DESC) = 1)
WHERE record_xml LIKE '<Record%</Record>' AND other_pct IS NOT NULL
"""


def fleet_cpu_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each server's hourly mean CPU against the fleet median for the same hour."""
    return cpu.fleet_cpu_outliers(latest_cpu(spark, data_dir))


FLEET_CPU_OUTLIERS_SQL = f"""
WITH means AS (
    SELECT server_id, date_trunc('hour', snapshot_time) AS report_time, sum(process_pct) / count(*) AS mean_cpu
    FROM ({LATEST_CPU_SQL}) GROUP BY ALL),
centred AS (
    SELECT *, count(*) OVER w AS servers, median(mean_cpu) OVER w AS fleet_median
    FROM means WINDOW w AS (PARTITION BY report_time))
SELECT *, median(abs(mean_cpu - fleet_median)) OVER (PARTITION BY report_time) AS fleet_mad,
    (mean_cpu - fleet_median) / nullif(fleet_mad, 0) AS outlier_score
FROM centred WHERE servers >= 3
"""
