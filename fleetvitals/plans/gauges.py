"""Queries over raw gauge time series."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.operators import gauges, sketches
from fleetvitals.sources.feeds import Feeds

GAUGE_READINGS_SQL = """
SELECT DISTINCT server_id, snapshot_time, object_name, instance_name, counter_name, cntr_value
FROM counter_samples WHERE cntr_type = 65792 AND rtrim(object_name, ' ') NOT ILIKE '%Batch Resp Statistics'
"""
_SERIES_SQL = "server_id, object_name, instance_name, counter_name"


def gauge_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous gauge readings by z-score against the preceding hour of the same series."""
    return gauges.gauge_anomalies(Feeds(spark, data_dir)["counter_samples"])


GAUGE_ANOMALIES_SQL = f"""
SELECT *, count(*) OVER w AS baseline_count, avg(cntr_value) OVER w AS baseline_mean,
    stddev_samp(cntr_value) OVER w AS baseline_stddev,
    round((cntr_value - baseline_mean) / nullif(baseline_stddev, 0), 6) AS z_score
FROM ({GAUGE_READINGS_SQL}) WHERE instance_name IS NOT NULL
WINDOW w AS (PARTITION BY {_SERIES_SQL} ORDER BY snapshot_time
    RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY baseline_count >= 5 AND min(cntr_value) OVER w < max(cntr_value) OVER w AND abs(z_score) > 4
"""


def gauge_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each gauge series to at most four points per hour: first, last, minimum and maximum."""
    return gauges.gauge_chart_points(Feeds(spark, data_dir)["counter_samples"])


GAUGE_CHART_POINTS_SQL = f"""
SELECT *, row_number() OVER (w ORDER BY snapshot_time) = 1 AS is_first,
    row_number() OVER (w ORDER BY snapshot_time DESC) = 1 AS is_last,
    row_number() OVER (w ORDER BY cntr_value, snapshot_time) = 1 AS is_lowest,
    row_number() OVER (w ORDER BY cntr_value DESC, snapshot_time) = 1 AS is_highest
FROM ({GAUGE_READINGS_SQL}) WHERE instance_name IS NOT NULL
WINDOW w AS (PARTITION BY {_SERIES_SQL}, date_trunc('hour', snapshot_time))
QUALIFY is_first OR is_last OR is_lowest OR is_highest
"""


def gauge_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest mean-shift change point in each gauge series."""
    return gauges.gauge_change_points(Feeds(spark, data_dir)["counter_samples"])


GAUGE_CHANGE_POINTS_SQL = f"""
WITH cuts AS (
    SELECT *, count(*) OVER earlier AS m, count(*) OVER later AS n,
        sum(cntr_value) OVER earlier AS a, sum(cntr_value) OVER later AS b
    FROM ({GAUGE_READINGS_SQL}) WHERE instance_name IS NOT NULL
    WINDOW w AS (PARTITION BY {_SERIES_SQL} ORDER BY snapshot_time),
        earlier AS (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT {_SERIES_SQL}, m + n AS readings, snapshot_time AS change_time, a / m AS mean_before, b / n AS mean_after,
    pow((a * n - b * m)::DOUBLE, 2) / (m::DOUBLE * n * (m + n)) AS gain
FROM cuts WHERE m >= 5 AND n >= 5 AND a * n <> b * m
QUALIFY row_number() OVER (PARTITION BY {_SERIES_SQL} ORDER BY gain DESC, snapshot_time) = 1
"""


def approx_gauge_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fleet-wide daily percentiles for each gauge, for use as a baseline."""
    return sketches.approx_gauge_percentiles(Feeds(spark, data_dir)["counter_samples"])
