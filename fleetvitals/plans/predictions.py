"""Machine learning queries over the telemetry."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.models import anomalies, cpu_estimate, workloads
from fleetvitals.models.blocking_risk import predict_blocking_risk as predict_blocking
from fleetvitals.plans.cpu import latest_cpu
from fleetvitals.plans.defaults import TRAIN_BEFORE
from fleetvitals.plans.inputs import build_reports_from_feeds
from fleetvitals.plans.waits import wait_deltas
from fleetvitals.sources.feeds import Feeds
from fleetvitals.sources.schemas import HEADER_FEED


def cpu_from_counters(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Estimate process CPU from counters for snapshots after the training period, with actual readings if present."""
    samples = Feeds(spark, data_dir)["counter_samples"]
    return cpu_estimate.estimate_cpu(samples, latest_cpu(spark, data_dir), train_before)


def blocking_risk(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability of blocking in the next three minutes for each snapshot after the training period."""
    feeds = Feeds(spark, data_dir)
    return predict_blocking(
        feeds[HEADER_FEED], feeds["request_samples"], feeds["wait_stats"], train_before
    )


def server_workload_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster daily server workloads by their distribution of wait categories."""
    return workloads.workload_clusters(wait_deltas(spark, data_dir))


def interval_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 5-minute interval's anomaly score relative to its server, with the contributing signals."""
    feeds = Feeds(spark, data_dir)
    reports = build_reports_from_feeds(spark, data_dir)
    signals = anomalies.interval_signals(
        reports.counter_report(),
        reports.memory_report(),
        feeds["wait_stats"],
        feeds["wait_rules"],
        feeds["file_io"],
    )
    return anomalies.anomaly_scores(signals)
