"""Hourly scorecard combining each server's health metrics."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import int_div
from fleetvitals.operators.blocking import blocks
from fleetvitals.operators.intervals import rollup_time
from fleetvitals.operators.memory import MEMORY_IN_USE_COLUMN
from fleetvitals.operators.waits import category_totals, top_category
from fleetvitals.sources.schemas import SNAPSHOT_KEY


def server_health_hourly(
    snapshots: DataFrame,
    cpu: DataFrame,
    wait_deltas: DataFrame,
    volume_latency: DataFrame,
    requests: DataFrame,
) -> DataFrame:
    """Summarize memory, CPU, waits, read latency and blocking for each server and hour that has a snapshot.

    Each metric is aggregated to one row per server and hour before the joins. Missing metrics are null, except
    ``blocked_samples``, which defaults to 0.
    """
    join_key = ["server_id", "report_time"]
    by_snapshot_hour = ["server_id", rollup_time("snapshot_time")]
    stall_ms = F.sum(F.col("read_latency_ms") * F.col("read_count"))
    hourly_snapshots = (
        snapshots.select(*SNAPSHOT_KEY, MEMORY_IN_USE_COLUMN)
        .dropDuplicates(SNAPSHOT_KEY)
        .groupBy(by_snapshot_hour)
        .agg(
            F.count("*").alias("snapshots"),
            int_div(F.max(MEMORY_IN_USE_COLUMN), 1024).alias("peak_memory_mb"),
        )
    )
    metric_dfs = [
        cpu.groupBy(by_snapshot_hour).agg(
            F.avg("process_pct").alias("mean_cpu"),
            F.max("process_pct").alias("peak_cpu"),
        ),
        category_totals(wait_deltas, F.col("report_time"))
        .groupBy(join_key)
        .agg(F.sum("wait_ms").alias("wait_ms"), top_category()),
        volume_latency.groupBy(join_key).agg(
            F.try_divide(stall_ms, F.sum("read_count")).alias("read_latency_ms")
        ),
        blocks(requests)
        .groupBy(by_snapshot_hour)
        .agg(F.count("*").alias("blocked_samples")),
    ]
    scorecard = reduce(
        lambda acc, metric_df: acc.join(metric_df, join_key, "left"),
        metric_dfs,
        hourly_snapshots,
    )
    return scorecard.fillna({"blocked_samples": 0})
