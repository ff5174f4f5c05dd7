"""CPU usage from the servers' diagnostic ring buffers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.health_record import (
    extract_cpu_reading,
    idle_percent,
    process_percent,
)
from fleetvitals.functions.text import name_key
from fleetvitals.operators.intervals import rollup_time
from fleetvitals.partitioning import spread, tasks_for
from fleetvitals.sources.schemas import SNAPSHOT_KEY
from fleetvitals.workspace import checkpointed

HEALTH_RING_BUFFER = "ring_buffer_scheduler_monitor"


def health_records(ring_buffers: DataFrame) -> DataFrame:
    """Return the scheduler monitor records that report CPU usage."""
    is_monitor = name_key("ring_buffer_type") == HEALTH_RING_BUFFER
    return ring_buffers.filter(
        is_monitor & F.lower("record_xml").contains("<systemhealth>")
    )


def latest_cpu(ring_buffers: DataFrame) -> DataFrame:
    """Extract process, idle and other CPU percentages from the latest health record of each snapshot.

    Only that record is parsed. If it is malformed, the snapshot has no reading, since an older one would be stale.
    """
    latest_records = (
        spread(health_records(ring_buffers), SNAPSHOT_KEY, tasks_for(ring_buffers))
        .groupBy(SNAPSHOT_KEY)
        .agg(
            F.max(F.struct("ms_ticks", "record_xml"))["record_xml"].alias("record_xml")
        )
    )
    # The generator blocks predicate pushdown, so each record is parsed once rather than once per condition.
    readings = latest_records.select(
        *SNAPSHOT_KEY,
        F.explode(F.array(extract_cpu_reading(F.col("record_xml")))).alias("reading")
    )
    other_pct = 100 - F.col("idle_pct").cast("bigint") - F.col("process_pct")
    return (
        readings.select(
            *SNAPSHOT_KEY,
            process_percent("reading").alias("process_pct"),
            idle_percent("reading").alias("idle_pct")
        )
        .withColumn("other_pct", other_pct.try_cast("int"))
        .filter(F.col("other_pct").isNotNull())
    )


def fleet_cpu_outliers(cpu: DataFrame, min_servers: int = 3) -> DataFrame:
    """Score each server's hourly mean CPU against that hour's fleet median, in median absolute deviations (MAD).

    Readings are pre-aggregated to one mean per server and hour to avoid computing medians over raw samples.
    """
    hourly = cpu.groupBy("server_id", rollup_time("snapshot_time"))
    means = checkpointed(hourly.agg(F.avg("process_pct").alias("mean_cpu")))
    medians = (
        means.groupBy("report_time")
        .agg(F.count("*").alias("servers"), F.median("mean_cpu").alias("fleet_median"))
        .filter(F.col("servers") >= min_servers)
    )
    with_medians = means.join(medians, "report_time")
    deviation = F.col("mean_cpu") - F.col("fleet_median")
    hourly_mad = with_medians.groupBy("report_time").agg(
        F.median(F.abs(deviation)).alias("fleet_mad")
    )
    return with_medians.join(hourly_mad, "report_time").select(
        "server_id",
        "report_time",
        "mean_cpu",
        "servers",
        "fleet_median",
        "fleet_mad",
        F.try_divide(deviation, "fleet_mad").alias("outlier_score"),
    )
