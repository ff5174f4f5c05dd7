"""Process memory metrics: limits, interval reports, rollups and memory pressure detection."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetvitals.functions.clock import MINUTE, elapsed_units, floor_time
from fleetvitals.functions.numbers import int_div, truncated_mean
from fleetvitals.functions.text import regexp_extract_as, is_legacy, name_key
from fleetvitals.operators.intervals import (
    DEFAULT_WIDTHS,
    INTERVAL_KEY,
    ROLLUP_MINUTES,
    WIDTH_COLUMN,
    assign_intervals,
    rollup_time,
)
from fleetvitals.operators.sequences import sessionize, with_previous_within_gap
from fleetvitals.sources.schemas import FEED_SCHEMAS, HEADER_FEED, SNAPSHOT_KEY

REPORT_NAME = "process memory"
LIMIT_SETTING = "max server memory (mb)"

MEMORY_IN_USE_COLUMN = "physical_memory_in_use_kb"
# All server versions report the required readings; only newer versions report the optional ones.
REQUIRED_READINGS = [
    MEMORY_IN_USE_COLUMN,
    "locked_page_allocations_kb",
    "page_fault_count",
    "memory_utilization_percentage",
]
OPTIONAL_READINGS = ["available_commit_limit_kb", "process_physical_memory_low"]
MEASURES = [
    "physical_memory_mb",
    "locked_pages_mb",
    "page_faults",
    "memory_utilisation_pct",
]


def process_memory(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot with a process memory reading, keeping any columns not in the declared schema."""
    extra_columns = snapshots.drop(
        *StructType.fromDDL(FEED_SCHEMAS[HEADER_FEED]).names
    ).columns
    readings = snapshots.filter(F.col(MEMORY_IN_USE_COLUMN).isNotNull())
    return readings.select(
        *SNAPSHOT_KEY, *REQUIRED_READINGS, *OPTIONAL_READINGS, *extra_columns
    ).dropDuplicates(SNAPSHOT_KEY)


def configured_limit_mb() -> Column:
    """Return the configured memory limit in MB, or null if the setting is missing or not an unsigned integer."""
    entries = F.filter(
        "configurations", lambda entry: name_key(entry["setting_name"]) == LIMIT_SETTING
    )
    return regexp_extract_as(
        F.get(entries, 0)["setting_value"], r"\A *([0-9]+) *\z", "int"
    )


def machine_memory_mb() -> Column:
    """Return the machine's physical memory in MB. The source column depends on the product version."""
    return F.when(
        is_legacy("product_version"), int_div("physical_memory_in_bytes", 1024 * 1024)
    ).otherwise(int_div("physical_memory_kb", 1024))


def memory_limits(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's configured limit, machine memory and effective limit (the lower of the two)."""
    return (
        snapshots.select(
            *SNAPSHOT_KEY,
            configured_limit_mb().alias("memory_available"),
            machine_memory_mb().alias("os_memory_mb"),
        )
        .dropDuplicates(SNAPSHOT_KEY)
        .withColumn("effective_memory_mb", F.least("memory_available", "os_memory_mb"))
    )


def interval_means() -> list[Column]:
    """Build truncated-mean aggregates for the four measures. Sizes are truncated to whole MB before averaging."""
    in_use, locked, faults, utilisation = REQUIRED_READINGS
    values = int_div(in_use, 1024), int_div(locked, 1024), faults, utilisation
    return [
        truncated_mean(value).alias(measure) for value, measure in zip(values, MEASURES)
    ]


def memory_report(
    readings: DataFrame, intervals: DataFrame, widths: Sequence[int] = DEFAULT_WIDTHS
) -> DataFrame:
    """Compute mean process memory per interval of the given ``widths``, omitting intervals with no readings."""
    means = (
        assign_intervals(readings, widths).groupBy(INTERVAL_KEY).agg(*interval_means())
    )
    return means.join(intervals, INTERVAL_KEY).select(
        "server_id",
        F.col("interval_end").alias("report_time"),
        "first_snapshot_time",
        "last_snapshot_time",
        F.lit(REPORT_NAME).alias("report_name"),
        *MEASURES,
        WIDTH_COLUMN,
    )


def memory_rollup(report: DataFrame, minutes: int = ROLLUP_MINUTES) -> DataFrame:
    """Average the report's interval means per time bucket. Intervals are bucketed by their end time."""
    return report.groupBy(
        "server_id", rollup_time("report_time", minutes), "report_name"
    ).agg(
        *(truncated_mean(measure).alias(measure) for measure in MEASURES),
        F.avg(WIDTH_COLUMN).cast("int").alias(WIDTH_COLUMN),
    )


def memory_series_filled(
    snapshots: DataFrame, max_missing_minutes: int = 10
) -> DataFrame:
    """Resample memory usage to one-minute intervals, filling short gaps by linear interpolation."""
    per_minute = (
        snapshots.filter(F.col(MEMORY_IN_USE_COLUMN).isNotNull())
        .groupBy("server_id", floor_time("snapshot_time", MINUTE).alias("minute"))
        .agg(F.max_by(MEMORY_IN_USE_COLUMN, "snapshot_time").cast("double").alias("kb"))
    )
    max_gap = (max_missing_minutes + 1) * MINUTE
    minutes_back = F.col("minutes_back")
    kb = F.col("kb")
    interpolated_kb = kb - (kb - F.col("previous.kb")) * minutes_back / F.col("span")
    return (
        with_previous_within_gap(per_minute, ["server_id"], ["kb"], max_gap, "minute")
        .withColumn(
            "span",
            F.coalesce(elapsed_units(MINUTE, "previous.minute", "minute"), F.lit(1)),
        )
        .withColumn("minutes_back", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .select(
            "server_id",
            (F.col("minute") - F.lit(MINUTE) * minutes_back).alias("minute_start"),
            F.when(minutes_back > 0, interpolated_kb).otherwise(kb).alias("in_use_kb"),
            (minutes_back > 0).alias("is_filled"),
        )
    )


def memory_pressure_episodes(
    snapshots: DataFrame,
    min_usage_ratio: float = 0.9,
    max_gap: timedelta = 5 * MINUTE,
    min_snapshots: int = 3,
) -> DataFrame:
    """Find periods when a server's memory usage stayed at or above ``min_usage_ratio`` of its effective limit."""
    effective_limit_mb = F.least(configured_limit_mb(), machine_memory_mb())
    usage_ratios = (
        snapshots.filter(F.col(MEMORY_IN_USE_COLUMN).isNotNull())
        .select(
            *SNAPSHOT_KEY, MEMORY_IN_USE_COLUMN, effective_limit_mb.alias("allowed_mb")
        )
        .dropDuplicates(SNAPSHOT_KEY)
        .filter(F.col("allowed_mb") > 0)
        .select(
            *SNAPSHOT_KEY,
            (F.col(MEMORY_IN_USE_COLUMN) / (F.col("allowed_mb") * 1024.0)).alias(
                "peak_fill"
            ),
        )
        .withColumns(
            {"is_high": F.col("peak_fill") >= min_usage_ratio, "snapshots": F.lit(1)}
        )
    )
    return (
        sessionize(
            usage_ratios,
            ["server_id"],
            {"snapshots": F.sum, "peak_fill": F.max},
            same=["is_high"],
            max_gap=max_gap,
        )
        .filter(F.col("is_high") & (F.col("snapshots") >= min_snapshots))
        .drop("is_high")
    )
