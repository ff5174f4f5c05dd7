"""Report intervals: fixed-width buckets of a server's snapshots."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.clock import (
    HOUR,
    boundaries_crossed,
    floor_time,
    timestamp_ntz_lit,
    bucket_index_to_timestamp,
    time_bucket_index,
    width_of,
)

DEFAULT_WIDTHS = (5,)
MAX_WIDTHS = 5
ROLLUP_MINUTES = 60

WIDTH_COLUMN = "report_time_interval_minutes"
INTERVAL_KEY = ["server_id", WIDTH_COLUMN, "interval_number"]


def resolve_report_widths(configured_widths: Iterable[int]) -> list[int]:
    """Return the effective widths: the distinct values among the five smallest configured entries."""
    sorted_widths = sorted(configured_widths, key=width_of)
    if not sorted_widths:
        raise ValueError("at least one report width is needed")
    return sorted(set(sorted_widths[:MAX_WIDTHS]))


def assign_intervals(
    df: DataFrame, widths: Sequence[int] = DEFAULT_WIDTHS
) -> DataFrame:
    """Assign each row to one half-open interval ``[start, end)`` per width."""
    width = F.explode(F.lit(resolve_report_widths(widths)))
    return df.withColumn(WIDTH_COLUMN, width).withColumn(
        "interval_number", time_bucket_index(_width_seconds(), "snapshot_time")
    )


def time_intervals(
    headers: DataFrame,
    widths: Sequence[int] = DEFAULT_WIDTHS,
    keep_lone_starts: bool = False,
) -> DataFrame:
    """Build each server's intervals with their first and last snapshot times. Duplicate headers have no effect.

    An interval is reported once a snapshot falls in ``(start, end]``. An interval whose only snapshot is
    exactly at its start is therefore excluded, unless another is exactly at its end or
    ``keep_lone_starts`` is set.
    """
    interval_number = F.col("interval_number")
    time = F.col("snapshot_time")
    start = bucket_index_to_timestamp(_width_seconds(), interval_number)
    # A snapshot on a boundary also makes the preceding interval reportable, without being a member of it.
    membership_flags = F.when(time == start, F.lit([True, False])).otherwise(
        F.lit([True])
    )
    member_time = F.when(F.col("is_member"), time)
    return (
        assign_intervals(headers, widths)
        .withColumn("is_member", F.explode(membership_flags))
        .withColumn(
            "interval_number",
            F.when(F.col("is_member"), interval_number).otherwise(interval_number - 1),
        )
        .groupBy(INTERVAL_KEY)
        .agg(
            start.alias("interval_start"),
            bucket_index_to_timestamp(_width_seconds(), interval_number + 1).alias(
                "interval_end"
            ),
            F.min(member_time).alias("first_snapshot_time"),
            F.max(member_time).alias("last_snapshot_time"),
            (F.max(time) > start).alias("is_vouched_for"),
        )
        .filter(
            F.col("first_snapshot_time").isNotNull()
            & (F.col("is_vouched_for") | keep_lone_starts)
        )
        .drop("is_vouched_for")
    )


def list_intervals(intervals: DataFrame, as_of: datetime) -> DataFrame:
    """List intervals with their age: hour boundaries from their end to ``as_of``, negative if they end later."""
    age = boundaries_crossed(HOUR, "interval_end", timestamp_ntz_lit(as_of)).alias(
        "snapshot_age_hours"
    )
    time_columns = [
        "interval_start",
        "interval_end",
        "first_snapshot_time",
        "last_snapshot_time",
    ]
    return intervals.select("server_id", *time_columns, age, WIDTH_COLUMN)


def interval_report_time() -> Column:
    """Return the interval's end time, aliased as ``report_time``."""
    return bucket_index_to_timestamp(
        _width_seconds(), F.col("interval_number") + 1
    ).alias("report_time")


def rollup_time(time_column: str, minutes: int = ROLLUP_MINUTES) -> Column:
    """Floor ``time_column`` to the rollup granularity and alias it as ``report_time``."""
    return floor_time(time_column, width_of(minutes)).alias("report_time")


def covered_buckets(intervals: DataFrame, minutes: int = ROLLUP_MINUTES) -> DataFrame:
    """Return each server's rollup buckets that contain an interval start. Gaps are not filled."""
    return intervals.select(
        "server_id", rollup_time("interval_start", minutes)
    ).distinct()


def _width_seconds() -> Column:
    return F.expr(f"{WIDTH_COLUMN} * 60")
