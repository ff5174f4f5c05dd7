"""Skew-resistant window operations on time series of any length.

A window over an entire series runs in a single task, and a busy server can account for a large share of all
rows. These functions split each series into time chunks, process the chunks in parallel, and propagate only
one or two summary rows per chunk across chunk boundaries. Timestamps must be unique within a series.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetvitals.functions.clock import (
    HOUR,
    MICROSECOND,
    SECOND,
    elapsed_units,
    bucket_index_to_timestamp,
    time_bucket_index,
)
from fleetvitals.functions.numbers import int_div

MergeFunction = Callable[[str], Column]


def with_overlapping_hours(
    df: DataFrame,
    behind: timedelta,
    ahead: timedelta = timedelta(),
    time: str = "snapshot_time",
) -> DataFrame:
    """Assign each row to its ``hour`` bucket (``is_own``) and replicate it to neighbouring buckets within range.

    A window partitioned by ``hour`` then covers a lookback of ``behind`` and a lookahead of ``ahead`` for its own rows.
    """
    second_index = time_bucket_index(SECOND, time)
    first_hour = int_div(second_index - math.ceil(ahead / SECOND), HOUR // SECOND)
    last_hour = int_div(second_index + math.ceil(behind / SECOND), HOUR // SECOND)
    return df.withColumn(
        "hour", F.explode(F.sequence(first_hour, last_hour))
    ).withColumns(
        {
            "is_own": F.col("hour") == time_bucket_index(HOUR, time),
            "hour": bucket_index_to_timestamp(HOUR, "hour"),
        }
    )


def with_previous_within_gap(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    max_gap: timedelta,
    time: str = "snapshot_time",
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's time and ``columns``; null if none is within ``max_gap``.

    The result is partitioned by ``keys`` and the added ``hour``, so grouping on them needs no shuffle.
    """
    row_time = F.col(time)
    previous_row = F.lag(F.struct(time, *columns)).over(
        Window.partitionBy("hour", *keys).orderBy(time)
    )
    return (
        with_overlapping_hours(df, max_gap, time=time)
        .withColumn("previous", previous_row)
        .filter("is_own")
        .drop("is_own")
        .withColumn(
            "previous",
            F.when(
                row_time - F.col("previous")[time] <= F.lit(max_gap), F.col("previous")
            ),
        )
    )


def compute_deltas(
    df: DataFrame, keys: Sequence[str], counters: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Convert cumulative ``counters`` to deltas from the previous snapshot, and add the elapsed ``step_micros``.

    A row is dropped if it has no previous snapshot within ``max_gap`` or if any counter decreased (a restart).
    """
    previous = F.col("previous")
    no_counter_reset = F.least(
        F.lit(True), *(F.col(counter) >= previous[counter] for counter in counters)
    )
    return (
        with_previous_within_gap(df, keys, counters, max_gap)
        .filter(previous.isNotNull() & no_counter_reset)
        .withColumns(
            {counter: F.col(counter) - previous[counter] for counter in counters}
        )
        .withColumn(
            "step_micros",
            elapsed_units(MICROSECOND, previous["snapshot_time"], "snapshot_time"),
        )
        .drop("previous")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    time: str = "snapshot_time",
) -> DataFrame:
    """Add a ``previous`` struct with the time and ``columns`` of the series' preceding row, with no gap limit."""
    return _with_neighbour(df, keys, columns, time, "previous", F.lag, F.max_by)


def with_following(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    time: str = "snapshot_time",
) -> DataFrame:
    """Add a ``following`` struct with the time and ``columns`` of the series' next row, with no gap limit."""
    return _with_neighbour(df, keys, columns, time, "following", F.lead, F.min_by)


def _with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    time: str,
    output_column: str,
    shift: Callable[[Column], Column],
    boundary_agg: Callable[[Column, str], Column],
) -> DataFrame:
    chunk_key = [*keys, "hour"]
    row_struct = F.struct(time, *columns)
    chunked = _with_chunk_key(df, "hour", time_bucket_index(HOUR, time))
    boundary_rows = (
        chunked.groupBy(chunk_key)
        .agg(boundary_agg(row_struct, time).alias("handover"))
        .withColumn(
            "handover",
            shift(F.col("handover")).over(Window.partitionBy(*keys).orderBy("hour")),
        )
    )
    local_neighbour = shift(row_struct).over(
        Window.partitionBy(chunk_key).orderBy(time)
    )
    return (
        chunked.join(boundary_rows, chunk_key)
        .withColumn(output_column, F.coalesce(local_neighbour, "handover"))
        .drop("hour", "handover")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    order: Sequence[str],
    chunk: Column,
) -> DataFrame:
    """Add a running total (``<name>_so_far``) and a series total (``<name>_overall``) for each measure.

    ``chunk`` must be non-decreasing when sorted by ``order``, e.g. the hour bucket of a timestamp.
    """
    chunked = _with_chunk_key(df, "chunk", chunk)
    series_window = Window.partitionBy(*keys)
    chunk_totals = chunked.groupBy(*keys, "chunk").agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    offsets = chunk_totals.select(
        *keys,
        "chunk",
        *(
            (F.sum(name).over(series_window.orderBy("chunk")) - F.col(name)).alias(
                f"{name}_so_far"
            )
            for name in measures
        ),
        *(
            F.sum(name).over(series_window).alias(f"{name}_overall")
            for name in measures
        ),
    )
    chunk_window = (
        Window.partitionBy("chunk", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        chunked.join(offsets, ["chunk", *keys])
        .withColumns(
            {
                f"{name}_so_far": F.col(f"{name}_so_far")
                + F.sum(expr).over(chunk_window)
                for name, expr in measures.items()
            }
        )
        .drop("chunk")
    )


def with_previous_max(
    df: DataFrame, keys: Sequence[str], column: str, time: str = "snapshot_time"
) -> DataFrame:
    """Add ``earlier_peak``, the maximum of ``column`` over the series' preceding rows (null for the first row)."""
    chunk_key = [*keys, "hour"]
    preceding_frame = (Window.unboundedPreceding, -1)
    chunked = _with_chunk_key(df, "hour", time_bucket_index(HOUR, time))
    prior_hours_window = (
        Window.partitionBy(*keys).orderBy("hour").rowsBetween(*preceding_frame)
    )
    prior_maxima = chunked.groupBy(chunk_key).agg(
        F.max(F.max(column)).over(prior_hours_window).alias("handover")
    )
    local_max = F.max(column).over(
        Window.partitionBy(chunk_key).orderBy(time).rowsBetween(*preceding_frame)
    )
    previous_max = F.greatest(local_max, "handover")
    return (
        chunked.join(prior_maxima, chunk_key)
        .withColumn("earlier_peak", previous_max)
        .drop("hour", "handover")
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, MergeFunction],
    same: Sequence[str] = (),
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive snapshots with equal ``same`` values and no gap over ``max_gap``.

    Each run has ``started_at``, ``ended_at`` and its aggregated measures. Merge functions must give the same result
    when applied to partial aggregates (sum, min, max). The ``same`` columns are compared with null-safe equality.
    """

    def merge_segments(
        segments: DataFrame,
        partition_column: str,
        can_merge: Column,
        *extra_aggs: Column,
    ) -> DataFrame:
        window = Window.partitionBy(*keys, partition_column).orderBy("started_at")
        starts_run = ~F.coalesce(
            can_merge & _continues_run(window, same, max_gap), F.lit(False)
        )
        return (
            segments.withColumn("run", F.when(starts_run, F.col("started_at")))
            .withColumn("run", F.max("run").over(window))
            .groupBy(*keys, partition_column, *same, F.col("run").alias("started_at"))
            .agg(
                F.max("ended_at").alias("ended_at"),
                *(merge(name).alias(name) for name, merge in measures.items()),
                *extra_aggs,
            )
        )

    time = F.col("snapshot_time")
    hour_window = Window.partitionBy(*keys, "hour").orderBy("started_at")
    points = df.withColumns(
        {"started_at": time, "ended_at": time, "hour": time_bucket_index(HOUR, time)}
    )
    points = points.withColumns(
        {
            "opens_hour": F.lag(time).over(hour_window).isNull(),
            "closes_hour": F.lead(time).over(hour_window).isNull(),
        }
    )
    boundary_flags = (F.max(flag).alias(flag) for flag in ("opens_hour", "closes_hour"))
    segments = merge_segments(points, "hour", F.lit(True), *boundary_flags)

    # Only the first and last segments of an hour can belong to a longer run. They share one window partition per
    # series, while the completed segments between them stay partitioned by hour.
    partition_key = F.when(~F.col("opens_hour") & ~F.col("closes_hour"), F.col("hour"))
    return merge_segments(
        segments.withColumn("lane", partition_key), "lane", F.col("opens_hour")
    ).drop("lane")


def _with_chunk_key(df: DataFrame, name: str, chunk: Column) -> DataFrame:
    """Add a non-null chunk key. Otherwise a join would add the null filter to one side only, preventing shuffle reuse."""
    return df.withColumn(name, chunk).filter(F.isnotnull(name))


def _continues_run(
    order: WindowSpec, same: Sequence[str], max_gap: timedelta | None
) -> Column:
    gap = F.col("started_at") - F.lag("ended_at").over(order)
    continues = gap.isNotNull() if max_gap is None else gap <= F.lit(max_gap)
    for column in same:
        continues &= F.col(column).eqNullSafe(F.lag(column).over(order))
    return continues
