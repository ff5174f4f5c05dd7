"""Forecast file sizes and memory usage."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.clock import (
    DAY,
    MICROSECOND,
    date_of,
    elapsed_units,
    timestamp_ntz_lit,
)
from fleetvitals.operators.files import FILE_KEY, FILE_READING_KEY


def file_growth_forecast(
    file_io: DataFrame,
    target_time: datetime,
    min_readings: int = 5,
    min_days: float = 0.5,
) -> DataFrame:
    """Estimate each file's daily growth by least squares and extrapolate its size to ``target_time``."""
    size = F.col("size_on_disk_bytes")
    # Measure days relative to the target time so that the regression intercept is the forecast.
    day_offset = elapsed_units(
        MICROSECOND, timestamp_ntz_lit(target_time), "snapshot_time"
    ) / (DAY / MICROSECOND)
    slope = F.when(F.min(size) == F.max(size), 0.0).otherwise(F.regr_slope(size, "day"))
    observed_duration = F.max("snapshot_time") - F.min("snapshot_time")
    return (
        file_io.select(*FILE_READING_KEY, size)
        .dropDuplicates(FILE_READING_KEY)
        .withColumn("day", day_offset)
        .groupBy(FILE_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.max_by(size, "snapshot_time").alias("latest_bytes"),
            slope.alias("bytes_per_day"),
            F.greatest(F.avg(size) - slope * F.avg("day"), F.lit(0.0)).alias(
                "forecast_bytes"
            ),
            observed_duration.alias("watched"),
        )
        .filter(
            (F.col("readings") >= min_readings)
            & (F.col("watched") >= F.lit(min_days * DAY))
        )
        .drop("watched")
    )


def memory_smoothed_forecast(
    memory_report: DataFrame,
    level_weight: float = 0.3,
    trend_weight: float = 0.1,
    steps_ahead: int = 12,
) -> DataFrame:
    """Smooth each server's memory usage with Holt's linear trend method and forecast ``steps_ahead`` rows ahead.

    Each row depends on all earlier rows, but the recurrence is linear, so it can be parallelised. Each server-day is
    reduced to an affine transform of the incoming level and trend. These small transforms are applied in date order
    to get each day's exact initial state, and each day is then smoothed from that state.
    """

    def update_state(state: Column, value: Column) -> Column:
        predicted = state["level"] + state["trend"]
        correction = level_weight * (value - predicted)
        return _holt_state(
            predicted + correction, state["trend"] + trend_weight * correction
        )

    def apply_day_transform(state: Column, transform: Column) -> Column:
        def compute_component(name: str) -> Column:
            linear_term = (
                state["level"] * transform["of_level"][name]
                + state["trend"] * transform["of_trend"][name]
            )
            return transform["of_values"][name] + linear_term

        return _holt_state(compute_component("level"), compute_component("trend"))

    def zero_input_response(initial_state: Column) -> Column:
        return F.aggregate(
            "points", initial_state, lambda state, _: update_state(state, F.lit(0.0))
        )

    server_day_key = ["server_id", "day"]
    values = F.col("points.physical_memory_mb")
    daily_series = memory_report.groupBy(
        "server_id", date_of("report_time").alias("day")
    ).agg(
        F.sort_array(
            F.collect_list(F.struct("report_time", "physical_memory_mb"))
        ).alias("points")
    )
    day_transform = F.struct(
        F.aggregate(values, _holt_state(0, 0), update_state).alias("of_values"),
        zero_input_response(_holt_state(1, 0)).alias("of_level"),
        zero_input_response(_holt_state(0, 1)).alias("of_trend"),
    )
    server_window = Window.partitionBy("server_id").orderBy("day")
    prior_transforms = F.collect_list("effect").over(
        server_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_states = (
        daily_series.select(
            *server_day_key,
            day_transform.alias("effect"),
            values[0].alias("first_value")
        )
        .withColumns(
            {
                "earlier_days": prior_transforms,
                "first_value": F.first("first_value").over(server_window),
            }
        )
        .select(
            *server_day_key,
            F.aggregate(
                "earlier_days",
                _holt_state(F.col("first_value"), 0),
                apply_day_transform,
            ).alias("opening")
        )
    )
    states = F.aggregate(
        values,
        F.array("opening"),
        lambda acc, value: F.array_append(
            acc, update_state(F.element_at(acc, -1), value)
        ),
    )
    return (
        daily_series.join(initial_states, server_day_key)
        .withColumn("state", F.slice(states, 2, F.size("points")))
        .select("server_id", F.inline(F.arrays_zip("points", "state")))
        .select(
            "server_id",
            "points.*",
            F.col("state.level").alias("smoothed_mb"),
            (F.col("state.level") + steps_ahead * F.col("state.trend")).alias(
                "forecast_mb"
            ),
        )
    )


def _holt_state(level: Column | int, trend: Column | int) -> Column:
    return F.struct(
        F.lit(level).cast("double").alias("level"),
        F.lit(trend).cast("double").alias("trend"),
    )
