"""Raw gauge series: anomaly detection, change point detection and downsampling for charts."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetvitals.functions.clock import (
    HOUR,
    MICROSECOND,
    elapsed_units,
    floor_time,
    time_bucket_index,
)
from fleetvitals.functions.numbers import invert_sort_order, widen_to_decimal
from fleetvitals.functions.text import name_key
from fleetvitals.operators.counter_rules import GAUGE_TYPE, HISTOGRAM_OBJECT, NAMES
from fleetvitals.operators.sequences import with_overlapping_hours, with_running_totals
from fleetvitals.partitioning import spread, tasks_for
from fleetvitals.sources.schemas import SNAPSHOT_KEY

SERIES_KEY = ["server_id", *NAMES]
READING_COLUMNS = [*SNAPSHOT_KEY, *NAMES, "cntr_value"]


def is_gauge() -> Column:
    """Return whether a sample is a point-in-time value rather than a cumulative total."""
    return (F.col("cntr_type") == GAUGE_TYPE) & ~name_key("object_name").endswith(
        HISTOGRAM_OBJECT
    )


def gauge_readings(samples: DataFrame) -> DataFrame:
    """Return the deduplicated gauge samples."""
    return samples.filter(is_gauge()).select(READING_COLUMNS).distinct()


def gauge_anomalies(
    samples: DataFrame, z_threshold: float = 4.0, min_baseline: int = 5
) -> DataFrame:
    """Find readings more than ``z_threshold`` standard deviations from their series' trailing one-hour mean.

    Spark recomputes a sliding frame for every row, which is quadratic for a densely sampled server. The trailing
    hour is instead split into the head of the current clock hour and the tail of the previous one. Both are
    expanding frames, computed in linear time, and their moments combine without loss of precision.
    """
    # A leading hash column lets the sorts distinguish window partitions without comparing long names.
    hour_window = Window.partitionBy("chunk_hash", "hour", *SERIES_KEY)
    forward_frame = hour_window.orderBy("offset", "is_own").rowsBetween(
        Window.unboundedPreceding, -1
    )
    backward_frame = hour_window.orderBy(F.desc("offset"), "is_own").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Subtracting the partition's value nearest to zero keeps small changes in very large values exact as doubles.
    full_frame = hour_window.orderBy("offset", "is_own").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    origin = F.min_by("cntr_value", F.abs(F.col("cntr_value").cast("double"))).over(
        full_frame
    )
    offset_in_hour = elapsed_units(
        MICROSECOND, floor_time("snapshot_time", HOUR), "snapshot_time"
    )
    with_moments = (
        with_overlapping_hours(
            _drop_null_instances(gauge_readings(samples)).withColumn(
                "offset", offset_in_hour
            ),
            HOUR,
        )
        .withColumn("chunk_hash", F.xxhash64("hour", *SERIES_KEY))
        .withColumn("origin", origin)
        .withColumn(
            "level", (widen_to_decimal("cntr_value") - F.col("origin")).cast("double")
        )
        .withColumn(
            "head", _moments(F.when(F.col("is_own"), F.col("level")), forward_frame)
        )
        .withColumn(
            "tail", _moments(F.when(~F.col("is_own"), F.col("level")), backward_frame)
        )
    )
    head, tail = F.col("head"), F.col("tail")
    count = head["n"] + tail["n"]
    mean_diff = tail["mean"] - head["mean"]
    mean = head["mean"] + F.try_divide(mean_diff * tail["n"], count)
    sum_squares = (
        head["squares"]
        + tail["squares"]
        + F.try_divide(mean_diff * mean_diff * head["n"] * tail["n"], count)
    )
    stddev = F.sqrt(F.try_divide(sum_squares, count - 1))
    return (
        with_moments.filter(
            F.col("is_own") & (count >= min_baseline) & (sum_squares > 0)
        )
        .select(
            *READING_COLUMNS,
            count.alias("baseline_count"),
            (F.col("origin") + mean).alias("baseline_mean"),
            stddev.alias("baseline_stddev"),
            F.round(F.try_divide(F.col("level") - mean, stddev), 6).alias("z_score"),
        )
        .filter(F.abs("z_score") > z_threshold)
    )


def gauge_chart_points(samples: DataFrame) -> DataFrame:
    """Downsample each series for line charts to its first, last, minimum and maximum reading per hour (M4)."""
    time = F.col("snapshot_time")
    value = F.col("cntr_value")
    point = F.struct(time, value)
    aggregates = {
        "is_first": F.min(point),
        "is_last": F.max(point),
        "is_lowest": F.min_by(point, F.struct(value, time)),
        "is_highest": F.min_by(point, F.struct(invert_sort_order(value), time)),
    }
    return (
        _drop_null_instances(samples.filter(is_gauge()))
        .groupBy(time_bucket_index(HOUR, time), *SERIES_KEY)
        .agg(*(aggregate.alias(flag) for flag, aggregate in aggregates.items()))
        .select(
            *SERIES_KEY, *aggregates, F.inline(F.array_distinct(F.array(*aggregates)))
        )
        .select(
            *READING_COLUMNS,
            *(
                (F.col(flag)["snapshot_time"] == time).alias(flag)
                for flag in aggregates
            ),
        )
    )


def gauge_change_points(samples: DataFrame, min_segment_size: int = 5) -> DataFrame:
    """Find the change point that best splits each series into two segments with different means.

    A split's gain is the reduction in squared error from fitting two means instead of one. Sums are exact, so a
    constant series has zero gain.
    """
    value = widen_to_decimal("cntr_value")
    hourly = _drop_null_instances(samples.filter(is_gauge())).select(
        *READING_COLUMNS, time_bucket_index(HOUR, "snapshot_time").alias("hour")
    )
    # Deduplication and the running totals share one shuffle by series and hour.
    running_totals = with_running_totals(
        spread(hourly, ["hour", *SERIES_KEY], tasks_for(samples)).distinct(),
        SERIES_KEY,
        {"count": F.lit(1), "sum": value},
        order=["snapshot_time"],
        chunk=F.col("hour"),
    )
    total_count = F.col("count_overall")
    count_before = F.col("count_so_far") - 1
    count_after = total_count - count_before
    sum_before = F.col("sum_so_far") - value
    sum_after = F.col("sum_overall") - sum_before
    contrast = (sum_before * count_after - sum_after * count_before).cast("double")
    gain = F.try_divide(
        contrast * contrast, count_before.cast("double") * count_after * total_count
    )
    candidate_split = F.struct(
        (-gain).alias("loss"),
        F.col("snapshot_time").alias("change_time"),
        total_count.alias("readings"),
        F.try_divide(sum_before.cast("double"), count_before).alias("mean_before"),
        F.try_divide(sum_after.cast("double"), count_after).alias("mean_after"),
    )
    return (
        running_totals.filter(
            (count_before >= min_segment_size) & (count_after >= min_segment_size)
        )
        .groupBy(SERIES_KEY)
        .agg(F.min(candidate_split).alias("cut"))
        .withColumn("gain", -F.col("cut.loss"))
        .filter(F.col("gain") > 0)
        .select(
            *SERIES_KEY,
            "cut.readings",
            "cut.change_time",
            "cut.mean_before",
            "cut.mean_after",
            "gain",
        )
    )


def _drop_null_instances(samples: DataFrame) -> DataFrame:
    """Drop samples with a null instance name, since they cannot be assigned to a series."""
    return samples.filter(F.col("instance_name").isNotNull())


def _moments(value: Column, frame: WindowSpec) -> Column:
    count = F.count(value).over(frame)
    return F.struct(
        count.alias("n"),
        F.coalesce(F.avg(value).over(frame), F.lit(0.0)).alias("mean"),
        F.coalesce(F.var_pop(value).over(frame) * count, F.lit(0.0)).alias("squares"),
    )
