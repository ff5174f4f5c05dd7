"""Response-time percentiles, correlations and latest values from the counter report and the raw samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.text import regexp_extract_as, name_key
from fleetvitals.operators.counter_rules import HISTOGRAM_OBJECT, NAMES
from fleetvitals.operators.counters import CPU_GAUGES, CPU_OBJECT
from fleetvitals.operators.intervals import rollup_time
from fleetvitals.operators.joins import union_all

WALL_CLOCK_CALLS = "Wall clock:Calls"
PERCENTILES = (50, 95, 99)


def may_match_histogram() -> Column:
    """Return whether a rule can match the response-time histogram, given that rules match objects by suffix."""
    suffix = name_key("object_name")
    return suffix.endswith(HISTOGRAM_OBJECT) | F.lit(HISTOGRAM_OBJECT).endswith(suffix)


def response_time_percentiles(
    report: DataFrame, instance: str = WALL_CLOCK_CALLS
) -> DataFrame:
    """Compute hourly response-time percentiles per server, as the lower bounds of the histogram buckets."""
    hour_key = ["server_id", "report_time"]
    is_histogram = F.lower("object_name").endswith(HISTOGRAM_OBJECT) & (
        F.lower("instance_name") == instance.lower()
    )
    buckets = (
        report.filter(is_histogram)
        .withColumn(
            "bucket_ms", regexp_extract_as("counter_name", "([0-9]+)", "bigint")
        )
        .filter(F.col("bucket_ms").isNotNull())
        .groupBy("server_id", rollup_time("report_time"), "bucket_ms")
        .agg(F.sum(F.col("cntr_value").cast("decimal(25,0)")).alias("calls"))
    )
    hour_window = Window.partitionBy(hour_key)
    scaled_cumulative = F.col("reached") * 100
    total = F.col("total")
    return (
        buckets.withColumn(
            "reached", F.sum("calls").over(hour_window.orderBy("bucket_ms"))
        )
        .withColumn("total", F.sum("calls").over(hour_window))
        .filter(total > 0)
        .groupBy(hour_key)
        .agg(
            F.max(total).try_cast("bigint").alias("calls"),
            *(
                F.min(F.when(scaled_cumulative >= total * p, F.col("bucket_ms"))).alias(
                    f"p{p}_ms"
                )
                for p in PERCENTILES
            ),
        )
    )


def counter_correlations(report: DataFrame, min_intervals: int = 3) -> DataFrame:
    """Compute the Pearson correlation of each series with its server's process CPU, excluding constant series."""
    counter, instance = CPU_GAUGES["process_pct"]
    is_cpu = (
        (F.col("object_name") == CPU_OBJECT)
        & (F.col("instance_name") == instance)
        & (F.col("counter_name") == counter)
    )
    cpu = F.max(F.when(is_cpu, F.col("cntr_value"))).over(
        Window.partitionBy("report_time", "server_id")
    )
    both_vary = (F.min("cntr_value") < F.max("cntr_value")) & (
        F.min("cpu") < F.max("cpu")
    )
    pearson = F.try_divide(
        F.covar_pop("cntr_value", "cpu"),
        F.stddev_pop("cntr_value") * F.stddev_pop("cpu"),
    )
    return (
        report.withColumn("cpu", cpu)
        .filter(~is_cpu & F.col("cpu").isNotNull())
        .groupBy("server_id", *NAMES)
        .agg(
            F.count("*").alias("intervals"),
            F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.round(pearson, 9))).alias(
                "correlation"
            ),
            both_vary.alias("both_vary"),
        )
        .filter(F.col("both_vary") & (F.col("intervals") >= min_intervals))
        .drop("both_vary")
    )


def latest_counters(samples: DataFrame, *previous_results: DataFrame) -> DataFrame:
    """Return the latest raw value of each counter on each server, keyed by its normalized names.

    Any ``previous_results`` of this function are merged in, so a table can be updated incrementally.
    """
    normalized_names = (
        F.coalesce(name_key(name), F.lit("")).alias(name) for name in NAMES
    )
    sample_columns = ["snapshot_time", "cntr_value", "cntr_type"]
    latest_sample = F.max(F.struct(*sample_columns)).alias("newest")
    # Each raw name has one sample per timestamp, so most rows can go through a plain hash aggregate.
    latest_by_raw_name = samples.groupBy("server_id", *NAMES).agg(
        *(F.max_by(column, "snapshot_time").alias(column) for column in sample_columns)
    )
    candidates = union_all([latest_by_raw_name, *previous_results])
    return (
        candidates.groupBy("server_id", *normalized_names)
        .agg(latest_sample)
        .select("server_id", *NAMES, "newest.*")
    )
