"""Wait statistics: categorisation, rollups and wait time deltas."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.clock import (
    HOUR,
    MINUTE,
    date_of,
    timestamp_ntz_lit,
    time_bucket_index,
)
from fleetvitals.functions.numbers import truncated_mean
from fleetvitals.operators.intervals import ROLLUP_MINUTES, rollup_time
from fleetvitals.operators.joins import broadcast_if_small
from fleetvitals.operators.sequences import compute_deltas
from fleetvitals.operators.totals import top_n_with_shares
from fleetvitals.operators.wait_rules import best_category
from fleetvitals.partitioning import spread
from fleetvitals.sources.schemas import SNAPSHOT_KEY

WAIT_SERIES_KEY = ["server_id", "wait_type"]
WAIT_SAMPLE_KEY = [*SNAPSHOT_KEY, "wait_type"]
MEASURES = [
    "waiting_tasks_count",
    "wait_time_ms",
    "max_wait_time_ms",
    "signal_wait_time_ms",
]
ROLLUP_KEY = ["server_id", "report_time", "wait_type", "category_name", "is_ignored"]


def deduplicate_waits(wait_stats: DataFrame) -> DataFrame:
    """Deduplicate wait samples without filtering, partitioning by server and hour so rollups can aggregate locally."""
    samples = wait_stats.select(
        *WAIT_SAMPLE_KEY,
        *MEASURES,
        time_bucket_index(HOUR, "snapshot_time").alias("hour"),
    )
    return (
        spread(samples, ["server_id", "hour"])
        .dropDuplicates([*WAIT_SAMPLE_KEY, "hour"])
        .drop("hour")
    )


def categorise_waits(waits: DataFrame, categories: DataFrame) -> DataFrame:
    """Join each sample to every ``all_categories`` row for its wait type, including ignored waits."""
    return waits.join(broadcast_if_small(categories), "wait_type").select(
        *WAIT_SAMPLE_KEY, "wait_pattern", "category_name", "is_ignored", *MEASURES
    )


def wait_means() -> list[Column]:
    """Build truncated-mean aggregates of the raw cumulative counters, not their deltas."""
    return [truncated_mean(measure).alias(measure) for measure in MEASURES]


def categorise_means(means: DataFrame, categories: DataFrame) -> DataFrame:
    """Join per-type means to each distinct category and ``is_ignored`` pair for that type in ``all_categories``."""
    measures = [column for column in means.columns if column not in ROLLUP_KEY]
    lookup = broadcast_if_small(categories.drop("wait_pattern").distinct())
    return means.join(lookup, "wait_type").select(*ROLLUP_KEY, *measures)


def wait_rollup(
    waits: DataFrame, categories: DataFrame, minutes: int = ROLLUP_MINUTES
) -> DataFrame:
    """Average deduplicated wait samples per server, time bucket, wait type and category.

    The category depends only on the wait type, so it is joined after aggregation.
    """
    means = waits.groupBy(*WAIT_SERIES_KEY, rollup_time("snapshot_time", minutes)).agg(
        *wait_means()
    )
    return categorise_means(means, categories)


def wait_snapshot_deltas(
    wait_stats: DataFrame, max_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Compute wait counter deltas between consecutive snapshots, skipping restarts and gaps over ``max_gap``."""
    counters = ["waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms"]
    return compute_deltas(
        deduplicate_waits(wait_stats), WAIT_SERIES_KEY, counters, max_gap
    )


def wait_deltas(wait_stats: DataFrame, rules: DataFrame) -> DataFrame:
    """Sum wait deltas and observed duration per server, hour and wait type."""
    hourly_deltas = (
        wait_snapshot_deltas(wait_stats)
        .groupBy(*WAIT_SERIES_KEY, F.col("hour").alias("report_time"))
        .agg(
            F.sum("waiting_tasks_count").alias("waits"),
            F.sum("wait_time_ms").alias("wait_ms"),
            F.sum("signal_wait_time_ms").alias("signal_ms"),
            (F.sum("step_micros") / 1e6).alias("observed_seconds"),
        )
    )
    return hourly_deltas.join(best_category(wait_stats, rules), "wait_type").select(
        *ROLLUP_KEY, "waits", "wait_ms", "signal_ms", "observed_seconds"
    )


def exclude_ignored_waits(deltas: DataFrame) -> DataFrame:
    """Filter out benign waits flagged by ``is_ignored``."""
    return deltas.filter(~F.col("is_ignored"))


def top_waits(deltas: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top wait types by total wait time per server and day, excluding ignored waits."""
    daily_key = ["server_id", "report_date"]
    daily_totals = (
        exclude_ignored_waits(deltas)
        .groupBy(
            "server_id",
            date_of("report_time").alias("report_date"),
            "wait_type",
            "category_name",
        )
        .agg(F.sum("waits").alias("waits"), F.sum("wait_ms").alias("wait_ms"))
        .filter(F.col("wait_ms") > 0)
    )
    return top_n_with_shares(
        daily_totals,
        daily_key,
        "wait_ms",
        "wait_type",
        limit,
        rank="wait_rank",
        share="wait_share",
    ).select(
        *daily_key,
        "wait_rank",
        "wait_type",
        "category_name",
        "waits",
        "wait_ms",
        "wait_share",
        F.try_divide("wait_ms", "waits").alias("mean_wait_ms"),
    )


def wait_period_comparison(
    deltas: DataFrame, current_period_start: datetime
) -> DataFrame:
    """Compute wait rates (ms per observed second) before and since ``current_period_start``, and their ratio."""
    is_current = F.col("report_time") >= timestamp_ntz_lit(current_period_start)

    def wait_rate(in_period: Column) -> Column:
        return F.sum(F.when(in_period, F.col("wait_ms"))) / F.sum(
            F.when(in_period, F.col("observed_seconds"))
        )

    return (
        exclude_ignored_waits(deltas)
        .groupBy(*WAIT_SERIES_KEY, "category_name")
        .agg(
            wait_rate(~is_current).alias("baseline_rate"),
            wait_rate(is_current).alias("current_rate"),
        )
        .withColumn("rate_ratio", F.try_divide("current_rate", "baseline_rate"))
    )


def category_totals(deltas: DataFrame, period: Column) -> DataFrame:
    """Sum wait time per server, ``period`` and category, excluding ignored waits."""
    return (
        exclude_ignored_waits(deltas)
        .groupBy("server_id", period, "category_name")
        .agg(F.sum("wait_ms").alias("wait_ms"))
    )


def top_category() -> Column:
    """Build an aggregate over ``category_totals`` giving the category with the highest positive wait time, or null."""
    sort_key = F.when(
        F.col("wait_ms") > 0, F.struct(-F.col("wait_ms"), "category_name")
    )
    return F.min(sort_key)["category_name"].alias("top_category")
