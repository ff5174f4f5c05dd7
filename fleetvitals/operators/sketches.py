"""Approximate fleet-wide aggregates using mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.clock import date_of
from fleetvitals.functions.statements import preview
from fleetvitals.functions.text import name_key
from fleetvitals.operators.gauges import gauge_readings
from fleetvitals.operators.requests import deduplicate_requests, is_user_session
from fleetvitals.operators.totals import with_fleet_total
from fleetvitals.workspace import checkpointed

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Rank error of about 0.07%.
KLL_SIZE = 4096
# Standard error of about 0.4%.
HLL_BITS = 16


def approx_gauge_percentiles(samples: DataFrame) -> DataFrame:
    """Estimate daily fleet-wide percentiles for each gauge. Results are observed values, never interpolated."""
    sketch = F.kll_sketch_agg_bigint("cntr_value", KLL_SIZE)
    return (
        gauge_readings(samples)
        .groupBy(
            date_of("snapshot_time").alias("snapshot_date"),
            name_key("counter_name").alias("counter_key"),
        )
        .agg(
            F.count("*").alias("readings"),
            *(
                F.kll_sketch_get_quantile_bigint(sketch, F.lit(q)).alias(name)
                for name, q in QUANTILES.items()
            ),
        )
    )


def approx_distinct_batches(requests: DataFrame) -> DataFrame:
    """Estimate distinct batch counts per server and day, per server, per day and fleet-wide.

    One HyperLogLog sketch is built per server and day; the higher levels merge those sketches.
    """
    daily_sketches = (
        requests.filter(F.col("sql_handle").isNotNull())
        .groupBy("server_id", date_of("snapshot_time").alias("sample_date"))
        .agg(F.hll_sketch_agg(F.xxhash64("sql_handle"), HLL_BITS).alias("sketch"))
    )
    level = F.get(
        F.lit(["server_day", "server", "day", "fleet"]), F.grouping_id().cast("int")
    )
    totals = (
        daily_sketches.cube("server_id", "sample_date")
        .agg(
            level.alias("total_level"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_batches"),
        )
        .select("total_level", "server_id", "sample_date", "distinct_batches")
    )
    return with_fleet_total(totals, ["distinct_batches"])


def approx_heavy_batches(
    requests: DataFrame, sql_texts: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: all batches with at least ``min_share`` of user requests, and none below half that share.

    A frequent-items sketch avoids an exact count per batch. Its count error is less than ``min_share / 20``
    of the total request count.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(100 / min_share)
    candidates = F.call_function(
        "approx_top_k", "sql_handle", F.lit(top_k), F.lit(max_items_tracked)
    )
    heavy_hitters = checkpointed(
        deduplicate_requests(
            requests.filter(is_user_session() & F.col("sql_handle").isNotNull()),
            "sql_handle",
        )
        .agg(candidates.alias("candidates"), F.count("*").alias("total"))
        .select(F.inline("candidates"), "total")
        .filter(F.col("count") >= F.col("total") * min_share * 0.75)
        .select(
            F.col("item").alias("sql_handle"), F.col("count").alias("estimated_samples")
        )
    )
    # Both broadcast inputs have at most `top_k` rows.
    previews = (
        sql_texts.join(F.broadcast(heavy_hitters), "sql_handle", "left_semi")
        .select("sql_handle", preview("batch_text").alias("batch_preview"))
        .distinct()
    )
    return heavy_hitters.join(F.broadcast(previews), "sql_handle", "left")
