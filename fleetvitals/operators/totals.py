"""Shares and grand totals of aggregated rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANKING_SALT_BUCKETS = 256


def top_n_with_shares(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    tiebreaker: str,
    limit: int,
    rank: str,
    share: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group by ``measure``, with their rank and share of the group total.

    Groups are salted to avoid skew. Each salt bucket passes only its top rows and subtotal to the final ranking.
    """
    sort_order = F.desc(measure), tiebreaker
    salted_window = Window.partitionBy(*keys, "lane")
    group_window = Window.partitionBy(*keys)
    group_total = F.sum(F.when(F.col(rank) == 1, F.col("lane_total"))).over(
        group_window
    )
    return (
        df.withColumn(
            "lane", F.pmod(F.xxhash64(tiebreaker), F.lit(RANKING_SALT_BUCKETS))
        )
        .withColumns(
            {
                rank: F.row_number().over(salted_window.orderBy(*sort_order)),
                "lane_total": F.sum(measure).over(salted_window),
            }
        )
        .filter(F.col(rank) <= limit)
        .withColumn(share, F.col(measure) / group_total)
        .withColumn(rank, F.row_number().over(group_window.orderBy(*sort_order)))
        .filter(F.col(rank) <= limit)
        .drop("lane", "lane_total")
    )


def with_fleet_total(totals: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Ensure the ``fleet`` row exists, with 0 for missing measures. Spark rollups return no rows for empty input."""
    fleet_row = totals.sparkSession.range(1, numPartitions=1).select(
        F.lit("fleet").alias("total_level")
    )
    return (
        totals.unionByName(fleet_row, allowMissingColumns=True)
        .groupBy([column for column in totals.columns if column not in measures])
        .agg(*(F.zeroifnull(F.max(measure)).alias(measure) for measure in measures))
    )
