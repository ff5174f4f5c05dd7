"""Cluster server-days by their distribution of wait time across categories."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.concurrency import run_concurrently
from fleetvitals.functions.clock import date_of
from fleetvitals.operators.waits import category_totals, top_category
from fleetvitals.workspace import checkpointed


def wait_profiles(deltas: DataFrame) -> DataFrame:
    """Return each category's share of total wait time for every server and day with non-ignored waits."""
    wait_ms_by_category = F.map_from_entries(
        F.collect_list(F.struct("category_name", "wait_ms"))
    )
    return (
        category_totals(deltas, date_of("report_time").alias("report_date"))
        .filter(F.col("wait_ms") > 0)
        .groupBy("server_id", "report_date")
        .agg(
            top_category(),
            wait_ms_by_category.alias("waited"),
            F.sum("wait_ms").alias("total"),
        )
        .withColumn(
            "shares",
            F.transform_values("waited", lambda _, wait_ms: wait_ms / F.col("total")),
        )
        .drop("waited", "total")
    )


def workload_clusters(
    deltas: DataFrame, num_clusters: int = 6, num_runs: int = 3
) -> DataFrame:
    """Cluster wait profiles with k-means and return each profile's cluster and distance to its centroid.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` runs is used.
    """
    profiles = checkpointed(wait_profiles(deltas))
    profile_columns = ["server_id", "report_date", "top_category"]
    # Safe to collect: the number of categories is bounded by the wait catalogue.
    categories = sorted(
        row[0]
        for row in profiles.select(F.explode(F.map_keys("shares"))).distinct().collect()
    )
    if not categories:
        return profiles.select(
            *profile_columns,
            F.lit(0).alias("cluster_id"),
            F.lit(0.0).alias("centre_distance")
        )

    share_array = F.transform(
        F.lit(categories),
        lambda category: F.zeroifnull(F.try_element_at("shares", category)),
    )
    features = profiles.select(
        *profile_columns,
        share_array.alias("point"),
        array_to_vector(share_array).alias("features")
    )
    fit_tasks = (
        partial(
            KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id").fit, features
        )
        for seed in range(num_runs)
    )
    best_model = min(
        run_concurrently(deltas.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )

    assignments = best_model.transform(features)
    centroids = assignments.groupBy("cluster_id").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    squared_diffs = F.zip_with("point", "mean", lambda share, mean: (share - mean) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(F.broadcast(centroids), "cluster_id").select(
        *profile_columns, "cluster_id", distance.alias("centre_distance")
    )
