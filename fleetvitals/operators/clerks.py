"""Server memory usage by memory clerk."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.text import is_legacy
from fleetvitals.operators.intervals import rollup_time
from fleetvitals.operators.joins import repartition_and_join
from fleetvitals.operators.memory import configured_limit_mb
from fleetvitals.partitioning import spread
from fleetvitals.sources.schemas import SNAPSHOT_KEY

# The buffer pool's committed virtual memory is already counted in the clerks' pages.
BUFFER_POOL = "MEMORYCLERK_SQLBUFFERPOOL"
MERGED_NAME = "other"
MEMORY_LIMIT_COLUMN = "memory_available"
ALLOCATION_COLUMNS = [
    "virtual_memory_reserved_kb",
    "virtual_memory_committed_kb",
    "awe_allocated_kb",
    "shared_memory_reserved_kb",
    "shared_memory_committed_kb",
]


def clerk_node_totals(
    clerks: DataFrame, snapshots: DataFrame, with_limit: bool = False
) -> DataFrame:
    """Sum memory per snapshot, clerk type and node, using the page column that the server version populates.

    ``with_limit`` adds the snapshot's ``memory_available``, reusing the join that looks up its version.
    """
    limit_columns = {MEMORY_LIMIT_COLUMN: configured_limit_mb()} if with_limit else {}
    versions = snapshots.withColumns(limit_columns).select(
        *SNAPSHOT_KEY, is_legacy("product_version").alias("is_legacy"), *limit_columns
    )
    pages_kb = F.when(F.col("is_legacy"), F.col("single_pages_kb")).otherwise(
        F.col("pages_kb")
    )
    clerk_type = F.upper(F.rtrim("clerk_type")).alias("clerk_type")
    totals = (
        repartition_and_join(clerks, versions, SNAPSHOT_KEY)
        .select(
            *SNAPSHOT_KEY,
            "clerk_address",
            clerk_type,
            "memory_node_id",
            pages_kb.alias("pages_kb"),
            *ALLOCATION_COLUMNS,
            *limit_columns
        )
        .distinct()
        .groupBy(*SNAPSHOT_KEY, "clerk_type", "memory_node_id", *limit_columns)
        .agg(
            *(
                F.sum(measure).alias(measure)
                for measure in ["pages_kb", *ALLOCATION_COLUMNS]
            )
        )
    )
    return with_total_memory(totals)


def with_total_memory(node_totals: DataFrame) -> DataFrame:
    """Add ``total_kb``: pages plus committed virtual and shared memory."""
    virtual_kb = F.when(F.col("clerk_type") == BUFFER_POOL, 0).otherwise(
        F.col("virtual_memory_committed_kb")
    )
    return node_totals.withColumn(
        "total_kb", F.col("pages_kb") + virtual_kb + F.col("shared_memory_committed_kb")
    )


def bucket_clerks(
    node_totals: DataFrame, snapshots: DataFrame | None = None, threshold: float = 0.05
) -> DataFrame:
    """Group clerks by type if they exceed ``threshold`` of a snapshot's memory; merge the rest into ``other``.

    The threshold applies per type and node, so a type can be split between its own bucket and ``other``.
    ``total_kb_all_clerks`` adds the snapshot total once per row in the bucket; ``snapshot_total_kb`` is the total
    itself. ``snapshots`` can be omitted if the node totals were computed using ``with_limit``.
    """
    if snapshots is not None:
        limits = snapshots.select(
            *SNAPSHOT_KEY, configured_limit_mb().alias(MEMORY_LIMIT_COLUMN)
        ).dropDuplicates(SNAPSHOT_KEY)
        node_totals = node_totals.drop(MEMORY_LIMIT_COLUMN).join(
            limits, SNAPSHOT_KEY, "left"
        )
    snapshot_total = F.col("snapshot_total_kb")
    exceeds_threshold = (snapshot_total > 0) & (
        F.col("total_kb") > snapshot_total * F.lit(Decimal(str(threshold)))
    )
    return (
        node_totals.withColumn(
            "snapshot_total_kb",
            F.sum("total_kb").over(Window.partitionBy(SNAPSHOT_KEY)),
        )
        .groupBy(
            *SNAPSHOT_KEY,
            F.when(exceeds_threshold, F.col("clerk_type"))
            .otherwise(MERGED_NAME)
            .alias("clerk_name")
        )
        .agg(
            F.sum("total_kb").alias("total_kb"),
            F.sum("pages_kb").alias("allocated_kb"),
            F.sum(snapshot_total).alias("total_kb_all_clerks"),
            F.max(snapshot_total).alias("snapshot_total_kb"),
            F.max(MEMORY_LIMIT_COLUMN).alias(MEMORY_LIMIT_COLUMN),
        )
    )


def clerk_breakdown(history: DataFrame, num_partitions: int = 1) -> DataFrame:
    """Compute each clerk's hourly mean, peak and share of server memory from the output of ``bucket_clerks``.

    Means are taken over all the hour's snapshots with a positive total, so they sum to the mean total.
    If ``num_partitions`` is set, a single shuffle by server and hour is reused by every step.
    """
    hour_key = ["server_id", "report_time"]
    used_kb = F.zeroifnull("total_kb")
    hour_window = Window.partitionBy(hour_key)
    is_first_in_snapshot = F.col("clerk_name") == F.min("clerk_name").over(
        Window.partitionBy("snapshot_time", *hour_key)
    )
    nonzero_snapshots = history.filter(F.col("snapshot_total_kb") > 0).withColumn(
        "report_time", rollup_time("snapshot_time")
    )
    return (
        spread(nonzero_snapshots, hour_key, num_partitions)
        .withColumn("opens_snapshot", is_first_in_snapshot)
        .groupBy(*hour_key, "clerk_name")
        .agg(
            F.count("*").alias("snapshots"),
            F.count_if("opens_snapshot").alias("opened"),
            F.sum(used_kb).alias("held_kb"),
            F.max(used_kb).alias("peak_kb"),
        )
        .select(
            "server_id",
            "report_time",
            "clerk_name",
            "snapshots",
            (F.col("held_kb") / F.sum("opened").over(hour_window)).alias("mean_kb"),
            "peak_kb",
            F.try_divide("held_kb", F.sum("held_kb").over(hour_window)).alias(
                "memory_share"
            ),
        )
    )
