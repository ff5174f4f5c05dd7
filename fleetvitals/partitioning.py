"""Size shuffle partitions by row count so that per-task memory does not grow with the history.

Telemetry compresses to a few bytes per row. Partitions that Spark sizes by bytes therefore hold millions of
rows, which take gigabytes of memory in sorts and hash tables.
"""

import uuid
from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from fleetvitals.workspace import create_isolated_session

ROWS_PER_TASK = 200_000
# Above Spark's bypass merge threshold, shuffle map tasks sort and spill their output. Partitions may grow
# by this factor before the partition count is allowed to exceed the threshold.
_MAX_SCALE_FACTOR = 4
# Approximate size of a telemetry row in a compressed shuffle.
_SHUFFLED_ROW_BYTES = 20


def tasks_for(rows: DataFrame, weight: int = 1) -> int:
    """Return the task count for ``rows``, scaling its size by ``weight``. Triggers a count, so pass a plain scan."""
    target_tasks = ceil(rows.count() * weight / ROWS_PER_TASK)
    if target_tasks <= 1:
        return 1
    spark = rows.sparkSession
    threshold = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return max(
        min(target_tasks, threshold),
        ceil(target_tasks / _MAX_SCALE_FACTOR),
        spark.sparkContext.defaultParallelism,
    )


def exceeds_task_capacity(rows: DataFrame, weight: int = 1) -> bool:
    """Return whether ``rows`` is too large for a single task."""
    return tasks_for(rows, weight) > 1


def spread(
    rows: DataFrame, key: Sequence[str], num_tasks: int | None = None
) -> DataFrame:
    """Repartition ``rows`` by ``key`` into one partition per task. Input that fits one task is returned unchanged.

    After repartitioning, aggregations and windows on the key, or a superset of it, need no additional shuffle.
    """
    num_tasks = num_tasks or tasks_for(rows)
    return rows.repartition(num_tasks, *key) if num_tasks > 1 else rows


def with_min_shuffle_partitions(rows: DataFrame, num_tasks: int) -> DataFrame:
    """Return ``rows`` in an isolated session whose implicit shuffles have at least ``num_tasks`` partitions.

    This applies to both upstream and downstream stages. Unlike ``spread``, it allows partial aggregation before
    the shuffle. AQE still coalesces small partitions, but only up to about ``ROWS_PER_TASK`` rows. If ``num_tasks``
    does not exceed the default parallelism, the DataFrame stays in its original session. A temporary view of the
    result is scoped to the result's ``sparkSession``.
    """
    spark = rows.sparkSession
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return rows
    session = create_isolated_session(spark)
    session.conf.set(
        "spark.sql.shuffle.partitions",
        max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
    session.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
    session.conf.set(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        ROWS_PER_TASK * _SHUFFLED_ROW_BYTES,
    )
    # Global temp views are shared across sessions, so use one to pass the plan to the new session.
    view_name = f"fleetvitals_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
