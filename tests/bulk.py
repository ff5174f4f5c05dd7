"""Synthetic fleet data and partition sizing helpers for simulating large inputs."""

import re
from pathlib import Path
from unittest import mock

from pyspark import SparkContext
from pyspark.sql import DataFrame

from fleetvitals import partitioning
from tests import rows
from tests.support import land


def patch_rows_per_task(rows_per_task: int = 50):
    return mock.patch.object(partitioning, "ROWS_PER_TASK", rows_per_task)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def explicit_shuffle_partitions(df: DataFrame) -> set[int]:
    """Return the partition counts of explicit repartitions in the physical plan."""
    return set(map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", physical_plan(df))))


def implicit_shuffle_partitions(df: DataFrame) -> set[int]:
    """Return the partition counts of shuffles inserted by the Spark planner."""
    return set(map(int, re.findall(r"(\d+)\), ENSURE_REQUIREMENTS", physical_plan(df))))


def patch_default_parallelism():
    return mock.patch.object(SparkContext, "defaultParallelism", 2)


def land_fleet(landing_dir: Path) -> None:
    """Write 40 snapshots for each of two servers, duplicating every row. One snapshot per server has no header."""
    times = [f"{hour}:{minute:02}:12" for hour in (12, 13) for minute in range(20)]
    builders = {
        "server_snapshots": lambda time, n: rows.header(
            time, physical_memory_in_use_kb=n
        ),
        "counter_samples": lambda time, n: rows.counter(time, "hits", n * n),
        "ring_buffers": lambda time, n: rows.cpu(time, n),
        "memory_clerks": lambda time, n: rows.clerk(time, "CACHE", n + 1),
        "file_io": lambda time, n: rows.file_io(time, n),
        "master_files": lambda time, n: rows.master_file(time),
        "wait_stats": lambda time, n: rows.wait(time, "LOCK_S", n),
    }
    for feed, build_row in builders.items():
        feed_rows = [
            build_row(time, n)
            for n, time in enumerate(times)
            if (feed, n) != ("server_snapshots", 7)
        ]
        land(
            landing_dir,
            feed,
            [
                row | {"server_id": server_id}
                for row in feed_rows
                for server_id in (1, 2, 1, 2)
            ],
        )
    land(
        landing_dir, "counter_rules", [rows.counter_rule("hits"), rows.cpu_rule("sql")]
    )
    land(landing_dir, "wait_rules", [rows.wait_rule("LOCK%", "Locks")])
