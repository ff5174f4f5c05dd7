"""Time series for the dashboard charts, built from the rollups or their exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.operators.counter_rules import NAMES
from fleetvitals.sources.report_files import MEMORY_METRICS

DEFAULT_COUNTER = "Active Temp Tables"
DEFAULT_METRIC = MEMORY_METRICS["memory_utilisation_pct"]

_POINT_COLUMNS = ["server_id", "report_time", *NAMES, "cntr_value"]


def counter_names(rollup: DataFrame) -> DataFrame:
    """Return the available counter names, numbered in code-point order, with a server count for each.

    The unpartitioned window sees one row per spelling of a catalog counter, regardless of fleet size.
    """
    position = F.row_number().over(Window.orderBy("counter_name")).cast("bigint")
    return (
        rollup.groupBy("counter_name")
        .agg(F.count_distinct("server_id").alias("servers"))
        .select("counter_name", position.alias("sort_position"), "servers")
    )


def get_counter_series(
    rollup: DataFrame, counter_name: str | None = DEFAULT_COUNTER
) -> DataFrame:
    """Return one counter's values in time order. The name is case-sensitive, and ``None`` matches no rows."""
    return (
        rollup.filter(F.col("counter_name") == F.lit(counter_name))
        .select(_POINT_COLUMNS)
        .orderBy("report_time", "server_id")
    )


def compare_counters(
    rollup: DataFrame, primary: str | None, secondary: str | None
) -> DataFrame:
    """Return two counters' independent series in time order, each tagged with its chart axis."""
    counter_by_axis = {"primary": primary, "secondary": secondary}
    axes = F.array(
        *(
            F.when(F.col("counter_name") == F.lit(name), axis)
            for axis, name in counter_by_axis.items()
        )
    )
    return (
        rollup.filter(F.col("counter_name").isin(primary, secondary))
        .select(F.explode(F.array_compact(axes)).alias("axis"), *_POINT_COLUMNS)
        .orderBy("report_time", "server_id")
    )


def get_memory_series(rollup: DataFrame, metric: str | None = None) -> DataFrame:
    """Unpivot the memory metrics (all four by default) into time-ordered series named by their display headers."""
    if metric is not None and metric not in MEMORY_METRICS.values():
        raise ValueError(
            f"unknown metric {metric!r}; choose from {sorted(MEMORY_METRICS.values())}"
        )
    points = (
        F.struct(F.lit(header).alias("metric"), F.col(measure).alias("metric_value"))
        for measure, header in MEMORY_METRICS.items()
        if metric in (None, header)
    )
    return rollup.select(
        "server_id", "report_time", F.inline(F.array(*points))
    ).orderBy("report_time", "server_id")
