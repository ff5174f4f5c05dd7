"""Performance counters: from raw samples to stored history, interval values and rollups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.clock import SECOND, boundaries_crossed
from fleetvitals.functions.numbers import int_div, widen_to_decimal
from fleetvitals.operators.codebook import DictionaryEncoder
from fleetvitals.operators.counter_rules import (
    BASE_TYPE,
    GAUGE_TYPE,
    NAME_KEYS,
    NAMES,
    RATIO_TYPE,
    AVERAGE_TYPE,
    CUMULATIVE_TYPE,
    CounterCatalog,
)
from fleetvitals.operators.intervals import (
    DEFAULT_WIDTHS,
    INTERVAL_KEY,
    ROLLUP_MINUTES,
    WIDTH_COLUMN,
    assign_intervals,
    interval_report_time,
    rollup_time,
)
from fleetvitals.operators.joins import (
    by_snapshot,
    is_small,
    repartition_and_join,
    apply_bloom_filter,
)
from fleetvitals.partitioning import spread, tasks_for
from fleetvitals.sources.schemas import SNAPSHOT_KEY

REPORT_NAME = "Performance Counters"
REPORTED_TYPES = (GAUGE_TYPE, CUMULATIVE_TYPE, RATIO_TYPE, AVERAGE_TYPE)

# CPU readings are stored as gauges of this object: (counter, instance) per reading.
CPU_OBJECT = "win32_perfformatteddata_perfos_processor"
CPU_GAUGES = {
    "process_pct": ("Processor Time %", "sql"),
    "idle_pct": ("Idle Time %", "_total"),
    "other_pct": ("Processor Time %", "system"),
}


def with_cpu_counters(samples: DataFrame, cpu: DataFrame) -> DataFrame:
    """Append three gauge samples for each CPU reading."""
    gauges = (
        f"'{counter}', '{instance}', bigint({reading})"
        for reading, (counter, instance) in CPU_GAUGES.items()
    )
    cpu_samples = cpu.selectExpr(
        *SNAPSHOT_KEY,
        f"'{CPU_OBJECT}' AS object_name",
        f"bigint({GAUGE_TYPE}) AS cntr_type",
        f"stack({len(CPU_GAUGES)}, {', '.join(gauges)}) AS (counter_name, instance_name, cntr_value)",
    )
    return samples.select(cpu_samples.columns).unionByName(cpu_samples)


def build_series_encoder(samples: DataFrame, tasks: int) -> DictionaryEncoder | None:
    """Build a dictionary encoder for names and types, which dominate row size. Return None for single-task inputs."""
    return DictionaryEncoder(samples, [*NAMES, "cntr_type"]) if tasks > 1 else None


def collect_counters(
    samples: DataFrame,
    snapshots: DataFrame,
    rules: DataFrame,
    tasks: int | None = None,
    encoder: DictionaryEncoder | None = None,
) -> DataFrame:
    """Return the deduplicated samples in ``snapshots`` that match an enabled rule, with their base counter values.

    The base is read from the raw samples, so it need not be collected itself. If a snapshot has several name
    variants of one counter, the maximum value is kept. ``rule_id`` identifies the rule that selected the sample.
    If ``tasks`` is omitted, it is derived by counting the samples. An ``encoder`` for the names reduces shuffle size.
    """
    catalog = CounterCatalog.of_enabled(rules)
    sample_sql = _preferred_sample_sql("NOT is_base", about_rule="route_id")
    base_sql = _max_base_sql("is_base")
    required_samples = catalog.needed(samples)
    partitioned = by_snapshot(
        encoder.encode(required_samples) if encoder else required_samples,
        snapshots,
        tasks,
    )
    return (
        catalog.route(encoder.decode(partitioned) if encoder else partitioned)
        .groupBy("snapshot_time", "server_id", *NAME_KEYS)
        .agg(F.expr(sample_sql).alias("own"), F.expr(base_sql).alias("base"))
        .filter("own IS NOT NULL")
        .selectExpr(
            *SNAPSHOT_KEY,
            *(f"own.{name}" for name in NAMES),
            "~own.inverse AS cntr_value",
            "IF(base.precedence = own.precedence, ~base.inverse, NULL) AS base_cntr_value",
            "own.cntr_type",
            "own.route_id AS rule_id",
        )
    )


def counter_endpoints(
    counters: DataFrame,
    intervals: DataFrame,
    rules: DataFrame,
    widths: Sequence[int] = DEFAULT_WIDTHS,
) -> DataFrame:
    """Return each stored counter's value and base at the first and last snapshot of every interval.

    Endpoints are defined per server, not per counter: a counter missing from the last snapshot produces no
    row, and one missing from the first has null values there. ``base_at_last`` is the stored base counter,
    so it is null when the base is not collected. Each sample is interpreted using the rule that selected it,
    even if that rule has since been disabled.
    """
    tasks = tasks_for(counters)
    endpoints = _filter_to_interval_endpoints(
        counters, intervals, widths, tasks, build_series_encoder(counters, tasks)
    )
    routed = CounterCatalog(rules).route(endpoints)
    precedence_sql = "min(IF(is_last AND NOT is_base, precedence, NULL))"
    inverted_base_sql = "~max(IF(is_first AND NOT is_base, base_cntr_value, NULL))"
    # There is at most one candidate base for each of the counter's rules.
    bases_sql = "collect_set(IF(is_last AND is_base, struct(precedence, ~cntr_value AS inverse, cntr_type), NULL))"
    return _aggregate_endpoints(
        routed.filter("is_base OR rule_id IS NULL OR rule_id = route_id"),
        first_base=f"struct({precedence_sql} AS precedence, {inverted_base_sql} AS inverse)",
        last_base=f"array_min(filter({bases_sql}, base -> base.precedence = {precedence_sql}))",
    )


def endpoints_from_samples(
    samples: DataFrame,
    intervals: DataFrame,
    rules: DataFrame,
    widths: Sequence[int] = DEFAULT_WIDTHS,
    tasks: int | None = None,
    encoder: DictionaryEncoder | None = None,
) -> DataFrame:
    """Compute ``collect_counters`` followed by ``counter_endpoints`` in a single aggregation over raw samples."""
    catalog = CounterCatalog.of_enabled(rules)
    endpoints = _filter_to_interval_endpoints(
        catalog.needed(samples), intervals, widths, tasks or tasks_for(samples), encoder
    )
    routed = catalog.route(endpoints)
    return _aggregate_endpoints(
        routed,
        first_base=_max_base_sql("is_first AND is_base"),
        last_base=_preferred_sample_sql("is_last AND has_own_rule"),
    )


def counter_increase() -> Column:
    """Return the increase within the interval, or 0 after a reset or when the first value is missing."""
    return F.greatest(
        widen_to_decimal("value_at_last") - F.col("value_at_first"), F.lit(0)
    )


def counter_gauge() -> Column:
    """Return the last observed value."""
    return F.col("value_at_last").cast("double")


def counter_rate() -> Column:
    """Return the increase per second."""
    return _divide_or_zero(counter_increase(), F.col("elapsed_seconds"))


def counter_ratio() -> Column:
    """Return the last value as a percentage of its base."""
    return _divide_or_zero(counter_gauge() * 100, F.col("base_at_last"))


def counter_mean() -> Column:
    """Return the integer quotient of the counter's increase and the base's delta, divided by elapsed seconds."""
    base_delta = F.nullifzero(widen_to_decimal("base_at_last") - F.col("base_at_first"))
    return _divide_or_zero(
        int_div(counter_increase(), base_delta), F.col("elapsed_seconds")
    )


def counter_report(endpoints: DataFrame) -> DataFrame:
    """Compute one value per counter and interval using the formula for its type. Base counters are excluded."""
    counter_type = F.col("cntr_type")
    value = (
        F.when(F.col("is_histogram"), counter_increase().cast("double"))
        .when(counter_type == GAUGE_TYPE, counter_gauge())
        .when(counter_type == CUMULATIVE_TYPE, counter_rate())
        .when(counter_type == RATIO_TYPE, counter_ratio())
        .otherwise(counter_mean())
    )
    return (
        endpoints.filter(counter_type.isin(*REPORTED_TYPES))
        .groupBy(*INTERVAL_KEY, *(F.trim(name).alias(name) for name in NAMES))
        .agg(F.max(value).alias("cntr_value"))
        .withColumn("report_name", F.lit(REPORT_NAME))
        .select(
            "server_id",
            interval_report_time(),
            *NAMES,
            "report_name",
            "cntr_value",
            WIDTH_COLUMN,
        )
    )


def counter_rollup(report: DataFrame, minutes: int = ROLLUP_MINUTES) -> DataFrame:
    """Roll up report values as unweighted means. Each interval is bucketed by its end time."""
    return report.groupBy(
        "server_id", rollup_time("report_time", minutes), *NAMES, "report_name"
    ).agg(
        F.avg("cntr_value").alias("cntr_value"),
        F.avg(WIDTH_COLUMN).cast("int").alias(WIDTH_COLUMN),
    )


def _filter_to_interval_endpoints(
    df: DataFrame,
    intervals: DataFrame,
    widths: Sequence[int],
    tasks: int,
    encoder: DictionaryEncoder | None = None,
) -> DataFrame:
    """Keep the rows at interval endpoints. One shuffle on the interval key is reused through to the final report.

    Other rows are dropped before the shuffle: all of them if the intervals are small enough to broadcast, otherwise
    those rejected by a Bloom filter. With an ``encoder``, shuffle write tasks avoid buffering the name strings.
    """
    if encoder:
        return encoder.decode(
            _filter_to_interval_endpoints(encoder.encode(df), intervals, widths, tasks)
        )

    def filter_endpoints(joined: DataFrame) -> DataFrame:
        flags = {
            f"is_{end}": F.expr(f"snapshot_time = {end}_snapshot_time")
            for end in ("first", "last")
        }
        return joined.withColumns(flags).filter("is_first OR is_last")

    bucketed = assign_intervals(df, widths)
    if is_small(intervals):
        endpoints = filter_endpoints(
            bucketed.join(F.broadcast(intervals), INTERVAL_KEY)
        )
        return (
            spread(endpoints, INTERVAL_KEY, tasks)
            if tasks > 1
            else endpoints.repartition(*INTERVAL_KEY)
        )
    if tasks > 1:
        endpoint_times = F.explode(
            F.array("first_snapshot_time", "last_snapshot_time")
        ).alias("snapshot_time")
        bucketed = apply_bloom_filter(
            bucketed, intervals.select("server_id", WIDTH_COLUMN, endpoint_times)
        )
    return filter_endpoints(
        repartition_and_join(bucketed, intervals, INTERVAL_KEY, tasks)
    )


def _aggregate_endpoints(
    routed: DataFrame, first_base: str, last_base: str
) -> DataFrame:
    """Aggregate to one row per counter and interval. The two SQL aggregates select the base at each endpoint."""
    return (
        routed.groupBy(
            "last_snapshot_time", "first_snapshot_time", *INTERVAL_KEY, *NAME_KEYS
        )
        .agg(
            F.expr(
                "max(IF(is_first AND NOT is_base, cntr_value, NULL)) AS value_at_first"
            ),
            F.expr(f"{first_base} AS first_base"),
            F.expr(f"{_preferred_sample_sql('is_last AND NOT is_base')} AS own"),
            F.expr(f"{last_base} AS last_base"),
        )
        .filter("own IS NOT NULL")
        .withColumn(
            "elapsed_seconds",
            boundaries_crossed(SECOND, "first_snapshot_time", "last_snapshot_time"),
        )
        .selectExpr(
            *INTERVAL_KEY,
            *(f"own.{name}" for name in NAMES),
            "own.cntr_type",
            "value_at_first",
            "~own.inverse AS value_at_last",
            """IF(first_base.precedence = own.precedence AND value_at_first IS NOT NULL, ~first_base.inverse, NULL)
                AS base_at_first""",
            f"""IF(last_base.precedence = own.precedence AND last_base.cntr_type = {BASE_TYPE}, ~last_base.inverse, NULL)
                AS base_at_last""",
            "elapsed_seconds",
            "own.is_histogram",
        )
    )


def _preferred_sample_sql(condition: str, about_rule: str = "is_histogram") -> str:
    """Build a SQL aggregate that selects a sample by rule precedence, then value descending, then name ascending.

    The value is stored as its bitwise complement (``inverse``), which reverses the sort order and cannot overflow.
    """
    fields = f"precedence, ~cntr_value AS inverse, object_name, counter_name, instance_name, cntr_type, {about_rule}"
    return f"min(IF({condition}, struct({fields}), NULL))"


def _max_base_sql(condition: str) -> str:
    """Build a SQL aggregate that selects the maximum base counter value under the rule that takes precedence."""
    return f"min(IF({condition} AND cntr_type = {BASE_TYPE}, struct(precedence, ~cntr_value AS inverse), NULL))"


def _divide_or_zero(dividend: Column, divisor: Column) -> Column:
    return F.coalesce(F.try_divide(dividend.cast("double"), divisor), F.lit(0.0))
