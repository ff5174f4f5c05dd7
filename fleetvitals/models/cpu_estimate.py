"""Estimate process CPU usage from performance counters.

The estimate is a fallback for missing health records. A large residual against the actual reading indicates load
that the counters do not explain.
"""

from datetime import datetime

from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetvitals.functions.clock import (
    MICROSECOND,
    MINUTE,
    elapsed_units,
    timestamp_ntz_lit,
)
from fleetvitals.functions.text import name_key, strip_service_prefix
from fleetvitals.operators.counter_rules import CUMULATIVE_TYPE
from fleetvitals.operators.gauges import is_gauge
from fleetvitals.operators.joins import broadcast_if_small
from fleetvitals.operators.sequences import with_previous_within_gap
from fleetvitals.sources.schemas import SNAPSHOT_KEY
from fleetvitals.workspace import new_scratch_path, materialize

# Fallback prediction when there is no labelled training data.
DEFAULT_CPU_PCT = 50.0

_LEVEL_PREFIX = "level:"


def estimate_cpu(
    samples: DataFrame,
    cpu_readings: DataFrame,
    train_before: datetime,
    reg_param: float = 0.3,
) -> DataFrame:
    """Fit a lasso regression on snapshots before ``train_before`` and estimate CPU for every later snapshot.

    Every gauge and cumulative counter that varies in the training period is a feature, with no limit on their number.
    """
    is_before_cutoff = F.col("snapshot_time") < timestamp_ntz_lit(train_before)
    is_training = is_before_cutoff & F.isnotnull("actual_pct")
    labels = cpu_readings.select(
        *SNAPSHOT_KEY, F.col("process_pct").alias("actual_pct")
    )
    features = materialize(_extract_features(samples), "cpu-inputs")
    examples = _to_sparse_vectors(
        _scale_features(
            features, _compute_feature_stats(features.filter(is_before_cutoff))
        ).join(labels, SNAPSHOT_KEY, "left")
    )
    train_df = examples.filter(is_training)
    scoring_df = examples.filter(~is_before_cutoff)
    if train_df.isEmpty():
        return scoring_df.select(
            *SNAPSHOT_KEY, "actual_pct", F.lit(DEFAULT_CPU_PCT).alias("predicted_pct")
        )
    model = LinearRegression(
        labelCol="actual_pct", regParam=reg_param, elasticNetParam=1.0
    ).fit(train_df)
    predicted_pct = F.greatest(F.lit(0.0), F.least(F.lit(100.0), "prediction")).alias(
        "predicted_pct"
    )
    return model.transform(scoring_df).select(
        *SNAPSHOT_KEY, "actual_pct", predicted_pct
    )


def _signal_name() -> Column:
    """Build a counter's fleet-wide name, prefixed with its type. Return null for types the model does not use."""
    type_prefix = F.when(is_gauge(), _LEVEL_PREFIX).when(
        F.col("cntr_type") == CUMULATIVE_TYPE, "total:"
    )
    return F.concat(
        type_prefix,
        strip_service_prefix(name_key("object_name")),
        F.lit("/"),
        name_key("counter_name"),
    )


def _extract_features(samples: DataFrame) -> DataFrame:
    """Return each gauge's value and each cumulative counter's log rate, per snapshot and signal.

    Each counter uses its maximum across instances, which selects the total if there is one and ignores duplicates.
    """
    current = F.col("reading")
    previous = F.col("previous.reading")
    max_reading = F.max("cntr_value").cast("double").alias("reading")
    readings = samples.groupBy(*SNAPSHOT_KEY, _signal_name().alias("signal")).agg(
        max_reading
    )
    elapsed_seconds = (
        elapsed_units(MICROSECOND, "previous.snapshot_time", "snapshot_time") / 1e6
    )
    value = F.when(F.col("signal").startswith(_LEVEL_PREFIX), current).when(
        current >= previous, F.log1p((current - previous) / elapsed_seconds)
    )
    lagged_readings = with_previous_within_gap(
        readings, ["server_id", "signal"], ["reading"], 10 * MINUTE
    )
    return lagged_readings.select(*SNAPSHOT_KEY, "signal", value.alias("value"))


def _compute_feature_stats(features: DataFrame) -> DataFrame:
    """Return the range, mean and feature index (``position``) of each non-constant signal."""
    aggregates = (
        F.min("value").alias("low"),
        F.avg("value").alias("mean"),
        F.max("value").alias("high"),
    )
    feature_stats = (
        features.dropna().groupBy("signal").agg(*aggregates).filter("low < high")
    )
    return broadcast_if_small(
        feature_stats.withColumn(
            "position", F.row_number().over(Window.orderBy("signal")) - 1
        )
    )


def _scale_features(features: DataFrame, feature_stats: DataFrame) -> DataFrame:
    """Clip and mean-normalise features into one sparse vector struct per snapshot. Missing values are mean-imputed."""
    low = F.col("low")
    mean = F.col("mean")
    high = F.col("high")
    scaled = (F.greatest(low, F.least(high, "value")) - mean) / (high - low)
    entry = F.when(
        F.isnotnull("value") & F.isnotnull("position"),
        F.struct("position", scaled.alias("value")),
    )
    entries = F.sort_array(F.collect_list(entry))
    sparse_struct = F.struct(
        F.lit(0),
        F.lit(max(feature_stats.count(), 1)),
        entries["position"],
        entries["value"],
    )
    feature_vector = sparse_struct.cast(VectorUDT.sqlType().toNullable()).alias(
        "features"
    )
    return (
        features.join(feature_stats, "signal", "left")
        .groupBy(SNAPSHOT_KEY)
        .agg(feature_vector)
    )


def _to_sparse_vectors(examples: DataFrame) -> DataFrame:
    """Convert feature structs to sparse vectors via a Parquet round trip, as no Spark expression can build them."""
    path = new_scratch_path(examples.sparkSession, "cpu-examples")
    examples.write.parquet(path)
    schema = StructType(list(examples.drop("features").schema)).add(
        "features", VectorUDT()
    )
    return examples.sparkSession.read.schema(schema).parquet(path)
