"""A Spark session with the settings that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid a shuffle when data partitioned by the snapshot key is joined on a superset of that key.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Let adaptive query execution resize the partitions of cached DataFrames too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Telemetry compresses to a few bytes per row, so default splits would hold tens of millions of rows, and
    # Spark could underestimate a large feed's size and try to broadcast it.
    "spark.sql.sources.fileCompressionFactor": "10",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
    # Streaming snapshot collection checkpoints in every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A stream reuses a few hundred generated classes in every micro-batch; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. These settings affect performance on skewed data, but not results."""
    builder = SparkSession.builder.appName("fleetvitals").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
