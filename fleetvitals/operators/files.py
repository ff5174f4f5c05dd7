"""Database files: I/O history, latency per volume, size and growth."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.clock import MINUTE, date_of, end_of_bucket
from fleetvitals.functions.text import name_key, extract_volume
from fleetvitals.operators.joins import by_snapshot, union_all
from fleetvitals.operators.sequences import compute_deltas
from fleetvitals.operators.totals import with_fleet_total
from fleetvitals.partitioning import spread
from fleetvitals.sources.schemas import SNAPSHOT_KEY

FILE_KEY = ["server_id", "database_id", "file_id"]
FILE_READING_KEY = [*SNAPSHOT_KEY, "database_id", "file_id"]
CUMULATIVE_IO_COLUMNS = [
    "num_of_reads",
    "num_of_bytes_read",
    "io_stall_read_ms",
    "num_of_writes",
    "num_of_bytes_written",
    "io_stall_write_ms",
]


def file_stats(
    file_io: DataFrame, master_files: DataFrame, snapshots: DataFrame | None = None
) -> DataFrame:
    """Return each file's I/O totals with its names and volume, optionally filtered to ``snapshots``.

    Files without a database name are excluded.
    """
    names = F.struct(
        "database_name",
        F.col("file_name").alias("logical_file_name"),
        "type_desc",
        extract_volume("physical_name").alias("logical_disk"),
    )
    metadata = master_files.filter(F.col("database_name").isNotNull()).select(
        *FILE_READING_KEY, names.alias("names")
    )
    readings = file_io.select(
        *FILE_READING_KEY,
        F.struct(*CUMULATIVE_IO_COLUMNS, "size_on_disk_bytes").alias("totals")
    )
    # Both inputs span the full history. A union lets one shuffle by snapshot both match and deduplicate their rows.
    combined = union_all([metadata, readings]).dropna(subset=FILE_READING_KEY)
    return (
        (
            spread(combined, SNAPSHOT_KEY)
            if snapshots is None
            else by_snapshot(combined, snapshots)
        )
        .groupBy("snapshot_time", *FILE_KEY)
        .agg(
            *(
                F.first(column, ignorenulls=True).alias(column)
                for column in ("names", "totals")
            )
        )
        .filter("names IS NOT NULL AND totals IS NOT NULL")
        .select(*FILE_READING_KEY, "names.*", "totals.*")
    )


def compute_io_deltas(
    readings: DataFrame, max_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Compute each file's I/O deltas between consecutive snapshots. The readings must already be deduplicated."""
    return compute_deltas(readings, FILE_KEY, CUMULATIVE_IO_COLUMNS, max_gap)


def volume_io_latency(stats: DataFrame) -> DataFrame:
    """Compute hourly I/O counts, bytes and mean latency for each drive or network share."""
    return (
        compute_io_deltas(stats)
        .groupBy("server_id", F.col("hour").alias("report_time"), "logical_disk")
        .agg(
            F.count_distinct("database_id", "file_id").alias("files"),
            F.sum("num_of_reads").alias("read_count"),
            F.sum("num_of_bytes_read").alias("bytes_read"),
            F.sum("num_of_writes").alias("write_count"),
            F.sum("num_of_bytes_written").alias("bytes_written"),
            F.try_divide(F.sum("io_stall_read_ms"), F.sum("num_of_reads")).alias(
                "read_latency_ms"
            ),
            F.try_divide(F.sum("io_stall_write_ms"), F.sum("num_of_writes")).alias(
                "write_latency_ms"
            ),
        )
    )


def slow_read_alerts(
    file_io: DataFrame, width: timedelta = 5 * MINUTE, threshold_ms: int = 20
) -> DataFrame:
    """Find files whose mean read latency between their first and last reading in an interval exceeds ``threshold_ms``."""

    def interval_delta(column: str) -> Column:
        return F.max_by(column, "snapshot_time") - F.min_by(column, "snapshot_time")

    read_count = F.col("read_count")
    stall_ms = F.col("stall_ms")
    return (
        file_io.groupBy(
            *FILE_KEY, end_of_bucket("snapshot_time", width).alias("report_time")
        )
        .agg(
            interval_delta("num_of_reads").alias("read_count"),
            interval_delta("io_stall_read_ms").alias("stall_ms"),
        )
        .filter(
            (read_count > 0)
            & (stall_ms > F.try_multiply(read_count, F.lit(threshold_ms)))
        )
        .withColumn("read_latency_ms", stall_ms / read_count)
    )


def database_growth(stats: DataFrame) -> DataFrame:
    """Compute each database's size at its last snapshot of each day and its growth since the previous observed day."""
    database_key = ["server_id", "database_id"]
    sizes = stats.groupBy(*database_key, "snapshot_time").agg(
        F.min("database_name").alias("database_name"),
        F.count("*").alias("files"),
        F.sum("size_on_disk_bytes").alias("size_bytes"),
    )
    date_window = Window.partitionBy(database_key).orderBy("snapshot_date")
    return (
        sizes.groupBy(*database_key, date_of("snapshot_time").alias("snapshot_date"))
        .agg(
            F.max_by(
                F.struct("database_name", "files", "size_bytes"), "snapshot_time"
            ).alias("closing")
        )
        .select(*database_key, "snapshot_date", "closing.*")
        .withColumns(
            {
                "growth_bytes": F.col("size_bytes")
                - F.lag("size_bytes").over(date_window),
                "days_since_previous": F.datediff(
                    "snapshot_date", F.lag("snapshot_date").over(date_window)
                ),
            }
        )
    )


def fleet_storage_totals(stats: DataFrame) -> DataFrame:
    """Roll up storage at each server's latest snapshot to volume, server and fleet totals."""
    # Spark applies the rank limit before the shuffle, so each task shuffles only its latest snapshot per server.
    latest_first = Window.partitionBy("server_id").orderBy(F.desc("snapshot_time"))
    latest_stats = stats.withColumn("age_rank", F.rank().over(latest_first)).filter(
        F.col("age_rank") == 1
    )
    size = F.col("size_on_disk_bytes")
    level = F.element_at(
        F.lit(["volume", "server", "fleet"]), F.bit_count(F.grouping_id()) + 1
    )
    measures = {
        "files": F.count("*"),
        "database_count": F.count_distinct(F.struct("server_id", "database_id")),
        "size_bytes": F.sum(size),
        "log_bytes": F.sum(F.when(name_key("type_desc") == "log", size)),
    }
    totals = latest_stats.rollup("server_id", "logical_disk").agg(
        level.alias("total_level"),
        *(measure.alias(name) for name, measure in measures.items())
    )
    return with_fleet_total(
        totals.select("total_level", "server_id", "logical_disk", *measures),
        list(measures),
    )
