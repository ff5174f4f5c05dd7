"""Snapshot headers: feed coverage, freshness, retention, collection gaps and restart detection."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.clock import (
    MINUTE,
    boundaries_crossed,
    floor_time,
    timestamp_ntz_lit,
)
from fleetvitals.operators.joins import union_all
from fleetvitals.operators.sequences import with_previous
from fleetvitals.sources.schemas import HEADER_FEED, SNAPSHOT_KEY

LATE_AFTER = timedelta(minutes=5)
RETENTION_DAYS = 7


def distinct_headers(df: DataFrame) -> DataFrame:
    """Return the distinct snapshot keys in ``df``."""
    return df.select(SNAPSHOT_KEY).distinct()


def is_late() -> Column:
    """Check whether the collector first shipped the snapshot more than ``LATE_AFTER`` after it was taken."""
    return F.col("shipped_at") - F.col("snapshot_time") > F.lit(LATE_AFTER)


def feed_coverage(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return every snapshot found in any of the ``feeds``, listing the feeds it is missing from."""
    feed_names = sorted(feeds)
    feed_bitmasks = union_all(
        feeds[name].select(*SNAPSHOT_KEY, F.lit(1 << bit).alias("seen"))
        for bit, name in enumerate(feed_names)
    )
    has_feed = {
        name: F.getbit("seen", F.lit(bit)) == 1 for bit, name in enumerate(feed_names)
    }
    return (
        feed_bitmasks.groupBy(SNAPSHOT_KEY)
        .agg(F.bit_or("seen").alias("seen"))
        .select(
            *SNAPSHOT_KEY,
            has_feed.get(HEADER_FEED, F.lit(False)).alias("has_header"),
            F.bit_count("seen").alias("feeds_present"),
            F.concat_ws(
                ",", *(F.when(~has_feed[name], name) for name in feed_names)
            ).alias("missing_feeds"),
        )
    )


def latest_snapshots(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Return each server's latest snapshot, its age in minutes, and the total and late snapshot counts."""
    return (
        snapshots.select(*SNAPSHOT_KEY, "product_version", is_late().alias("is_late"))
        .distinct()
        .groupBy("server_id")
        .agg(
            F.max("snapshot_time").alias("latest_snapshot_time"),
            F.max_by("product_version", "snapshot_time").alias("product_version"),
            boundaries_crossed(
                MINUTE, F.max("snapshot_time"), timestamp_ntz_lit(as_of)
            ).alias("age_minutes"),
            F.count("*").alias("snapshots"),
            F.count_if("is_late").alias("late_snapshots"),
        )
    )


def retention_cutoff_date(as_of: datetime, days: int = RETENTION_DAYS) -> date:
    """Return the earliest date to retain, keeping ``days`` full calendar days plus the ``as_of`` date."""
    if days < 0:
        raise ValueError(f"retention cannot be negative: {days} days")
    return as_of.date() - timedelta(days=days)


def expired_snapshots(
    headers: DataFrame, as_of: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Return the headers older than the retention cutoff at ``as_of``."""
    cutoff = datetime.combine(retention_cutoff_date(as_of, days), datetime.min.time())
    return headers.filter(F.col("snapshot_time") < timestamp_ntz_lit(cutoff))


def collection_gaps(snapshots: DataFrame) -> DataFrame:
    """Find gaps of at least one full clock minute between a server's consecutive snapshots."""
    per_minute = snapshots.groupBy(
        "server_id", floor_time("snapshot_time", MINUTE).alias("minute")
    ).agg(
        F.min("snapshot_time").alias("first_time"),
        F.max("snapshot_time").alias("last_time"),
    )
    return (
        with_previous(per_minute, ["server_id"], ["last_time"], "minute")
        .select(
            "server_id",
            F.col("previous.last_time").alias("last_before"),
            F.col("first_time").alias("first_after"),
            (boundaries_crossed(MINUTE, "previous.minute", "minute") - 1).alias(
                "missed_minutes"
            ),
        )
        .filter(F.col("missed_minutes") > 0)
    )


def server_restarts(snapshots: DataFrame) -> DataFrame:
    """Detect restarts from decreases in the cumulative page fault count, flagging version or machine changes."""
    tracked_columns = ["page_fault_count", "product_version", "physical_name"]
    readings = (
        snapshots.filter(F.col("page_fault_count").isNotNull())
        .select(*SNAPSHOT_KEY, *tracked_columns)
        .distinct()
    )
    previous = F.col("previous")

    def has_changed(column: str) -> Column:
        return F.coalesce(F.col(column) != previous[column], F.lit(False))

    return (
        with_previous(readings, ["server_id"], tracked_columns)
        .filter(F.col("page_fault_count") < previous["page_fault_count"])
        .select(
            "server_id",
            F.col("snapshot_time").alias("detected_at"),
            previous["snapshot_time"].alias("previous_snapshot_time"),
            previous["product_version"].alias("version_before"),
            F.col("product_version").alias("version_after"),
            has_changed("product_version").alias("version_changed"),
            has_changed("physical_name").alias("machine_changed"),
        )
    )
