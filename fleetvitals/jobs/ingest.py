"""Ingest landed files into typed tables and run data quality checks."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetvitals.concurrency import run_concurrently
from fleetvitals.functions.clock import date_of
from fleetvitals.operators.constraints import find_violations
from fleetvitals.operators.joins import union_all
from fleetvitals.operators.memory import MEMORY_IN_USE_COLUMN, REQUIRED_READINGS
from fleetvitals.sources.feeds import Feeds
from fleetvitals.sources.folders import Folder
from fleetvitals.sources.landed_text import RAW_TEXT, SOURCE_FILE, read_landed_text
from fleetvitals.sources.period import DATE_PARTITION, Period
from fleetvitals.sources.schemas import (
    COLLECTED_FEEDS,
    HEADER_FEED,
    SNAPSHOT_KEY,
    SNAPSHOT_FEEDS,
)
from fleetvitals.store.layout import Store
from fleetvitals.store.table import Table
from fleetvitals.workspace import spooled, create_write_session

QUARANTINE_TABLE = "broken_lines"


def ingest_text_feeds(
    landing_path: str, typed_feeds: Feeds, multi_line: bool = True
) -> None:
    """Append the text files in ``<landing_path>/<feed>`` to the typed feeds and quarantine malformed lines.

    The header feed is written last because its rows signal that a snapshot's other feeds are available.
    Reloading a delivery duplicates its valid rows, which every job deduplicates, and adds nothing to the
    quarantine. Compressed files such as ``.csv.gz`` are supported.
    """
    session = create_write_session(typed_feeds.spark)

    def ingest_feed(name: str) -> None:
        _write_and_quarantine_lines(
            read_landed_text(session, name, f"{landing_path}/{name}", multi_line),
            name,
            typed_feeds,
        )

    feed_names = [
        name
        for name in Folder(typed_feeds.spark, landing_path).names()
        if name in COLLECTED_FEEDS
    ]
    if not feed_names:
        raise FileNotFoundError(f"{landing_path} holds no feed")
    run_concurrently(
        typed_feeds.spark,
        (partial(ingest_feed, name) for name in feed_names if name != HEADER_FEED),
    )
    if HEADER_FEED in feed_names:
        ingest_feed(HEADER_FEED)


def read_quarantined_lines(typed_feeds: Feeds) -> DataFrame:
    """Return the quarantined lines with their feed, source file and raw text."""
    reader = typed_feeds.spark.read.schema(
        f"feed string, {SOURCE_FILE} string, {RAW_TEXT} string"
    )
    return reader.parquet(
        f"{typed_feeds.location}/{QUARANTINE_TABLE}", recursiveFileLookup=True
    )


def ingest_summary(
    typed_feeds: Feeds, feed_names: Iterable[str] = tuple(SNAPSHOT_FEEDS)
) -> DataFrame:
    """Count each feed's valid and malformed rows, and profile the valid rows' nulls, text length and time range."""

    def profile_feed(name: str) -> DataFrame:
        df = typed_feeds[name]
        string_columns = [
            field.name for field in df.schema if field.dataType == StringType()
        ]
        null_count = sum(F.col(column).isNull().cast("int") for column in df.columns)
        char_count = sum(
            (F.zeroifnull(F.length(column)) for column in string_columns), F.lit(0)
        )
        return df.agg(
            F.lit(name).alias("feed"),
            F.count("*").alias("good_rows"),
            F.zeroifnull(F.sum(null_count)).alias("null_cells"),
            F.zeroifnull(F.sum(char_count)).alias("text_chars"),
            F.min("snapshot_time").alias("first_time"),
            F.max("snapshot_time").alias("last_time"),
        )

    malformed_counts = (
        read_quarantined_lines(typed_feeds)
        .groupBy("feed")
        .agg(F.count("*").alias("bad_rows"))
    )
    return (
        union_all(map(profile_feed, feed_names))
        .join(malformed_counts, "feed", "left")
        .fillna({"bad_rows": 0})
        .select(
            "feed",
            "good_rows",
            "bad_rows",
            "null_cells",
            "text_chars",
            "first_time",
            "last_time",
        )
    )


def load_process_memory(spark: SparkSession, source_path: str, history: Table) -> None:
    """Append a Parquet dataset of process memory readings to a history table, with schema evolution.

    New columns are added to the table's schema. A dataset that lacks a required column is rejected.
    """
    readings = spark.read.option("mergeSchema", True).parquet(source_path)
    missing_columns = [
        column
        for column in [*SNAPSHOT_KEY, *REQUIRED_READINGS]
        if column not in readings.columns
    ]
    if missing_columns:
        raise ValueError(
            f"{source_path} lacks required columns: {', '.join(missing_columns)}"
        )
    readings = readings.filter(F.col(MEMORY_IN_USE_COLUMN).isNotNull())
    history.create(readings.schema).widen(readings.schema)
    history.append_new(readings.dropDuplicates(SNAPSHOT_KEY), Period.of(readings))


def check_constraints(feeds: Feeds, store: Store) -> None:
    """Write the feeds' constraint violations to the store, replacing all earlier results for the feeds' period."""
    table = store.ensure("violations")
    violations_df = find_violations(feeds)
    affected_dates = table.dates()
    if feeds.period is not None:
        affected_dates = list(filter(feeds.period.touches, affected_dates))
        violations_df = violations_df.unionByName(
            table.read_dates(affected_dates).filter(
                ~feeds.period.holds("snapshot_time")
            )
        )
    table.replace(violations_df, dates=affected_dates)


def _write_and_quarantine_lines(
    parsed_df: DataFrame, feed: str, typed_feeds: Feeds
) -> None:
    """Append valid rows to the feed and quarantine malformed lines not already quarantined from the same file."""
    is_malformed = F.isnotnull(RAW_TEXT)
    quarantine = (
        Folder(typed_feeds.spark, typed_feeds.location) / QUARANTINE_TABLE / feed
    )
    with spooled(parsed_df, "parsed") as lines:
        valid_df = lines.filter(~is_malformed).drop(RAW_TEXT, SOURCE_FILE)
        if feed in SNAPSHOT_FEEDS:
            writer = valid_df.withColumn(
                DATE_PARTITION, date_of("snapshot_time")
            ).write.partitionBy(DATE_PARTITION)
        else:
            writer = valid_df.write
        writer.save(typed_feeds.path(feed), typed_feeds.format, mode="append")

        malformed_df = lines.filter(is_malformed).select(
            F.lit(feed).alias("feed"), SOURCE_FILE, RAW_TEXT
        )
        if quarantine.names():
            malformed_df = malformed_df.exceptAll(
                typed_feeds.spark.read.schema(malformed_df.schema).parquet(
                    quarantine.path
                )
            )
        malformed_df.write.parquet(quarantine.path, mode="append")
