"""Validate the raw feeds against the store's unique key, not-null and header constraints."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.text import name_key
from fleetvitals.operators.counter_rules import NAMES
from fleetvitals.operators.joins import union_all
from fleetvitals.sources.schemas import HEADER_FEED, SNAPSHOT_KEY

DUPLICATE_KEY = "duplicate_key"
NULL_REQUIRED = "null_required"
NO_HEADER = "no_header"


@dataclass(frozen=True)
class Constraints:
    """A feed's unique key within a snapshot, its non-nullable columns, and whether its rows require a header."""

    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    needs_header: bool = True


FEED_CONSTRAINTS = {
    HEADER_FEED: Constraints(key=()),
    "counter_samples": Constraints(key=tuple(NAMES), required=("instance_name",)),
    "wait_stats": Constraints(key=("wait_type",)),
    "memory_clerks": Constraints(key=("clerk_address",)),
    "file_io": Constraints(key=("database_id", "file_id")),
    "master_files": Constraints(
        key=("database_id", "file_id"), required=("database_name",)
    ),
    "request_samples": Constraints(key=("session_id",), needs_header=False),
}


def row_to_json(df: DataFrame) -> Column:
    """Serialize each row to JSON so that all feeds can share one quarantine table."""
    options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.to_json(F.struct(*df.columns), options).alias("record")


def to_quarantine_rows(df: DataFrame, feed: str, reason: str) -> DataFrame:
    """Convert ``df`` to the schema of the store's quarantine table."""
    return df.select(
        F.lit(feed).alias("feed"),
        *SNAPSHOT_KEY,
        F.lit(reason).alias("reason"),
        row_to_json(df),
    )


def find_violations(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per distinct invalid record and ``violation``, with the number of violating copies."""
    feed_snapshot_key = ["feed", *SNAPSHOT_KEY]
    headers = (
        feeds[HEADER_FEED]
        .select(*SNAPSHOT_KEY, F.lit(True).alias("has_header"))
        .distinct()
    )
    record_count = F.col("count")
    is_first = (
        F.row_number().over(
            Window.partitionBy(*feed_snapshot_key, "key").orderBy("record")
        )
        == 1
    )
    violation_counts = F.create_map(
        F.lit(DUPLICATE_KEY),
        record_count - is_first.cast("int"),
        F.lit(NULL_REQUIRED),
        F.when(F.col("lacks_value"), record_count),
        F.lit(NO_HEADER),
        F.when(F.col("lacks_header"), record_count),
    )
    return (
        union_all(
            _find_candidate_violations(feed, feeds[feed], headers)
            for feed in FEED_CONSTRAINTS
        )
        .groupBy(*feed_snapshot_key, "key", "record", "lacks_value", "lacks_header")
        .count()
        .withColumn("offences", violation_counts)
        .select(
            *feed_snapshot_key,
            "record",
            F.explode("offences").alias("violation", "row_count"),
        )
        .filter(F.col("row_count") > 0)
    )


def count_violations(violations: DataFrame) -> DataFrame:
    return violations.groupBy("feed", "server_id", "violation").agg(
        F.sum("row_count").alias("row_count")
    )


def _find_candidate_violations(
    feed: str, df: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return the rows of a feed that may violate a constraint.

    Most rows are valid, so duplicates are first detected on key hashes. Only snapshots with a duplicate
    hash are then compared in full.
    """
    constraints = FEED_CONSTRAINTS[feed]
    dtypes = dict(df.dtypes)
    key_columns = (
        name_key(column).alias(column) if dtypes[column] == "string" else column
        for column in constraints.key
    )
    key = F.struct("server_id", *key_columns)
    key_counts = df.groupBy(*SNAPSHOT_KEY, F.xxhash64(key)).count()
    snapshots_with_duplicates = (
        key_counts.filter("count > 1")
        .selectExpr(*SNAPSHOT_KEY, "true AS has_repeats")
        .distinct()
    )
    missing_value_sql = (
        " OR ".join(f"{column} IS NULL" for column in constraints.required) or "false"
    )
    missing_header_sql = "has_header IS NULL" if constraints.needs_header else "false"
    return (
        df.join(snapshots_with_duplicates, SNAPSHOT_KEY, "left")
        .join(headers, SNAPSHOT_KEY, "left")
        .selectExpr(
            "*",
            f"'{feed}' AS feed",
            f"{missing_value_sql} AS lacks_value",
            f"{missing_header_sql} AS lacks_header",
        )
        .filter("has_repeats OR lacks_value OR lacks_header")
        .select(
            "feed",
            *SNAPSHOT_KEY,
            F.to_json(key).alias("key"),
            row_to_json(df),
            "lacks_value",
            "lacks_header",
        )
    )
