"""Fleet inventory: databases, servers, versions and settings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.text import (
    MIN_NON_LEGACY_MAJOR,
    name_key,
    version_major,
    version_minor,
)
from fleetvitals.operators.joins import filter_to_snapshots, apply_bloom_filter
from fleetvitals.operators.sequences import sessionize, with_following
from fleetvitals.partitioning import spread, tasks_for
from fleetvitals.sources.schemas import SNAPSHOT_KEY

# This hidden database exists on every server but is never listed.
RESOURCE_DATABASE = "mssqlsystemresource"


def database_inventory(master_files: DataFrame) -> DataFrame:
    """List the databases in each server's first snapshot, plus the hidden resource database."""
    first_snapshots = _first_snapshots(master_files)
    listed_dbs = (
        filter_to_snapshots(
            apply_bloom_filter(master_files, first_snapshots), first_snapshots
        )
        .select("server_id", "database_name")
        .dropna()
    )
    resource_dbs = first_snapshots.select(
        "server_id", F.lit(RESOURCE_DATABASE).alias("database_name")
    )
    return (
        listed_dbs.unionByName(resource_dbs)
        .groupBy("server_id", name_key("database_name"))
        .agg(F.min("database_name").alias("database_name"))
        .select("server_id", "database_name")
    )


def server_inventory(snapshots: DataFrame, sessions: DataFrame) -> DataFrame:
    """List each server's names with the address and port of its earliest observed collector connection."""
    name_columns = ["physical_name", "servername", "service_name"]
    collectors = snapshots.select(
        *SNAPSHOT_KEY, F.col("collector_session_id").alias("session_id"), *name_columns
    )
    session_key = [*SNAPSHOT_KEY, "session_id"]
    tasks = tasks_for(sessions)
    connected_sessions = apply_bloom_filter(
        sessions.filter(F.col("connection_id").isNotNull()),
        collectors.select(session_key),
    )
    connections = (
        spread(connected_sessions, session_key, tasks)
        .join(spread(collectors, session_key, tasks).distinct(), session_key)
        .select(
            *SNAPSHOT_KEY,
            "connection_id",
            *name_columns,
            "local_net_address",
            "local_tcp_port",
        )
    )
    return (
        filter_to_snapshots(connections, _first_snapshots(connections))
        .distinct()
        .select(
            "server_id",
            *name_columns,
            "local_net_address",
            F.col("local_tcp_port").cast("string"),
        )
    )


def server_versions(snapshots: DataFrame) -> DataFrame:
    """List each server's versions with major and minor numbers, a legacy flag, and first and last seen times."""
    major = version_major("product_version")
    return (
        snapshots.filter(F.col("product_version").isNotNull())
        .select(*SNAPSHOT_KEY, "product_version")
        .distinct()
        .groupBy("server_id", "product_version")
        .agg(
            major.alias("version_major"),
            version_minor("product_version").alias("version_minor"),
            F.coalesce(major < MIN_NON_LEGACY_MAJOR, F.lit(False)).alias("is_legacy"),
            F.min("snapshot_time").alias("first_seen"),
            F.max("snapshot_time").alias("last_seen"),
            F.count("*").alias("snapshots"),
        )
    )


def configuration_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each server's settings. ``valid_to`` is null for the current value."""
    setting_key = ["server_id", "setting_name"]
    observations = (
        snapshots.select(
            *SNAPSHOT_KEY, F.posexplode("configurations").alias("position", "entry")
        )
        .filter(F.col("entry.setting_name").isNotNull())
        .groupBy(*SNAPSHOT_KEY, name_key("entry.setting_name").alias("setting_name"))
        .agg(
            F.min_by("entry.setting_value", "position").alias("setting_value"),
            F.lit(1).alias("observations"),
        )
    )
    periods = sessionize(
        observations, setting_key, {"observations": F.sum}, same=["setting_value"]
    )
    return with_following(periods, setting_key, [], "started_at").select(
        *setting_key,
        F.col("started_at").alias("valid_from"),
        F.col("following.started_at").alias("valid_to"),
        "setting_value",
        "observations",
    )


def _first_snapshots(df: DataFrame) -> DataFrame:
    return df.groupBy("server_id").agg(F.min("snapshot_time").alias("snapshot_time"))
