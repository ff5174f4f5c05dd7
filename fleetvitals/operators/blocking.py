"""Blocking analysis: chains, head blockers, episodes and incidents."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.clock import SECOND, date_of, floor_time, time_bucket_index
from fleetvitals.operators.chains import MAX_WALKED_SESSIONS, resolve_chains
from fleetvitals.operators.components import connected_components
from fleetvitals.operators.requests import SESSION_KEY, deduplicate_requests
from fleetvitals.operators.sequences import sessionize
from fleetvitals.sources.schemas import SNAPSHOT_KEY

# Blocking that recurs within this gap counts as continuous, even if a snapshot in between is missing.
MAX_GAP = 150 * SECOND


def is_blocked_request() -> Column:
    """Return whether a request is blocked by a session other than its own."""
    return F.col("blocking_session_id") != F.col("session_id")


def blocks(requests: DataFrame, *columns: str) -> DataFrame:
    """Return the blocked request samples, deduplicated."""
    return deduplicate_requests(
        requests.filter(is_blocked_request()), "blocking_session_id", *columns
    )


def blocking_chains(
    requests: DataFrame, max_walked_sessions: int = MAX_WALKED_SESSIONS
) -> DataFrame:
    """Return each blocked session with its blocker and either its chain head or its deadlock state.

    If a session has several blocked requests, the one with the lowest request id is used.
    """
    blocker = F.min_by("blocking_session_id", "request_id").alias("blocking_session_id")
    return resolve_chains(
        requests.filter(is_blocked_request()).groupBy(SESSION_KEY).agg(blocker),
        max_walked_sessions,
    )


def head_blockers(
    chains: DataFrame, requests: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Aggregate the blocking caused by head blockers per server, day and login.

    A head blocker with no request of its own is sleeping, typically with a transaction left open.
    """
    heads = (
        chains.filter(F.col("chain_state") == "chain")
        .groupBy(*SNAPSHOT_KEY, F.col("head_session_id").alias("session_id"))
        .agg(F.count("*").alias("victims"), F.max("chain_depth").alias("depth"))
    )
    logins = (
        sessions.join(heads, SESSION_KEY, "left_semi")
        .groupBy(SESSION_KEY)
        .agg(F.min("login_name").alias("login"))
    )
    running = requests.join(heads, SESSION_KEY, "left_semi").select(
        *SESSION_KEY, F.lit(True).alias("is_running")
    )
    login = F.coalesce("login", F.lit("(unknown)")).alias("login_name")
    return (
        heads.join(logins, SESSION_KEY, "left")
        .join(running.distinct(), SESSION_KEY, "left")
        .groupBy("server_id", date_of("snapshot_time").alias("sample_date"), login)
        .agg(
            F.count("*").alias("head_samples"),
            F.count_if(F.col("is_running").isNull()).alias("sleeping_samples"),
            F.sum("victims").alias("victim_samples"),
            F.max("victims").alias("most_victims"),
            F.max("depth").alias("max_depth"),
        )
    )


def blocking_episodes(requests: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Sessionize each server's blocking into continuous periods, regardless of the sessions involved."""
    measures = {"blocked_samples": F.sum, "oldest_start_time": F.min}
    per_snapshot = (
        blocks(requests, "start_time")
        .groupBy(SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("blocked_samples"),
            F.min("start_time").alias("oldest_start_time"),
        )
    )
    return sessionize(per_snapshot, ["server_id"], measures, max_gap=max_gap)


def blocking_incidents(requests: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Group sessions into incidents, connected by blocking each other or by recurring within ``max_gap``.

    Time is split into buckets of width ``max_gap``. All samples of a session in a bucket are already connected,
    so they share one node, which keeps the graph size independent of the sampling frequency.
    """
    bucket_key = ["server_id", "slot"]
    time_bounds = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    blocking_pairs = (
        blocks(requests)
        .withColumns(
            {"first_seen": F.col("snapshot_time"), "last_seen": F.col("snapshot_time")}
        )
        .withColumn("slot", floor_time("snapshot_time", max_gap))
        .groupBy(*bucket_key, "session_id", "blocking_session_id")
        .agg(*time_bounds, F.count("*").alias("blocks"))
    )
    endpoints = F.array(
        F.struct("session_id", "blocks"),
        F.struct(
            F.col("blocking_session_id").alias("session_id"), F.lit(0).alias("blocks")
        ),
    )

    def build_node_id(session_column: str, timestamp: Column | str = "slot") -> Column:
        return F.concat_ws(
            ":", "server_id", time_bucket_index(max_gap, timestamp), session_column
        )

    nodes = (
        blocking_pairs.select(
            *bucket_key, "first_seen", "last_seen", F.inline(endpoints)
        )
        .groupBy(*bucket_key, "session_id")
        .agg(*time_bounds, F.sum("blocks").alias("blocks"))
        .withColumn("node", build_node_id("session_id"))
    )
    session_window = Window.partitionBy("server_id", "session_id").orderBy("slot")
    recurrence_edges = (
        nodes.withColumn("seen_before", F.lag("last_seen").over(session_window))
        .filter(F.col("first_seen") - F.col("seen_before") <= F.lit(max_gap))
        .select(
            *bucket_key,
            F.col("node").alias("src"),
            build_node_id("session_id", "seen_before").alias("dst")
        )
    )
    edges = (
        blocking_pairs.select(
            *bucket_key,
            build_node_id("session_id").alias("src"),
            build_node_id("blocking_session_id").alias("dst")
        )
        .unionByName(recurrence_edges)
        .repartitionByRange(*bucket_key, "src")
        .sortWithinPartitions(bucket_key)
    )
    return (
        nodes.join(connected_components(edges), "node")
        .groupBy("server_id", "component")
        .agg(
            F.min("first_seen").alias("started_at"),
            F.min(F.struct("first_seen", "session_id"))["session_id"].alias(
                "first_session_id"
            ),
            F.max("last_seen").alias("ended_at"),
            F.count_distinct("session_id").alias("sessions"),
            F.sum("blocks").alias("blocked_samples"),
        )
        .drop("component")
    )
