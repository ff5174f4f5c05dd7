"""Active request analysis: logins, statements, durations and resource usage."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.clock import (
    MILLISECOND,
    MINUTE,
    SECOND,
    date_of,
    elapsed_units,
    end_of_bucket,
)
from fleetvitals.functions.statements import (
    END_OF_BATCH,
    extract_statement,
    fingerprint,
    preview,
    encode_utf16,
)
from fleetvitals.operators.intervals import rollup_time
from fleetvitals.operators.joins import filter_by_keys, is_small, union_all
from fleetvitals.operators.totals import top_n_with_shares
from fleetvitals.operators.wait_rules import best_category
from fleetvitals.partitioning import spread
from fleetvitals.sources.schemas import SNAPSHOT_KEY
from fleetvitals.workspace import checkpointed

LAST_SYSTEM_SESSION = 50
# Label for requests with no wait type, which are treated as running on CPU.
NOT_WAITING = "CPU"

SESSION_KEY = [*SNAPSHOT_KEY, "session_id"]
CONNECTION_KEY = [*SESSION_KEY, "connection_id"]
REQUEST_KEY = [*SESSION_KEY, "request_id"]
HISTORY_COLUMNS = [
    "server_id",
    "runtime",
    "session_id",
    "login_name",
    "host_name",
    "db_name",
    "individual_query",
    "parent_query",
    "request_status",
    "start_time",
    "wait_type",
    "program_name",
]
_STATEMENT_KEY = ["sql_handle", "statement_start_offset", "statement_end_offset"]


def is_user_session() -> Column:
    return F.col("session_id") > LAST_SYSTEM_SESSION


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Select the request key and ``columns``, and drop duplicate rows."""
    return requests.select(*REQUEST_KEY, *columns).distinct()


def get_referenced_batches(requests: DataFrame, sql_texts: DataFrame) -> DataFrame:
    """Return the distinct batch texts used by ``requests``. Most texts are unused, so filter before shuffling."""
    handles = requests.select("sql_handle").distinct()
    if is_small(handles):
        return sql_texts.join(
            F.broadcast(handles), "sql_handle", "left_semi"
        ).distinct()
    # Checkpoint to discard the sql_handle partitioning, which would stop the next join from splitting a skewed key.
    return checkpointed(sql_texts.join(handles, "sql_handle", "left_semi").distinct())


def with_statements(requests: DataFrame, batches: DataFrame) -> DataFrame:
    """Inner-join requests to ``get_referenced_batches`` output, adding the running statement and a batch preview.

    The join is skewed because a few batches account for most requests. Both inputs are plain shuffles, which lets
    adaptive query execution split a skewed handle across tasks. Texts are encoded only after the join.
    """
    end_offset = F.col("statement_end_offset")
    stop_offset = F.when(
        end_offset == END_OF_BATCH, F.length(encode_utf16(F.rtrim("batch_text")))
    ).otherwise(end_offset)
    statement = extract_statement(
        F.col("batch_bytes"), F.col("statement_start_offset"), F.col("stop")
    )
    return (
        requests.join(batches, "sql_handle")
        .withColumns({"batch_bytes": encode_utf16("batch_text"), "stop": stop_offset})
        .select(
            *requests.columns,
            statement.alias("individual_query"),
            preview("batch_text").alias("parent_query")
        )
    )


def request_statements(requests: DataFrame, sql_texts: DataFrame) -> DataFrame:
    """Return the running statement and batch preview for each sampled request with a matching batch text."""
    batches = get_referenced_batches(requests, sql_texts)
    return with_statements(
        deduplicate_requests(requests, *_STATEMENT_KEY), batches
    ).drop(*_STATEMENT_KEY)


def active_requests(
    requests: DataFrame,
    sessions: DataFrame,
    sql_texts: DataFrame,
    snapshots: DataFrame,
    master_files: DataFrame,
) -> DataFrame:
    """Return user requests with their login, database and statement, excluding the collector's own requests.

    A session can run concurrent requests. ``is_sampled`` flags the lowest request ID, which ``request_history`` keeps.
    """
    detail_columns = [
        "connection_id",
        "database_id",
        "request_status",
        "start_time",
        "wait_type",
        *_STATEMENT_KEY,
    ]
    user_requests = requests.filter(is_user_session())
    matched_requests = filter_by_keys(
        user_requests, sql_texts.select("sql_handle")
    ).select(*REQUEST_KEY, *detail_columns)
    is_first = (
        F.row_number().over(Window.partitionBy(SESSION_KEY).orderBy("request_id")) == 1
    )
    enriched = _enrich_requests(
        matched_requests, sessions, snapshots, master_files
    ).withColumn("is_sampled", is_first)
    return (
        with_statements(enriched, get_referenced_batches(user_requests, sql_texts))
        .withColumn("runtime", F.col("snapshot_time"))
        .select(*HISTORY_COLUMNS, "request_id", "is_sampled")
    )


def request_history(active: DataFrame) -> DataFrame:
    """Filter the output of ``active_requests`` to one row per snapshot and session."""
    return active.filter("is_sampled").select(HISTORY_COLUMNS)


def long_or_blocked_sessions(
    requests: DataFrame, min_age_seconds: int = 60
) -> DataFrame:
    """Return requests that have run longer than ``min_age_seconds``, are blocked, or directly block others."""
    detail_columns = [
        "start_time",
        "request_status",
        "wait_type",
        "sql_handle",
        "blocking_session_id",
    ]
    blocker = F.col("blocking_session_id")
    blocked_counts = (
        requests.filter(blocker != F.col("session_id"))
        .groupBy(*SNAPSHOT_KEY, blocker)
        .agg(F.count_distinct("session_id").alias("blocked_session_count"))
        .withColumnRenamed("blocking_session_id", "session_id")
    )
    return (
        deduplicate_requests(requests, *detail_columns)
        .join(blocked_counts, SESSION_KEY, "left")
        .fillna({"blocked_session_count": 0})
        .withColumn(
            "is_long",
            F.col("snapshot_time") - F.col("start_time")
            > F.lit(min_age_seconds * SECOND),
        )
        .filter(
            F.col("is_long")
            | blocker.isNotNull()
            | (F.col("blocked_session_count") > 0)
        )
    )


def request_lifetimes(requests: DataFrame) -> DataFrame:
    """Summarise each user request sampled more than once: duration, blocked samples and most frequent wait."""
    lifetime_key = ["server_id", "session_id", "request_id", "start_time"]
    detail_columns = ["start_time", "wait_type", "blocking_session_id", "cpu_time_ms"]
    per_wait = (
        deduplicate_requests(requests.filter(is_user_session()), *detail_columns)
        .groupBy(
            *lifetime_key, F.coalesce("wait_type", F.lit(NOT_WAITING)).alias("wait")
        )
        .agg(
            F.count("*").alias("samples"),
            F.count("blocking_session_id").alias("blocked_samples"),
            F.min("snapshot_time").alias("first_seen"),
            F.max("snapshot_time").alias("last_seen"),
            F.max("cpu_time_ms").alias("cpu_time_ms"),
        )
    )
    return (
        per_wait.groupBy(lifetime_key)
        .agg(
            F.sum("samples").alias("samples"),
            F.sum("blocked_samples").alias("blocked_samples"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            elapsed_units(MILLISECOND, "start_time", F.max("last_seen")).alias(
                "observed_ms"
            ),
            F.max("cpu_time_ms").alias("cpu_time_ms"),
            F.min(F.struct(-F.col("samples"), "wait"))["wait"].alias("main_wait"),
        )
        .filter(F.col("samples") > 1)
    )


def top_statements(history: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most frequently sampled statements per server and day."""
    daily_key = ["server_id", "sample_date"]
    statements = (
        history.filter(F.col("individual_query") != "")
        .groupBy(
            "server_id", date_of("runtime").alias("sample_date"), "individual_query"
        )
        .agg(
            F.count("*").alias("samples"),
            F.count_distinct("login_name").alias("logins"),
        )
    )
    ranked = top_n_with_shares(
        statements,
        daily_key,
        "samples",
        "individual_query",
        limit,
        "sample_rank",
        "sample_share",
    )
    return ranked.select(
        *daily_key,
        "sample_rank",
        "individual_query",
        "samples",
        "logins",
        "sample_share"
    )


def statement_fingerprints(history: DataFrame) -> DataFrame:
    """Aggregate sampled statements across the fleet by fingerprint (normalised text with literals removed)."""
    statement_counts = (
        history.filter(F.col("individual_query").isNotNull())
        .groupBy("individual_query", "server_id")
        .agg(
            F.count("*").alias("samples"), F.count("wait_type").alias("waiting_samples")
        )
    )
    return (
        statement_counts.filter(F.btrim("individual_query", F.lit(" \t\r\n")) != "")
        .groupBy(fingerprint("individual_query").alias("fingerprint"))
        .agg(
            F.sum("samples").alias("samples"),
            F.sum("waiting_samples").alias("waiting_samples"),
            F.count_distinct("individual_query").alias("variants"),
            F.count_distinct("server_id").alias("servers"),
        )
    )


def active_load_by_category(
    requests: DataFrame, snapshots: DataFrame, wait_rules: DataFrame
) -> DataFrame:
    """Compute the average number of active user requests per server, hour and wait category."""
    hourly_key = ["server_id", "report_time"]
    collectors = _collector_sessions(snapshots)
    snapshot_counts = collectors.groupBy("server_id", rollup_time("snapshot_time")).agg(
        F.count("*").alias("snapshots")
    )
    per_type = (
        deduplicate_requests(requests.filter(is_user_session()), "wait_type")
        .join(collectors, SNAPSHOT_KEY)
        .filter(F.col("session_id") != F.col("collector_session_id"))
        .groupBy("server_id", rollup_time("snapshot_time"), "wait_type")
        .count()
    )
    return (
        per_type.join(best_category(requests, wait_rules), "wait_type", "left")
        .groupBy(
            *hourly_key,
            F.coalesce("category_name", F.lit(NOT_WAITING)).alias("category_name")
        )
        .agg(F.sum("count").alias("samples"))
        .join(snapshot_counts, hourly_key)
        .select(
            *hourly_key,
            "category_name",
            "samples",
            (F.col("samples") / F.col("snapshots")).alias("average_active")
        )
    )


def load_by_program(
    requests: DataFrame, sessions: DataFrame, width: timedelta = 5 * MINUTE
) -> DataFrame:
    """Count user request samples per server, interval and client program."""
    program = F.coalesce(
        F.nullif(F.lower(F.trim("program_name")), F.lit("")), F.lit("(none)")
    )
    programs = sessions.select(
        *CONNECTION_KEY, program.alias("program_name")
    ).distinct()
    report_time = end_of_bucket("snapshot_time", width).alias("report_time")
    return (
        deduplicate_requests(
            requests.filter(is_user_session()), "connection_id", "wait_type"
        )
        .join(programs, CONNECTION_KEY)
        .groupBy("server_id", report_time, "program_name")
        .agg(
            F.count("*").alias("samples"), F.count("wait_type").alias("waiting_samples")
        )
    )


def batches_during_cpu_peaks(
    requests: DataFrame, cpu: DataFrame, peak_pct: int = 80
) -> DataFrame:
    """Return batches sampled during CPU peaks. A ``lift`` above 1 means an above-average share of peak samples."""
    is_peak = F.col("process_pct") >= peak_pct
    per_server = (
        deduplicate_requests(
            requests.filter(is_user_session() & F.col("sql_handle").isNotNull()),
            "sql_handle",
        )
        .join(cpu, SNAPSHOT_KEY)
        .groupBy("sql_handle", "server_id")
        .agg(F.count("*").alias("samples"), F.count_if(is_peak).alias("peak_samples"))
    )
    peak_share = F.try_divide(F.sum("peak_samples"), F.sum("samples"))
    return (
        per_server.groupBy("sql_handle")
        .agg(
            F.sum("samples").alias("samples"),
            F.sum("peak_samples").alias("peak_samples"),
            F.count_if(F.col("peak_samples") > 0).alias("peak_servers"),
            peak_share.alias("lift"),
        )
        .filter(F.col("peak_samples") > 0)
        .withColumn("lift", F.col("lift") / per_server.select(peak_share).scalar())
    )


def _enrich_requests(
    requests: DataFrame,
    sessions: DataFrame,
    snapshots: DataFrame,
    master_files: DataFrame,
) -> DataFrame:
    """Add login details and database name, dropping duplicates, collector requests and requests with no login.

    Joins would reshuffle the requests for each of three join keys. A union needs only one shuffle, by snapshot.
    """
    login = F.struct("login_name", "host_name", "program_name").alias("login")
    union_inputs = [
        requests.dropna(subset=CONNECTION_KEY).withColumn("is_request", F.lit(True)),
        sessions.filter(is_user_session()).select(*CONNECTION_KEY, login),
        master_files.select(*SNAPSHOT_KEY, "database_id", "database_name").dropna(),
        snapshots.select(*SNAPSHOT_KEY, "collector_session_id"),
    ]
    return (
        spread(union_all(union_inputs), SNAPSHOT_KEY)
        .withColumn(
            "collector",
            F.max("collector_session_id").over(Window.partitionBy(SNAPSHOT_KEY)),
        )
        .withColumn(
            "db_name",
            F.min("database_name").over(
                Window.partitionBy(*SNAPSHOT_KEY, "database_id")
            ),
        )
        .filter("session_id IS NOT NULL AND session_id IS DISTINCT FROM collector")
        .withColumn("login", F.max("login").over(Window.partitionBy(CONNECTION_KEY)))
        .filter("is_request AND login IS NOT NULL")
        .select(*requests.columns, "login.*", "db_name")
        .distinct()
    )


def _collector_sessions(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(*SNAPSHOT_KEY, "collector_session_id").dropDuplicates(
        SNAPSHOT_KEY
    )
