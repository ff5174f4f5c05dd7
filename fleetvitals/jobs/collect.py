"""Collection job: load raw feeds into the snapshot header table and five fact tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.concurrency import run_concurrently
from fleetvitals.functions.clock import date_of
from fleetvitals.history import FeedHistory
from fleetvitals.operators.constraints import NO_HEADER, to_quarantine_rows
from fleetvitals.operators.joins import (
    filter_to_snapshots,
    exclude_snapshots,
    apply_bloom_filter,
    tasks_for_scans,
    union_all,
)
from fleetvitals.operators.snapshots import distinct_headers
from fleetvitals.partitioning import (
    exceeds_task_capacity,
    with_min_shuffle_partitions,
    tasks_for,
)
from fleetvitals.sources.arrivals import ArrivalTracker
from fleetvitals.sources.feeds import Feeds
from fleetvitals.sources.period import Period
from fleetvitals.sources.schemas import HEADER_FEED, SNAPSHOT_KEY
from fleetvitals.store.layout import DELIVERIES_TABLE, FACT_TABLES, HEADER_TABLE, Store
from fleetvitals.store.rule_versions import RuleVersions
from fleetvitals.workspace import checkpointed

FACT_FEEDS = (
    "counter_samples",
    "ring_buffers",
    "memory_clerks",
    "file_io",
    "master_files",
    "wait_stats",
)
NO_DATABASE_NAME = "no_database_name"

# These tables get ten or more rows per snapshot, and their operators produce evenly partitioned output. A bulk load
# writes them without rebalancing, unless it spans so many dates that one file per task and date would be too small.
_LARGE_TABLES = ("perf_counters", "file_stats", "wait_stats")
_ROWS_PER_SNAPSHOT = 10
_MAX_DIRECT_DATES = 31

_ROW_COUNTS = {
    "perf_counters": "counter_rows",
    "process_memory": "memory_rows",
    "memory_clerks": "clerk_rows",
    "file_stats": "file_rows",
    "wait_stats": "wait_rows",
}


def collect_snapshots(feeds: Feeds, store: Store) -> None:
    """Incrementally load landed data into the store, quarantining facts until their header arrives.

    Headers and facts may arrive in any order and in any number of batches: a snapshot is reprocessed whenever its
    landed row count grows. Only dates with new files are read. A snapshot keeps the version of the counter
    rules that it was first stored with.
    """
    header_table = store.ensure(HEADER_TABLE)
    deliveries = store.ensure(DELIVERIES_TABLE)
    arrivals = ArrivalTracker(feeds, [HEADER_FEED, *FACT_FEEDS], deliveries.folder)
    changed_feeds = arrivals.changed_feeds()
    key_dfs = [
        changed_feeds[name].select(
            *SNAPSHOT_KEY, F.lit(name == HEADER_FEED).alias("has_header")
        )
        for name in arrivals.names
    ]
    stored_dfs = deliveries.read(changed_feeds.period), header_table.read(
        changed_feeds.period
    ).withColumn("is_stored", F.lit(True))
    changed_snapshots = checkpointed(
        _union_and_resize([*key_dfs, *stored_dfs])
        .groupBy(SNAPSHOT_KEY)
        .agg(
            F.zeroifnull(F.max("landed_rows")).alias("taken_rows"),
            F.count("has_header").alias("landed_rows"),
            F.max("has_header").alias("has_header"),
            F.max("is_stored").eqNullSafe(True).alias("is_stored"),
            F.max("rules_version").alias("rules_version"),
        )
        .filter("landed_rows > taken_rows")
    )
    _derive(changed_snapshots, feeds, store)
    deliveries.append(changed_snapshots)
    arrivals.acknowledge()


def store_snapshots(headers: DataFrame, feeds: Feeds, store: Store) -> None:
    """Load the snapshots in ``headers`` that are not yet stored, using the facts that have landed so far.

    Landed rows are counted first, so ``collect_snapshots`` reprocesses a snapshot only if more rows arrive.
    """
    new_snapshots = checkpointed(
        exclude_snapshots(
            distinct_headers(headers), store.ensure(HEADER_TABLE).read(feeds.period)
        )
    )
    pruned_feeds = feeds.during(Period.of(new_snapshots))
    keys = _union_and_resize(
        [pruned_feeds[name].select(SNAPSHOT_KEY) for name in [HEADER_FEED, *FACT_FEEDS]]
    )
    row_counts = checkpointed(
        keys.groupBy(SNAPSHOT_KEY)
        .agg(F.count("*").alias("landed_rows"))
        .join(new_snapshots, SNAPSHOT_KEY, "right")
    )
    state_columns = {
        "has_header": F.lit(True),
        "is_stored": F.lit(False),
        "rules_version": F.lit(None).cast("bigint"),
    }
    _derive(row_counts.withColumns(state_columns), feeds, store)
    store.ensure(DELIVERIES_TABLE).append(row_counts)


def _derive(changed_snapshots: DataFrame, feeds: Feeds, store: Store) -> None:
    """Reconcile the fact and quarantine tables with the landed rows of ``changed_snapshots``.

    New headers are written last and act as the commit marker that makes a snapshot visible. Rows already written
    by an interrupted run are detected and not duplicated.
    """
    versions = RuleVersions(store)
    actions = [
        partial(Period.of, changed_snapshots),
        partial(versions.in_force, feeds),
        partial(_is_bulk_load, changed_snapshots),
    ]
    actions.append(partial(tasks_for, changed_snapshots, _ROWS_PER_SNAPSHOT))
    period, current_version, is_bulk_load, num_tasks = run_concurrently(
        store.spark, actions
    )
    feeds = feeds.during(period)
    headers = changed_snapshots.filter("has_header").withColumn(
        "rules_version", F.coalesce("rules_version", F.lit(current_version))
    )

    def get_snapshot_keys(condition: str = "true") -> DataFrame:
        return headers.filter(condition).select(SNAPSHOT_KEY)

    def build_facts(name: str) -> DataFrame:
        if name == "perf_counters":
            return union_all(
                FeedHistory(
                    feeds, rules, get_snapshot_keys(f"rules_version = {version}")
                ).facts(name)
                for version, rules in versions.used_by(headers).items()
            )
        source_feeds = (
            feeds.with_gained_readings() if name == "process_memory" else feeds
        )
        return FeedHistory(source_feeds, snapshots=get_snapshot_keys()).facts(name)

    def write_facts(name: str) -> None:
        table = store.ensure(name)
        facts_df = with_min_shuffle_partitions(build_facts(name), num_tasks)
        table.widen(facts_df.schema)
        rebalance = not (is_bulk_load and name in _LARGE_TABLES)
        table.reconcile(
            facts_df, get_snapshot_keys(), period, may_empty=False, rebalance=rebalance
        )

    def write_quarantine() -> None:
        orphan_keys = changed_snapshots.filter(
            "NOT has_header AND NOT is_stored"
        ).select(SNAPSHOT_KEY)
        orphan_dfs = (
            to_quarantine_rows(
                filter_to_snapshots(
                    apply_bloom_filter(feeds[name], orphan_keys), orphan_keys
                ),
                name,
                NO_HEADER,
            )
            for name in FACT_FEEDS
        )
        missing_db_name_df = filter_to_snapshots(
            feeds["master_files"].filter("database_name IS NULL"), headers
        )
        quarantine_df = union_all(
            [
                to_quarantine_rows(
                    missing_db_name_df, "master_files", NO_DATABASE_NAME
                ),
                *orphan_dfs,
            ]
        ).distinct()
        store.ensure("snapshot_quarantine").reconcile(
            with_min_shuffle_partitions(quarantine_df, num_tasks),
            changed_snapshots.select(SNAPSHOT_KEY),
            period,
        )

    run_concurrently(
        store.spark,
        [
            *(partial(write_facts, name) for name in FACT_TABLES),
            write_quarantine,
            versions.keep,
        ],
    )
    store[HEADER_TABLE].append(headers.filter("NOT is_stored"))


def _is_bulk_load(snapshots: DataFrame) -> bool:
    dates = snapshots.select(date_of("snapshot_time")).distinct()
    return (
        exceeds_task_capacity(snapshots, _ROWS_PER_SNAPSHOT)
        and dates.count() <= _MAX_DIRECT_DATES
    )


def _union_and_resize(scans: list[DataFrame]) -> DataFrame:
    return with_min_shuffle_partitions(union_all(scans), tasks_for_scans(scans))


def summarize_snapshots(store: Store) -> DataFrame:
    """Return one row per stored snapshot with its row count in each fact table and its total wait time.

    The result already has ``with_min_shuffle_partitions`` applied.
    """
    headers = store[HEADER_TABLE].read()

    def read_tagged_facts(name: str) -> DataFrame:
        df = store[name].read()
        measures = ["wait_time_ms"] if name == "wait_stats" else []
        return df.select(*SNAPSHOT_KEY, F.lit(True).alias(_ROW_COUNTS[name]), *measures)

    return (
        _union_and_resize(
            [
                headers.withColumn("is_header", F.lit(True)),
                *map(read_tagged_facts, FACT_TABLES),
            ]
        )
        .groupBy(SNAPSHOT_KEY)
        .agg(
            *(F.count(column).alias(column) for column in _ROW_COUNTS.values()),
            F.sum("wait_time_ms").alias("wait_time_ms"),
            F.max("is_header").alias("is_header"),
        )
        .filter("is_header")
        .drop("is_header")
    )
