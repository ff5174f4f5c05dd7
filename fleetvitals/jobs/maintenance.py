"""Table maintenance jobs: late-data merges, incremental rollup refreshes and compaction."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fleetvitals.functions.clock import HOUR, MICROSECOND, timestamp_ntz_lit
from fleetvitals.operators.intervals import rollup_time
from fleetvitals.operators.joins import (
    filter_by_keys,
    repartition_and_join,
    exclude_snapshots,
)
from fleetvitals.operators.wait_rules import all_categories
from fleetvitals.operators.waits import (
    WAIT_SAMPLE_KEY,
    WAIT_SERIES_KEY,
    categorise_means,
    wait_means,
    deduplicate_waits,
)
from fleetvitals.partitioning import tasks_for
from fleetvitals.sources.feeds import Feeds
from fleetvitals.sources.period import Period
from fleetvitals.sources.schemas import HEADER_FEED, SNAPSHOT_KEY
from fleetvitals.store.table import Table
from fleetvitals.workspace import checkpointed

_SERVER_HOUR_KEY = ["server_id", "report_time"]


def merge_waits(history: Table, waits: DataFrame, headers: DataFrame) -> None:
    """Merge late or re-sent wait samples into the history, if their snapshot has a header.

    Samples are immutable, so the merge only inserts missing keys. No existing file is rewritten, and only the
    date partitions covered by the delivery are read.
    """
    history.append_new(
        deduplicate_waits(filter_by_keys(waits, headers.select(SNAPSHOT_KEY))),
        Period.of(waits),
    )


def refresh_wait_rollup(
    feeds: Feeds, rollup: Table, shipped_before: datetime | None = None
) -> None:
    """Incrementally refresh a stored hourly wait rollup with unprocessed snapshots.

    Only the affected server hours are recomputed, from all their samples. After the rows are written, the
    processed snapshots are recorded in the rollup's ``shipments`` table, so shipments can arrive in any
    order. Each row also records its first and last shipment time.
    """
    landed_df = feeds[HEADER_FEED].select(*SNAPSHOT_KEY, "shipped_at")
    processed_table = Table(
        rollup.folder / "shipments", SNAPSHOT_KEY, "snapshot_time"
    ).create(landed_df.schema)
    eligible_df = (
        landed_df.filter(F.col("shipped_at") < timestamp_ntz_lit(shipped_before))
        if shipped_before
        else landed_df
    )
    new_snapshots = checkpointed(
        exclude_snapshots(
            eligible_df, processed_table.read(feeds.period)
        ).dropDuplicates(SNAPSHOT_KEY)
    )
    affected_hours = new_snapshots.select(
        "server_id", rollup_time("snapshot_time")
    ).distinct()
    period = Period.of(
        affected_hours, "report_time", F.col("report_time") + F.lit(HOUR - MICROSECOND)
    )

    shipments = new_snapshots.unionByName(processed_table.read(period)).select(
        "*", rollup_time("snapshot_time")
    )
    rollup_df = _aggregate_hourly_waits(
        feeds.during(period),
        shipments.join(affected_hours, _SERVER_HOUR_KEY, "left_semi"),
    )
    rollup.create(rollup_df.schema)
    if period:
        rollup.upsert(rollup_df, period, _SERVER_HOUR_KEY)
        processed_table.append(new_snapshots)


def compact_table(table: Table) -> list[date]:
    """Compact a table's date partitions, dropping only exact duplicates, and return the compacted dates.

    Partitions with no new data since their last compaction are skipped. The new files are validated
    against the originals before replacing them.
    """
    changed_dates = table.changed_since("compacted")
    if not changed_dates:
        return []
    usage_before = list(map(table.usage, changed_dates))
    original_df = table.read_dates(changed_dates)
    num_tasks = tasks_for(original_df)
    checksum_aggs = _checksum_aggregates(original_df.columns)
    observation = Observation()

    def validate_compaction(compacted_df: DataFrame) -> None:
        expected = (
            observation.get
            if num_tasks > 1
            else original_df.distinct().agg(*checksum_aggs).first().asDict()
        )
        if compacted_df.agg(*checksum_aggs).first().asDict() != expected:
            raise RuntimeError(
                f"compacted rows differ from those in {table.folder.path}; nothing was replaced"
            )
        if list(map(table.usage, changed_dates)) != usage_before:
            raise RuntimeError(
                f"{table.folder.path} changed during compaction; nothing was replaced"
            )

    if num_tasks == 1:
        table.replace(original_df.distinct(), validate_compaction)
    else:
        # Range partitioning by time co-locates duplicates and clusters rows by date, so one shuffle covers
        # deduplication, file layout and the checksum.
        deduplicated_df = original_df.repartitionByRange(
            num_tasks, table.dated_by, "server_id"
        ).distinct()
        table.replace(
            deduplicated_df.observe(observation, *checksum_aggs),
            validate_compaction,
            rebalance=False,
        )
    table.mark("compacted", changed_dates)
    return changed_dates


def _aggregate_hourly_waits(feeds: Feeds, shipments: DataFrame) -> DataFrame:
    samples = feeds["wait_stats"]
    shipped_at_bounds = F.min("shipped_at").alias("first_shipped_at"), F.max(
        "shipped_at"
    ).alias("last_shipped_at")
    means = (
        repartition_and_join(samples, shipments, SNAPSHOT_KEY)
        .dropDuplicates(WAIT_SAMPLE_KEY)
        .groupBy(*WAIT_SERIES_KEY, "report_time")
        .agg(*wait_means(), *shipped_at_bounds)
    )
    return categorise_means(means, all_categories(samples, feeds["wait_rules"]))


def _checksum_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return the aggregates of an order-independent checksum: the row count and XORed row hashes."""
    # Spark's hash functions skip nulls, so hash each column's null flag as well.
    hash_inputs = [*columns, *map(F.isnull, columns)]
    return [
        F.count("*").alias("rows"),
        F.bit_xor(F.xxhash64(*hash_inputs)).alias("forward"),
        F.bit_xor(F.xxhash64(*reversed(hash_inputs))).alias("backward"),
    ]
