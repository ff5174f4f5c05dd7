"""Delete snapshots that are older than the retention period."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.concurrency import run_concurrently
from fleetvitals.functions.clock import date_of
from fleetvitals.operators.joins import union_all
from fleetvitals.operators.snapshots import RETENTION_DAYS, retention_cutoff_date
from fleetvitals.store.layout import (
    DELIVERIES_TABLE,
    FACT_TABLES,
    HEADER_TABLE,
    HISTORY_TABLES,
    Store,
)


def apply_retention(
    store: Store, as_of: datetime, retention_days: int = RETENTION_DAYS
) -> None:
    """Delete snapshots dated more than ``retention_days`` days before ``as_of``. The request history is kept.

    Whole date partitions are dropped, so retained rows are never read or rewritten. Headers are dropped first,
    which immediately hides their fact rows. Each table is checked independently, so a rerun completes an
    interrupted run.
    """
    cutoff_date = retention_cutoff_date(as_of, retention_days)
    store[HEADER_TABLE].drop_before(cutoff_date)
    run_concurrently(
        store.spark,
        (
            partial(store[name].drop_before, cutoff_date)
            for name in [*FACT_TABLES, DELIVERIES_TABLE]
        ),
    )


def count_history_rows(store: Store) -> DataFrame:
    """Count the rows in each history table by server and date."""
    history_dfs = (
        store[name]
        .read()
        .select(
            F.lit(name).alias("table_name"),
            "server_id",
            date_of(table.dated_by).alias("snapshot_date"),
        )
        for name, table in HISTORY_TABLES.items()
    )
    return (
        union_all(history_dfs)
        .groupBy("table_name", "server_id", "snapshot_date")
        .agg(F.count("*").alias("row_count"))
    )
