"""Initialise a monitoring store and update its configuration."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetvitals.concurrency import run_concurrently
from fleetvitals.history import StoredHistory
from fleetvitals.operators.catalogs import upsert_rules
from fleetvitals.operators.intervals import (
    DEFAULT_WIDTHS,
    WIDTH_COLUMN,
    resolve_report_widths,
)
from fleetvitals.operators.inventory import database_inventory, server_inventory
from fleetvitals.sources.feeds import Feeds
from fleetvitals.sources.schemas import HEADER_FEED
from fleetvitals.store.layout import HISTORY_TABLES, SETUP_TABLES, Store
from fleetvitals.store.table import Table
from fleetvitals.workspace import checkpointed


def setup_store(
    feeds: Feeds, store: Store, widths: Sequence[int] | None = None
) -> None:
    """Create the history tables, load the catalogues and record the inventories.

    Only missing tables are created and populated, so setup is idempotent and a rerun completes an interrupted
    run. ``widths`` that differ from the stored widths are rejected; see ``reconfigure_store``.
    """
    resolved_widths = resolve_report_widths(
        DEFAULT_WIDTHS if widths is None else widths
    )
    if (
        widths is not None
        and store["report_widths"].exists()
        and resolved_widths != StoredHistory(store).widths()
    ):
        raise ValueError(
            "the store is set up with other widths; reconfigure it to change them"
        )
    loaders = {
        "counter_catalog": lambda: feeds["counter_rules"],
        "wait_catalog": lambda: feeds["wait_rules"],
        "report_widths": lambda: _build_widths_df(store, resolved_widths),
        "database_list": lambda: database_inventory(feeds["master_files"]),
        "server_list": lambda: server_inventory(
            feeds[HEADER_FEED], feeds["session_samples"]
        ),
    }

    def populate_table(name: str) -> None:
        store[name].create_from(
            loaders[name]().to(StructType.fromDDL(SETUP_TABLES[name].schema))
        )

    for name in HISTORY_TABLES:
        store.ensure(name)
    run_concurrently(
        store.spark,
        (
            partial(populate_table, name)
            for name in SETUP_TABLES
            if not store[name].exists()
        ),
    )


def upsert_catalog(catalog: Table, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into a stored catalogue and return all its rules with their ``change_kind``."""
    merged_df = checkpointed(upsert_rules(catalog.read(), changes, catalog.key))
    catalog.replace(merged_df)
    return merged_df


def reconfigure_store(
    store: Store,
    counter_changes: DataFrame | None = None,
    wait_changes: DataFrame | None = None,
    widths: Sequence[int] | None = None,
) -> None:
    """Upsert rules and set the report widths of an existing store without modifying its history.

    Widths and wait rules apply to all history immediately; counter rules apply only to snapshots stored
    afterwards. All changes are validated before any is written, and the operation is idempotent.
    """
    changes = {"counter_catalog": counter_changes, "wait_catalog": wait_changes}
    updated_dfs = {
        name: checkpointed(upsert_rules(store[name].read(), rules, store[name].key))
        for name, rules in changes.items()
        if rules is not None
    }
    if widths is not None:
        updated_dfs["report_widths"] = _build_widths_df(
            store, resolve_report_widths(widths)
        )
    for name, df in updated_dfs.items():
        store[name].replace(df)


def _build_widths_df(store: Store, widths: list[int]) -> DataFrame:
    return store.spark.range(1, numPartitions=1).select(
        F.explode(F.lit(widths)).alias(WIDTH_COLUMN)
    )
