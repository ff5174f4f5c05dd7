"""Ad hoc SQL over a store."""

import re
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from fleetvitals.history import StoredHistory
from fleetvitals.reports import Reports
from fleetvitals.store.layout import FACT_TABLES, HEADER_TABLE, TABLES, Store


def query_store(store: Store, query: str, as_of: datetime) -> DataFrame:
    """Run a SQL query against the current state of the store's tables and the four report views.

    Relations are resolved per query, so new snapshots appear and expired ones disappear without a publish
    step. All relations see the same snapshots and exclude partially written ones. They are bound as CTEs
    scoped to this query, so queries against different stores can run concurrently in one session.
    """
    query_tokens = set(re.findall(r"\w+", query.lower()))
    relations = {
        name: load()
        for name, load in _relation_loaders(store, as_of).items()
        if name in query_tokens | {HEADER_TABLE}
    }
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in relations)
    escaped_query = (
        query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    return store.spark.sql(f"WITH {ctes} ({escaped_query}\n)", **relations)


def _relation_loaders(
    store: Store, as_of: datetime
) -> dict[str, Callable[[], DataFrame]]:
    reports = Reports(StoredHistory(store))
    return {
        **{name: store[name].read for name in TABLES if store[name].exists()},
        **{name: partial(reports.facts, name) for name in FACT_TABLES},
        HEADER_TABLE: lambda: reports.history.headers,
        **reports.views(as_of),
    }
