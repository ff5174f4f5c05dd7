"""Sample active requests to record which statement each session was running at each snapshot."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.concurrency import run_concurrently
from fleetvitals.operators.constraints import to_quarantine_rows
from fleetvitals.operators.joins import filter_to_snapshots
from fleetvitals.operators.requests import active_requests, request_history
from fleetvitals.sources.feeds import Feeds
from fleetvitals.sources.period import Period
from fleetvitals.sources.schemas import HEADER_FEED
from fleetvitals.store.layout import Store
from fleetvitals.workspace import persisted

ADDITIONAL_REQUEST_REASON = "further_request_of_session"


def read_landed_requests(feeds: Feeds, snapshots: DataFrame | None = None) -> DataFrame:
    """Return the active requests in the feeds, optionally filtered to ``snapshots``."""

    def read_feed(name: str) -> DataFrame:
        return (
            feeds[name]
            if snapshots is None
            else filter_to_snapshots(feeds[name], snapshots)
        )

    return active_requests(
        read_feed("request_samples"),
        read_feed("session_samples"),
        feeds["sql_texts"],
        read_feed(HEADER_FEED),
        read_feed("master_files"),
    )


def sample_requests(
    feeds: Feeds, store: Store, snapshots: DataFrame | None = None
) -> None:
    """Append new sampled requests to the history, optionally filtered to ``snapshots``.

    The history holds one request per session and snapshot. A session's additional requests are quarantined.
    """
    history = store.ensure("request_history")
    quarantine = store.ensure("request_quarantine")
    with persisted(read_landed_requests(feeds, snapshots)) as active_df:
        period = Period.of(active_df, "runtime")
        additional_df = (
            active_df.filter(~F.col("is_sampled"))
            .drop("is_sampled")
            .withColumnRenamed("runtime", "snapshot_time")
        )
        writes = {
            history: request_history(active_df),
            quarantine: to_quarantine_rows(
                additional_df, "request_samples", ADDITIONAL_REQUEST_REASON
            ),
        }
        run_concurrently(
            store.spark,
            (partial(table.append_new, df, period) for table, df in writes.items()),
        )
