"""Streaming versions of the snapshot logger and the request sampler.

Collectors write a snapshot's header row last, so it serves as a completion marker for all of the snapshot's
feeds. Streaming the headers and batch-reading the other feeds avoids a multi-way stream-stream join, requires
no state, and handles arbitrarily late snapshots.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetvitals.jobs.collect import store_snapshots
from fleetvitals.jobs.sample import sample_requests
from fleetvitals.operators.snapshots import distinct_headers
from fleetvitals.sources.feeds import Feeds
from fleetvitals.sources.period import Period
from fleetvitals.sources.schemas import HEADER_FEED, SNAPSHOT_KEY
from fleetvitals.store.layout import FACT_TABLES, HEADER_TABLE, Store
from fleetvitals.streaming.runner import AVAILABLE_NOW, Pace


def stream_snapshots(
    feeds: Feeds, store: Store, trigger: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Store each snapshot's header and facts as it lands. Redelivered snapshots do not create duplicates."""

    def process_batch(snapshot_keys_df: DataFrame, _batch_id: int) -> None:
        store_snapshots(
            snapshot_keys_df, feeds.during(Period.of(snapshot_keys_df)), store
        )

    for table_name in [HEADER_TABLE, *FACT_TABLES]:
        store.ensure(table_name)
    return trigger.start(
        _stream_snapshot_keys(feeds, trigger),
        store.folder / "checkpoints" / "snapshots",
        process_batch,
    )


def stream_requests(
    feeds: Feeds, store: Store, trigger: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each landed snapshot's sampled requests to the request history."""

    def process_batch(snapshot_keys_df: DataFrame, _batch_id: int) -> None:
        sample_requests(
            feeds.during(Period.of(snapshot_keys_df)),
            store,
            distinct_headers(snapshot_keys_df),
        )

    store.ensure("request_history")
    return trigger.start(
        _stream_snapshot_keys(feeds, trigger),
        store.folder / "checkpoints" / "requests",
        process_batch,
    )


def _stream_snapshot_keys(feeds: Feeds, trigger: Pace) -> DataFrame:
    return feeds.stream(HEADER_FEED, trigger.files_per_batch).select(SNAPSHOT_KEY)
