"""End-to-end monitoring pipeline, from raw feeds to dashboard files."""

from datetime import datetime

from fleetvitals.history import StoredHistory
from fleetvitals.jobs.collect import collect_snapshots
from fleetvitals.jobs.export import export_reports
from fleetvitals.jobs.retention import apply_retention
from fleetvitals.jobs.setup import setup_store
from fleetvitals.operators.intervals import ROLLUP_MINUTES
from fleetvitals.operators.snapshots import RETENTION_DAYS, retention_cutoff_date
from fleetvitals.reports import Reports
from fleetvitals.sources.feeds import Feeds
from fleetvitals.sources.period import Period
from fleetvitals.store.layout import Store


def run_monitor_cycle(
    feeds: Feeds,
    store: Store,
    export_location: str,
    as_of: datetime,
    retention_days: int = RETENTION_DAYS,
    rollup_minutes: int = ROLLUP_MINUTES,
) -> None:
    """Run setup, collection, retention and export. Every stage is idempotent, so an interrupted cycle can be rerun.

    Collection skips snapshots that have already expired; otherwise every cycle would reload them.
    """
    setup_store(feeds, store)
    collect_snapshots(
        feeds.during(Period.since(retention_cutoff_date(as_of, retention_days))), store
    )
    apply_retention(store, as_of, retention_days)
    export_reports(
        Reports(StoredHistory(store)), export_location, as_of, "csv", rollup_minutes
    )
