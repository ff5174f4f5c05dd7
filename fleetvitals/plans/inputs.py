"""Shared inputs and temporary storage for the predefined queries."""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession

from fleetvitals.history import FeedHistory
from fleetvitals.operators.counter_rules import select_rules_with_bases
from fleetvitals.reports import Reports
from fleetvitals.sources.feeds import Feeds
from fleetvitals.sources.folders import Folder
from fleetvitals.store.layout import Store
from fleetvitals.workspace import new_scratch_path


def build_reports_from_feeds(
    spark: SparkSession,
    data_dir: str,
    widths: Sequence[int] | None = None,
    wanted_rules: Column | None = None,
) -> Reports:
    """Build reports directly from the feeds, bypassing the store. ``wanted_rules`` optionally filters the counters."""
    feeds = Feeds(spark, data_dir)
    rules = (
        None
        if wanted_rules is None
        else select_rules_with_bases(feeds["counter_rules"], wanted_rules)
    )
    return Reports(FeedHistory(feeds, rules), widths)


def create_temp_folder(spark: SparkSession, label: str) -> Folder:
    """Return a new folder in the session's shared scratch directory."""
    return Folder(spark, new_scratch_path(spark, label))


def create_temp_store(spark: SparkSession) -> Store:
    """Return an empty store in the session's shared scratch directory."""
    return Store(spark, new_scratch_path(spark, "store"))
