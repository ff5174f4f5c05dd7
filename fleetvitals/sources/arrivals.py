"""Detect which date partitions of the feeds received new files since a job last ran, without reading any rows."""

from collections.abc import Sequence

from fleetvitals.sources.feeds import Feeds
from fleetvitals.sources.folders import Folder
from fleetvitals.sources.period import Period


class ArrivalTracker:
    """Compare current file counts and sizes per feed and date with the state saved in the ``memory`` folder.

    Feeds are append-only, so unchanged file statistics imply unchanged content. For a feed that is not
    partitioned by date, changes can only be detected for the feed as a whole.
    """

    def __init__(self, feeds: Feeds, feed_names: Sequence[str], memory: Folder):
        self.names = feed_names
        self._feeds = feeds
        self._memory = memory
        self._known = memory.read_note("arrivals")
        self._changed = {
            key: (day, stats)
            for name in feed_names
            for day, stats in feeds.extent(name).items()
            if self._known.get(key := f"{feeds.path(name)} {day}") != stats
        }

    def changed_feeds(self) -> Feeds:
        """Return the feeds filtered to the dates that may have new rows."""
        days = {day for day, _ in self._changed.values()}
        return (
            self._feeds
            if None in days
            else self._feeds.during(Period.of_dates(days) & self._feeds.period)
        )

    def acknowledge(self) -> None:
        """Mark the changes as processed, except those that the feeds' period does not fully cover."""
        period = self._feeds.period
        done = {
            k: stats
            for k, (day, stats) in self._changed.items()
            if period is None or day and period.covers(day)
        }
        self._memory.write_note("arrivals", self._known | done)
