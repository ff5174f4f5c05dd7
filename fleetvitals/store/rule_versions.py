"""Version history of a store's counter collection rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.sources.feeds import Feeds
from fleetvitals.store.layout import Store
from fleetvitals.store.table import Table


class RuleVersions:
    """Rule sets versioned by content hash. Each snapshot header records the version used to select its counters.

    Late-arriving samples therefore use the same rules as the rest of their snapshot, even if the rules have changed.
    """

    def __init__(self, store: Store):
        self._store = store
        self._folder = store.folder / "rule_versions"
        self._current: dict[int, DataFrame] = {}

    def in_force(self, feeds: Feeds) -> int:
        """Load the rules for new snapshots and return their version.

        Uses the store's catalogue if it exists, and the landed rules otherwise.
        """
        catalog = self._store["counter_catalog"]
        rules_df = (
            catalog.read() if catalog.exists() else feeds["counter_rules"]
        ).filter("is_collected")
        content_hash = F.zeroifnull(F.bit_xor(F.xxhash64(F.to_json(F.struct("*")))))
        version = (
            rules_df.coalesce(1)
            .distinct()
            .agg(F.shiftrightunsigned(content_hash, 1))
            .first()[0]
        )
        self._current = {version: rules_df}
        return version

    def keep(self) -> None:
        """Save the current rule version if it is not already stored."""
        for version, rules_df in self._current.items():
            Table(self._folder / str(version)).create_from(rules_df)

    def used_by(self, headers_df: DataFrame) -> dict[int, DataFrame]:
        """Return the current rule set and any previous ones referenced by ``headers_df``, keyed by version."""
        previous_versions = set(map(int, self._folder.names("[0-9]*"))) - set(
            self._current
        )
        if previous_versions:
            previous_versions &= {
                version
                for (version,) in headers_df.select("rules_version")
                .distinct()
                .collect()
            }
        return self._current | {
            version: Table(self._folder / str(version)).read()
            for version in previous_versions
        }
