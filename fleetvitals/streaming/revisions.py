"""A merge-on-read result table, to which each micro-batch appends only its changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetvitals.sources.folders import Folder
from fleetvitals.sources.period import Period
from fleetvitals.store.table import Table

_METADATA_SCHEMA = "batch_id bigint, written_at timestamp, is_row boolean"


class RevisedTable:
    """A table of rows grouped by a (server, time) key. The latest revision of a key supersedes all earlier ones."""

    def __init__(self, folder: Folder, time: str):
        self.unit = ["server_id", time]
        self.table = Table(folder, dated_by=time)

    def create(self, schema: StructType) -> "RevisedTable":
        self.table.create(
            StructType(schema.fields + StructType.fromDDL(_METADATA_SCHEMA).fields)
        )
        return self

    def revise(
        self, affected_keys: DataFrame, updates: DataFrame, batch_id: int
    ) -> None:
        """Replace the rows of each key in ``updates``, and delete the remaining ``affected_keys`` using tombstones."""
        revision = updates.withColumn("is_row", F.lit(True)).unionByName(
            affected_keys.select(*self.unit, F.lit(False).alias("is_row")),
            allowMissingColumns=True,
        )
        self.table.append(
            revision.withColumns(
                {"batch_id": F.lit(batch_id), "written_at": F.current_timestamp()}
            )
        )

    def read(
        self, period: Period | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as they were before batch ``before_batch`` started."""
        revisions = self.table.read(period)
        if before_batch is not None:
            revisions = revisions.filter(F.col("batch_id") < before_batch)
        return (
            self._newest(revisions)
            .filter("is_row")
            .drop("batch_id", "written_at", "is_row")
        )

    def fold(self, before_batch: int) -> None:
        """Drop revisions superseded before ``before_batch``, in date partitions changed since the last compaction."""
        changed_dates = self.table.changed_since("folded")
        if changed_dates:
            revisions = self.table.read_dates(changed_dates)
            is_committed = F.col("batch_id") < before_batch
            self.table.replace(
                self._newest(revisions.filter(is_committed)).union(
                    revisions.filter(~is_committed)
                )
            )
            self.table.mark("folded", changed_dates)

    def _newest(self, revisions: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(self.unit).orderBy(
            F.desc("batch_id"), F.desc("written_at")
        )
        return (
            revisions.withColumn("age", F.rank().over(latest_first))
            .filter(F.col("age") == 1)
            .drop("age")
        )
