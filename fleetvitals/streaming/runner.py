"""Start streaming queries with a processing-time or available-now trigger."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetvitals.sources.folders import Folder


@dataclass(frozen=True)
class Pace:
    """Trigger settings. ``every`` is the batch interval; if unset, the query processes available data and stops."""

    every: timedelta | None = None
    files_per_batch: int | None = None

    def writer(self, stream: DataFrame, checkpoint: Folder) -> DataStreamWriter:
        writer = stream.writeStream.option("checkpointLocation", checkpoint.path)
        if self.every is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.every.total_seconds()} seconds")

    def start(
        self,
        stream: DataFrame,
        checkpoint: Folder,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch. It must be idempotent, as a restart may replay the last batch."""
        return self.writer(stream, checkpoint).foreachBatch(process_batch).start()


AVAILABLE_NOW = Pace()
