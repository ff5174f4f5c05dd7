"""Dictionary encoding of repeated names to reduce shuffle size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.workspace import checkpointed

# Each entry holds a few short names, so a full dictionary is tens of megabytes to broadcast.
MAX_CODES = 100_000
_CODE_COLUMN = "name_code"


class DictionaryEncoder:
    """Assign an integer code to each of the most frequent value combinations of ``columns`` in ``df``.

    Any rows can be encoded: those with an unknown combination or a null value keep their original values.
    Encoding and decoding preserve partitioning, so later aggregations can reuse a shuffle between the two.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self._names = list(columns)
        counts = df.dropna(subset=self._names).groupBy(self._names).count()
        most_frequent = counts.orderBy(F.desc("count"), *columns).limit(MAX_CODES)
        self._entries = checkpointed(
            most_frequent.select(
                *columns, F.monotonically_increasing_id().alias(_CODE_COLUMN)
            )
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the value combinations found in the dictionary with their codes."""
        fallback_columns = {
            column: F.when(F.col(_CODE_COLUMN).isNull(), F.col(column))
            for column in self._names
        }
        return df.join(F.broadcast(self._entries), self._names, "left").withColumns(
            fallback_columns
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the original values of an encoded DataFrame."""
        entries = self._entries.select(
            _CODE_COLUMN, F.struct(self._names).alias("entry")
        )
        decoded_columns = {
            column: F.coalesce(column, F.col("entry")[column]) for column in self._names
        }
        return (
            df.join(F.broadcast(entries), _CODE_COLUMN, "left")
            .withColumns(decoded_columns)
            .drop(_CODE_COLUMN, "entry")
        )
