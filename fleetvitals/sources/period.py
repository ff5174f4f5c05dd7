"""Time ranges covered by a load, used for partition pruning and row group skipping."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.clock import HOUR, timestamp_ntz_sql, time_bucket_index
from fleetvitals.sources.folders import Folder

# Partition column for date-partitioned tables and feeds. Partitioning is optional for feeds.
DATE_PARTITION = "snapshot_date"
# Longer chains of OR predicates cost more to evaluate than they save.
MAX_SPANS = 16


def list_date_partitions(folder: Folder) -> dict[date, Folder]:
    """Return the partitions of a date-partitioned directory, keyed by date."""
    prefix = f"{DATE_PARTITION}="
    return {
        date.fromisoformat(name.removeprefix(prefix)): folder / name
        for name in folder.names(f"{prefix}*")
    }


@dataclass(frozen=True)
class Period:
    """Sorted, inclusive time ranges. A period only prunes scans; joins still determine which rows are selected."""

    spans: tuple[tuple[datetime, datetime], ...]

    @classmethod
    def between(cls, start: datetime, end: datetime) -> Self:
        return cls(((start, end),))

    @classmethod
    def since(cls, day: date) -> Self:
        return cls.between(datetime.combine(day, time.min), datetime.max)

    @classmethod
    def of_dates(cls, days: Iterable[date]) -> Self:
        return cls.covering(
            [
                (datetime.combine(day, time.min), datetime.combine(day, time.max))
                for day in days
            ]
        )

    @classmethod
    def covering(cls, spans: list[tuple[datetime, datetime]]) -> Self:
        """Merge ``spans`` into at most ``MAX_SPANS`` ranges that cover them all, closing the smallest gaps first."""
        gap_threshold = HOUR
        while True:
            merged = []
            for start, end in sorted(spans):
                if merged and start - merged[-1][1] < gap_threshold:
                    merged[-1] = merged[-1][0], max(end, merged[-1][1])
                else:
                    merged.append((start, end))
            if len(merged) <= MAX_SPANS:
                return cls(tuple(merged))
            gap_threshold *= 2

    @classmethod
    def of(
        cls,
        df: DataFrame,
        start_column: Column | str = "snapshot_time",
        end_column: Column | str | None = None,
    ) -> Self:
        """Return a period covering each row's ``start_column`` timestamp, or its range up to ``end_column`` if given.

        Only one min/max pair per hourly bucket is collected to the driver, regardless of the row count.
        """
        bounds = F.min(start_column).cast("string"), F.max(
            start_column if end_column is None else end_column
        ).cast("string")
        hourly_bounds = (
            df.groupBy(time_bucket_index(HOUR, start_column)).agg(*bounds).collect()
        )
        return cls.covering(
            [
                (datetime.fromisoformat(start), datetime.fromisoformat(end))
                for _, start, end in hourly_bounds
            ]
        )

    def __bool__(self) -> bool:
        return bool(self.spans)

    def __and__(self, other: Self | None) -> Self:
        """Return the intersection of two periods, treating None as unbounded."""
        if other is None:
            return self
        overlaps = (
            (max(a[0], b[0]), min(a[1], b[1])) for a in self.spans for b in other.spans
        )
        return type(self)(
            tuple((start, end) for start, end in overlaps if start <= end)
        )

    def covers(self, day: date) -> bool:
        whole_day = self.of_dates([day])
        return whole_day & self == whole_day

    def touches(self, day: date) -> bool:
        return any(start.date() <= day <= end.date() for start, end in self.spans)

    def holds(self, column: str) -> Column:
        """Build a range predicate on a timestamp column that can be pushed down to Parquet statistics."""
        predicates = (
            f"{column} BETWEEN {timestamp_ntz_sql(start)} AND {timestamp_ntz_sql(end)}"
            for start, end in self.spans
        )
        return F.expr(" OR ".join(predicates) or "false")
