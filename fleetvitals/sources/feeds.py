"""Batch and streaming readers for the feeds in a landing directory, using their declared schemas."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructField, StructType

from fleetvitals.sources.folders import Folder
from fleetvitals.sources.period import DATE_PARTITION, Period, list_date_partitions
from fleetvitals.sources.schemas import (
    FEED_SCHEMAS,
    HEADER_FEED,
    SNAPSHOT_FEEDS,
    empty_dataframe,
)


@dataclass(frozen=True)
class Feeds(Mapping[str, DataFrame]):
    """A landing directory that contains each feed as a file or subdirectory named ``<feed>.<format>``.

    ``feeds["wait_stats"]`` reads the data landed so far with the declared schema. The format must be typed, such
    as Parquet or ORC; convert text files with ``fleetvitals.jobs.ingest`` first. Large feeds should be partitioned
    into ``snapshot_date=...`` subdirectories so that ``period`` can prune partitions before files are listed.
    """

    spark: SparkSession
    location: str
    format: str = "parquet"
    period: Period | None = None
    gained_readings: tuple[StructField, ...] = ()

    def __getitem__(self, name: str) -> DataFrame:
        schema = StructType.fromDDL(FEED_SCHEMAS[name])
        if name == HEADER_FEED:
            schema = StructType([*schema, *self.gained_readings])
        paths = self._paths(name)
        df = (
            self._reader().schema(schema).load(paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )
        filter_by_period = self.period is not None and name in SNAPSHOT_FEEDS
        return df.filter(self.period.holds("snapshot_time")) if filter_by_period else df

    def __iter__(self) -> Iterator[str]:
        return iter(FEED_SCHEMAS)

    def __len__(self) -> int:
        return len(FEED_SCHEMAS)

    def path(self, name: str) -> str:
        return f"{self.location}/{name}.{self.format}"

    def during(self, period: Period) -> "Feeds":
        """Return a copy that restricts scans of the snapshot feeds to ``period``."""
        return replace(self, period=period)

    def with_gained_readings(self) -> "Feeds":
        """Return feeds that also read the header's undeclared columns (process memory metrics from newer versions)."""
        header_df = replace(self, gained_readings=())[HEADER_FEED]
        if not header_df.inputFiles():
            return self
        merged_schema = (
            self._reader()
            .option("mergeSchema", True)
            .load(self._paths(HEADER_FEED))
            .schema
        )
        return replace(
            self,
            gained_readings=tuple(
                field for field in merged_schema if field.name not in header_df.columns
            ),
        )

    def extent(self, name: str) -> dict[date | None, list[int]]:
        """Return ``[file count, bytes]`` for each date partition of the feed that overlaps the period.

        If the feed has unpartitioned data, the key None holds the totals for the whole feed.
        """
        partitions, unpartitioned = self._parts(name)
        usage_by_date = {
            day: list(folder.usage()) for day, folder in partitions.items()
        }
        return usage_by_date | (
            {None: list(Folder(self.spark, self.path(name)).usage())}
            if unpartitioned
            else {}
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the feed as a stream that picks up new files as they land."""
        reader = self.spark.readStream.schema(FEED_SCHEMAS[name]).format(self.format)
        reader = reader.option("recursiveFileLookup", True)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a plain path to be a directory, whereas a glob can also match a single file.
        return reader.load(f"{self.location}/{{{name}.{self.format}}}")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.format).option("recursiveFileLookup", True)

    def _paths(self, name: str) -> list[str]:
        if self.period is None or name not in SNAPSHOT_FEEDS:
            return [self.path(name)]
        partitions, unpartitioned = self._parts(name)
        return [folder.path for folder in [*partitions.values(), *unpartitioned]]

    def _parts(self, name: str) -> tuple[dict[date, Folder], list[Folder]]:
        """Return the feed's date partitions that overlap the period, and its unpartitioned paths."""
        feed_folder = Folder(self.spark, self.path(name))
        if not (partitions := list_date_partitions(feed_folder)):
            return {}, [feed_folder]
        unpartitioned = [
            feed_folder / entry
            for entry in feed_folder.names()
            if not entry.startswith((DATE_PARTITION, "_", "."))
        ]
        return {
            day: partitions[day]
            for day in partitions
            if self.period is None or self.period.touches(day)
        }, unpartitioned
