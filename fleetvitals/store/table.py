"""A Parquet table with a declared schema and writes that can be retried after an interruption."""

import secrets
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetvitals.functions.clock import date_of
from fleetvitals.operators.joins import filter_by_keys, union_all
from fleetvitals.partitioning import spread
from fleetvitals.sources.folders import Folder
from fleetvitals.sources.period import DATE_PARTITION, Period, list_date_partitions
from fleetvitals.sources.schemas import empty_dataframe
from fleetvitals.workspace import persisted, spooled, create_write_session

# Number of shuffle keys per date. Adaptive query execution then splits or coalesces the resulting partitions.
_SERVER_BUCKETS = 16
# Target output file size when a date partition is overwritten.
_TARGET_FILE_BYTES = 64 << 20


class Table:
    """A table stored as plain Parquet under ``data/``, optionally partitioned by the date of ``dated_by``.

    The table directory also contains ``schema.json`` and, during a replace, a staged copy of the new rows.
    Concurrent writers are not supported.
    """

    def __init__(
        self, folder: Folder, key: Sequence[str] = (), dated_by: str | None = None
    ):
        self.spark = folder.spark
        self.folder = folder
        self.key = list(key)
        self.dated_by = dated_by
        self._data = folder / "data"

    def exists(self) -> bool:
        return bool(self.folder.read_note("schema"))

    @property
    def schema(self) -> StructType:
        schema_json = self.folder.read_note("schema")
        if not schema_json:
            raise FileNotFoundError(f"there is no table at {self.folder.path}")
        return StructType.fromJson(schema_json)

    def create(self, schema: StructType | str) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists():
            if self._data.names():
                raise FileExistsError(
                    f"{self._data.path} holds files that belong to no table"
                )
            self._declare(
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
        return self

    def create_from(self, df: DataFrame) -> "Table":
        """Create the table from ``df`` if it does not exist. ``exists()`` stays false until all rows are written."""
        if not self.exists():
            if self._data.names():
                df = df.exceptAll(
                    self.spark.read.schema(df.schema).parquet(self._data.path)[
                        df.columns
                    ]
                )
            self._write(self._laid_out(df), self._data, "append")
            self._declare(df.schema)
        return self

    def widen(self, schema: StructType) -> None:
        """Evolve the table schema by adding new columns from ``schema``. These columns are null for existing rows."""
        current_schema = self.schema
        new_fields = [
            field for field in schema if field.name not in current_schema.names
        ]
        if new_fields:
            self._declare(StructType(current_schema.fields + new_fields))

    def dates(self) -> list[date]:
        return sorted(self._partitions())

    def usage(self, day: date) -> tuple[int, int]:
        """Return the file count and total size in bytes of a date partition."""
        return (self._data / f"{DATE_PARTITION}={day}").usage()

    def changed_since(self, marker_name: str) -> list[date]:
        """Return the partition dates whose file count or size differs from that recorded under ``marker_name``."""
        self._finish_replacing()
        recorded_usage = self.folder.read_note(marker_name)
        return [
            day
            for day in self.dates()
            if recorded_usage.get(str(day)) != list(self.usage(day))
        ]

    def mark(self, marker_name: str, dates: Iterable[date]) -> None:
        self.folder.write_note(
            marker_name,
            self.folder.read_note(marker_name)
            | {str(day): self.usage(day) for day in dates},
        )

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the table's current rows. If ``period`` is given, prune partitions and filter rows to it."""
        if period is not None:
            return self.read_dates(filter(period.touches, self.dates())).filter(
                period.holds(self.dated_by)
            )
        if self.dated_by:
            return self._scan(self._partitions().values())
        staging_folder = self._staged()
        return self._scan(
            folder for folder in [staging_folder or self._data] if folder.names()
        )

    def read_dates(self, dates: Iterable[date]) -> DataFrame:
        partitions = self._partitions()
        return self._scan(partitions[day] for day in dates if day in partitions)

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append ``df``. Disable ``rebalance`` to skip the shuffle for bulk data that is already evenly partitioned."""
        self._finish_replacing()
        df = df.to(self.schema)
        self._write(
            self._laid_out(df) if rebalance else self._dated(df), self._data, "append"
        )

    def append_new(self, df: DataFrame, period: Period) -> None:
        """Append the rows whose key is not already in the table. Input rows must be distinct and within ``period``."""
        if not period:
            return
        if any(map(period.touches, self.dates())):
            existing_df = self.read(period)
            df = df.join(
                existing_df,
                [df[column].eqNullSafe(existing_df[column]) for column in self.key],
                "left_anti",
            )
        self.append(df)

    def upsert(self, df: DataFrame, period: Period, key_columns: Sequence[str]) -> None:
        """Upsert ``df``, replacing all existing rows that match on ``key_columns``.

        Input rows must be within ``period``; only the date partitions it overlaps are rewritten.
        """
        self._finish_replacing()
        affected_dates = list(filter(period.touches, self.dates()))
        if not affected_dates:
            self.append(df)
            return
        with persisted(df):
            retained_df = self.read_dates(affected_dates).join(
                df.select(*key_columns).distinct(), list(key_columns), "left_anti"
            )
            self.replace(retained_df.unionByName(df))

    def reconcile(
        self,
        df: DataFrame,
        keys_df: DataFrame,
        period: Period,
        may_empty: bool = True,
        rebalance: bool = True,
    ) -> None:
        """Sync the table to ``df`` for the keys in ``keys_df``, whose columns are a subset of the table's.

        Input rows must be distinct, match those keys and be within ``period``. Missing rows are appended, and a
        date partition is rewritten only if an existing row must be deleted. If ``may_empty`` is false, keys with
        no input rows keep their existing rows. See ``append`` for ``rebalance``.
        """
        if not period:
            return
        self._finish_replacing()
        affected_dates = list(filter(period.touches, self.dates()))
        if (
            not affected_dates
            or (existing_df := self._within(keys_df, period)).isEmpty()
        ):
            self.append(df, rebalance)
            return
        with ExitStack() as stack:
            source_df = stack.enter_context(spooled(df.to(self.schema), "wanted"))
            if not may_empty:
                keys_df = source_df.select(keys_df.columns).distinct()
                existing_df = self._within(keys_df, period)
            diff_df = stack.enter_context(
                spooled(
                    _symmetric_difference(source_df, existing_df, keys_df.columns),
                    "differences",
                )
            )
            stale_period = Period.of(diff_df.filter("NOT is_wanted"), self.dated_by)
            missing_df = diff_df.filter("is_wanted")
            rewrite_dates = list(filter(stale_period.touches, affected_dates))
            needs_rewrite = date_of(self.dated_by).isin(rewrite_dates)
            self.append(missing_df.filter(~needs_rewrite))
            if rewrite_dates:
                retained_df = self.read_dates(rewrite_dates).join(
                    keys_df, keys_df.columns, "left_anti"
                )
                self.replace(
                    retained_df.unionByName(source_df.filter(needs_rewrite)),
                    dates=rewrite_dates,
                )

    def replace(
        self,
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        dates: Iterable[date] = (),
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``df`` or listed in ``dates``, or the whole table if unpartitioned.

        ``df`` may be derived from the table itself. It is fully staged and passed to ``validate`` before
        anything is overwritten. If the job is interrupted after that, readers see the staged rows and the next
        write completes the overwrite. See ``append`` for ``rebalance``.
        """
        self._finish_replacing()
        if not validate and not self._data.names():
            self.append(df, rebalance)
            return
        df = df.to(self.schema)
        with self.folder.temporary("staged") as staging_folder:
            self._write(
                self._laid_out(df) if rebalance else self._dated(df),
                staging_folder,
                "append",
            )
            if validate:
                validate(self._scan([staging_folder]))
            dates_to_truncate = sorted(
                map(str, set(dates) - set(list_date_partitions(staging_folder)))
            )
            self.folder.write_note(
                "replacing",
                {
                    "from": staging_folder.path.rpartition("/")[2],
                    "emptied": dates_to_truncate,
                },
            )
            self._finish_replacing()

    def drop_before(self, cutoff_date: date) -> None:
        """Truncate all partitions before ``cutoff_date`` without reading or rewriting the others."""
        self._finish_replacing()
        self._empty([day for day in self.dates() if day < cutoff_date])

    def _within(self, keys_df: DataFrame, period: Period) -> DataFrame:
        return filter_by_keys(self.read(period), keys_df).to(self.schema)

    def _empty(self, dates: Sequence[date]) -> None:
        """Truncate date partitions by temporarily registering the data as a table and overwriting them with no rows.

        This works around Parquet's lack of ``DELETE``. A separate session isolates the two required config overrides.
        """
        if not dates:
            return
        schema = self.schema
        table_name = f"fleetvitals_{uuid.uuid4().hex}"
        session = self.spark.newSession()
        session.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
        session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        session.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}, {DATE_PARTITION} date) USING parquet "
            f"PARTITIONED BY ({DATE_PARTITION}) LOCATION :location",
            {"location": self._data.qualified},
        )
        try:
            empty_query = f"SELECT {', '.join(['NULL'] * len(schema))} WHERE false"
            for day in dates:
                session.sql(
                    f"INSERT OVERWRITE {table_name} PARTITION ({DATE_PARTITION} = '{day}') {empty_query}"
                )
        finally:
            session.sql(f"DROP TABLE {table_name}")

    def _declare(self, schema: StructType) -> None:
        self._data.make()
        self.folder.write_note("schema", schema.toNullable().jsonValue())

    def _staged(self) -> Folder | None:
        folder_name = self.folder.read_note("replacing").get("from")
        return self.folder / folder_name if folder_name else None

    def _emptied(self) -> list[date]:
        return list(
            map(
                date.fromisoformat,
                self.folder.read_note("replacing").get("emptied", []),
            )
        )

    def _finish_replacing(self) -> None:
        if staging_folder := self._staged():
            self._write(
                self._dated(self._in_large_files(staging_folder)),
                self._data,
                "overwrite",
            )
            self._empty(self._emptied())
            self.folder.write_note("replacing", {})

    def _in_large_files(self, staging_folder: Folder) -> DataFrame:
        """Read the staged rows, coalescing each date partition to the target file size without a shuffle or sort."""
        partitions = list_date_partitions(staging_folder).values()
        if not partitions:
            return self._scan([staging_folder])
        session = create_write_session(self.spark)
        # Spark would otherwise merge dates that have one partition each into a single task.
        session.conf.set("spark.sql.unionOutputPartitioning", "false")
        reader = session.read.schema(self.schema).option("recursiveFileLookup", True)
        return union_all(
            reader.parquet(partition.path).coalesce(
                partition.usage()[1] // _TARGET_FILE_BYTES + 1
            )
            for partition in partitions
        )

    def _partitions(self) -> dict[date, Folder]:
        partitions = list_date_partitions(self._data)
        if staging_folder := self._staged():
            dates_to_truncate = self._emptied()
            partitions = {
                day: folder
                for day, folder in partitions.items()
                if day not in dates_to_truncate
            }
            partitions |= list_date_partitions(staging_folder)
        return partitions

    def _scan(self, folders: Iterable[Folder]) -> DataFrame:
        paths = [folder.path for folder in folders]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _dated(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(DATE_PARTITION, date_of(self.dated_by))
            if self.dated_by
            else df
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance for evenly sized files: large date partitions are split across tasks and small ones share a task."""
        if not self.dated_by:
            return df.hint("rebalance")
        bucketed_df = self._dated(df).withColumn(
            "server_bucket", F.pmod(F.hash("server_id"), F.lit(_SERVER_BUCKETS))
        )
        rebalanced_df = bucketed_df.hint(
            "rebalance", DATE_PARTITION, "server_bucket"
        ).drop("server_bucket")
        return rebalanced_df.sortWithinPartitions(DATE_PARTITION, self.dated_by)

    def _write(self, df: DataFrame, folder: Folder, mode: str) -> None:
        options = {
            "partitionOverwriteMode": "dynamic",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
            # With Hadoop's default attempt ID, this write would also commit task files left by a killed write.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        writer = df.write.mode(mode).options(**options)
        (writer.partitionBy(DATE_PARTITION) if self.dated_by else writer).parquet(
            folder.path
        )


def _symmetric_difference(
    source_df: DataFrame, existing_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows found in only one input, using a single shuffle by key. ``is_wanted`` flags source-only rows."""
    combined_df = source_df.withColumn("side", F.lit(True)).unionByName(
        existing_df.withColumn("side", F.lit(False))
    )
    return (
        spread(combined_df, key_columns)
        .groupBy(source_df.columns)
        .agg(F.max("side").alias("is_wanted"), (~F.min("side")).alias("is_stored"))
        .filter("is_wanted <> is_stored")
        .drop("is_stored")
    )
