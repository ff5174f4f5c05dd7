"""Test that table writes never lose or duplicate rows, even when interrupted."""

import shutil
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from fleetvitals.jobs.maintenance import compact_table
from fleetvitals.sources.folders import Folder
from fleetvitals.sources.period import Period
from fleetvitals.store.table import Table
from tests.support import SimulatedJobFailure, at, values

SCHEMA = "server_id bigint, snapshot_time timestamp_ntz, name string"


@pytest.fixture
def table(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "a table"))
    return Table(
        folder, ["server_id", "snapshot_time", "name"], "snapshot_time"
    ).create(SCHEMA)


@pytest.fixture
def on_days(frame):
    def build_df(*entries):
        rows = [
            {"snapshot_time": at("12:00:00", f"2024-03-0{day}"), "name": name}
            for day, name in entries
        ]
        return frame(SCHEMA, rows)

    return build_df


def list_partition_files(table: Table, day: int | str = "*") -> set[Path]:
    return set(
        Path(table.folder.path).glob(f"data/snapshot_date=2024-03-0{day}/*.parquet")
    )


def test_create_rejects_directory_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "data").mkdir()
    (tmp_path / "data" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        Table(Folder(spark, str(tmp_path))).create(SCHEMA)


def test_append_new_skips_existing_keys_including_nulls(table, on_days):
    for batch_df in (
        on_days((1, "a"), (1, None)),
        on_days((1, "a"), (1, None), (1, "b"), (2, "a")),
    ):
        table.append_new(batch_df, Period.of(batch_df))
    assert values(table.read(), "name") == [(None,), ("a",), ("a",), ("b",)]


def test_append_does_not_commit_orphaned_task_files(table, on_days):
    table.append(on_days((1, "a")))
    orphan_dir = Path(
        table.folder.path,
        "data/_temporary/0/task_20240301_0001_m_000000/snapshot_date=2024-03-01",
    )
    orphan_dir.mkdir(parents=True)
    shutil.copy(
        list_partition_files(table).pop(), orphan_dir / "part-00000-killed.parquet"
    )
    table.append(on_days((1, "b")))
    assert values(table.read(), "name") == [("a",), ("b",)]


def test_read_prunes_partitions_outside_period(table, on_days):
    table.append(on_days((1, "a"), (2, "b"), (3, "c")))
    pruned_df = table.read(Period.of(on_days((1, ""), (3, ""))))
    assert values(pruned_df, "name") == [("a",), ("c",)]
    assert len(pruned_df.inputFiles()) == 2


@pytest.mark.parametrize("overwrite_mode", ["static", "dynamic"])
def test_drop_before_deletes_only_expired_partition_files(
    spark, table, on_days, overwrite_mode
):
    table.append(on_days((1, "a"), (2, "b"), (3, "c")))
    retained_files = list_partition_files(table, 3)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", overwrite_mode)
    try:
        table.drop_before(date(2024, 3, 3))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert list_partition_files(table) == retained_files
    assert table.dates() == [date(2024, 3, 3)]


def test_compaction_merges_files_and_skips_unchanged_partitions(table, on_days):
    for _ in range(3):
        table.append(on_days((1, "a"), (1, "a "), (1, None), (2, "b")))
    assert compact_table(table) == [date(2024, 3, 1), date(2024, 3, 2)]
    assert len(list_partition_files(table)) == 2
    assert compact_table(table) == []

    table.append(on_days((2, "b"), (2, "c")))
    assert compact_table(table) == [date(2024, 3, 2)]
    assert values(table.read(), "name") == [(None,), ("a",), ("a ",), ("b",), ("c",)]
    assert not list(Path(table.folder.path).glob("staged-*"))


def test_compaction_keeps_original_files_if_output_is_missing_rows(table, on_days):
    table.append(on_days((1, "a"), (1, "b")))
    original_files = list_partition_files(table)
    original_replace = table.replace
    with mock.patch.object(
        table,
        "replace",
        lambda df, confirm: original_replace(df.filter("name = 'a'"), confirm),
    ):
        with pytest.raises(RuntimeError, match="nothing was replaced"):
            compact_table(table)
    assert list_partition_files(table) == original_files


def test_interrupted_overwrite_stays_readable_and_completes_on_next_write(
    table, on_days
):
    table.append(on_days((1, "a"), (1, "a"), (2, "b")))
    original_write = table._write

    def fail_during_overwrite(df, folder, mode):
        if mode == "overwrite":
            shutil.rmtree(list_partition_files(table, 1).pop().parent)
            raise SimulatedJobFailure
        original_write(df, folder, mode)

    with mock.patch.object(table, "_write", fail_during_overwrite), pytest.raises(
        SimulatedJobFailure
    ):
        compact_table(table)
    assert values(table.read(), "name") == [("a",), ("b",)]
    table.append(on_days((1, "c")))
    assert values(table.spark.read.parquet(f"{table.folder.path}/data"), "name") == [
        ("a",),
        ("b",),
        ("c",),
    ]
