"""Helpers shared by the tests."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetvitals.session import build_session
from fleetvitals.sources.schemas import FEED_SCHEMAS
from fleetvitals.store.table import Table


def start_session(base_dir: Path) -> SparkSession:
    """Start a local SparkSession in a time zone with daylight saving; results must not depend on the time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The remaining settings only reduce the overhead of the many small jobs and files that tests create.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    spark = build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark, overrides: dict):
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def sample_data(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(time_of_day: str, day: str = "2024-03-01") -> datetime:
    return datetime.fromisoformat(f"{day} {time_of_day}")


def as_arrow(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from rows, given a feed name or a DDL schema.

    ``server_id`` and ``snapshot_time`` have defaults; other missing values are null.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(FEED_SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [{"server_id": 1, "snapshot_time": at("12:00:12"), **row} for row in rows],
        arrow_schema,
    )


def frame(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        as_arrow(schema, rows), FEED_SCHEMAS.get(schema, schema)
    )


def land(
    landing_dir: Path, feed: str, rows: list[dict] | pa.Table, partition: str = ""
) -> None:
    """Write one new Parquet file to a feed's landing directory, as a collector would."""
    target_dir = landing_dir / f"{feed}.parquet" / partition
    target_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else as_arrow(feed, rows)
    pq.write_table(table, target_dir / f"{len(list(target_dir.iterdir())):04}.parquet")


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with the feeds in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for feed in FEED_SCHEMAS:
            path = Path(data_dir) / f"{feed}.parquet"
            if path.exists():
                conn.sql(
                    f"CREATE VIEW {feed} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        rows if isinstance(rows, pa.Table) else rows.toArrow()
        for rows in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-8, atol=1e-8, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), f"{name} differs"


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(method_name: str, table_name: str, after: bool = False) -> Iterator[None]:
    """Inject a failure before or after a call to ``method_name`` on the named table, and assert the block raises it."""
    original_method = getattr(Table, method_name)

    def inject_failure(self, *args, **kwargs):
        if not self.folder.path.endswith(f"/{table_name}"):
            return original_method(self, *args, **kwargs)
        if after:
            original_method(self, *args, **kwargs)
        raise SimulatedJobFailure("stopped on purpose")

    with mock.patch.object(Table, method_name, inject_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
