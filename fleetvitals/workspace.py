"""Intermediate storage that survives executor loss: checkpoints and scratch tables."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.sources.folders import Folder, OwnedFolder

_LIBRARY_ARCHIVE = "fleetvitals-library.zip"
# A task that writes to more partitions than this falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 64


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="fleetvitals-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once, so tasks can import it without installing it."""
    sc = spark.sparkContext
    if any(name.endswith(_LIBRARY_ARCHIVE) for name in sc.listFiles):
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "library"))
    folder.write_file(_LIBRARY_ARCHIVE, buffer.getvalue())
    sc.addPyFile((folder / _LIBRARY_ARCHIVE).qualified)


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with an independent copy of the configuration of ``spark``."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session


def create_write_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session from ``spark`` and apply ``enable_concurrent_writers`` to it."""
    session = create_isolated_session(spark)
    enable_concurrent_writers(session)
    return session


def enable_concurrent_writers(session: SparkSession) -> None:
    """Let tasks in an isolated session keep one file open per partition, to avoid sorting and spilling their rows."""
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory to truncate lineage and survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back, for results that are joined or reused.

    Unlike a checkpoint, Parquet is compressed, supports column pruning and gives the planner an accurate size.
    It also enables skew join optimization, which AQE cannot apply directly above an aggregation.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def spooled(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit. Large datasets take far less space this way than cached."""
    spark = rows.sparkSession
    folder = OwnedFolder(Folder(spark, get_shared_dir(spark)), label)
    try:
        yield _write_and_read_back(rows, folder.path)
    finally:
        folder.remove()


class IterationStateTable:
    """Materialized state of an iterative algorithm. Each write creates a new table and deletes the previous one."""

    def __init__(self, label: str):
        self._label = label
        self._folder: OwnedFolder | None = None

    def write(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        previous_folder = self._folder
        self._folder = OwnedFolder(Folder(spark, get_shared_dir(spark)), self._label)
        state_df = _write_and_read_back(rows, self._folder.path)
        if previous_folder:
            previous_folder.remove()
        return state_df


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Partitions lost with an executor are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
