"""File system operations used by tables, for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. ``folder / "name"`` returns a subdirectory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._location()).toString()

    def make(self) -> None:
        self._file_system.mkdirs(self._location())

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names that match a glob, or an empty list if the directory is missing."""
        if not self._file_system.exists(self._location()):
            return []
        entries = self._file_system.listStatus(
            self._location(), self._hadoop("GlobFilter")(pattern)
        )
        return sorted(status.getPath().getName() for status in entries)

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        if not self._file_system.exists(self._location()):
            return 0, 0
        summary = self._file_system.getContentSummary(self._location())
        return summary.getFileCount(), summary.getLength()

    def read_note(self, name: str) -> dict:
        """Read a small JSON metadata file, returning an empty dict if it is missing."""
        json_path = self._location(f"/{name}.json")
        if not self._file_system.exists(json_path):
            return {}
        stream = self._file_system.open(json_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_file(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._file_system.create(self._location(f"/{name}"), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_note(self, name: str, content: dict) -> None:
        """Write a small JSON metadata file atomically, so readers see either the old or the new content."""
        temp_name = f".{name}-{uuid.uuid4().hex}.json"
        self.write_file(temp_name, json.dumps(content).encode())
        json_path = self._location(f"/{name}.json")
        temp_path = self._location(f"/{temp_name}")
        if not self._file_system.exists(json_path) and self._file_system.rename(
            temp_path, json_path
        ):
            return
        rename_options = self.spark.sparkContext._gateway.new_array(
            self._hadoop("Options$Rename"), 1
        )
        rename_options[0] = self._hadoop("Options$Rename").OVERWRITE
        file_context = self._hadoop("FileContext").getFileContext(
            self._file_system.getUri(), self._configuration
        )
        file_context.rename(temp_path, json_path, rename_options)

    @contextmanager
    def temporary(self, label: str) -> Iterator["Folder"]:
        """Yield a temporary subdirectory that is deleted on success and kept for recovery on failure."""
        temp_folder = OwnedFolder(self, label)
        temp_folder.make()
        yield temp_folder
        temp_folder.remove()

    @cached_property
    def _configuration(self):
        return self.spark.sparkContext._jsc.hadoopConfiguration()

    @cached_property
    def _file_system(self):
        return self._location().getFileSystem(self._configuration)

    def _location(self, suffix: str = ""):
        return self._hadoop("Path")(self.path + suffix)

    def _hadoop(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")


class OwnedFolder(Folder):
    """A uniquely named subdirectory. Only this class supports deletion, since no other run can have written to it."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._file_system.delete(self._location(), True)
