"""File listing, commit manifests and partition planning for directories of WARC archives.

A real record can only be distinguished from one embedded in a payload by scanning from the start of the file. The
writer therefore stores each span's offset and record types in the manifest that commits its files. Readers use it to
split those files across tasks and skip spans they don't need. Files written by other tools are read without splitting.
"""

import json
import os
import re
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyarrow import fs

# Each task attempt writes uniquely named files. Readers ignore them until a completed job's manifest lists them.
_ATTEMPT_FILE_PATTERN = re.compile(r"attempt-[0-9a-f]{32}\.warc(\.gz)?")
_MANIFEST_PREFIX = "_committed-"


class Span(NamedTuple):
    """A byte range of complete records in a file. The record count and types are None when unknown."""

    path: str
    start: int
    size: int
    records: int | None = None
    types: list[str | None] | None = None


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", path))


def attempt_file_name(is_compressed: bool) -> str:
    return f"attempt-{uuid.uuid4().hex}.warc{'.gz' if is_compressed else ''}"


def commit_spans(path: str, spans: list[Span]) -> None:
    """Atomically publish spans to readers by writing a manifest. Span paths are file names relative to ``path``."""
    file_system, directory = resolve_filesystem(path)
    file_system.create_dir(directory)
    manifest_name = f"{_MANIFEST_PREFIX}{uuid.uuid4().hex}.json"
    with file_system.open_output_stream(f"{directory}/.{manifest_name}") as file:
        file.write(json.dumps(spans).encode())
    file_system.move(f"{directory}/.{manifest_name}", f"{directory}/{manifest_name}")


def list_spans(path: str) -> list[Span]:
    """List committed spans under ``path``, even if their files are missing, plus one span per external archive."""
    file_system, root = resolve_filesystem(path)
    if (root_info := file_system.get_file_info(root)).is_file:
        return [Span(root_info.path, 0, root_info.size)]
    spans = []
    for file in file_system.get_file_info(fs.FileSelector(root, recursive=True)):
        if not file.is_file or _ATTEMPT_FILE_PATTERN.fullmatch(file.base_name):
            continue
        if file.base_name.startswith(_MANIFEST_PREFIX):
            directory = file.path.removesuffix(file.base_name)
            with file_system.open_input_stream(file.path) as manifest:
                spans += [
                    Span(directory + name, *rest)
                    for name, *rest in json.loads(manifest.read())
                ]
        elif file.base_name.endswith((".warc", ".warc.gz")):
            spans.append(Span(file.path, 0, file.size))
    return spans


def pack_spans(
    spans: Iterable[Span], max_bytes: int, min_partitions: int
) -> list[list[Span]]:
    """Bin-pack spans, largest first, into one or more partitions. Only single-span partitions can exceed ``max_bytes``."""
    spans = sorted(spans, key=lambda span: (-span.size, span.path, span.start))
    capacity = min(max_bytes, sum(span.size for span in spans) / min_partitions)
    partitions, partition_bytes = [[]], 0
    for span in spans:
        if partition_bytes and partition_bytes + span.size > capacity:
            partitions.append([])
            partition_bytes = 0
        partitions[-1].append(span)
        partition_bytes += span.size
    return partitions
