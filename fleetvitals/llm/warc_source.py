"""The ``warc`` data source, which reads and writes web archives as tables.

Each column is a WARC header in snake case, such as ``warc_type`` or ``content_length``, typed as a string or an
integer. The exceptions are the derived columns ``path``, ``http_status`` and ``payload``. Predicates on header columns
are pushed down to the scan, which evaluates them on the headers and decodes payloads only for matching records. No
payloads are decoded if the schema has neither ``payload`` nor ``http_status``. Predicates on ``warc_type`` also prune
whole spans of records during partition planning.

Files are opened with PyArrow, so any file system that it supports and every executor can access will work.
"""

import io
import operator
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from gzip import BadGzipFile
from itertools import chain, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructType

from fleetvitals.llm.warc_files import (
    Span,
    attempt_file_name,
    commit_spans,
    list_spans,
    resolve_filesystem,
    pack_spans,
)
from fleetvitals.llm.warc_records import (
    Headers,
    encode_record,
    gzip_member,
    scan_records,
    split_http,
)
from fleetvitals.workspace import ship_library

RECORD_SCHEMA = (
    "warc_type string, warc_record_id string, warc_date string, warc_target_uri string, warc_payload_digest string, "
    "warc_refers_to string, content_type string, content_length bigint, path string, http_status int, payload binary"
)

_DERIVED_COLUMN_TYPES = {
    "path": StringType(),
    "http_status": IntegerType(),
    "payload": BinaryType(),
}
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,19}")
# Record types defined by the WARC standard, plus None for records without a type.
_RECORD_TYPES = {
    None,
    *"warcinfo response resource request metadata revisit conversion continuation".split(),
}
_HEADER_ACRONYMS = {"warc": "WARC", "id": "ID", "ip": "IP", "uri": "URI"}
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = RECORD_SCHEMA,
    where: Column | str = "true",
    **options: object,
) -> DataFrame:
    """Read records matching ``where`` from one archive, or all ``.warc`` and ``.warc.gz`` files under a directory.

    Only ``where`` is pushed down to the scan; later filters on the result are not. Spark 4.1 keeps one set of pushed
    filters per loaded Python data source, so a DataFrame filtered in two different ways would otherwise lose rows.

    Partitions target ``partition_bytes``: small files are combined, and files from ``write_warc`` are split. Missing
    headers, and non-numeric values in numeric columns, are read as null. A corrupt or missing file fails the query
    with an error naming the file, unless ``skip_damaged`` is true, in which case the records before the corruption
    and the file's other spans are kept. The result is empty if there are no files.
    """
    _register_data_source(spark)
    options = {"min_partitions": spark.sparkContext.defaultParallelism, **options}
    records = spark.read.format("warc").schema(schema).options(**options).load(path)
    # The second filter is an always-true pushdown barrier: Spark pushes no filter past a non-deterministic one.
    return records.where(where).where(F.spark_partition_id() >= 0)


def write_warc(records: DataFrame, path: str, **options: object) -> None:
    """Append one record per row to a directory. ``block`` is the content (empty if null); other columns are headers.

    Files roll over after ``file_bytes``, are splittable every ``span_bytes``, and are gzip-compressed at
    ``compression_level`` (0 disables compression). They are committed atomically when the job ends, so files left
    by failed or duplicate task attempts are never read.
    """
    _register_data_source(records.sparkSession)
    records.write.format("warc").options(**options).mode("append").save(path)


def _register_data_source(spark: SparkSession) -> None:
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever appended to; write to a new folder instead"
            )
        return WarcWriter(self.options)


@dataclass
class _SpanList(ds.InputPartition, ds.WriterCommitMessage):
    spans: list[Span]


class WarcReader(ds.DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        for field in schema:
            if field.dataType not in (
                [_DERIVED_COLUMN_TYPES[field.name]]
                if field.name in _DERIVED_COLUMN_TYPES
                else [StringType(), LongType()]
            ):
                raise ValueError(
                    f"column {field.name} cannot have the type {field.dataType.simpleString()}"
                )
        self._schema, self._options = schema, options
        self._header_columns = {
            field.name: field.dataType
            for field in schema
            if field.name not in _DERIVED_COLUMN_TYPES
        }
        self._filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterator[ds.Filter]:
        for predicate in filters:
            if _get_filter_column(predicate) in self._header_columns:
                self._filters.append(predicate)
            else:
                yield predicate

    def partitions(self) -> list[_SpanList]:
        candidate_spans = filter(self._may_match, list_spans(self._options["path"]))
        max_bytes = int(self._options.get("partition_bytes", 128 << 20))
        return list(
            map(
                _SpanList,
                pack_spans(
                    candidate_spans,
                    max_bytes,
                    int(self._options.get("min_partitions", 1)),
                ),
            )
        )

    def read(self, partition: _SpanList) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(map(self._rows_of, partition.spans)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _may_match(self, span: Span) -> bool:
        if span.types is None or self._header_columns.get("warc_type") != StringType():
            return True
        type_filters = [
            predicate
            for predicate in self._filters
            if _get_filter_column(predicate) == "warc_type"
        ]
        return any(
            all(
                _evaluate_filter(predicate, {"warc_type": record_type})
                for predicate in type_filters
            )
            for record_type in span.types
        )

    def _rows_of(self, span: Span) -> Iterator[dict]:
        try:
            with io.BufferedReader(
                resolve_filesystem(self._options["path"])[0].open_input_file(span.path),
                1 << 20,
            ) as file:
                file.seek(span.start)
                yield from self._matching_rows(file, span)
        except (
            ValueError,
            EOFError,
            zlib.error,
            BadGzipFile,
            FileNotFoundError,
        ) as error:
            if self._options.get("skip_damaged", "false").lower() != "true":
                raise ValueError(f"{span.path} is damaged: {error}") from error

    def _matching_rows(self, file: BinaryIO, span: Span) -> Iterator[dict]:
        header_readers = {
            name: _header_reader(name, data_type)
            for name, data_type in self._header_columns.items()
        }
        needs_block = not {"payload", "http_status"}.isdisjoint(self._schema.names)
        records_read = 0
        for headers, read_block in islice(scan_records(file), span.records):
            records_read += 1
            row = {
                name: read_header(headers)
                for name, read_header in header_readers.items()
            }
            if all(_evaluate_filter(predicate, row) for predicate in self._filters):
                if needs_block:
                    row["http_status"], row["payload"] = split_http(
                        headers, read_block()
                    )
                yield row | {"path": span.path}
        if records_read < (span.records or 0):
            raise EOFError("the file holds fewer records than were written")


class WarcWriter(ds.DataSourceArrowWriter):
    def __init__(self, options: dict):
        self._path = options["path"]
        self._file_bytes = int(options.get("file_bytes", 256 << 20))
        self._span_bytes = int(options.get("span_bytes", 32 << 20))
        self._level = int(options.get("compression_level", 1))

    def write(self, batches: Iterator[pa.RecordBatch]) -> _SpanList:
        file_system, output_dir = resolve_filesystem(self._path)
        file_system.create_dir(output_dir)
        records = chain.from_iterable(map(self._encoded, batches))
        spans = []
        for first_record in records:
            file_name = attempt_file_name(bool(self._level))
            with file_system.open_output_stream(
                f"{output_dir}/{file_name}", compression=None, buffer_size=1 << 20
            ) as file:
                spans += self._fill(file, file_name, chain([first_record], records))
        return _SpanList(spans)

    def commit(self, messages: list[_SpanList]) -> None:
        commit_spans(
            self._path, [span for message in messages for span in message.spans]
        )

    def _fill(
        self, file: BinaryIO, file_name: str, records: Iterator[tuple[object, bytes]]
    ) -> Iterator[Span]:
        """Write records and yield their spans until the input is exhausted or the file reaches its size limit."""
        offset = 0
        for record_type, record in records:
            span_size = file.write(record)
            record_count = 1
            record_types = {record_type}
            while span_size < min(self._span_bytes, self._file_bytes - offset) and (
                next_record := next(records, None)
            ):
                record_type, record = next_record
                span_size = span_size + file.write(record)
                record_count = record_count + 1
                record_types.add(record_type)
            yield Span(
                file_name,
                offset,
                span_size,
                record_count,
                list(record_types) if record_types <= _RECORD_TYPES else None,
            )
            offset += span_size
            if offset >= self._file_bytes:
                return

    def _encoded(self, batch: pa.RecordBatch) -> Iterator[tuple[object, bytes]]:
        """Yield each row's record type and its serialised, optionally compressed, record."""
        columns = {
            name.lower().replace("-", "_"): values
            for name, values in batch.to_pydict().items()
        }
        blocks = columns.pop("block")
        columns.pop("content_length", None)
        header_names = [
            "-".join(
                _HEADER_ACRONYMS.get(word, word.title()) for word in column.split("_")
            )
            for column in columns
        ]
        for block, *values in zip(blocks, *columns.values()):
            headers = dict(zip(header_names, values))
            record = encode_record(headers.items(), block or b"")
            yield headers.get("WARC-Type"), (
                gzip_member(record, self._level) if self._level else record
            )


def _header_reader(
    column: str, data_type: object
) -> Callable[[Headers], str | int | None]:
    header_name = column.lower().replace("_", "-")

    def read_long(headers: Headers) -> int | None:
        match = _INTEGER_PATTERN.fullmatch(headers.get(header_name, ""))
        return (
            int(match[0]) if match and -(1 << 63) <= int(match[0]) < 1 << 63 else None
        )

    return (
        read_long
        if data_type == LongType()
        else operator.methodcaller("get", header_name)
    )


def _get_filter_column(predicate: ds.Filter) -> str:
    return (
        _get_filter_column(predicate.child)
        if isinstance(predicate, ds.Not)
        else ".".join(predicate.attribute)
    )


def _evaluate_filter(predicate: ds.Filter, row: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where a comparison with null returns ``None``."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(predicate, ds.IsNull)
    if isinstance(predicate, ds.EqualNullSafe):
        return value == predicate.value
    return (
        None
        if value is None or predicate.value is None
        else _COMPARISONS[type(predicate)](value, predicate.value)
    )
