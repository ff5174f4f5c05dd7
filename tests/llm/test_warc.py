import gzip
import hashlib
import random
from datetime import UTC, datetime
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo
from pyspark.sql.types import StructType

from fleetvitals.llm.page_archive import archive_pages, read_archived_payloads
from fleetvitals.llm.warc_records import encode_record, gzip_member
from fleetvitals.llm.warc_source import RECORD_SCHEMA, WarcReader, read_warc, write_warc
from fleetvitals.operators import joins
from tests.support import values

CAPTURED_AT = datetime(2020, 5, 1, tzinfo=UTC)
# A synthetic crawl that mimics third-party WARC output. One payload embeds a complete record.
EMBEDDED_RECORD = (
    b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)
CHUNKED_RESPONSE = b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nno\r\n3;x\r\n\r\n!\r\n0\r\n\r\n"
CRAWL_RECORDS = [
    b"WARC/1.0\r\nwarc-type:warcinfo\r\nContent-Type: text/plain;\r\n\tcharset=utf-8\r\n"
    b"Content-Length: 2\r\n\r\nhi\r\n\r\n",
    encode_record(
        [
            ("WARC-Type", "response"),
            ("Content-Type", "application/http; msgtype=response"),
        ],
        CHUNKED_RESPONSE,
    ),
    encode_record(
        [
            ("WARC-Type", "resource"),
            ("WARC-Target-URI", "https://example.org/" + "x" * 5000),
        ],
        EMBEDDED_RECORD,
    ),
]


def scan(spark, path, filters=(), **options) -> list[dict]:
    """Run the WARC reader in the current process and return its rows."""
    reader = WarcReader(
        StructType.fromDDL(RECORD_SCHEMA), {"path": str(path), **options}
    )
    assert not list(reader.pushFilters(list(filters)))
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"".join(CRAWL_RECORDS),
        gzip.compress(b"".join(CRAWL_RECORDS)),
        b"".join(map(gzip.compress, CRAWL_RECORDS)),
        b"".join(gzip_member(record, 6) for record in CRAWL_RECORDS),
    ],
    ids=["plain", "one_gzip_stream", "gzip_members", "sized_members"],
)
def test_reads_all_compression_layouts_and_detects_truncation(spark, tmp_path, content):
    (tmp_path / "crawl.warc").write_bytes(content)
    assert list(
        map(
            itemgetter("warc_type", "content_type", "http_status", "payload"),
            scan(spark, tmp_path),
        )
    ) == [
        ("warcinfo", "text/plain; charset=utf-8", None, b"hi"),
        ("response", "application/http; msgtype=response", 404, b"no\r\n!"),
        ("resource", None, None, EMBEDDED_RECORD),
    ]
    assert [
        row["payload"]
        for row in scan(spark, tmp_path, [EqualTo(("warc_type",), "resource")])
    ] == [EMBEDDED_RECORD]
    (tmp_path / "crawl.warc").write_bytes(content[:-30])
    with pytest.raises(ValueError, match="crawl.warc is damaged"):
        scan(spark, tmp_path)
    assert "resource" not in [
        row["warc_type"] for row in scan(spark, tmp_path, skip_damaged="true")
    ]


def test_filtered_or_pruned_payloads_are_not_decoded(spark, tmp_path):
    # The payload of the first record is corrupted on purpose, so decoding it fails.
    corrupted = bytearray(
        gzip_member(
            encode_record([("WARC-Type", "request")], random.Random(1).randbytes(9000)),
            1,
        )
    )
    corrupted[-100] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(corrupted + gzip_member(CRAWL_RECORDS[0], 1))
    assert values(
        read_warc(spark, str(tmp_path), where="warc_type = 'warcinfo'"), "payload"
    ) == [(b"hi",)]
    assert values(read_warc(spark, str(tmp_path), "warc_type string")) == [
        ("request",),
        ("warcinfo",),
    ]
    with pytest.raises(ValueError, match="damaged"):
        scan(spark, tmp_path)


def test_predicate_pushdown_matches_spark_filtering(spark, tmp_path):
    schema = "warc_type string, warc_target_uri string, page_id bigint"
    headers = [
        ("response", "a.org/x", 1),
        ("revisit", "b.org", 20),
        ("request", None, None),
    ]
    df = spark.createDataFrame(headers, schema)
    write_warc(
        df.withColumn("block", F.lit(None).cast("binary")).coalesce(1),
        str(tmp_path),
        file_bytes=1,
    )
    assert len(list(tmp_path.glob("*.warc.gz"))) == 3
    for predicate in [
        "warc_type IN ('response', 'revisit') AND page_id > 3 AND warc_target_uri LIKE '%.org'",
        "NOT (page_id <=> 1) AND warc_type LIKE 're%' AND warc_type NOT LIKE '%vis%'",
        "warc_target_uri IS NULL OR page_id = 1",
    ]:
        assert values(read_warc(spark, str(tmp_path), schema, predicate)) == values(
            df.filter(predicate)
        ), predicate

    records_df = read_warc(spark, str(tmp_path), schema, "page_id > 0")
    assert values(
        records_df.filter("page_id = 1").union(records_df.filter("page_id = 20"))
    ) == values(df.dropna())
    assert values(records_df) == values(df.dropna())


def test_small_files_share_partitions(spark, tmp_path):
    for i, size in enumerate([900, 400, 400, 100, 100]):
        (tmp_path / f"{i}.warc").write_bytes(bytes(size))
    reader = WarcReader(
        StructType.fromDDL(RECORD_SCHEMA),
        {"path": f"file:{tmp_path}", "partition_bytes": "1000"},
    )
    assert [len(partition.spans) for partition in reader.partitions()] == [1, 4]


def write_one_file(
    spark, output_dir, record_types: list[str | None], **options
) -> list[bytes]:
    """Write one record per listed type, about four per span, and return the blocks. Each block embeds a WARC record."""
    blocks = [
        random.Random(i).randbytes(1000) + EMBEDDED_RECORD
        for i in range(len(record_types))
    ]
    df = spark.createDataFrame(
        list(zip(record_types, blocks)), "warc_type string, block binary"
    )
    write_warc(df.coalesce(1), str(output_dir), span_bytes=4000, **options)
    return blocks


@pytest.mark.parametrize("level", [0, 1])
def test_splits_large_file_and_prunes_spans_by_record_type(spark, tmp_path, level):
    record_types = ["response"] * 28 + [None] * 4 + ["revisit"] * 4 + [" revisit"] * 4
    blocks = write_one_file(spark, tmp_path, record_types, compression_level=level)
    assert len(list(tmp_path.glob("attempt-*"))) == 1
    records_df = read_warc(spark, str(tmp_path), partition_bytes=5000).withColumn(
        "task", F.spark_partition_id()
    )
    payloads, partition_ids = zip(*values(records_df, "payload", "task"))
    assert sorted(payloads) == sorted(blocks) and len(set(partition_ids)) == 10

    revisit_filters = [EqualTo(("warc_type",), "revisit")]
    reader = WarcReader(StructType.fromDDL(RECORD_SCHEMA), {"path": str(tmp_path)})
    assert not list(reader.pushFilters(revisit_filters))
    assert [len(partition.spans) for partition in reader.partitions()] == [2]
    assert sorted(
        row["payload"] for row in scan(spark, tmp_path, revisit_filters)
    ) == sorted(blocks[32:])


def test_detects_truncation_at_record_boundary_and_missing_file(spark, tmp_path):
    blocks = write_one_file(spark, tmp_path, ["resource"] * 10, compression_level=0)
    [file] = tmp_path.glob("attempt-*")
    file.write_bytes(file.read_bytes()[: file.stat().st_size // 2])
    with pytest.raises(ValueError, match="fewer records"):
        scan(spark, tmp_path)
    assert [
        row["payload"] for row in scan(spark, tmp_path, skip_damaged="true")
    ] == blocks[:5]
    file.unlink()
    with pytest.raises(ValueError, match=f"{file.name} is damaged"):
        scan(spark, tmp_path)


@pytest.mark.parametrize("broadcast_bound", [100, 0])
def test_pages_round_trip_and_failed_task_output_is_ignored(
    spark, pages, tmp_path, monkeypatch, broadcast_bound
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_bound)
    large_html = "é" * 50
    small_html = "x" * 99
    long_html = EMBEDDED_RECORD.decode() * 50_000
    rows = [
        (3, "u", large_html),
        (2, "a\r\nPage-ID: 9", large_html),
        (2, None, large_html),
        (None, "u", large_html),
        (4, "u", small_html),
    ]
    rows += [
        (5, "u", small_html),
        (6, "u", None),
        (7, "u", ""),
        (8, "u", long_html),
        (9, "u", long_html),
        (9, "u", long_html),
    ]
    archive_pages(pages(rows), str(tmp_path), CAPTURED_AT)
    files = sorted(tmp_path.glob("*.warc.gz"))
    assert (
        b"".join(gzip.decompress(file.read_bytes()) for file in files).count(
            long_html.encode()
        )
        == 1
    )
    (tmp_path / f"attempt-{'0' * 32}.warc.gz").write_bytes(files[0].read_bytes()[:-5])

    def build_expected_row(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        original_id = {3: 2, 9: 8}.get(page_id)
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )

    sorted_rows = sorted(rows, key=lambda row: row[0] or 0)
    assert values(read_archived_payloads(spark, str(tmp_path))) == [
        build_expected_row(row[0], row[2]) for row in sorted_rows
    ]


def test_empty_input_produces_empty_archive(spark, pages, tmp_path):
    archive_pages(pages([]), str(tmp_path / "archive"), CAPTURED_AT)
    assert values(read_archived_payloads(spark, str(tmp_path / "archive"))) == []
