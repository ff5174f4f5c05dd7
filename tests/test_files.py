"""Tests for file and database I/O: round trips preserve data and malformed records are quarantined."""

import gzip
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from fleetvitals.jobs import ingest
from fleetvitals.operators.memory import REQUIRED_READINGS
from fleetvitals.sources import landed_text
from fleetvitals.sources.feeds import Feeds
from fleetvitals.sources.folders import Folder
from fleetvitals.sources.schemas import SNAPSHOT_KEY
from fleetvitals.store.table import Table
from tests import rows
from tests.support import as_arrow, at, settings, values

EDGE_CASE_NAMES = [
    "",
    None,
    " padded ",
    'a,"b"',
    '"',
    "<倉庫> & 😀",
    "back\\",
    "two\r\nlines\n",
    "null",
    "#x",
]


def read_exported_text(folder: Path, suffix: str = "csv") -> str:
    return "".join(part.read_text() for part in sorted(folder.glob(f"part-*.{suffix}")))


@pytest.mark.parametrize(
    ("multi_line", "typed_format"), [(True, "parquet"), (False, "orc")]
)
def test_malformed_lines_are_quarantined_with_raw_text(
    spark, tmp_path, multi_line, typed_format
):
    # Synthetic input files with intentionally malformed lines.
    malformed_lines = {
        "ring_buffers": [
            "#torn1",
            "1,2024-03-01T12:01:12,short",
            "1,yesterday,R,1,x",
            "1,2024-03-01T12:01:12,R,,x",
        ],
        "server_snapshots": [
            "#torn1",
            '{"server_id": 1, "snapshot_time": "2024-03-01T12',
        ],
    }
    valid_lines = {
        "ring_buffers": [
            '1,2024-03-01T12:00:12.5,"  a,""b""\\ ",1,""',
            "1,2024-03-10T02:30:00,R,2,",
        ],
        "server_snapshots": [
            '{"server_id":1,"snapshot_time":"2024-03-01T12:00:12.000001","shipped_at":"2024-03-01T12:00:13",'
            '"collector_session_id":60,"servername":""}'
        ],
    }
    for feed in valid_lines:
        header = ["server_id,snapshot_time,ring_buffer_type,ms_ticks,record_xml"] * (
            feed == "ring_buffers"
        )
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "first delivery").write_text(
            "\n".join([*header, *malformed_lines[feed], *valid_lines[feed]]) + "\n"
        )
    typed_feeds = Feeds(spark, str(tmp_path / "typed"), typed_format)
    ingest.ingest_text_feeds(str(tmp_path), typed_feeds, multi_line)

    assert values(typed_feeds["ring_buffers"]) == [
        (1, at("12:00:12.5"), '  a,"b"\\ ', 1, ""),
        (1, at("02:30:00", "2024-03-10"), "R", 2, None),
    ]
    assert values(typed_feeds["server_snapshots"], "snapshot_time", "servername") == [
        (at("12:00:12.000001"), "")
    ]
    quarantined = values(ingest.read_quarantined_lines(typed_feeds), "feed", "raw_text")
    assert len(quarantined) == 6
    assert {
        (feed, line) for feed in malformed_lines for line in malformed_lines[feed][:3]
    } < set(quarantined)


@pytest.mark.parametrize(
    "task_bytes", ["32m", "7k"], ids=["one_task", "split_over_tasks"]
)
def test_unclosed_quotes_do_not_affect_valid_rows_or_multiline_values(
    spark, tmp_path, task_bytes
):
    # Synthetic input file with two lines intentionally truncated inside a quoted field.
    texts = [f"plain {i}" for i in range(1001)]
    texts[700:705] = [
        'a,\r\n"b"\n',
        "\n",
        "long\n" * 4000,
        "1,2024-03-01T12:00:12,R,1,x\n" * 2,
        'one "line"',
    ]
    lines = [f"1,2024-03-01T12:00:12,R,{i}," for i in range(1001)]
    lines = [
        prefix + (t if "plain" in t else '"' + t.replace('"', '""') + '"')
        for prefix, t in zip(lines, texts)
    ]
    truncated = [
        '1,2024-03-01T12:00:12,R,7,"<Record id=""1',
        '1,2024-03-01T12:00:12,R,8,"',
    ]
    header = "server_id,snapshot_time,ring_buffer_type,ms_ticks,record_xml"
    (tmp_path / "ring_buffers").mkdir()
    (tmp_path / "ring_buffers" / "a.csv").write_text(
        "\r\n".join([header, truncated[0], *lines[:9], truncated[1], *lines[9:]])
    )
    typed_feeds = Feeds(spark, str(tmp_path / "typed"))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": task_bytes}):
        ingest.ingest_text_feeds(str(tmp_path), typed_feeds)
    assert values(typed_feeds["ring_buffers"], "ms_ticks", "record_xml") == list(
        enumerate(texts)
    )
    assert all(
        "snapshot_date=2024-03-01" in file
        for file in typed_feeds["ring_buffers"].inputFiles()
    )
    summary_df = ingest.ingest_summary(typed_feeds, ["ring_buffers"])
    assert values(summary_df, "good_rows", "bad_rows", "text_chars") == [
        (1001, 2, len("R".join(texts)) + 1)
    ]
    ingest.ingest_text_feeds(str(tmp_path), typed_feeds)
    assert values(ingest.read_quarantined_lines(typed_feeds), "raw_text") == [
        (line,) for line in truncated
    ]


@pytest.mark.parametrize("order", [["narrow", "wide", "narrow"], ["wide", "narrow"]])
def test_memory_history_schema_evolves_in_any_load_order(spark, tmp_path, order):
    readings = [
        rows.header("12:00:12", physical_memory_in_use_kb=1),
        rows.header(
            "12:01:12", physical_memory_in_use_kb=2, process_physical_memory_low=True
        ),
    ]
    source = as_arrow("server_snapshots", readings)
    pq.write_table(
        source[:1].select([*SNAPSHOT_KEY, *REQUIRED_READINGS]), tmp_path / "narrow"
    )
    pq.write_table(
        source[1:].select(
            [*SNAPSHOT_KEY, *REQUIRED_READINGS, "process_physical_memory_low"]
        ),
        tmp_path / "wide",
    )
    pq.write_table(
        source.select([*SNAPSHOT_KEY, *REQUIRED_READINGS[:-1]]), tmp_path / "lacking"
    )
    history = Table(
        Folder(spark, str(tmp_path / "history")), SNAPSHOT_KEY, "snapshot_time"
    )

    for name in order:
        ingest.load_process_memory(spark, str(tmp_path / name), history)
    with pytest.raises(ValueError, match="memory_utilization_percentage"):
        ingest.load_process_memory(spark, str(tmp_path / "lacking"), history)
    assert values(
        history.read(), "physical_memory_in_use_kb", "process_physical_memory_low"
    ) == [(1, None), (2, True)]


def test_only_lines_near_multiline_values_are_shuffled(spark, tmp_path):
    # Synthetic input file whose multiline value spans entire blocks of lines.
    texts = [f"plain {i}" for i in range(9000)]

    def write_and_read(file_name):
        lines = (
            f'1,2024-03-01T12:00:12,R,{i},"{text}"' for i, text in enumerate(texts)
        )
        (tmp_path / file_name).write_bytes(gzip.compress("\n".join(lines).encode()))
        return landed_text.read_landed_text(
            spark, "ring_buffers", str(tmp_path / file_name)
        )

    assert (
        "Exchange"
        not in write_and_read("plain.csv.gz")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    texts[1023] = "long\n" * 2500
    with mock.patch.object(
        landed_text, "may_broadcast", side_effect=[True, False]
    ) as mock_may_broadcast:
        for file_name in ("broadcast.csv.gz", "joined.csv.gz"):
            assert values(write_and_read(file_name), "ms_ticks", "record_xml") == list(
                enumerate(texts)
            )
            mock_may_broadcast.assert_called_with(4)
