"""Build a sample fleet plus a copy with the most extreme edge cases the feed schemas allow.

The edge-case values are synthetic. Rows that share a key remain exact duplicates.
"""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fleetvitals.sources.schemas import FEED_SCHEMAS, SNAPSHOT_FEEDS
from tests import rows
from tests.support import land

AFFIXES = [
    "  x ",
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "<&>",
    "😀É倉",
    "null",
    "it's",
    "%_",
    "\t",
    "PREEMPTIVE",
]
TEXTS = ["", " ", "CPU", *AFFIXES]


def _limits(*values) -> list[dict]:
    return [
        {"setting_name": "MAX server memory (MB) ", "setting_value": value}
        for value in values
    ]


EDGE_CASE_VALUES = {
    "server_snapshots": {
        "product_version": [
            None,
            "",
            "10.5",
            "010.0.1.1",
            "9.",
            ".1",
            "1.2.3.4.5",
            "000000009.1.1.1",
            "10.0.1.1\n",
        ],
        "physical_name": [None, *TEXTS],
        "configurations": [
            None,
            [],
            [None],
            _limits("0", "5"),
            _limits(" 0012 "),
            _limits(None),
        ],
        "physical_memory_kb": [None, 0, -5000],
        "physical_memory_in_use_kb": [None, 0, -3000, 2**45],
        "locked_page_allocations_kb": [None, -1025],
        "page_fault_count": [None, 2**62, -7],
        "memory_utilization_percentage": [None, 2**31 - 1, -3],
    },
    "counter_samples": {
        "cntr_value": [0, -5, 2**40, -(2**40)],
        "cntr_type": [0, 65792, 1073939712, 1073874176],
    },
    "ring_buffers": {"record_xml": [None, "<systemhealth>", *TEXTS]},
    "memory_clerks": {
        "clerk_type": ["other", "memoryclerk_sqlbufferpool ", *TEXTS],
        "pages_kb": [None, -9, 2**50],
    },
    "master_files": {
        "database_name": [None, "MSSQLsystemresource ", *TEXTS],
        "physical_name": ["\\\\", "\\" * 5, "é:\\x", " \\\\a\\b\\", *TEXTS],
        "type_desc": ["log ", ""],
    },
    "file_io": {
        "num_of_reads": [0, -1, 2**50],
        "io_stall_read_ms": [0, 2**55],
        "size_on_disk_bytes": [0, 2**50],
    },
    "wait_stats": {
        "wait_time_ms": [0, -9, 2**55],
        "max_wait_time_ms": [2**63 - 1, -(2**62)],
    },
    "session_samples": {
        "login_name": ["(unknown)", *TEXTS],
        "program_name": [None, "(none)", *TEXTS],
    },
    "request_samples": {
        "sql_handle": [None, "unknown", *TEXTS],
        "statement_start_offset": [None, -1, -2, 1, 7, 10**6],
        "statement_end_offset": [None, -1, -2, -3, 0, 5, 10**6],
        "wait_type": [None, *TEXTS],
        "blocking_session_id": [None, -2, 51, 52, 53, 2**40],
        "connection_id": [None, ""],
        "start_time": [datetime(1900, 1, 1), datetime(2030, 1, 1, 0, 0, 0, 999)],
    },
}
EDGE_CASE_NAME_COLUMNS = {
    "counter_samples": ["object_name", "instance_name"],
    "wait_stats": ["wait_type"],
}
EXTRA_ROWS = {
    "sql_texts": [{"sql_handle": text, "batch_text": text * 80} for text in TEXTS] * 2,
    "wait_rules": [
        rows.wait_rule("%\\", "Back"),
        rows.wait_rule("%E_", 'a,"b"'),
        rows.wait_rule("_", ""),
    ],
}


def land_edge_case_fleet(sample_dir: str, landing_dir: Path) -> None:
    """Write the sample and its edge-case copy to the landing directory in random order.

    To simulate skew, one row is duplicated until it makes up a third of each snapshot feed.
    """
    for feed in FEED_SCHEMAS:
        table = pq.read_table(f"{sample_dir}/{feed}.parquet")
        feed_rows = table.to_pylist() + EXTRA_ROWS.get(feed, [])
        if feed in SNAPSHOT_FEEDS:
            feed_rows += [_make_edge_case_row(feed, row) for row in feed_rows]
            feed_rows += [feed_rows[-1]] * (len(feed_rows) // 2)
        random.Random(feed).shuffle(feed_rows)
        land(landing_dir, feed, pa.Table.from_pylist(feed_rows, table.schema))


def _make_edge_case_row(feed: str, row: dict) -> dict:
    edge_case_row = {**row, "server_id": -row["server_id"]}
    rng = random.Random(str(row))
    for column, choices in EDGE_CASE_VALUES[feed].items():
        if rng.random() < 0.1:
            edge_case_row[column] = rng.choice(choices)
    for column in EDGE_CASE_NAME_COLUMNS.get(feed, []):
        name = row[column]
        name_rng = random.Random(f"{row['server_id']} {row[column]}")
        if name is not None and name_rng.random() < 0.15:
            affix = name_rng.choice(AFFIXES)
            edge_case_row[column] = name_rng.choice([affix + name, name + affix])
    return edge_case_row
