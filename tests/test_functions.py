"""Test column expressions against hand-computed values and pure Python reference implementations."""

import random
import re
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from fleetvitals.functions import clock, numbers, statements, text
from fleetvitals.operators.cpu import latest_cpu
from tests import rows
from tests.support import at, values


@pytest.fixture
def evaluate(frame):
    """Return a helper that evaluates an expression on column ``x`` and maps each input to its result."""

    def run(expression, inputs, data_type="string"):
        return dict(
            frame(f"x {data_type}", [{"x": value} for value in inputs])
            .select("x", expression)
            .collect()
        )

    return run


@pytest.mark.parametrize("minutes", [5, 11, 60, 240])
def test_time_buckets_align_to_1900_epoch_and_ignore_dst(evaluate, minutes):
    width = timedelta(minutes=minutes)
    new_york_dst_gap = datetime(2024, 3, 10, 2, 33, 12)
    new_york_dst_overlap = datetime(2024, 11, 3, 1, 30)
    times = [
        new_york_dst_gap,
        new_york_dst_overlap,
        at("12:00:00"),
        at("11:59:59.999999"),
    ]
    expected = {time: time - (time - datetime(1900, 1, 1)) % width for time in times}
    assert evaluate(clock.floor_time("x", width), times, "timestamp_ntz") == expected


def test_boundaries_crossed_counts_boundaries_not_elapsed_time(evaluate):
    boundary_count = clock.boundaries_crossed(
        clock.HOUR, "x", clock.timestamp_ntz_lit(at("11:22:30"))
    )
    expected = {at("10:55:00"): 1, at("11:00:00"): 0, at("12:00:00"): -1}
    assert evaluate(boundary_count, expected, "timestamp_ntz") == expected


def test_integer_means_truncate_toward_zero_and_do_not_overflow(frame):
    groups = {
        "negative": [-1, -2],
        "huge": [2**63 - 1, 2**63 - 2],
        "gappy": [3, None, 4],
        "empty": [None],
    }
    df = frame(
        "g string, x bigint", [{"g": g, "x": x} for g, xs in groups.items() for x in xs]
    )
    means = dict(df.groupBy("g").agg(numbers.truncated_mean("x")).collect())
    assert means == {"negative": -1, "huge": 2**63 - 2, "gappy": 3, "empty": None}


def test_version_parsing(evaluate):
    expected = {
        "10.50.1600.1": (Decimal("10.5"), 1600, True),
        "11.0.2100.60": (11, 2100, False),
        "9.00.4417.00": (9, 4417, True),
        "15.0": (15, 15, False),
        " 9.0.1.1": (None, 1, False),
        "9.x.y.1": (None, None, False),
        "123456789.0.123456789.1": (None, None, False),
        "": (None, None, False),
        None: (None, None, False),
    }
    version_parts = F.struct(
        text.version_major("x"), text.version_minor("x"), text.is_legacy("x")
    )
    assert evaluate(version_parts, expected) == expected


def test_extract_volume_from_file_path(evaluate):
    expected = {
        "c:\\data\\a.mdf": "C:",
        "  d:\\a.mdf": "D:",
        "\\\\Nas\\Share\\d\\a.mdf": "\\\\Nas\\Share",
        "\\\\Nas\\a.mdf": "\\\\Nas\\a.mdf",
        "a\\b": "a\\b",
        " /var/data/a.mdf": " /var/data/a.mdf",
        "x" * 300: "x" * 255,
    }
    assert evaluate(text.extract_volume("x"), expected) == expected


def test_extract_statement_matches_utf16_slicing(frame):
    def slice_utf16(batch, start, stop):
        if (
            None in (batch, start, stop)
            or start < 0
            or (code_units := int((stop - start) / 2) + 1) < 0
        ):
            return None
        return batch.encode("utf-16-le")[start // 2 * 2 :][: code_units * 2].decode(
            "utf-16-le", "ignore"
        )

    offsets = [None, -(2**31), *range(-5, 22), 2**31 - 1]
    cases = [
        (b, start, stop)
        for b in ["a😀😀é 倉 ", "", None]
        for start in offsets
        for stop in offsets
    ]
    df = frame(
        "b string, start int, stop int",
        [dict(zip(("b", "start", "stop"), case)) for case in cases],
    )
    statement = statements.extract_statement(
        statements.encode_utf16("b"), F.col("start"), F.col("stop")
    )
    assert {row[:3]: row[3] for row in df.select("*", statement).collect()} == {
        c: slice_utf16(*c) for c in cases
    }


def test_fingerprint_normalizes_statements(evaluate):
    expected = {
        "SELECT  a1,\r\n\t2 FROM t_9 WHERE x = 'it''s' ": "select a1, ? from t_9 where x = ?",
        "x IN (1, 2.5,'a') AND y = 10e3": "x in (?) and y = 10e3",
        "É = 'open": "É = 'open",
        "1, 2, x": "?, x",
        "in (" + "7, " * 20000 + "7)": "in (?)",
    }
    assert evaluate(statements.fingerprint("x"), expected) == expected


def test_cpu_record_parsing_matches_elementtree(frame):
    def parse_cpu_xml(xml):
        try:
            root = ElementTree.fromstring(xml)
        except ElementTree.ParseError:
            return None
        health_path = "SchedulerMonitorEvent/SystemHealth"
        elements = [
            root.find(f"{health_path}/{name}")
            for name in ("ProcessUtilization", "SystemIdle")
        ]
        texts = [
            "" if element is None else "".join(element.itertext())
            for element in elements
        ]
        is_health_record = root.tag == "Record" and "<systemhealth>" in xml.lower()
        return (
            tuple(map(int, texts))
            if is_health_record
            and all(re.fullmatch(r"\s*[-+]?\d+\s*", t) for t in texts)
            else None
        )

    # Synthetic records, intentionally corrupted.
    valid_xml = rows.health_xml()
    rng = random.Random(5)
    records = [
        *map(
            rows.health_xml,
            ["7", " 7 ", "\n7\n", "-3", "+4", "", "?", "1.5", "&#55;", "1|2"],
        ),
        *(valid_xml[:length] for length in range(90, len(valid_xml), 7)),
        *(
            valid_xml[:i] + rng.choice(["", "<", "&", " ", "x"]) + valid_xml[i + 1 :]
            for i in range(len(valid_xml))
        ),
        '<?xml version="1.0"?>\n' + valid_xml + "\n<!-- end -->",
        valid_xml.replace("><", ">\n  <"),
        valid_xml.replace("SystemIdle", "systemidle"),
        valid_xml.replace("Record", "Entry"),
        valid_xml.replace(
            "<RunQueue>2</RunQueue>", "<ProcessUtilization>9</ProcessUtilization>"
        ),
        valid_xml.replace('time="5"', 'id="5"'),
        valid_xml + valid_xml,
        valid_xml + "trailing",
    ]
    df = frame(
        "ring_buffers",
        [
            rows.ring_record("12:00:12", xml, server_id=i)
            for i, xml in enumerate(records)
        ],
    )
    actual = {
        records[row.server_id]: (row.process_pct, row.idle_pct)
        for row in latest_cpu(df).collect()
    }
    assert actual == {xml: parse_cpu_xml(xml) for xml in records if parse_cpu_xml(xml)}


def test_latest_cpu_does_not_fall_back_when_latest_record_is_malformed(frame):
    records = [
        rows.ring_record(
            "12:00:12",
            rows.health_xml("10", "95"),
            ticks=2,
            kind="ring_buffer_scheduler_monitor ",
        ),
        rows.ring_record("12:00:12", rows.health_xml("99", "1"), ticks=1),
        rows.ring_record(
            "12:00:12", rows.health_xml("98", "1"), ticks=9, kind="RING_BUFFER_OTHER"
        ),
        rows.ring_record("12:00:12", None, ticks=9),
        rows.ring_record("12:01:12", rows.health_xml(), ticks=1),
        rows.ring_record("12:01:12", rows.health_xml()[:-1], ticks=2),
    ]
    assert values(latest_cpu(frame("ring_buffers", records))) == [
        (1, at("12:00:12"), 10, 95, -5)
    ]
