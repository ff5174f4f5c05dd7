"""Counter selection, base counters and formulas."""

import random

import pytest

from fleetvitals.history import FeedHistory
from fleetvitals.operators import charts, counters
from fleetvitals.operators.catalogs import upsert_rules
from fleetvitals.operators.counter_rules import (
    BASE_TYPE,
    GAUGE_TYPE,
    NAMES,
    RATIO_TYPE,
    AVERAGE_TYPE,
    CUMULATIVE_TYPE,
)
from fleetvitals.plans import counters as queries
from fleetvitals.reports import Reports
from tests import rows
from tests.support import assert_same_rows, land, run_sql, values

FIRST = "12:00:12"
MIDDLE = "12:02:12"
LAST = "12:04:12"


@pytest.fixture
def reports_of(frame):
    def build_reports(samples, rules, ring_buffers=()):
        rows_by_feed = {
            "server_snapshots": [rows.header(time) for time in (FIRST, MIDDLE, LAST)],
            "counter_samples": samples,
            "counter_rules": rules,
            "ring_buffers": ring_buffers,
        }
        return Reports(
            FeedHistory(
                {
                    feed: frame(feed, feed_rows)
                    for feed, feed_rows in rows_by_feed.items()
                }
            )
        )

    return build_reports


def test_report_applies_formula_for_each_counter_type(reports_of):
    cases = {
        "gauge": (GAUGE_TYPE, (7, 9), None, 9),
        "rate": (CUMULATIVE_TYPE, (1000, 3400), None, 10),
        "reset": (CUMULATIVE_TYPE, (3400, 100), None, 0),
        "appeared": (CUMULATIVE_TYPE, (None, 500), None, 0),
        "vanished": (GAUGE_TYPE, (500, None), None, None),
        "ratio": (RATIO_TYPE, (1, 45), (1, 60), 75),
        "ratio of nothing": (RATIO_TYPE, (1, 45), (1, 0), 0),
        "mean": (AVERAGE_TYPE, (1000, 2000), (10, 13), 333 / 240),
        "mean of still base": (AVERAGE_TYPE, (1000, 2000), (10, 10), 0),
        "mean of wrapped base": (AVERAGE_TYPE, (1000, 2000), (13, 10), -333 / 240),
        "unknown type": (12345, (1, 2), None, None),
    }
    histogram = "Batch Resp Statistics"
    samples = [
        rows.counter(t, "calls", v, obj=f"Engine:{histogram}")
        for t, v in [(FIRST, 10), (LAST, 25)]
    ]
    rules = [rows.counter_rule("calls", obj=histogram)]
    for name, (counter_type, endpoints, bases, _) in cases.items():
        samples += [
            rows.counter(t, name, v, counter_type)
            for t, v in zip((FIRST, LAST, MIDDLE), (*endpoints, 77))
            if v
        ]
        samples += [
            rows.counter(t, f"{name} base", v, BASE_TYPE)
            for t, v in zip((FIRST, LAST), bases or ())
        ]
        rules += [
            rows.counter_rule(name, f"{name} BASE "),
            rows.counter_rule(f"{name} base"),
        ]
    expected = {
        name: case[-1] for name, case in cases.items() if case[-1] is not None
    } | {"calls": 15}
    assert (
        dict(
            values(
                reports_of(samples, rules).counter_report(),
                "counter_name",
                "cntr_value",
            )
        )
        == expected
    )


def test_uncollected_base_counter_is_joined_to_facts_but_unused_in_report(reports_of):
    samples = [
        rows.counter(LAST, "share", 45, RATIO_TYPE),
        rows.counter(LAST, "share base", 60, BASE_TYPE),
    ]
    rules = [
        rows.counter_rule("share", "share base "),
        rows.counter_rule("share base", collected=False),
    ]
    reports = reports_of(samples, rules)
    assert values(
        reports.facts("perf_counters"), "counter_name", "base_cntr_value"
    ) == [("share", 60)]
    assert values(reports.counter_report(), "cntr_value") == [(0,)]


def test_wildcard_matches_all_non_null_instances_except_total(reports_of):
    samples = [
        rows.counter(LAST, "X  ", 1, instance=instance)
        for instance in ["sales ", "", "_TOTAL ", None]
    ]
    samples.append(
        rows.counter(LAST, "x", 1, instance="elsewhere", obj="Engine:Cache Node")
    )
    stored = reports_of(
        samples, [rows.counter_rule("x", instance="<* !_Total>")]
    ).facts("perf_counters")
    assert values(stored, "counter_name", "instance_name") == [
        ("X  ", ""),
        ("X  ", "sales "),
    ]


def test_cpu_readings_are_reported_as_gauges_using_counter_rules(reports_of):
    selected = [
        ("Processor Time %", "SQL"),
        ("Idle Time %", "SQL"),
        ("Processor Time %", "System"),
    ]
    rules = [
        rows.counter_rule(name, instance=instance, obj=counters.CPU_OBJECT.upper())
        for name, instance in selected
    ]
    report = reports_of(
        [], rules, [rows.ring_record(LAST, rows.health_xml("30", "55"))]
    ).counter_report()
    assert values(report, "instance_name", "cntr_value") == [
        ("sql", 30),
        ("system", 15),
    ]


def test_stored_history_is_reported_after_rule_is_disabled(reports_of, frame):
    reports = reports_of([rows.counter(LAST, "x", 9)], [rows.counter_rule("x")])
    disabled_rules = frame("counter_rules", [rows.counter_rule("x", collected=False)])
    endpoints = counters.counter_endpoints(
        reports.facts("perf_counters"), reports.intervals, disabled_rules
    )
    assert values(counters.counter_report(endpoints), "counter_name", "cntr_value") == [
        ("x", 9)
    ]


def test_queries_match_sql_with_overlapping_rules_and_name_variants(
    spark, landing, feeds
):
    rng = random.Random(3)

    def pick_variant(name):
        return rng.choice([name, name.upper(), name + "  ", " " + name])

    times = [
        f"12:{minute:02}:{second:02}"
        for minute in range(0, 20, 2)
        for second in (0, 12)
    ]
    sample_keys = {
        (
            server,
            time,
            pick_variant(obj),
            instance and pick_variant(instance),
            pick_variant(name),
        )
        for server in (1, 2, 3)
        for time in times
        for obj in ("E:Page Cache", "E:Batch Resp Statistics")
        for instance in ("", "_Total", "db", None)
        for name in "aabbcc"
        if rng.random() < 0.7
    }
    counter_types = [
        GAUGE_TYPE,
        CUMULATIVE_TYPE,
        RATIO_TYPE,
        AVERAGE_TYPE,
        BASE_TYPE,
        BASE_TYPE,
    ]
    samples = [
        rows.counter(
            time,
            name,
            rng.randrange(6),
            rng.choice(counter_types),
            instance,
            obj,
            server_id=server,
        )
        for server, time, obj, instance, name in sorted(sample_keys, key=str)
    ]
    bases = ["a ", "b ", "c ", None]
    collected_flags = [True, False, None]
    rules = [
        rows.counter_rule(
            name, rng.choice(bases), rng.choice(collected_flags), instance, obj
        )
        for name in "aAbc"
        for instance in ("<* !_Total>", "db", "_total")
        for obj in ("Cache", "Page Cache", "Statistics", "Batch Resp Statistics")
    ]
    headers = [
        rows.header(time, server_id=server)
        for server in (1, 2, 3)
        for time in rng.sample(times, 12)
    ]
    land(landing, "server_snapshots", headers)
    land(landing, "counter_samples", samples + samples[::9])
    land(landing, "counter_rules", rules)

    for query, sql in [
        (queries.collect_counters, queries.COLLECT_COUNTERS_SQL),
        (queries.counter_endpoints, queries.COUNTER_ENDPOINTS_SQL),
        (queries.counter_report, queries.COUNTER_REPORT_SQL),
        (queries.uncollected_counters, queries.UNCOLLECTED_COUNTERS_SQL),
    ]:
        assert_same_rows(query(spark, str(landing)), run_sql(sql, landing))
    reports = Reports(FeedHistory(feeds))
    from_stored = counters.counter_endpoints(
        reports.facts("perf_counters"), reports.intervals, feeds["counter_rules"]
    )
    assert_same_rows(from_stored, reports.counter_endpoints())


def test_chart_series_require_exact_non_null_counter_name(reports_of):
    samples = [rows.counter(LAST, "Temp", 1), rows.counter(LAST, "Load", 2)]
    rollup = (
        reports_of(samples, [rows.counter_rule("temp"), rows.counter_rule("load")])
        .counter_rollup()
        .checkpoint()
    )
    assert [
        charts.get_counter_series(rollup, name).count()
        for name in ("Temp", "TEMP", None)
    ] == [1, 0, 0]
    assert values(
        charts.compare_counters(rollup, None, "Load"), "axis", "cntr_value"
    ) == [("secondary", 2)]
    assert values(charts.compare_counters(rollup, "Temp", "Temp"), "axis") == [
        ("primary",),
        ("secondary",),
    ]


def test_upsert_preserves_existing_key_case_and_whitespace(frame):
    existing = [
        rows.counter_rule("Hits", "base "),
        rows.counter_rule("HITS "),
        rows.counter_rule("Misses"),
    ]
    rules = frame("counter_rules", existing)
    changes = frame(
        "counter_rules",
        [rows.counter_rule("hits", collected=None), rows.counter_rule("New")],
    )
    assert values(
        upsert_rules(rules, changes, NAMES).drop("object_name", "instance_name")
    ) == [
        ("HITS ", None, None, "updated"),
        ("Hits", None, None, "updated"),
        ("Misses", None, True, "kept"),
        ("New", None, True, "inserted"),
    ]


@pytest.mark.parametrize("names", [["hits", "Hits "], [None]])
def test_upsert_rejects_duplicate_or_null_keys(frame, names):
    changes = frame("counter_rules", [rows.counter_rule(name) for name in names])
    with pytest.raises(ValueError, match="fully name"):
        upsert_rules(frame("counter_rules", []), changes, NAMES)
