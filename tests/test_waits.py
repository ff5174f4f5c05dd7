"""Test wait pattern matching, rollups and deltas."""

import re
from itertools import product

from fleetvitals.operators import wait_rules, waits
from tests import rows
from tests.support import at, values


def test_pattern_matching_agrees_with_equivalent_regex(frame):
    def matches(pattern, wait_type):
        regex = "".join(
            {"%": ".*", "_": "."}.get(c, re.escape(c))
            for c in pattern.rstrip(" ").lower()
        )
        return re.fullmatch(regex, wait_type.rstrip(" ").lower(), re.DOTALL)

    types = [
        "LCK_M_S",
        "lckxmxs ",
        "LCK",
        "L",
        "",
        "A\\B",
        "A.B",
        "AxB",
        "[a]",
        "a",
        "x\ny",
        "😀_WAIT",
        "LCK_M_S_LOW",
    ]
    patterns = [
        "LCK_M_S ",
        "lck%",
        "%low",
        "_",
        "",
        "A\\B",
        "A\\_",
        "A.B",
        "[a]",
        "x_y",
        "__wait",
        "L%M%S",
        "LCK_M_%",
    ]
    samples_df = frame(
        "wait_stats", [rows.wait("12:00:12", name, 1) for name in types * 2]
    )
    rules_df = frame(
        "wait_rules", [rows.wait_rule(pattern, "c") for pattern in patterns]
    )
    matched_df = wait_rules.matching_rules(samples_df, rules_df).dropna()
    expected = sorted(
        (name, pattern)
        for name, pattern in product(types, patterns)
        if matches(pattern, name)
    )
    assert values(matched_df, "wait_type", "wait_pattern") == expected


def test_rollup_lists_all_matching_categories_and_best_category_selects_one(frame):
    names = ["MIRROR_SEND", "preemptive_x", "PREEMPTIVE_OS", "UNKNOWN"]
    totals = {"12:00:12": 1, "12:01:12": 4}
    samples_df = frame(
        "wait_stats",
        [rows.wait(time, name, totals[time]) for name in names for time in totals],
    )
    rules_df = frame(
        "wait_rules",
        [
            rows.wait_rule("MIRROR%", "Mirroring", ignored=True),
            rows.wait_rule("MIRROR_S%", "Mirroring", ignored=True),
            rows.wait_rule("MIRROR_SEND", "Network"),
            rows.wait_rule("%_OS", "Other", ignored=True),
        ],
    )
    rollup_df = waits.wait_rollup(
        samples_df, wait_rules.all_categories(samples_df, rules_df)
    )
    assert values(
        rollup_df, "wait_type", "category_name", "is_ignored", "wait_time_ms"
    ) == [
        ("MIRROR_SEND", "Mirroring", True, 2),
        ("MIRROR_SEND", "Network", False, 2),
        ("PREEMPTIVE_OS", "PREEMPTIVE", True, 2),
        ("UNKNOWN", None, None, 2),
        ("preemptive_x", "PREEMPTIVE", None, 2),
    ]
    assert values(wait_rules.best_category(samples_df, rules_df)) == [
        ("MIRROR_SEND", "Network", False),
        ("PREEMPTIVE_OS", "PREEMPTIVE", True),
        ("UNKNOWN", "Uncategorised", False),
        ("preemptive_x", "PREEMPTIVE", False),
    ]


def test_deltas_span_hour_boundaries_but_not_restarts_or_gaps(frame):
    totals = {
        "11:55:00": 100,
        "12:05:00": 160,
        "12:06:00": 10,
        "12:06:30.5": 15,
        "12:16:30.501": 900,
    }
    samples_df = frame(
        "wait_stats",
        [rows.wait(time, "W", total) for time, total in totals.items()] * 2,
    )
    deltas_df = waits.wait_deltas(samples_df, frame("wait_rules", []))
    assert values(deltas_df, "report_time", "wait_ms", "observed_seconds") == [
        (at("12:00:00"), 65, 630.5)
    ]
