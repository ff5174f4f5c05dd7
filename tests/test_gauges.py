"""Test gauge anomaly and change point detection against results computed with exact arithmetic."""

import random
import statistics
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate

import pytest

from fleetvitals.operators import gauges
from tests import rows
from tests.support import at, values


def generate_edge_case_series() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    gaps = [
        timedelta(minutes=minutes)
        for minutes in rng.choices([1, 2, 5, 60, 61], [30, 9, 9, 1, 1], k=199)
    ]
    times = list(accumulate(gaps, initial=at("11:30:00")))
    noise = [rng.randrange(4) + 40 * (i % 37 == 36) for i in range(200)]
    readings_by_name = {
        "noisy": noise,
        "beyond double precision": [2**60 + value for value in noise],
        "after a vast spike": [10**15, *noise[1:]],
        "vast spikes": [
            10**15 if i % 41 == 40 else value for i, value in enumerate(noise)
        ],
        "constant": [7] * 200,
        "one step": [7] * 120 + [9] * 80,
        "two equal steps": [0] * 10 + [5] * 10 + [0] * 10,
        "short": noise[:9],
    }
    return {
        name: list(zip(times, readings)) for name, readings in readings_by_name.items()
    }


@pytest.fixture
def samples(frame):
    records = [
        rows.counter(time, name, value)
        for name, series in generate_edge_case_series().items()
        for time, value in series
    ]
    return frame(
        "counter_samples",
        records + records[::5] + [{**row, "instance_name": None} for row in records],
    )


def test_anomalies_match_reference_z_scores(samples):
    expected = {}
    for name, series in generate_edge_case_series().items():
        for time, value in series:
            baseline = [
                Fraction(v) for t, v in series if time - timedelta(hours=1) <= t < time
            ]
            if len(baseline) >= 5 and len(set(baseline)) > 1:
                z_score = float(value - statistics.mean(baseline)) / statistics.stdev(
                    baseline
                )
                if abs(round(z_score, 6)) > 4:
                    expected[name, time, len(baseline)] = z_score
    actual = values(
        gauges.gauge_anomalies(samples),
        "counter_name",
        "snapshot_time",
        "baseline_count",
        "z_score",
    )
    assert len(expected) > 6
    assert {row[:3]: row[3] for row in actual} == pytest.approx(
        expected, rel=1e-10, abs=1e-6
    )


def test_change_points_maximize_split_gain(samples):
    def compute_gain(readings, split):
        mean_shift = statistics.mean(readings[:split]) - statistics.mean(
            readings[split:]
        )
        return Fraction(split * (len(readings) - split), len(readings)) * mean_shift**2

    expected = {}
    for name, series in generate_edge_case_series().items():
        readings = [Fraction(value) for _, value in series]
        gains = {
            split: compute_gain(readings, split)
            for split in range(5, len(readings) - 4)
        }
        if any(gains.values()):
            best_split = max(gains, key=gains.get)
            expected[name, series[best_split][0]] = float(gains[best_split])
    actual = values(
        gauges.gauge_change_points(samples), "counter_name", "change_time", "gain"
    )
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected)
