"""Sketches stay within their error bounds, and models beat their baselines on held-out data."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from fleetvitals.models import (
    anomalies,
    blocking_risk,
    cpu_estimate,
    forecasts,
    workloads,
)
from fleetvitals.operators import sketches
from fleetvitals.plans import gauges, predictions, requests
from fleetvitals.plans.cpu import LATEST_CPU_SQL
from fleetvitals.plans.defaults import TRAIN_BEFORE
from fleetvitals.plans.waits import WAIT_DELTAS_SQL
from tests import rows
from tests.support import assert_same_rows, at, land, run_sql, sample_data, values

CPU = "server_id bigint, snapshot_time timestamp_ntz, process_pct int"


@pytest.fixture(scope="module", autouse=True)
def session_that_has_observed(spark):
    """The models must also work after the ingest job, whose Observation makes the session unserialisable."""
    spark.range(1).observe(Observation(), F.count("*")).collect()


@pytest.fixture
def data_dir():
    return sample_data("sf0.01")


def test_approx_percentiles_are_actual_readings_within_rank_error(spark):
    data_dir = sample_data("sf0.1")
    exact_sql = f"""SELECT snapshot_time::DATE AS day, lower(rtrim(counter_name)) AS name,
        list(cntr_value ORDER BY cntr_value) AS readings FROM ({gauges.GAUGE_READINGS_SQL}) GROUP BY ALL"""
    groups = {
        (row["day"], row["name"]): row["readings"]
        for row in run_sql(exact_sql, data_dir).to_pylist()
    }
    result = gauges.approx_gauge_percentiles(spark, data_dir).collect()
    assert {row[:2]: row.readings for row in result} == {
        key: len(readings) for key, readings in groups.items()
    }
    for row in result:
        ranks = np.arange(1, row.readings + 1)
        for name, q in sketches.QUANTILES.items():
            assert (
                row[name]
                in np.array(groups[row[:2]])[
                    abs(ranks - q * row.readings) <= 0.005 * row.readings + 1
                ]
            )


def test_approx_distinct_batches_are_within_five_percent_at_every_level(spark):
    data_dir = sample_data("sf0.1")
    exact_sql = """SELECT server_id, snapshot_time::DATE AS day, count(DISTINCT sql_handle) AS n
        FROM request_samples WHERE sql_handle IS NOT NULL GROUP BY CUBE (1, 2)"""
    levels = {
        (True, True): "server_day",
        (True, False): "server",
        (False, True): "day",
        (False, False): "fleet",
    }
    expected = {
        (
            levels[bool(row["server_id"]), bool(row["day"])],
            row["server_id"],
            row["day"],
        ): row["n"]
        for row in run_sql(exact_sql, data_dir).to_pylist()
    }
    result = {
        row[:3]: row[3]
        for row in requests.approx_distinct_batches(spark, data_dir).collect()
    }
    assert result == pytest.approx(expected, rel=0.05, abs=2)


def test_heavy_hitters_are_found_when_batch_cardinality_exceeds_sketch_capacity(frame):
    counts = {
        "hot": 20000,
        "on the line": 600,
        "too rare": 299,
        **{f"once{i}": 1 for i in range(39101)},
    }
    handles = [handle for handle, count in counts.items() for _ in range(count)]
    samples = [
        rows.request("12:00:12", 51 + i, sql_handle=handle)
        for i, handle in enumerate(handles)
    ]
    ignored = [samples[-1], rows.request("12:00:12", 50, sql_handle="system")] * 900
    texts = frame("sql_texts", [{"sql_handle": "hot", "batch_text": "😀" * 300}] * 2)
    heavy_hitters = sketches.approx_heavy_batches(
        frame("request_samples", samples + ignored), texts
    )
    assert values(heavy_hitters) == [
        ("hot", pytest.approx(20000, abs=300), "😀" * 200),
        ("on the line", pytest.approx(600, abs=300), None),
    ]


def test_smoothing_partitioned_by_day_matches_sequential_recurrence(frame):
    rng = random.Random(8)
    points = [
        (at("22:00:00") + timedelta(minutes=5 * step), rng.randrange(9000))
        for step in range(2000)
    ]
    points = [point for point in points if rng.random() < 0.03]
    level, trend, expected = points[0][1], 0, []
    for _, value in points:
        previous = level
        level = 0.3 * value + 0.7 * (level + trend)
        trend = 0.1 * (level - previous) + 0.9 * trend
        expected.append(level + 12 * trend)
    schema = "server_id bigint, report_time timestamp_ntz, physical_memory_mb bigint"
    report = frame(
        schema,
        [{"report_time": time, "physical_memory_mb": value} for time, value in points],
    )
    result = values(
        forecasts.memory_smoothed_forecast(report), "report_time", "forecast_mb"
    )
    assert [forecast for _, forecast in result] == pytest.approx(expected, rel=1e-12)


def test_file_growth_forecast_fits_linear_trends(frame):
    size_fns = {
        1: lambda hours: 1000 + 10 * hours,
        2: lambda hours: 3 * 10**12 + 1,
        3: lambda hours: 500 - 20 * hours,
    }
    samples = [
        rows.file_io(
            at("00:00:00") + timedelta(hours=hours),
            size=size_fn(hours),
            file_id=file_id,
        )
        for file_id, size_fn in size_fns.items()
        for hours in (0, 1, 1, 5, 7, 12)
    ]
    result = forecasts.file_growth_forecast(
        frame("file_io", samples), at("00:00:00", "2024-03-11")
    )
    assert values(result, "file_id", "bytes_per_day", "forecast_bytes") == [
        (1, pytest.approx(240), pytest.approx(3400)),
        (2, 0, 3 * 10**12 + 1),
        (3, pytest.approx(-480), 0),
    ]


def test_cpu_estimate_halves_mae_of_mean_baseline(spark, data_dir):
    result = predictions.cpu_from_counters(spark, data_dir)
    labels_sql = f"""SELECT server_id, snapshot_time, process_pct AS actual_pct
        FROM (SELECT DISTINCT server_id, snapshot_time FROM counter_samples) NATURAL LEFT JOIN ({LATEST_CPU_SQL})"""
    held_out = run_sql(
        f"{labels_sql} WHERE snapshot_time >= '{TRAIN_BEFORE}'", data_dir
    )
    assert_same_rows(result.drop("predicted_pct"), held_out)
    train_mean = (
        run_sql(f"{labels_sql} WHERE snapshot_time < '{TRAIN_BEFORE}'", data_dir)
        .to_pandas()
        .actual_pct.mean()
    )
    scored = result.toPandas()
    assert scored.predicted_pct.between(0, 100).all()
    assert (scored.predicted_pct - scored.actual_pct).abs().mean() <= (
        train_mean - scored.actual_pct
    ).abs().mean() / 2


def test_cpu_estimate_ignores_held_out_labels_and_uses_default_without_labels(frame):
    times = [at("12:00:12") + timedelta(minutes=minute) for minute in range(40)]
    samples = frame(
        "counter_samples",
        [rows.counter(time, "busy", i % 9) for i, time in enumerate(times)],
    )

    def fit_predict(labels):
        cpu = frame(
            CPU,
            [
                {"snapshot_time": time, "process_pct": label}
                for time, label in zip(times, labels)
            ],
        )
        return [
            row[-1]
            for row in values(cpu_estimate.estimate_cpu(samples, cpu, times[30]))
        ]

    true_labels = [i % 9 * 10 for i in range(40)]
    assert fit_predict(true_labels[:30] + [100] * 10) == pytest.approx(
        true_labels[30:], abs=1
    )
    assert fit_predict([]) == [cpu_estimate.DEFAULT_CPU_PCT] * 10


def test_cpu_estimate_selects_predictive_counter_over_noise_counters_that_sort_first(
    frame,
):
    rng = random.Random(3)
    times = [at("12:00:12") + timedelta(minutes=minute) for minute in range(400)]
    loads = [rng.randrange(100) for _ in times]
    samples = [
        rows.counter(time, "busy", 7 * load, obj="Engine:Z")
        for time, load in zip(times, loads)
    ]
    samples += [
        rows.counter(time, f"n{n}", rng.randint(0, n % 3))
        for time in times
        for n in range(300)
    ]
    cpu = frame(
        CPU,
        [
            {"snapshot_time": time, "process_pct": load}
            for time, load in zip(times, loads)
        ],
    )
    result = values(
        cpu_estimate.estimate_cpu(frame("counter_samples", samples), cpu, times[300])
    )
    assert [row[-1] for row in result] == pytest.approx(loads[300:], abs=3)


def test_blocking_risk_ranks_blocked_snapshots_higher(spark):
    data_dir = sample_data("sf0.1")
    result = predictions.blocking_risk(spark, data_dir)
    labels_sql = f"""SELECT DISTINCT server_id, snapshot_time, EXISTS (
        SELECT 1 FROM request_samples r WHERE r.server_id = s.server_id AND blocking_session_id <> session_id
            AND r.snapshot_time > s.snapshot_time AND r.snapshot_time <= s.snapshot_time + INTERVAL 180 SECOND
        ) AS blocked_soon FROM server_snapshots s WHERE snapshot_time >= '{TRAIN_BEFORE}'"""
    assert_same_rows(result.drop("risk"), run_sql(labels_sql, data_dir))
    scored = result.toPandas()
    positives = scored.risk[scored.blocked_soon].to_numpy()
    negatives = scored.risk[~scored.blocked_soon].to_numpy()
    assert scored.risk.between(0, 1).all()
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.7


def test_blocking_features_do_not_leak_future_data(frame):
    headers = frame(
        "server_snapshots",
        [rows.header(time) for time in ("12:57:59.999", "12:58:00", "13:01:00")],
    )
    examples = blocking_risk.build_blocking_examples(
        headers,
        frame("request_samples", [rows.request("13:01:00", 60, 61)]),
        frame("wait_stats", []),
    )
    result = [
        (blocked_soon, any(features)) for *_, features, blocked_soon in values(examples)
    ]
    assert result == [(False, False), (True, False), (False, True)]


def test_clusters_are_tighter_than_grouping_by_top_category(spark, data_dir):
    deltas_sql = f"SELECT *, report_time::DATE AS report_date FROM ({WAIT_DELTAS_SQL}) WHERE NOT is_ignored"
    deltas = run_sql(deltas_sql, data_dir)
    wait_totals = deltas.to_pandas().pivot_table(
        "wait_ms", ["server_id", "report_date"], "category_name", "sum", 0
    )
    profiles = wait_totals.div(wait_totals.sum(axis=1), axis=0).dropna()
    result = predictions.server_workload_clusters(spark, data_dir).toPandas()
    result = result.set_index(profiles.index.names).sort_index()

    def squared_distances(groups: pd.Series) -> pd.Series:
        return ((profiles - profiles.groupby(groups).transform("mean")) ** 2).sum(
            axis=1
        )

    top_category = profiles.idxmax(axis=1)
    baseline_groups = top_category.where(
        top_category.isin(top_category.value_counts().index[:3]), "rest"
    )
    assert result.top_category.to_dict() == top_category.to_dict()
    assert set(result.cluster_id) <= set(range(6))
    assert list(result.centre_distance**2) == pytest.approx(
        list(squared_distances(result.cluster_id))
    )
    assert (result.centre_distance**2).sum() <= 0.9 * squared_distances(
        baseline_groups
    ).sum()


def test_identical_profiles_share_one_cluster(frame):
    schema = "server_id bigint, report_time timestamp_ntz, category_name string, is_ignored boolean, wait_ms bigint"
    common = {
        "report_time": at("12:00:00"),
        "category_name": "Lock",
        "is_ignored": False,
    }
    clusters = workloads.workload_clusters(
        frame(schema, [{**common, "server_id": i, "wait_ms": i} for i in range(3)])
    )
    assert values(clusters, "server_id", "cluster_id", "centre_distance") == [
        (1, 0, 0),
        (2, 0, 0),
    ]


def test_correlation_break_scores_high_when_each_signal_is_in_normal_range(frame):
    rng, samples = random.Random(9), []
    times = [at("12:00:00") + timedelta(minutes=5 * step) for step in range(400)]
    for step, time in enumerate(times):
        load = 1.5 if step == 300 else rng.gauss(0, 1)
        signals = {
            "calls": load,
            "reads": load,
            "commits": load,
            "cpu": -load if step == 300 else load,
        }
        signals = {name: level + rng.gauss(0, 0.1) for name, level in signals.items()}
        if step % 50 == 1:
            del signals["cpu"]
        signals |= {"queue": 9 if step == 100 else rng.gauss(0, 1), "constant": 0}
        samples += [
            {"report_time": time, "signal": name, "value": 1000 * 1.5**level}
            for name, level in signals.items()
        ]
    samples.append(
        {"server_id": 2, "report_time": times[0], "signal": "calls", "value": 5.0}
    )
    signals_df = frame(
        "server_id bigint, report_time timestamp_ntz, signal string, value double",
        samples,
    )
    scores = (
        anomalies.anomaly_scores(signals_df)
        .toPandas()
        .sort_values("anomaly_score", ascending=False)
    )

    assert len(scores) == 401
    top_anomalies = {
        row.report_time: row.leading_signals.split("; ")[0]
        for row in scores.head(2).itertuples()
    }
    assert top_anomalies == {times[300]: "cpu low", times[100]: "queue high"}
    assert scores.anomaly_score[scores.server_id == 2].tolist() == [0]


def test_every_interval_with_a_signal_gets_a_score(spark):
    scores = predictions.interval_anomaly_scores(
        spark, sample_data("sf0.001")
    ).toPandas()
    assert not scores.duplicated(["server_id", "report_time"]).any()
    assert np.isfinite(scores.anomaly_score).all()
    signal_types = {
        name.split(" ")[0]
        for names in scores.leading_signals
        for name in names.split("; ")
    }
    assert {"counter", "wait", "io"} <= signal_types


def test_cpu_shift_to_other_processes_ranks_first_and_lists_leading_signals(
    spark, landing
):
    rng = random.Random(5)
    times = [at("00:00:12") + timedelta(minutes=5 * step) for step in range(200)]
    readings = [(rng.randint(38, 42), rng.randint(9, 11)) for _ in times]
    readings[120] = 10, 40
    land(landing, "counter_rules", [rows.cpu_rule("sql"), rows.cpu_rule("system")])
    land(landing, "server_snapshots", [rows.header(time) for time in times])
    land(
        landing,
        "ring_buffers",
        [
            rows.cpu(t, sql, 100 - sql - system)
            for t, (sql, system) in zip(times, readings)
        ],
    )
    top_anomaly = (
        predictions.interval_anomaly_scores(spark, str(landing))
        .orderBy(F.desc("anomaly_score"))
        .first()
    )
    assert top_anomaly.report_time == at("10:05:00")
    assert {
        name.rpartition("/")[2] for name in top_anomaly.leading_signals.split("; ")
    } == {"sql low", "system high"}
