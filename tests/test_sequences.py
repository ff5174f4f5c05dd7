"""Check that chunked sequence operations match a single window over each full series."""

import random
from datetime import timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from fleetvitals.functions.clock import HOUR, MINUTE, time_bucket_index
from fleetvitals.operators import sequences, totals
from tests.support import at, values

SCHEMA = "server_id bigint, snapshot_time timestamp_ntz, state string, n bigint"
SNAPSHOT_GAPS = [
    timedelta(milliseconds=1),
    MINUTE,
    MINUTE,
    5 * MINUTE,
    10 * MINUTE,
    11 * MINUTE,
    HOUR,
    30 * HOUR,
]


def truncate_to_hour(time):
    return time.replace(minute=0, second=0, microsecond=0)


def random_series(server_id: int) -> list[dict]:
    rng = random.Random(server_id)
    times = accumulate(
        rng.choices(SNAPSHOT_GAPS, [server_id % 2, 9, 9, 5, 5, 2, 1, 1], k=150),
        initial=at("11:50:00"),
    )
    states = ["a"] * (server_id * 8) + ["b", None]
    return [
        {
            "server_id": server_id,
            "snapshot_time": time,
            "state": rng.choice(states),
            "n": rng.randrange(9),
        }
        for time in times
    ]


SERIES = [random_series(server_id) for server_id in range(5)]


@pytest.fixture
def table(frame):
    return frame(SCHEMA, [row for series in SERIES for row in series])


def test_previous_and_following_rows_are_found_across_any_gap(table):
    expected = sorted(
        (a["server_id"], a["snapshot_time"], b["snapshot_time"])
        for s in SERIES
        for a, b in pairwise(s)
    )
    lag_df = sequences.with_previous(table, ["server_id"], []).dropna(subset="previous")
    lead_df = sequences.with_following(table, ["server_id"], []).dropna(
        subset="following"
    )
    assert (
        values(lag_df, "server_id", "previous.snapshot_time", "snapshot_time")
        == expected
    )
    assert (
        values(lead_df, "server_id", "snapshot_time", "following.snapshot_time")
        == expected
    )


def test_deltas_skip_long_gaps_and_counter_resets(table):
    expected = sorted(
        (
            curr["server_id"],
            curr["snapshot_time"],
            curr["n"] - prev["n"],
            truncate_to_hour(curr["snapshot_time"]),
        )
        for series in SERIES
        for prev, curr in pairwise(series)
        if curr["snapshot_time"] - prev["snapshot_time"] <= 10 * MINUTE
        and curr["n"] >= prev["n"]
    )
    actual_df = sequences.compute_deltas(table, ["server_id"], ["n"], 10 * MINUTE)
    assert values(actual_df, "server_id", "snapshot_time", "n", "hour") == expected


def test_running_totals(table):
    expected = sorted(
        (
            row["server_id"],
            row["snapshot_time"],
            running_total,
            sum(r["n"] for r in series),
        )
        for series in SERIES
        for row, running_total in zip(series, accumulate(r["n"] for r in series))
    )
    hour_bucket = time_bucket_index(HOUR, "snapshot_time")
    actual_df = sequences.with_running_totals(
        table, ["server_id"], {"sum": F.col("n")}, ["snapshot_time"], hour_bucket
    )
    assert (
        values(actual_df, "server_id", "snapshot_time", "sum_so_far", "sum_overall")
        == expected
    )


@pytest.mark.parametrize(
    ("same", "max_gap"),
    [(["state"], None), (["state"], 10 * MINUTE), ([], 10 * MINUTE)],
)
def test_sessionize_splits_on_state_changes_and_long_gaps(table, same, max_gap):
    expected = []
    for series in SERIES:
        sessions = [[series[0]]]
        for prev, curr in pairwise(series):
            within_max_gap = (
                max_gap is None
                or curr["snapshot_time"] - prev["snapshot_time"] <= max_gap
            )
            if within_max_gap and all(prev[column] == curr[column] for column in same):
                sessions[-1].append(curr)
            else:
                sessions.append([curr])
        expected += [
            (
                session[0]["server_id"],
                session[0]["snapshot_time"],
                session[-1]["snapshot_time"],
                sum(r["n"] for r in session),
            )
            for session in sessions
        ]
    actual_df = sequences.sessionize(table, ["server_id"], {"n": F.sum}, same, max_gap)
    assert values(actual_df, "server_id", "started_at", "ended_at", "n") == sorted(
        expected
    )


def test_top_n_shares_use_total_of_all_rows(frame):
    weights = {f"item{i:04}": 1 + i % 700 for i in range(3000)}
    df = frame(
        "server_id bigint, name string, n bigint",
        [{"name": k, "n": n} for k, n in weights.items()],
    )
    top_names = sorted(weights, key=lambda name: (-weights[name], name))[:5]
    actual_df = totals.top_n_with_shares(
        df, ["server_id"], "n", "name", 5, "rank", "share"
    )
    expected = [
        (rank, name, weights[name] / sum(weights.values()))
        for rank, name in enumerate(top_names, 1)
    ]
    assert values(actual_df, "rank", "name", "share") == expected
