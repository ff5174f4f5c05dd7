"""Predict the near-term risk of blocked requests from a server's current activity."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.clock import MINUTE, SECOND, elapsed_units, timestamp_ntz_lit
from fleetvitals.operators.blocking import is_blocked_request
from fleetvitals.operators.joins import union_all
from fleetvitals.operators.requests import deduplicate_requests, is_user_session
from fleetvitals.operators.sequences import with_overlapping_hours
from fleetvitals.operators.waits import wait_snapshot_deltas
from fleetvitals.sources.schemas import SNAPSHOT_KEY
from fleetvitals.workspace import checkpointed

PREDICTION_HORIZON = 3 * MINUTE
LOOKBACK_WINDOW = 10 * MINUTE
LOCK_WAIT_PATTERN = "(?i)lock|lck"

_ACTIVITY_COLUMNS = [
    "running",
    "waiting",
    "lock_waiting",
    "long_running",
    "blocked",
    "lock_ms_per_second",
]


def predict_blocking_risk(
    snapshots: DataFrame,
    requests: DataFrame,
    wait_stats: DataFrame,
    train_before: datetime,
) -> DataFrame:
    """Fit a logistic regression on data before ``train_before`` and return each later snapshot's label and risk.

    Examples whose label is only known after ``train_before`` are excluded from training to avoid leakage.
    """
    snapshot_time = F.col("snapshot_time")
    examples = checkpointed(build_blocking_examples(snapshots, requests, wait_stats))
    examples = examples.withColumns(
        {
            "features": array_to_vector("inputs"),
            "label": F.col("blocked_soon").cast("int"),
        }
    )
    train_df = examples.filter(
        snapshot_time < timestamp_ntz_lit(train_before - PREDICTION_HORIZON)
    )
    scoring_df = examples.filter(snapshot_time >= timestamp_ntz_lit(train_before))

    base_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        return scoring_df.select(
            *SNAPSHOT_KEY, "blocked_soon", F.lit(base_rate).alias("risk")
        )
    model = LogisticRegression(regParam=0.01, tol=1e-3).fit(train_df)
    # Score with a column expression to avoid serialising the model into tasks. Its training summary references
    # the session, which cannot be serialised once any of its jobs has used an Observation.
    log_odds = sum(
        F.col("inputs")[i] * weight
        for i, weight in enumerate(model.coefficients.tolist())
    )
    return scoring_df.select(
        *SNAPSHOT_KEY,
        "blocked_soon",
        (1 / (1 + F.exp(-log_odds - model.intercept))).alias("risk"),
    )


def build_blocking_examples(
    snapshots: DataFrame,
    requests: DataFrame,
    wait_stats: DataFrame,
    horizon: timedelta = PREDICTION_HORIZON,
) -> DataFrame:
    """Build point-in-time features (``inputs``) per snapshot and label whether blocking follows within ``horizon``."""
    snapshot_time = F.col("snapshot_time")
    activity = (
        union_all(
            [
                snapshots.select(*SNAPSHOT_KEY, F.lit(1).alias("headers")),
                _request_features(requests),
                _lock_wait_rates(wait_stats),
            ]
        )
        .groupBy(SNAPSHOT_KEY)
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ["headers", *_ACTIVITY_COLUMNS]
            )
        )
    )
    hour_window = Window.partitionBy("hour", "server_id")
    blocked_at = F.when(F.col("blocked") > 0, snapshot_time)
    last_blocked_at = F.max(blocked_at).over(
        hour_window.orderBy(snapshot_time).rowsBetween(Window.unboundedPreceding, -1)
    )
    next_blocked_at = F.min(blocked_at).over(
        hour_window.orderBy(snapshot_time.desc()).rowsBetween(
            Window.unboundedPreceding, -1
        )
    )
    recency = F.greatest(
        1
        - elapsed_units(SECOND, last_blocked_at, snapshot_time)
        / LOOKBACK_WINDOW.total_seconds(),
        F.lit(0.0),
    )
    features = F.array(*map(F.log1p, _ACTIVITY_COLUMNS), F.signum("blocked"), recency)
    blocked_soon = F.coalesce(
        next_blocked_at - snapshot_time <= F.lit(horizon), F.lit(False)
    )
    return (
        with_overlapping_hours(activity, behind=LOOKBACK_WINDOW, ahead=horizon)
        .withColumns({"inputs": features, "blocked_soon": blocked_soon})
        .filter(F.col("is_own") & (F.col("headers") > 0))
        .select(*SNAPSHOT_KEY, "inputs", "blocked_soon")
    )


def _request_features(requests: DataFrame) -> DataFrame:
    def flag_user_request(condition: Column) -> Column:
        return (is_user_session() & condition).cast("int")

    return deduplicate_requests(
        requests, "start_time", "wait_type", "blocking_session_id"
    ).select(
        *SNAPSHOT_KEY,
        flag_user_request(F.lit(True)).alias("running"),
        flag_user_request(F.col("wait_type").isNotNull()).alias("waiting"),
        flag_user_request(F.col("wait_type").rlike(LOCK_WAIT_PATTERN)).alias(
            "lock_waiting"
        ),
        flag_user_request(
            F.col("snapshot_time") - F.col("start_time") > F.lit(MINUTE)
        ).alias("long_running"),
        is_blocked_request().cast("int").alias("blocked"),
    )


def _lock_wait_rates(wait_stats: DataFrame) -> DataFrame:
    lock_deltas = wait_snapshot_deltas(
        wait_stats.filter(F.col("wait_type").rlike(LOCK_WAIT_PATTERN))
    )
    return lock_deltas.selectExpr(
        *SNAPSHOT_KEY, "wait_time_ms * 1e6 / step_micros AS lock_ms_per_second"
    )
