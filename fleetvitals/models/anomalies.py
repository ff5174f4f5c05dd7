"""Multivariate anomaly detection that scores each interval against its server's baseline."""

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.clock import MINUTE, date_of, end_of_bucket
from fleetvitals.functions.text import strip_service_prefix
from fleetvitals.operators.counters import CPU_OBJECT
from fleetvitals.operators.files import FILE_KEY, FILE_READING_KEY, compute_io_deltas
from fleetvitals.operators.joins import union_all
from fleetvitals.operators.wait_rules import best_category
from fleetvitals.operators.waits import (
    WAIT_SERIES_KEY,
    exclude_ignored_waits,
    wait_snapshot_deltas,
)
from fleetvitals.workspace import checkpointed

INTERVAL_KEY = ["server_id", "report_time"]
# Lower bound on a signal's standard deviation, about two percent on the log scale used to compare signals.
# It prevents trivial changes in near-constant signals from being scored as anomalies.
MIN_SPREAD = 0.02


def interval_signals(
    counter_report: DataFrame,
    memory_report: DataFrame,
    wait_stats: DataFrame,
    wait_rules: DataFrame,
    file_io: DataFrame,
    bucket_width: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Combine counters, memory, waits and file I/O into one ``value`` per server, interval and ``signal``.

    Counter instances are averaged, which also works for percentages, and wait types and files are summed, so the
    catalogues bound the number of signals per server. CPU instances stay separate, as load shifts between them matter.
    """
    interval_end = end_of_bucket("snapshot_time", bucket_width).alias("report_time")

    def rate_per_second(column: str) -> Column:
        return (F.sum(column) * 1e6 / F.sum("step_micros")).alias(column)

    def unpivot_signals(df: DataFrame, signal_exprs: dict[str, Column]) -> DataFrame:
        wide = df.select(
            *INTERVAL_KEY,
            *(expr.cast("double").alias(name) for name, expr in signal_exprs.items())
        )
        return wide.unpivot(INTERVAL_KEY, None, "signal", "value")

    cpu_instance = F.when(F.lower("object_name") == CPU_OBJECT, F.col("instance_name"))
    counter_path = F.concat_ws(
        "/", strip_service_prefix("object_name"), "counter_name", cpu_instance
    )
    counter_signal = F.lower(F.concat(F.lit("counter "), counter_path)).alias("signal")
    counters = counter_report.groupBy(*INTERVAL_KEY, counter_signal).agg(
        F.avg("cntr_value").alias("value")
    )

    wait_rates = (
        wait_snapshot_deltas(wait_stats)
        .groupBy(*WAIT_SERIES_KEY, "hour", interval_end)
        .agg(rate_per_second("wait_time_ms"))
    )
    waits = (
        exclude_ignored_waits(
            wait_rates.join(best_category(wait_stats, wait_rules), "wait_type")
        )
        .groupBy(
            *INTERVAL_KEY, F.concat(F.lit("wait "), "category_name").alias("signal")
        )
        .agg(F.sum("wait_time_ms").alias("value"))
    )

    io_columns = [
        "num_of_reads",
        "num_of_writes",
        "io_stall_read_ms",
        "io_stall_write_ms",
    ]
    io_rates = (
        compute_io_deltas(file_io.dropDuplicates(FILE_READING_KEY))
        .groupBy(*FILE_KEY, "hour", interval_end)
        .agg(*map(rate_per_second, io_columns))
        .groupBy(INTERVAL_KEY)
        .agg(*(F.sum(column).alias(column) for column in io_columns))
    )
    io_exprs = {
        "io reads": F.col("num_of_reads"),
        "io writes": F.col("num_of_writes"),
        "io read latency": F.try_divide("io_stall_read_ms", "num_of_reads"),
        "io write latency": F.try_divide("io_stall_write_ms", "num_of_writes"),
    }
    memory_exprs = {
        "memory in use": F.col("physical_memory_mb"),
        "memory utilisation": F.col("memory_utilisation_pct"),
    }
    return union_all(
        [
            counters,
            waits,
            unpivot_signals(io_rates, io_exprs),
            unpivot_signals(memory_report, memory_exprs),
        ]
    ).dropna()


def anomaly_scores(
    signals: DataFrame, num_top_signals: int = 3, min_shrinkage: float = 0.05
) -> DataFrame:
    """Score each interval by Mahalanobis distance from its server's mean and list the top contributing signals.

    The distance is normalised for the number of signals, and typical intervals score below 1. It is large when a
    signal is extreme or when normally correlated signals diverge. Correlations are shrunk toward zero, more strongly
    for servers with fewer intervals. Signal matrices are processed one server-day at a time.
    """
    server_day_key = ["server_id", "day"]
    standardised = _standardise_signals(signals)

    def build_z_matrix(day_pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        times, row_indices = np.unique(
            day_pdf["report_time"].to_numpy(), return_inverse=True
        )
        z = np.full((len(times), day_pdf["dimensions"].iat[0]), np.nan)
        z[row_indices, day_pdf["position"].to_numpy()] = day_pdf["z"].to_numpy()
        return times, z

    def compute_gram_matrix(key: tuple, day_pdf: pd.DataFrame) -> pd.DataFrame:
        # Clip outliers so that anomalies do not contaminate the baseline.
        z = np.clip(np.nan_to_num(build_z_matrix(day_pdf)[1]), -3, 3)
        return pd.DataFrame(
            {"server_id": [key[0]], "intervals": [len(z)], "cells": [(z.T @ z).ravel()]}
        )

    def estimate_correlations(key: tuple, gram_pdf: pd.DataFrame) -> pd.DataFrame:
        gram = np.sum(gram_pdf["cells"].to_numpy(), axis=0)
        num_intervals = gram_pdf["intervals"].sum()
        num_signals = round(len(gram) ** 0.5)
        gram = gram.reshape(num_signals, num_signals)
        scale = np.sqrt(np.maximum(np.diag(gram), 1e-12))
        correlations = (
            gram
            / np.outer(scale, scale)
            * (1 - max(min_shrinkage, num_signals / (num_signals + num_intervals)))
        )
        np.fill_diagonal(correlations, 1.0)
        return pd.DataFrame(
            {
                "server_id": [key[0]],
                "intervals": [num_intervals],
                "cells": [correlations.ravel()],
            }
        )

    def score_intervals(
        key: tuple, day_pdf: pd.DataFrame, model_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        times, z = build_z_matrix(day_pdf)
        correlations = model_pdf["cells"].iat[0].reshape(z.shape[1], -1)
        is_observed = ~np.isnan(z)
        contributions = np.zeros(z.shape)
        observed_masks, mask_ids = np.unique(is_observed, axis=0, return_inverse=True)
        for mask_id, mask in enumerate(observed_masks):
            subset = np.ix_(mask_ids.ravel() == mask_id, mask)
            contributions[subset] = (
                z[subset]
                * np.linalg.solve(correlations[np.ix_(mask, mask)], z[subset].T).T
            )

        signal_names = np.full(z.shape[1], "", object)
        signal_names[day_pdf["position"]] = day_pdf["signal"]
        top_indices = (
            np.arange(len(z))[:, None],
            np.argsort(-contributions, axis=1, kind="stable")[:, :num_top_signals],
        )
        labels = signal_names[top_indices[1]] + np.where(
            z[top_indices] > 0, " high; ", " low; "
        ).astype(object)
        top_signals = pd.Series(
            np.where(contributions[top_indices] > 1e-9, labels, "").sum(axis=1)
        ).str.removesuffix("; ")
        signal_counts = is_observed.sum(axis=1)
        distances = np.sqrt(np.maximum(contributions.sum(axis=1) / signal_counts, 0))
        return pd.DataFrame(
            dict(enumerate([key[0], times, signal_counts, distances, top_signals]))
        )

    matrix_schema = "server_id bigint, intervals bigint, cells array<double>"
    daily_gram_matrices = standardised.groupBy(*server_day_key).applyInPandas(
        compute_gram_matrix, matrix_schema
    )
    models = daily_gram_matrices.groupBy("server_id").applyInPandas(
        estimate_correlations, matrix_schema
    )
    models_by_day = models.join(
        standardised.select(server_day_key).distinct(), "server_id"
    ).toDF("server", "n", "cells", "date")
    score_schema = "server_id bigint, report_time timestamp_ntz, signals int, anomaly_score double, leading_signals string"
    return (
        standardised.groupBy(*server_day_key)
        .cogroup(models_by_day.groupBy("server", "date"))
        .applyInPandas(score_intervals, score_schema)
    )


def _standardise_signals(signals: DataFrame) -> DataFrame:
    """Convert signals to per-server z-scores (``z``) and assign each signal a matrix index (``position``)."""
    levels = checkpointed(
        signals.select(*INTERVAL_KEY, "signal", F.asinh("value").alias("level"))
    )
    server_window = Window.partitionBy("server_id")
    signal_stats = (
        levels.groupBy("server_id", "signal")
        .agg(
            F.avg("level").alias("mean"),
            F.greatest(F.stddev_pop("level"), F.lit(MIN_SPREAD)).alias("spread"),
        )
        .withColumn(
            "position", F.row_number().over(server_window.orderBy("signal")) - 1
        )
        .withColumn("dimensions", F.count("*").over(server_window))
    )
    z = (F.col("level") - F.col("mean")) / F.col("spread")
    return levels.join(signal_stats, ["server_id", "signal"]).select(
        *INTERVAL_KEY,
        date_of("report_time").alias("day"),
        "signal",
        "position",
        "dimensions",
        z.alias("z")
    )
