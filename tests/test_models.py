"""Tests for model accuracy on holdout data and the absence of data leakage."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta
from statistics import median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from cdcmart.functions.times import at
from cdcmart.models import anomalies, dormancy, failure, forecast, queries
from cdcmart.schema import TRANSACTIONS
from cdcmart.warehouse.staging import read_current
from tests.compare import assert_same_rows, get_test_data_dir, collect_sorted_rows

CUTOFF = queries.TRAINING_CUTOFF


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_failure_model_outperforms_amount_baseline_and_is_calibrated(spark):
    data_dir = get_test_data_dir("sf0.1")
    amounts_df = read_current(spark, data_dir, TRANSACTIONS).select(
        "transaction_id", "amount"
    )
    scored_pdf = (
        queries.transaction_failure_model(spark, data_dir)
        .join(amounts_df, "transaction_id")
        .toPandas()
    )
    auc = area_under_roc(scored_pdf.failure_probability, scored_pdf.failed)
    assert auc >= 0.75
    assert auc > area_under_roc(scored_pdf.amount, scored_pdf.failed)
    assert scored_pdf.failure_probability.mean() == pytest.approx(
        scored_pdf.failed.mean(), abs=0.02
    )


@pytest.mark.parametrize("examples", [0, 5])
def test_classifier_handles_empty_or_single_class_training_data(
    spark, tmp_path, examples
):
    df = spark.createDataFrame(
        [(1.0 + n, None, CUTOFF, False) for n in range(5)],
        "amount double, txn_type string, transaction_time timestamp_ntz, failed boolean",
    )
    model = failure.build_failure_classifier(str(tmp_path / "model"))
    model.train(df.limit(examples))
    assert all(
        0 <= probability <= 0.5
        for (probability,) in collect_sorted_rows(
            model.score(df), "failure_probability"
        )
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_dormancy_model_ranks_dormant_accounts_higher(spark, size):
    scored_pdf = queries.account_dormancy_model(
        spark, get_test_data_dir(size)
    ).toPandas()
    assert scored_pdf.quiet_probability.between(0, 1).all()
    assert area_under_roc(scored_pdf.quiet_probability, scored_pdf.went_quiet) >= 0.73


def test_dormancy_labels_and_features_do_not_leak_across_cutoff(spark):
    epsilon = timedelta(microseconds=1)
    horizon_end = CUTOFF + dormancy.HORIZON
    rows = [(account_id, CUTOFF - epsilon) for account_id in (1, 2, 3, None)]
    rows += [
        (1, CUTOFF),
        (2, horizon_end - epsilon),
        (3, horizon_end),
        (3, None),
        (4, CUTOFF),
    ]
    features_df = dormancy.build_account_features(
        spark.createDataFrame(rows, "account_id int, transaction_time timestamp_ntz"),
        CUTOFF,
    )
    assert collect_sorted_rows(
        features_df, "account_id", "past_count", "went_quiet"
    ) == [(1, 1, False), (2, 1, False), (3, 1, True)]
    assert features_df.drop("account_id", "went_quiet").distinct().count() == 1


@pytest.mark.parametrize(("size", "error_share"), [("sf0.01", 0.85), ("sf0.1", 0.5)])
def test_forecast_outperforms_mean_baseline_and_ignores_future_data(
    spark, size, error_share
):
    start = queries.FORECAST_START
    time_col = col("transaction_time")
    history_df = read_current(spark, get_test_data_dir(size), TRANSACTIONS).where(
        time_col < at(start)
    )
    forecast_df = queries.hourly_volume_forecast(spark, get_test_data_dir(size))
    columns = ["txn_type", "hour_start", "forecast_count"]
    assert_same_rows(
        collect_sorted_rows(forecast_df, *columns),
        collect_sorted_rows(
            forecast.forecast_hourly_counts(history_df, start), *columns
        ),
    )

    counts = dict(
        history_df.where(time_col >= at(start - timedelta(days=28)))
        .groupBy("txn_type")
        .count()
        .collect()
    )
    hourly_rows = forecast_df.collect()
    squared_error = sum(
        (row.actual_count - row.forecast_count) ** 2 for row in hourly_rows
    )
    assert len(hourly_rows) == 504
    assert squared_error <= error_share * sum(
        (row.actual_count - counts[row.txn_type] / (28 * 24)) ** 2
        for row in hourly_rows
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_have_lower_inertia_than_turnover_quintiles(spark, size):
    customers_pdf = (
        queries.customer_segments(spark, get_test_data_dir(size))
        .toPandas()
        .sort_values(["turnover", "customer_id"])
    )
    log_features = np.log1p(
        customers_pdf[["txn_count", "turnover", "holdings"]].to_numpy()
    )
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )

    def compute_squared_distances(labels):
        centroids = np.array(
            [scaled_features[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)

    indices = np.arange(len(scaled_features))
    segments = customers_pdf.segment.to_numpy()
    quintiles = indices * 5 // len(scaled_features)
    assert set(segments) == set(range(5))
    assert (
        compute_squared_distances(segments).argmin(axis=1) == segments
    ).mean() >= 0.9
    assert (
        compute_squared_distances(segments)[indices, segments].sum()
        < compute_squared_distances(quintiles)[indices, quintiles].sum()
    )


def test_anomaly_scores_match_medians_computed_directly(spark, odd_bank):
    columns = ["transaction_id", "account_id", "transaction_time", "amount"]
    valid_rows = [
        (transaction_id, account_id, time, math.log(amount))
        for transaction_id, account_id, time, amount in collect_sorted_rows(
            read_current(spark, odd_bank, TRANSACTIONS), *columns
        )
        if account_id is not None and time and (amount or 0) > 0
    ]
    history = defaultdict(list)
    for _, account_id, time, log_amount in valid_rows:
        if time < CUTOFF:
            history[account_id].append(log_amount)
            history["all"].append(log_amount)
    expected = []
    for transaction_id, account_id, time, log_amount in valid_rows:
        if time >= CUTOFF:
            has_account_baseline = len(history[account_id]) >= 10
            baseline = history[account_id if has_account_baseline else "all"]
            log_median = median(baseline)
            score = 1 + abs(log_amount - log_median) / max(
                median(abs(value - log_median) for value in baseline), 0.1
            )
            expected.append(
                (
                    transaction_id,
                    account_id,
                    has_account_baseline,
                    math.exp(log_median),
                    score,
                    score > 6,
                )
            )
    assert {row[2] for row in expected} == {True, False}
    assert_same_rows(
        collect_sorted_rows(queries.transaction_anomaly_scores(spark, odd_bank)),
        expected,
    )


def test_no_anomalies_are_flagged_without_history(spark):
    df = spark.createDataFrame(
        [(1, 7, 2.0)], "transaction_id bigint, account_id bigint, log_amount double"
    )
    assert collect_sorted_rows(
        anomalies.score(df, anomalies.profiles(df.limit(0)))
    ) == [(1, 7, False, None, None, False)]
