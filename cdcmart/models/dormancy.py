"""Predict from past activity which accounts will have no transactions in the next two weeks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, log, log1p, when

from cdcmart.functions.times import DAY, at, seconds_between
from cdcmart.models.classifier import Classifier

HORIZON = 14 * DAY

# Smoothing term added to account age, so that a single transaction doesn't inflate a new account's rate.
_PRIOR_DAYS = 14


def build_account_features(transactions: DataFrame, cutoff: datetime) -> DataFrame:
    """Build point-in-time activity features and the `went_quiet` label for accounts seen before `cutoff`.

    Only the label uses data past the cutoff, and only up to the horizon. Training examples built one
    horizon before a cutoff therefore leak no data from after it.
    """
    txn_time = col("transaction_time")
    before_cutoff = txn_time < at(cutoff)
    days_ago = when(
        before_cutoff, seconds_between(txn_time, at(cutoff)) / DAY.total_seconds()
    )
    return (
        transactions.where(col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            count_if(before_cutoff).alias("past_count"),
            count_if(before_cutoff & (txn_time >= at(cutoff - HORIZON))).alias(
                "recent_count"
            ),
            F.min(days_ago).alias("idle_days"),
            F.max(days_ago).alias("known_days"),
            (count_if(~before_cutoff & (txn_time < at(cutoff + HORIZON))) == 0).alias(
                "went_quiet"
            ),
        )
        .where("past_count > 0")
    )


def build_dormancy_classifier(path: str) -> Classifier:
    features = [
        log(col("past_count") / (col("known_days") + _PRIOR_DAYS)),
        log1p("recent_count"),
        log1p("idle_days"),
    ]
    return Classifier(features, "went_quiet", "quiet_probability", path)
