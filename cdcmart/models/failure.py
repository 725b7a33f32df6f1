"""Predict transaction failure from amount, type and time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, hour, log

from cdcmart.models.classifier import Classifier
from cdcmart.schema import COMPLETED, FAILED, TRANSACTION_TYPES

_HOURS_PER_BAND = 6


def get_labelled_transactions(transactions: DataFrame) -> DataFrame:
    """Return completed or failed transactions that have a timestamp and positive amount, with a `failed` label."""
    status = col("status")
    is_valid = (
        status.isin(COMPLETED, FAILED)
        & (col("amount") > 0)
        & col("transaction_time").isNotNull()
    )
    return transactions.where(is_valid).select(
        "transaction_id",
        "transaction_time",
        "txn_type",
        "amount",
        (status == FAILED).alias("failed"),
    )


def build_failure_classifier(path: str) -> Classifier:
    """Build the classifier. Unknown or null types have no one-hot feature and get the baseline risk."""
    hour_bucket = floor(hour("transaction_time") / _HOURS_PER_BAND)
    features = [
        log("amount"),
        *(col("txn_type").eqNullSafe(txn_type) for txn_type in TRANSACTION_TYPES),
        *(hour_bucket == bucket for bucket in range(1, 24 // _HOURS_PER_BAND)),
    ]
    return Classifier(features, "failed", "failure_probability", path)
