"""Queries that train each model on the earlier records in a data directory and apply it to the rest."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cdcmart.functions.times import at
from cdcmart.models import anomalies, dormancy, failure, forecast, segments
from cdcmart.schema import ACCOUNTS, TRANSACTIONS
from cdcmart.storage.scratch import (
    eager_checkpoint,
    create_scratch_table,
    new_scratch_path,
)
from cdcmart.warehouse.staging import read_current, read_current_for_aggregation

logger = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2026, 2, 15)
FORECAST_START = datetime(2026, 2, 22)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by activity, turnover and balance.

    K-means runs on the three log-transformed, standardised features. The scaler and centroids are
    saved, so new customers can be assigned without retraining.
    """
    transactions, accounts = (
        read_current_for_aggregation(spark, data_dir, table)
        for table in (TRANSACTIONS, ACCOUNTS)
    )
    features_df = eager_checkpoint(
        segments.build_customer_features(transactions, accounts)
    )
    if features_df.isEmpty():
        return features_df.withColumn("segment", lit(0))
    path = new_scratch_path(spark, "segment-model")
    segments.train(features_df, path)
    return segments.assign(features_df, path)


def transaction_failure_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the failure probability of each transaction from `cutoff` onwards, training on earlier ones.

    A logistic regression on amount, type and time of day is saved, reloaded and applied. The output
    includes the true label with each score, and ROC AUC is logged.
    """
    labelled_df = eager_checkpoint(
        failure.get_labelled_transactions(read_current(spark, data_dir, TRANSACTIONS))
    )
    before_cutoff = col("transaction_time") < at(cutoff)
    model = failure.build_failure_classifier(new_scratch_path(spark, "failure-model"))
    model.train(labelled_df.where(before_cutoff))
    scored_df = model.score(labelled_df.where(~before_cutoff))
    logger.info(
        "failure model: area under the ROC curve %.3f", model.area_under_roc(scored_df)
    )
    return scored_df.select("transaction_id", "failed", "failure_probability")


def account_dormancy_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each account seen before `cutoff` has no transactions in the next two weeks.

    A logistic regression is trained on labels from the two weeks before the cutoff, so later data can't
    leak into the scores. The output includes the true label with each score, and ROC AUC is logged.
    """
    activity_df = eager_checkpoint(
        read_current(spark, data_dir, TRANSACTIONS).select(
            "account_id", "transaction_time"
        )
    )
    model = dormancy.build_dormancy_classifier(
        new_scratch_path(spark, "dormancy-model")
    )
    model.train(dormancy.build_account_features(activity_df, cutoff - dormancy.HORIZON))
    scored_df = model.score(
        eager_checkpoint(dormancy.build_account_features(activity_df, cutoff))
    )
    logger.info(
        "dormancy model: area under the ROC curve %.3f", model.area_under_roc(scored_df)
    )
    return scored_df.select(
        "account_id", "past_count", "went_quiet", "quiet_probability"
    )


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Return forecast and actual hourly transaction counts per type for the week beginning at `start`.

    Used for capacity planning and as a baseline for volume alerts. The forecast follows the weekly and
    daily seasonality of all earlier weeks, weighting recent ones most. RMSE per type is logged.
    """
    forecast_df = eager_checkpoint(
        forecast.forecast_hourly_counts(
            read_current(spark, data_dir, TRANSACTIONS), start
        )
    )
    logger.info(
        "volume forecast: root mean squared error per type %s",
        forecast.compute_forecast_rmse(forecast_df),
    )
    return forecast_df


def transaction_anomaly_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Score how far each amount from `cutoff` onwards deviates from its account's historical profile.

    Profiles are medians of log amounts, so past outliers don't distort them. Accounts with little
    history fall back to the global profile, and scores above 6 are `flagged`.
    """
    amounts_df = eager_checkpoint(
        anomalies.with_log_amount(read_current(spark, data_dir, TRANSACTIONS))
    )
    before_cutoff = col("transaction_time") < at(cutoff)
    profiles_table = create_scratch_table(spark, "amount-profiles").replace(
        anomalies.profiles(amounts_df.where(before_cutoff))
    )
    return anomalies.score(amounts_df.where(~before_cutoff), profiles_table.read())
