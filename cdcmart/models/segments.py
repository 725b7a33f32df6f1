"""Customer segmentation by activity, turnover and holdings."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log1p

from cdcmart.functions.money import as_double, zero_if_null, total
from cdcmart.models.classifier import as_vector
from cdcmart.schema import COMPLETED

FEATURE_COLUMNS = ("txn_count", "turnover", "holdings")


def build_customer_features(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each customer, count completed transactions, sum their positive amounts and sum positive balances."""
    account_totals_df = (
        transactions.where(col("status") == COMPLETED)
        .groupBy("account_id")
        .agg(
            count("*").alias("txn_count"),
            total("amount", col("amount") > 0).alias("turnover"),
        )
    )
    return (
        accounts.where(col("customer_id").isNotNull())
        .join(account_totals_df, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            zero_if_null(F.sum("txn_count")).alias("txn_count"),
            F.sum("turnover").alias("turnover"),
            total("balance", col("balance") > 0).alias("holdings"),
        )
        .select(
            "customer_id", "txn_count", as_double("turnover"), as_double("holdings")
        )
    )


def train(
    features_df: DataFrame, path: str, num_segments: int = 5, seed: int = 0
) -> None:
    """Fit k-means on the standardised log features, and save the scaler and centroids."""
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    kmeans = KMeans(
        k=num_segments, seed=seed, tol=0.01, maxIter=40, predictionCol="segment"
    )
    Pipeline(stages=[scaler, kmeans]).fit(_with_log_features(features_df)).save(path)


def assign(features_df: DataFrame, path: str) -> DataFrame:
    """Assign each customer to the `segment` with the nearest saved centroid."""
    return (
        PipelineModel.load(path)
        .transform(_with_log_features(features_df))
        .select(*features_df.columns, "segment")
    )


def _with_log_features(features_df: DataFrame) -> DataFrame:
    return features_df.withColumn(
        "logs", as_vector([log1p(name) for name in FEATURE_COLUMNS])
    )
