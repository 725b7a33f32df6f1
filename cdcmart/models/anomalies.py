"""Detect anomalous transaction amounts using robust per-account profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, expr, greatest, lit, log, struct

from cdcmart.operators.joins import lookup_join
from cdcmart.operators.median import exact_median
from cdcmart.storage.scratch import eager_checkpoint

MIN_HISTORY_ROWS = 10
MIN_SPREAD = 0.1
ANOMALY_THRESHOLD = 6


def with_log_amount(transactions: DataFrame) -> DataFrame:
    """Compute `log_amount` for the transactions that have an account, a timestamp and a positive amount."""
    valid_df = transactions.where(
        "account_id IS NOT NULL AND transaction_time IS NOT NULL AND amount > 0"
    )
    return valid_df.select(
        "transaction_id",
        "account_id",
        "transaction_time",
        log("amount").alias("log_amount"),
    )


def profiles(history_df: DataFrame) -> DataFrame:
    """Compute the median (`centre`) and median absolute deviation (`spread`) of log amounts.

    Returns one row per `account_id` with enough history, plus a global profile with a null id.
    """
    scopes = expr("explode(array(struct(account_id), struct(NULL AS account_id)))")
    scoped_df = history_df.select("log_amount", scopes.alias("scope"))
    medians_df = eager_checkpoint(
        exact_median(scoped_df, ["scope"], "log_amount")
        .where(col("scope.account_id").isNull() | (col("count") >= MIN_HISTORY_ROWS))
        .select("scope", col("median").alias("centre"))
    )
    deviations_df = lookup_join(scoped_df, medians_df, "scope", "inner").selectExpr(
        "scope.account_id", "centre", "abs(log_amount - centre) AS deviation"
    )
    mad_df = exact_median(deviations_df, ["account_id", "centre"], "deviation")
    return mad_df.select("account_id", "centre", col("median").alias("spread"))


def score(df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Score log amounts by their distance from the account's profile, falling back to the global profile."""
    profile = struct("centre", "spread").alias("own")
    global_profile = (
        profiles_df.where(col("account_id").isNull()).select(profile).scalar()
    )
    baseline = coalesce("own", global_profile)
    distance = F.abs(col("log_amount") - baseline["centre"]) / greatest(
        baseline["spread"], lit(MIN_SPREAD)
    )
    return (
        lookup_join(df, profiles_df.select("account_id", profile), "account_id")
        .select(
            "transaction_id",
            "account_id",
            col("own").isNotNull().alias("own_profile"),
            exp(baseline["centre"]).alias("usual_amount"),
            (1 + distance).alias("score"),
        )
        .withColumn("flagged", coalesce(col("score") > ANOMALY_THRESHOLD, lit(False)))
    )
