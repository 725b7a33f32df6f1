"""Customer and account dimensions, with one row per version and its effective period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cdcmart.schema import ACCOUNTS, CUSTOMERS


def customer_dimension(history: DataFrame) -> DataFrame:
    """Build the customer dimension with one row per version. Use `is_open` to find the current version.

    `is_current` is inverted in this table (true for closed versions), and is kept that way for
    backward compatibility with existing reports.
    """
    return history.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "created_at",
        "load_timestamp",
        *_effective_period_columns(),
        col("valid_to").isNotNull().alias("is_current"),
        col("valid_to").isNull().alias("is_open"),
    )


def account_dimension(history: DataFrame) -> DataFrame:
    """Build the account dimension with one row per version; `is_current` flags the current version."""
    return history.select(
        "account_id",
        "customer_id",
        "account_type",
        "balance",
        "currency",
        "created_at",
        *_effective_period_columns(),
        col("valid_to").isNull().alias("is_current"),
    )


DIMENSION_BUILDERS = {CUSTOMERS: customer_dimension, ACCOUNTS: account_dimension}


def _effective_period_columns() -> list[Column]:
    return [
        col("valid_from").alias("effective_from"),
        col("valid_to").alias("effective_to"),
    ]
