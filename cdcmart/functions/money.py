"""Exact decimal arithmetic for monetary amounts stored as doubles."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

logger = logging.getLogger(__name__)

MONEY = "decimal(38,2)"
# Summing amounts of this magnitude or greater risks overflowing the decimal type.
SUM_LIMIT = 1e30


def exceeds_sum_limit(amount: Column | str) -> Column:
    """Check whether an amount is too large for `to_cents`. Supports Parquet predicate pushdown."""
    amount = col(amount) if isinstance(amount, str) else amount
    return (amount >= SUM_LIMIT) | (amount <= -SUM_LIMIT)


def to_cents(amount: Column | str) -> Column:
    """Round a double's shortest decimal representation to two places, with ties away from zero.

    Sums of the result are exact, so they don't depend on partitioning or row order. Amounts flagged by
    `exceeds_sum_limit` become null instead of failing the job, so the caller must report them.
    """
    return when(
        ~exceeds_sum_limit(amount), col(amount) if isinstance(amount, str) else amount
    ).cast(MONEY)


def warn_on_oversized_amounts(df: DataFrame, amount_col: str | None) -> DataFrame:
    """Log a warning with the count of any amounts too large to sum, and return `df` unchanged."""
    if amount_col and (count := df.where(exceeds_sum_limit(amount_col)).count()):
        logger.warning(
            "%d rows are set aside from sums because their %s is %g or more",
            count,
            amount_col,
            SUM_LIMIT,
        )
    return df


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Aggregate amounts, each rounded to cents, into an exact sum. Return 0 if there are none."""
    rounded_amount = to_cents(amount)
    return zero_if_null(
        F.sum(rounded_amount if condition is None else when(condition, rounded_amount))
    )


def as_double(name: str) -> Column:
    """Cast a decimal amount column to double for reporting, replacing nulls with 0."""
    return zero_if_null(name).cast("double").alias(name)
