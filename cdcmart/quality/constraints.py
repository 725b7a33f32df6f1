"""Validate landed rows against the source database's constraints.

These constraints are not enforced downstream of the database. Each check returns the violating rows and
filters before shuffling, so clean data costs a single scan. Duplicate rows are counted once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    when,
)

from cdcmart.functions.rules import first_match
from cdcmart.operators.joins import lookup_join
from cdcmart.operators.latest import latest_per_key
from cdcmart.schema import ACCOUNTS, CUSTOMERS, TRANSACTIONS, TRANSFER, SourceTable
from cdcmart.warehouse.staging import get_current_rows, staging_rank

# The source's money type has 16 digits before the decimal point.
MONEY_LIMIT = 1e16


def missing(table: SourceTable) -> dict[str, Column]:
    """Map each required column to a predicate that matches null values."""
    return {
        field.name: col(field.name).isNull() for field in table.fields if field.required
    }


def too_long(table: SourceTable) -> dict[str, Column]:
    """Map each length-limited text column to a predicate that matches values over the limit, in code points."""
    return {
        field.name: length(field.name) > field.max_length
        for field in table.fields
        if field.max_length
    }


def unaccepted(table: SourceTable) -> dict[str, Column]:
    """Map each enumerated column to a predicate that matches values outside its accepted set."""
    return {
        field.name: ~col(field.name).isin(*field.accepted)
        for field in table.fields
        if field.accepted
    }


def money_rules(table: SourceTable) -> dict[str, Column]:
    """Map each rule for the table's monetary column to its violation predicate."""
    amount = col(table.money)
    sign_rules = {
        ACCOUNTS: {"negative_balance": amount < 0},
        TRANSACTIONS: {"non_positive_amount": amount <= 0},
    }
    return {
        **sign_rules[table],
        "too_large": F.abs(amount) >= MONEY_LIMIT,
        "sub_cent": F.round(amount, 2) != amount,
    }


def classify_transfer_violation() -> Column:
    """Classify violations of the rule that transfers, and only transfers, must reference another account."""
    is_transfer = col("txn_type").eqNullSafe(TRANSFER)
    receiver = col("related_account_id")
    return first_match(
        {
            "missing_receiver": is_transfer & receiver.isNull(),
            "self_transfer": is_transfer & (receiver == col("account_id")),
            "unexpected_receiver": ~is_transfer & receiver.isNotNull(),
        }
    )


def _find_violations(
    landed: DataFrame, conditions: Mapping[str, Column], output_column: str
) -> DataFrame:
    """Return one row per landed row and matching condition, with the condition's name in `output_column`."""
    violated_rules = array_compact(
        array(*(when(condition, key) for key, condition in conditions.items()))
    )
    return landed.where(first_match(conditions).isNotNull()).withColumn(
        output_column, explode(violated_rules)
    )


def _value_by_column_name(values: Mapping[str, Column]) -> Column:
    return coalesce(
        *(when(col("column_name") == name, value) for name, value in values.items())
    )


def missing_values(landed: DataFrame, table: SourceTable) -> DataFrame:
    violations = _find_violations(landed, missing(table), "column_name")
    return violations.select(
        "change_pos", "column_name", col("id").alias("row_id"), "file_name"
    ).distinct()


def overlong_texts(landed: DataFrame, table: SourceTable) -> DataFrame:
    bounded_fields = [field for field in table.fields if field.max_length]
    violations = _find_violations(landed, too_long(table), "column_name").select(
        "change_pos",
        "column_name",
        col("id").alias("row_id"),
        _value_by_column_name(
            {field.name: length(field.name) for field in bounded_fields}
        ).alias("text_length"),
        _value_by_column_name(
            {field.name: lit(field.max_length) for field in bounded_fields}
        ).alias("max_length"),
    )
    return violations.distinct()


def money_out_of_range(landed: DataFrame, table: SourceTable) -> DataFrame:
    violations = _find_violations(landed, money_rules(table), "rule")
    rows = violations.select(
        "change_pos", "rule", col("id").alias("row_id"), col(table.money).alias("money")
    )
    return rows.dropDuplicates(["change_pos", "rule"])


def unaccepted_values(landed: DataFrame, table: SourceTable) -> DataFrame:
    """Return each value outside its column's accepted set, with row and id counts and first and last landing times."""
    conditions = unaccepted(table)
    return (
        _find_violations(landed, conditions, "column_name")
        .groupBy(
            "column_name",
            _value_by_column_name({name: col(name) for name in conditions}).alias(
                "bad_value"
            ),
        )
        .agg(
            count_distinct("change_pos").alias("row_count"),
            count_distinct("id").alias("id_count"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )


def find_duplicate_emails(landed_customers: DataFrame) -> DataFrame:
    """Return emails shared by multiple staged customers."""
    return _find_duplicate_keys(
        get_current_rows(landed_customers, CUSTOMERS), "email", count("*")
    )


def find_reused_ids(landed: DataFrame) -> DataFrame:
    """Return ids with conflicting `created_at` values, which indicates reuse across source rows."""
    return _find_duplicate_keys(landed, "id", count_distinct("created_at"))


def _find_duplicate_keys(rows: DataFrame, key: str, count_expr: Column) -> DataFrame:
    return (
        rows.where(col(key).isNotNull())
        .groupBy(key)
        .agg(count_expr.alias("occurrences"))
        .where("occurrences > 1")
        .select(
            lit(key).alias("column_name"),
            col(key).cast("string").alias("key_value"),
            "occurrences",
        )
    )


def find_foreign_key_violations(
    children: DataFrame, parents: DataFrame, table: SourceTable
) -> DataFrame:
    """Return staged rows of `table` whose parent never landed (`missing`) or landed after them (`late`)."""
    references = (
        children.where(col("id").isNotNull())
        .groupBy(col("id").alias("row_id"), col(table.parent.key).alias("parent_id"))
        .agg(
            F.min("landed_at").alias("child_landed"),
            F.max(staging_rank(table)).alias("rank"),
        )
    )
    staged = latest_per_key(references, ["row_id"], ["rank"]).where(
        col("parent_id").isNotNull()
    )
    parent_arrivals = parents.groupBy(col("id").alias("parent_id")).agg(
        F.min("landed_at").alias("parent_landed")
    )
    parent_landed = col("parent_landed")
    violation_type = first_match(
        {"missing": parent_landed.isNull(), "late": parent_landed > col("child_landed")}
    )
    return (
        lookup_join(staged, parent_arrivals, "parent_id")
        .select(
            "row_id",
            "parent_id",
            violation_type.alias("problem"),
            "child_landed",
            "parent_landed",
        )
        .where(col("problem").isNotNull())
    )


def find_invalid_transfers(transactions: DataFrame) -> DataFrame:
    return transactions.select(
        "transaction_id",
        "account_id",
        "related_account_id",
        "txn_type",
        classify_transfer_violation().alias("problem"),
    ).where(col("problem").isNotNull())
