"""Point-in-time views across the daily histories of accounts and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    explode,
    expr,
    get,
    greatest,
    size,
    sort_array,
    struct,
)

from cdcmart.operators import scd2
from cdcmart.operators.joins import lookup_join
from cdcmart.schema import ACCOUNTS, CUSTOMERS
from cdcmart.warehouse.staging import build_daily_states


def join_owners_as_of(transactions: DataFrame, landed_accounts: DataFrame) -> DataFrame:
    """Join each transaction to its account's staged state as of the preceding midnight, and its current owner.

    An account has at most one state per day, regardless of how many rows landed, so its states fit in
    one array. A single equi-join then serves both lookups without fanning out transactions by version.
    """
    state = struct("valid_from", "customer_id", "account_type", "balance")
    histories = (
        build_daily_states(landed_accounts, ACCOUNTS)
        .groupBy("account_id")
        .agg(sort_array(collect_list(state)).alias("states"))
        .withColumn("starts", col("states.valid_from"))
    )
    transaction_columns = ["transaction_id", "account_id", "transaction_time"]
    num_started_versions = size(
        F.filter("starts", lambda start: start <= col("transaction_time"))
    )
    return (
        lookup_join(transactions.select(*transaction_columns), histories, "account_id")
        .withColumn("in_force", get("states", num_started_versions - 1))
        .select(
            *transaction_columns,
            col("in_force").isNotNull().alias("version_found"),
            col("in_force.customer_id").alias("owner_then"),
            col("in_force.account_type").alias("type_then"),
            col("in_force.balance").alias("balance_then"),
            element_at("states", -1)["customer_id"].alias("owner_now"),
        )
    )


def build_account_timeline(
    landed_accounts: DataFrame, landed_customers: DataFrame
) -> DataFrame:
    """Build an SCD2 timeline per account, tracking its owner, its type and the owner's contact details.

    Ownership intervals are split wherever the contact details change. A customer has at most one change
    per day, so the collected array stays small regardless of their number of landed rows or accounts.
    """
    account_columns = ["customer_id", "account_type"]
    contact_columns = ["last_name", "email"]
    account_versions = scd2.collapse_unchanged_states(
        build_daily_states(landed_accounts, ACCOUNTS), "account_id", account_columns
    )
    contacts = (
        scd2.collapse_unchanged_states(
            build_daily_states(landed_customers, CUSTOMERS),
            "customer_id",
            contact_columns,
        )
        .groupBy("customer_id")
        .agg(
            collect_list(
                struct(col("valid_from").alias("since"), *contact_columns)
            ).alias("contacts")
        )
    )
    overlapping_contacts_sql = """
        array(array_max(filter(contacts, c -> c.since <= valid_from)))
        || coalesce(filter(contacts, c -> c.since > valid_from AND coalesce(c.since < valid_to, true)), array())"""
    split_intervals = (
        lookup_join(account_versions, contacts, "customer_id")
        .withColumn("contact", explode(expr(overlapping_contacts_sql)))
        .select(
            "account_id",
            *account_columns,
            *(f"contact.{column}" for column in contact_columns),
            greatest("valid_from", "contact.since").alias("valid_from"),
        )
    )
    return scd2.collapse_unchanged_states(
        split_intervals, "account_id", [*account_columns, *contact_columns]
    )
