"""Streaming jobs that keep tables in sync with the change log, even when changes arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from cdcmart.ingest.messages import parse_typed_changes
from cdcmart.operators.joins import lookup_join
from cdcmart.operators.latest import first_per_key
from cdcmart.operators.merge import upsert
from cdcmart.operators.ordered import OrderedGroups, running_count, nearest_non_null
from cdcmart.schema import ACCOUNTS, CUSTOMERS, FEED_ORDER, LOG_ORDER, TRANSACTIONS
from cdcmart.storage.scratch import held
from cdcmart.storage.table import Partitioning
from cdcmart.streaming.job import MicroBatch, StreamJob
from cdcmart.warehouse.facts import with_owner
from cdcmart.warehouse.history import TRACKED_COLUMNS
from cdcmart.warehouse.replicas import apply_changes, read_active_rows


class LatestAccounts(StreamJob):
    """Maintains each account's latest state and its minimum and maximum balance.

    The state store holds one row per account, and each batch upserts the accounts it changed.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        partitioning = Partitioning.by_id_range(ACCOUNTS.key)
        super().__init__(spark, base_path, partitioning)
        self.accounts = self.table("accounts", partitioning)

    def transform(self, feed: DataFrame) -> DataFrame:
        image = struct("customer_id", "account_type", "balance", "currency")
        return (
            parse_typed_changes(feed, ACCOUNTS)
            .groupBy("account_id")
            .agg(
                max_by(image, when(~col("is_deleted"), struct(*LOG_ORDER))).alias(
                    "image"
                ),
                F.max(struct(*LOG_ORDER, "is_deleted")).alias("last"),
                F.min("balance").alias("lowest_balance"),
                F.max("balance").alias("highest_balance"),
            )
            .selectExpr(
                "account_id",
                "image.*",
                "last.is_deleted",
                "last.lsn AS last_lsn",
                "lowest_balance",
                "highest_balance",
            )
        )

    def apply(self, batch: MicroBatch) -> None:
        upsert(
            self.accounts,
            batch.rows,
            [ACCOUNTS.key],
            batch.number,
            partitions=batch.partitions,
        )

    def result(self) -> DataFrame:
        return self.accounts.read().drop("id_range")


class TransactionFacts(StreamJob):
    """Loads the fact table from the stream, enriched with account owners and emails from static tables.

    `accounts` and `customers` must be unique on `account_id` and `customer_id` respectively.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        accounts: DataFrame,
        customers: DataFrame,
    ) -> None:
        partitioning = Partitioning.by_id_range(TRANSACTIONS.key)
        super().__init__(spark, base_path, partitioning)
        self.accounts = accounts
        self.emails = customers.select("customer_id", "email")
        self.facts = self.table("facts", partitioning)

    def transform(self, feed: DataFrame) -> DataFrame:
        return parse_typed_changes(feed, TRANSACTIONS).drop("op", "commit_time")

    def apply(self, batch: MicroBatch) -> None:
        # Filter both lookup tables to the batch's keys, so small batches scan them without shuffling them.
        accounts = self.accounts.join(
            batch.rows.select("account_id").distinct(), "account_id", "left_semi"
        )
        with held(with_owner(batch.rows, accounts)) as transactions:
            emails = self.emails.join(
                transactions.select("customer_id").distinct(),
                "customer_id",
                "left_semi",
            )
            enriched_df = lookup_join(transactions, emails, "customer_id")
            apply_changes(
                self.facts,
                enriched_df,
                TRANSACTIONS.key,
                batch.number,
                batch.partitions,
            )

    def result(self) -> DataFrame:
        return read_active_rows(self.facts).selectExpr(
            "transaction_id",
            "account_id",
            "customer_id",
            "email",
            "amount",
            "status",
            "txn_type AS transaction_type",
            "created_at AS transaction_time",
        )


class CustomerHistory(StreamJob):
    """Maintains an SCD Type 2 customer history with one version per change rather than per daily run.

    A late-arriving change can split or merge versions, so each affected customer's history is rebuilt
    from all of their changes.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        partitioning = Partitioning.by_id_range(CUSTOMERS.key)
        super().__init__(spark, base_path, partitioning)
        self.history = self.table("history", partitioning)

    def transform(self, feed: DataFrame) -> DataFrame:
        return parse_typed_changes(feed, CUSTOMERS).drop("op", "created_at")

    def apply(self, batch: MicroBatch) -> None:
        versions = build_customer_versions(batch.with_earlier_rows(CUSTOMERS.key))
        batch.replace_its_keys(self.history, versions, CUSTOMERS.key)

    def result(self) -> DataFrame:
        return self.history.read().drop("id_range")


def build_customer_versions(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from customer changes in log order, keeping each change's first delivery."""
    key_cols = [CUSTOMERS.key]
    tracked_cols = TRACKED_COLUMNS[CUSTOMERS]
    fallback_key = when(col("lsn").isNull(), struct(*FEED_ORDER))
    deduplicated_df = first_per_key(
        changes, [*key_cols, "lsn", fallback_key], FEED_ORDER
    )
    state = struct("is_deleted", *tracked_cols)
    is_upsert = ~col("is_deleted")
    version_end = struct(
        "commit_time", when(is_upsert, "changed").otherwise("deleted").alias("reason")
    )
    # All deletes have the same state, so one that closes no version is either dropped or the first row for its key.
    state_changes = (
        OrderedGroups.of(deduplicated_df, key_cols, LOG_ORDER)
        .scan(before={"previous": nearest_non_null(state)})
        .where(~state.eqNullSafe(col("previous")))
        .scan(
            before={"earlier": running_count(is_upsert)},
            after={"ending": nearest_non_null(version_end)},
        )
    )
    return state_changes.rows.where(is_upsert).selectExpr(
        *key_cols,
        "CAST(earlier + 1 AS INT) AS version_no",
        *tracked_cols,
        "commit_time AS valid_from",
        "ending.commit_time AS valid_to",
        "ending.reason AS end_reason",
    )
