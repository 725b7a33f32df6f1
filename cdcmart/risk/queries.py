"""Entry points for running risk monitoring jobs against a dataset directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cdcmart.risk import networks, payments
from cdcmart.runs import REPORT_TIME
from cdcmart.schema import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from cdcmart.sources.datasets import read_landed
from cdcmart.warehouse.staging import read_current, read_current_for_aggregation


def duplicate_payment_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate payments booked within one minute under different ids.

    A retried request creates a second row that key-based deduplication cannot detect. A suspected duplicate
    has the same account, type, amount and receiver as the earlier transaction in `previous_id`.
    """
    return payments.find_suspected_duplicates(
        read_current(spark, data_dir, TRANSACTIONS)
    )


def account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account activity over trailing 1-hour and 24-hour windows for each transaction.

    These counts and amounts are common inputs to fraud rules. Each window ends at the transaction's
    timestamp, inclusive.
    """
    return payments.compute_velocity(
        read_current_for_aggregation(spark, data_dir, TRANSACTIONS)
    )


def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers that the receiver returned in full, or nearly in full, within two days.

    Round-tripping can inflate turnover or conceal the source of funds. Each matching transfer is
    paired with its earliest return of 90% to 100% of the amount.
    """
    return payments.find_round_trips(
        read_current_for_aggregation(spark, data_dir, TRANSACTIONS)
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Find accounts that have had no completed activity for 30 days.

    Incoming transfers count as activity. An account with no activity at all is considered idle since
    it was created.
    """
    accounts, transactions = (
        read_current(spark, data_dir, table) for table in (ACCOUNTS, TRANSACTIONS)
    )
    return payments.dormant(accounts, transactions, as_of)


def transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the transfer graph.

    An investigation into an account can be limited to its component. Returns one row per account
    involved in a completed transfer. Each component is identified by its minimum account id.
    """
    return networks.find_account_components(read_current(spark, data_dir, TRANSACTIONS))


def transfer_account_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by their centrality in the transfer graph.

    Runs 20 iterations of PageRank over completed transfers, weighted by amount. The scores sum to 1
    and highlight collection accounts that simple totals would miss.
    """
    return networks.compute_account_page_rank(
        read_current(spark, data_dir, TRANSACTIONS)
    )


def transfer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly transfer to one another.

    Nearly all accounts are connected, so 10 iterations of label propagation are used to find dense
    subgraphs. `inside_share` is the fraction of an account's transfers that stay within its community.
    """
    return networks.detect_communities(read_current(spark, data_dir, TRANSACTIONS))


def trace_reversed_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that funds from reversed transfers could have reached through later transfers.

    A path starts at the receiver of a reversed transfer and follows any number of completed transfers with
    increasing timestamps. Returns each account's earliest arrival time and minimum hop count.
    """
    return networks.trace_reversed_transfers(
        read_current(spark, data_dir, TRANSACTIONS)
    )


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer ids to individuals using shared email addresses.

    One person may have signed up several times. Two ids are linked if they have ever used the same
    email. Links are transitive, and `person_id` is the minimum id in each group.
    """
    return networks.resolve_customer_identities(read_landed(spark, data_dir, CUSTOMERS))
