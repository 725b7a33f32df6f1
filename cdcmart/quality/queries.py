"""Data quality checks, audits and reconciliations that run on a dataset directory."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_contains, count_distinct, count_if, lit, split

from cdcmart.functions.money import warn_on_oversized_amounts
from cdcmart.ingest import messages
from cdcmart.operators.joins import lookup_join
from cdcmart.operators.latest import union_by_name, union_with_labels
from cdcmart.parallel import run_in_parallel
from cdcmart.plans.flow import create_loaded_warehouse
from cdcmart.quality import (
    constraints,
    enforcement,
    feed_audits,
    landing_audits,
    reconcile,
    rulebook,
)
from cdcmart.reports.ledger import build_ledger_entries
from cdcmart.schema import ACCOUNTS, CUSTOMERS, TABLES, TRANSACTIONS, SourceTable
from cdcmart.sources.datasets import (
    read_all_landed,
    read_extract,
    read_feed,
    read_landed,
)
from cdcmart.storage.scratch import held, create_scratch_table
from cdcmart.warehouse.facts import BY_DAY
from cdcmart.warehouse.staging import (
    normalize_images,
    get_current_rows,
    read_current,
    read_current_for_aggregation,
)

logger = logging.getLogger(__name__)

_MONEY_TABLES = (ACCOUNTS, TRANSACTIONS)


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed values that violate the source's NOT NULL constraints.

    The source rejects these nulls, so the values were lost in transit. Returns one row per landed
    version and missing column, with the originating file.
    """
    return _apply_per_table(spark, data_dir, constraints.missing_values)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer emails and ids reused by multiple source rows.

    Either would merge distinct customers or rows downstream. `occurrences` counts the staged customers
    sharing an email, or the distinct `created_at` strings for an id.
    """
    duplicate_emails = constraints.find_duplicate_emails(
        read_landed(spark, data_dir, CUSTOMERS)
    )
    reused_ids = _apply_per_table(
        spark, data_dir, lambda landed, _: constraints.find_reused_ids(landed)
    )
    return reused_ids.unionByName(
        duplicate_emails.withColumn("source_table", lit(CUSTOMERS.name))
    )


def check_money_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balances and amounts that violate the source's CHECK constraints or two-decimal money type.

    Returns one row per landed version and violated `rule`: a negative balance, a non-positive
    amount, a value with more than 16 digits, or a value with fractional cents.
    """
    return _apply_per_table(
        spark, data_dir, constraints.money_out_of_range, _MONEY_TABLES
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts and transactions with a missing or late-arriving parent.

    The affected facts have no owner, either permanently or until the parent lands. Returns one row per
    affected staged child, with the first landing times of the child and its parent.
    """

    def check_foreign_key(landed: DataFrame, table: SourceTable) -> DataFrame:
        return constraints.find_foreign_key_violations(
            landed, read_landed(spark, data_dir, table.parent), table
        )

    return _apply_per_table(
        spark, data_dir, check_foreign_key, [table for table in TABLES if table.parent]
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account and transaction types outside the accepted values.

    Reports match these codes exactly, so they skip such rows. Returns one row per column and value,
    with the affected row and id counts and the first and last landing times.
    """
    return _apply_per_table(
        spark, data_dir, constraints.unaccepted_values, (ACCOUNTS, TRANSACTIONS)
    ).drop("source_table")


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed strings that exceed the source's column length limits.

    Systems that rely on those limits would truncate or reject them. Returns one row per landed
    version and column. Lengths are measured in code points.
    """
    return _apply_per_table(spark, data_dir, constraints.overlong_texts)


def check_transfer_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers without a receiver, self-transfers, and non-transfers that have a receiver.

    The source doesn't enforce this rule, but ledgers rely on it. Returns one row per staged transaction
    that violates it, regardless of status.
    """
    return constraints.find_invalid_transfers(
        read_current(spark, data_dir, TRANSACTIONS)
    )


def check_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load all data, then validate the warehouse against each source rule.

    Run this before relying on the tables. All violations are stored, and a failing rule does not stop
    the others. `failing_from_feed` distinguishes ongoing feed problems from historical ones.
    """
    return rulebook.check_rules(create_loaded_warehouse(spark, data_dir)[0])


def apply_column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accounts and transactions with the source's column defaults applied, and return the result.

    Balance defaults to 0, currency to USD and status to COMPLETED. Returns one row per staged id,
    where `defaults_used` counts the values that were filled in.
    """

    def write_with_defaults(landed: DataFrame, table: SourceTable) -> DataFrame:
        with_defaults = enforcement.fill_defaults(
            get_current_rows(landed, table), table
        )
        return (
            create_scratch_table(spark, table.name)
            .replace(with_defaults)
            .read()
            .withColumnRenamed(table.key, "row_id")
        )

    stored_rows = _apply_per_table(spark, data_dir, write_with_defaults, _MONEY_TABLES)
    return stored_rows.select(
        "source_table", "row_id", "balance", "currency", "status", "defaults_used"
    )


def cascade_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed tables with cascading deletes applied, and return the removed ids.

    At the source, deleting a customer cascades to their accounts and those accounts' transactions, but
    deletes never land. Returns one row per removed id, with the highest deleted level as its `cause`
    and the number of versions removed.
    """
    deleted_ids = enforcement.cascade(
        messages.changes(read_feed(spark, data_dir)), read_all_landed(spark, data_dir)
    )

    def purge_deleted_rows(landed: DataFrame, table: SourceTable) -> DataFrame:
        create_scratch_table(spark, table.name).replace(
            lookup_join(landed, deleted_ids[table], "id", "left_anti").select(
                *landed.columns
            )
        )
        version_counts = landed.groupBy("id").agg(
            count_distinct("change_pos").alias("versions_removed")
        )
        return (
            deleted_ids[table]
            .join(version_counts, "id")
            .withColumnRenamed("id", "row_id")
        )

    return _apply_per_table(spark, data_dir, purge_deleted_rows)


def validated_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transactions that meet every constraint, quarantine the rest, and return both.

    Returns one row per staged transaction. `broken_rules` lists every rule it violates, not just the
    first. Violation counts per rule are logged.
    """
    validated = enforcement.validate_transactions(
        read_landed(spark, data_dir, TRANSACTIONS),
        read_current(spark, data_dir, ACCOUNTS),
    )
    violated_rules = split("broken_rules", ",")
    rejection_metrics = Observation()
    violation_counts = [
        count_if(array_contains(violated_rules, rule)).alias(rule)
        for rule in enforcement.transaction_rules()
    ]
    facts = create_scratch_table(spark, "facts", BY_DAY)
    quarantine = create_scratch_table(spark, "quarantine")
    with held(normalize_images(validated, TRANSACTIONS)) as normalized:
        rejected = normalized.where("NOT accepted").observe(
            rejection_metrics, *violation_counts
        )
        run_in_parallel(
            spark,
            [
                partial(facts.replace, normalized.where("accepted")),
                partial(quarantine.replace, rejected),
            ],
        )
    logger.info("transactions refused per rule: %s", rejection_metrics.get)
    return union_by_name([facts.read(), quarantine.read()]).select(
        "transaction_id", "accepted", "broken_rules", "status", "amount", "customer_id"
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types found in row images, and when each appeared.

    Detects new or retyped source columns before they break a model. `share` is the fraction of a table's
    images that have the field with that type, and `declared` indicates whether it is in the staging schema.
    """
    return feed_audits.detect_schema_drift(messages.images(read_feed(spark, data_dir)))


def feed_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the change feed.

    Offsets are consecutive within a topic partition, so each gap indicates lost messages. Each row
    includes the broker times of the messages before and after the gap.
    """
    return feed_audits.find_offset_gaps(read_feed(spark, data_dir))


def feed_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates, deletes, and resent and out-of-order changes per table and day.

    Measures deviation from exactly-once, in-order delivery. A change is `resent` if an earlier change
    to the same row had the same LSN, and `stale` if an earlier one had a higher LSN.
    """
    return feed_audits.audit_replays(messages.changes(read_feed(spark, data_dir)))


def feed_landing_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that are out of date after landing, with the cause.

    Landing drops deletes and bare envelopes, and keeps images in arrival order rather than database
    log order. The returned ids need to be repaired or re-read from the source.
    """
    return feed_audits.find_landing_losses(messages.changes(read_feed(spark, data_dir)))


def approx_feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the lag between a database commit and its arrival at the broker.

    This is the earliest sign of a stalled connector. Per table and hour, the count and maximum lag in
    seconds are exact, while the percentiles come from a sketch.
    """
    return feed_audits.compute_hourly_lag(messages.changes(read_feed(spark, data_dir)))


def landing_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landed row and file counts and the longest gap between writes, per table and day.

    Days with no data are included so that operators can spot outages.
    `short_files` counts files closed before they were full, and `longest_wait` is in seconds.
    """
    return landing_audits.compute_freshness(read_all_landed(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days between a transaction's event time and its first landing.

    Use it to choose the lookback window for a fact load: `share_landed` is the fraction of transactions
    that are at most `days_late` calendar days late.
    """
    return landing_audits.compute_lateness(
        warn_on_oversized_amounts(read_landed(spark, data_dir, TRANSACTIONS), "amount")
    )


def staging_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids for which ordering by creation time is ambiguous or selects an outdated version.

    Staging ranks by `created_at`, which updates rarely change. `tied_contents` counts the distinct
    versions tied for the top rank, and `outdated` indicates that the last version to arrive wasn't staged.
    """
    return _apply_per_table(spark, data_dir, landing_audits.order_audit)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, string lengths and approximate distinct counts for every landed column.

    Gives a first look at unfamiliar or suspect data in one pass per table. All landed rows are included,
    and only `distinct_values` is approximate.
    """
    return _apply_per_table(spark, data_dir, landing_audits.column_profile)


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that dominate change volume as payer, as payee or through their own changes.

    These hot keys skew joins and partitions. A fixed-size sketch reports every account with at least
    0.2% of a role's rows, and none with less than 0.1%.
    """
    transactions, accounts = (
        read_landed(spark, data_dir, table) for table in (TRANSACTIONS, ACCOUNTS)
    )
    return union_with_labels(
        "role",
        {
            "payer": landing_audits.find_heavy_hitter_accounts(
                transactions, "account_id"
            ),
            "payee": landing_audits.find_heavy_hitter_accounts(
                transactions, "related_account_id"
            ),
            "changed": landing_audits.find_heavy_hitter_accounts(accounts, "id"),
        },
    )


def reconcile_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staged rows with the database extract to find lost inserts, updates and deletes.

    Returns one row per id that is `missing`, `extra` or `different` in staging. For `different` rows,
    `differing_columns` lists the mismatched columns.
    """

    def compare_rows(landed: DataFrame, table: SourceTable) -> DataFrame:
        return reconcile.find_row_differences(
            landed, read_extract(spark, data_dir, table), table
        )

    return _apply_per_table(spark, data_dir, compare_rows)


def reconcile_by_checksum(
    spark: SparkSession, data_dir: str, range_bits: int = 6
) -> DataFrame:
    """Compare checksums per id range between the staged tables and the database extract.

    This is a cheap first reconciliation pass: only mismatched ranges need to be compared row by row
    or re-extracted. Increase `range_bits` for wider ranges when differences are rare.
    """

    def compare_checksums(landed: DataFrame, table: SourceTable) -> DataFrame:
        return reconcile.compare_range_checksums(
            landed, read_extract(spark, data_dir, table), table, range_bits
        )

    return _apply_per_table(spark, data_dir, compare_checksums)


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily control totals of staged transactions against the database, exact to the cent.

    Returns one row per day and type found on either side, with both sides' counts and sums. Rows with a
    null time or type form their own groups, so the totals cover every row.
    """
    staged = read_current_for_aggregation(spark, data_dir, TRANSACTIONS)
    return reconcile.compare_daily_totals(
        staged, read_extract(spark, data_dir, TRANSACTIONS)
    )


def reconcile_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's balance change against its completed transactions.

    `unexplained` is the last landed balance minus the first, minus the net of the account's ledger
    entries. A nonzero value indicates a lost transaction or update.
    """
    ledger_entries = build_ledger_entries(
        read_current_for_aggregation(spark, data_dir, TRANSACTIONS)
    )
    return reconcile.compute_balance_discrepancies(
        warn_on_oversized_amounts(read_landed(spark, data_dir, ACCOUNTS), "balance"),
        ledger_entries,
    )


def _apply_per_table(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, SourceTable], DataFrame],
    tables: Sequence[SourceTable] = TABLES,
) -> DataFrame:
    """Apply `transform` to each table's landed rows and union the results, labeled by `source_table`."""
    results = run_in_parallel(
        spark,
        [
            partial(transform, read_landed(spark, data_dir, table), table)
            for table in tables
        ],
    )
    return union_with_labels(
        "source_table", {table.name: result for table, result in zip(tables, results)}
    )
