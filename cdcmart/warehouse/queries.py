"""Build the warehouse models from a dataset directory by replaying their runs in a temporary workspace."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from cdcmart.functions.times import DAY, at
from cdcmart.ingest.messages import parse_typed_changes
from cdcmart.operators.latest import latest_per_key, union_by_name
from cdcmart.operators.scd2 import version_number
from cdcmart.parallel import run_in_parallel
from cdcmart.runs import EXTRACT_TIME, MIDWEEK, REPORT_TIME, RUNS, Run
from cdcmart.schema import (
    ACCOUNTS,
    CUSTOMERS,
    TRANSACTIONS,
    Field,
    FieldKind,
    SourceTable,
)
from cdcmart.sources.datasets import read_extract, read_feed, read_landed
from cdcmart.storage.scratch import checkpoint_with_metric, held, create_scratch_table
from cdcmart.storage.table import Partitioning, Table
from cdcmart.warehouse import facts, history, marts, replicas, timeline
from cdcmart.warehouse.catalog import HISTORY_TABLES, MART_TABLES, Warehouse
from cdcmart.warehouse.staging import (
    get_current_rows,
    read_current,
    build_staging_view,
    with_numeric_ids,
)

# A field added to transactions partway through the CDC feed, and the cutoff between the two merge batches.
CHANNEL = Field("channel", FieldKind.TEXT, required=False)
SECOND_MERGE_FROM = datetime(2026, 3, 5)


def stage_customers(
    spark: SparkSession, data_dir: str, run_time: datetime = REPORT_TIME
) -> DataFrame:
    """Return the typed staging view with the latest raw row for each customer.

    Rows are ranked by `created_at` parsed as a timestamp. Null or unparseable values rank highest, and
    ties go to the latest arrival. Rows with a null id are deduplicated to a single row.
    """
    return _build_staging_view(spark, data_dir, CUSTOMERS, run_time)


def stage_accounts(
    spark: SparkSession, data_dir: str, run_time: datetime = REPORT_TIME
) -> DataFrame:
    """Return the typed staging view with the latest raw row for each account.

    Rows are ranked by `created_at` compared as a string. Nulls rank highest, and ties go to the latest
    arrival. Rows with a null id are deduplicated to a single row.
    """
    return _build_staging_view(spark, data_dir, ACCOUNTS, run_time)


def stage_transactions(
    spark: SparkSession, data_dir: str, run_time: datetime = REPORT_TIME
) -> DataFrame:
    """Return the typed staging view with the latest raw row for each transaction.

    Rows are deduplicated in the same way as accounts. Ids are cast to strings, and `created_at` becomes
    `transaction_time`, with its time zone dropped.
    """
    return _build_staging_view(spark, data_dir, TRANSACTIONS, run_time)


def snapshot_customers(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = RUNS
) -> DataFrame:
    """Return the SCD2 customer history after `runs`, tracking changes to name and email.

    The source holds only current state, so the warehouse snapshots it on each run. A version is valid
    from the run that opened it to the run that closed it. A null id never matches, so it gets a new
    open version on every run.
    """
    return _build_published_history(spark, data_dir, CUSTOMERS, runs)


def snapshot_accounts(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = RUNS
) -> DataFrame:
    """Return the SCD2 account history after `runs`, tracking changes to owner, type and balance.

    A change to currency or `created_at` alone creates no version and is not recorded. Otherwise this
    behaves like the customer history.
    """
    return _build_published_history(spark, data_dir, ACCOUNTS, runs)


def customer_mart(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = RUNS
) -> DataFrame:
    """Return the customer dimension, rebuilt from the history table after each run.

    There is one row per version, with its validity interval. `is_open` marks the active version.
    `is_current` is inverted here, for compatibility with reports that rely on that behavior.
    """
    return _build_mart(spark, data_dir, CUSTOMERS, runs)


def accounts_mart(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = RUNS
) -> DataFrame:
    """Return the account dimension, rebuilt from the history table after each run.

    There is one row per version, with its validity interval. `is_current` marks the active version.
    """
    return _build_mart(spark, data_dir, ACCOUNTS, runs)


def snapshot_accounts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the account history in a single job, as if a snapshot had run every midnight.

    This recovers or initializes a history without replaying one run per day. Validity intervals are
    checked before they are written, and daily snapshots can resume from the result.
    """
    history_table = create_scratch_table(spark, "account-history", history.BY_OPEN_FLAG)
    history.backfill(history_table, read_landed(spark, data_dir, ACCOUNTS), ACCOUNTS)
    return history_table.read().select(
        col("account_id").cast("bigint"),
        version_number("account_id").alias("version_no"),
        col("customer_id").cast("bigint"),
        "account_type",
        "balance",
        "currency",
        "valid_from",
        "valid_to",
    )


def snapshot_accounts_with_deletes(
    spark: SparkSession, data_dir: str, extract_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Build an account history from nightly replica snapshots, closing the versions of deleted accounts.

    Landed data has no deletes, so the standard history leaves deleted accounts open forever. This one starts
    from the extract and applies the CDC feed; `end_reason` records whether a version was changed or deleted.
    """
    columns = ["account_id", "customer_id", "account_type", "balance", "currency"]
    history_table = create_scratch_table(spark, "account-history", history.BY_OPEN_FLAG)
    for run_time, replica in _iter_nightly_account_replicas(
        spark, data_dir, extract_time
    ):
        history.snapshot(
            history_table,
            replica.read().select(*columns, "is_deleted"),
            ACCOUNTS,
            run_time,
        )
    return history_table.read().select(*columns, "valid_from", "valid_to", "end_reason")


def merge_feed_into_accounts(
    spark: SparkSession, data_dir: str, extract_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the accounts replica after merging each day's inserts, updates and deletes into the extract.

    Each account reflects its latest change in log order, so a stale change in a later batch cannot
    overwrite a newer one or restore a deleted account. `last_lsn` is null for unchanged rows.
    """
    *_, (_, replica) = _iter_nightly_account_replicas(spark, data_dir, extract_time)
    return replicas.read_active_rows(replica).selectExpr(
        ACCOUNTS.key, *ACCOUNTS.value_columns, "lsn AS last_lsn"
    )


def restore_accounts_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = MIDWEEK
) -> DataFrame:
    """Restore the accounts table to a point in time from the extract and the change log.

    Daily histories capture only the state at midnight. Incidents and disputes need intraday state,
    excluding accounts deleted by then. `last_lsn` identifies the last change applied to each row.
    """
    extract = read_extract(spark, data_dir, ACCOUNTS)
    changes = parse_typed_changes(read_feed(spark, data_dir), ACCOUNTS)
    accounts = replicas.restore_as_of(extract, changes, ACCOUNTS, as_of)
    return accounts.selectExpr(ACCOUNTS.key, *ACCOUNTS.value_columns, "lsn AS last_lsn")


def merge_feed_into_transactions(
    spark: SparkSession, data_dir: str, cutoff: datetime = SECOND_MERGE_FROM
) -> DataFrame:
    """Merge two CDC batches into a day-partitioned transactions replica with soft deletes.

    Only partitions containing a changed transaction are rewritten. Deleted transactions are flagged and
    keep their last values. The schema evolves to add `channel` in the first batch that populates it.
    """
    replica = create_scratch_table(
        spark, "transactions", Partitioning.by_day("created_at", "txn_date")
    )
    replica.replace(
        replicas.from_extract(read_extract(spark, data_dir, TRANSACTIONS), TRANSACTIONS)
    )
    before_cutoff = col("broker_time") < at(cutoff)
    for batch_id, batch_filter in enumerate([before_cutoff, ~before_cutoff]):
        with held(
            parse_typed_changes(
                read_feed(spark, data_dir).where(batch_filter), TRANSACTIONS, [CHANNEL]
            )
        ) as batch:
            replicas.apply_with_soft_deletes(
                replica, batch, TRANSACTIONS, [CHANNEL.name], batch_id
            )
    df = replica.read()
    channel = (
        col("channel")
        if "channel" in df.columns
        else lit(None).cast("string").alias("channel")
    )
    value_columns = ["account_id", "txn_type", "amount", "status", "txn_date"]
    return df.select("transaction_id", *value_columns, channel, "is_deleted")


def fact_transactions_full(
    spark: SparkSession, data_dir: str, run_time: datetime = REPORT_TIME
) -> DataFrame:
    """Run a full load of the fact table, joining every transaction to its account's current owner.

    Use this for the initial load, or to recover changes that incremental loads missed. Transactions
    with no matching account are kept with a null owner.
    """
    fact_table = create_scratch_table(spark, "facts", facts.BY_DAY)
    accounts = build_staging_view(
        read_landed(spark, data_dir, ACCOUNTS), ACCOUNTS, run_time
    )
    facts.load_full(
        fact_table, read_landed(spark, data_dir, TRANSACTIONS), accounts, run_time
    )
    return fact_table.read().select(*facts.FACT_COLUMNS)


def fact_transactions_incremental(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = RUNS
) -> DataFrame:
    """Load the fact table incrementally, merging only rows newer than its latest transaction.

    This is the cheapest strategy, but it misses late-arriving rows and subsequent status changes;
    `fact_missed_changes` reports them. Each fact has the owner and load timestamp from the run that
    wrote it.
    """
    return _run_fact_loads(
        spark, data_dir, runs, facts.load_past_watermark, facts.BY_DAY
    ).select(*facts.FACT_COLUMNS)


def fact_lookback_merge(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run] = RUNS,
    lookback: timedelta = facts.DEFAULT_LOOKBACK,
) -> DataFrame:
    """Load the fact table incrementally, with a lookback window to capture late-arriving rows.

    Transactions within `lookback` of the watermark (the latest stored fact) are merged again. A table
    with no watermark gets a full load, so an empty table recovers.
    """
    loader = partial(facts.load_with_lookback, lookback=lookback)
    return with_numeric_ids(
        _run_fact_loads(spark, data_dir, runs, loader, facts.BY_DAY)
    ).select(
        "transaction_id",
        "account_id",
        "customer_id",
        "amount",
        "status",
        "transaction_time",
        "load_timestamp",
    )


def fact_merge_by_arrival(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = RUNS
) -> DataFrame:
    """Load the fact table incrementally, merging the rows that landed since the previous run.

    This captures all late-arriving rows and status changes without rereading earlier input. `first_loaded`
    and `load_timestamp` are the times of the first and last runs that wrote each fact.
    """
    return with_numeric_ids(
        _run_fact_loads(spark, data_dir, runs, facts.load_by_arrival, facts.BY_DAY)
    ).select(
        "transaction_id",
        "account_id",
        "customer_id",
        "amount",
        "status",
        "transaction_time",
        "first_loaded",
        "load_timestamp",
    )


def fact_owner_repair(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = RUNS
) -> DataFrame:
    """Load each transaction into the fact table once, and backfill owners from late-arriving accounts.

    A transaction may land before its account. Later runs fill in the missing owner and set
    `repaired_at`; an existing owner is never overwritten.
    """
    return _run_fact_loads(
        spark, data_dir, runs, facts.load_once, facts.BY_OWNER_KNOWN
    ).select(
        "transaction_id",
        "account_id",
        "amount",
        "customer_id",
        "first_loaded",
        "repaired_at",
    )


def fact_missed_changes(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = RUNS
) -> DataFrame:
    """Return the transactions that watermark-based loads would miss or leave stale.

    Reconciles the facts that `runs` would load against the final staging view. `problem` is `late` or
    `no_time` for a transaction that was never loaded, and `stale` for one whose values differ.
    """
    landed = read_landed(spark, data_dir, TRANSACTIONS)
    max_time = F.max("transaction_time")
    initial_batch, watermark = checkpoint_with_metric(
        build_staging_view(runs[0].visible(landed), TRANSACTIONS, runs[0].time),
        max_time,
    )
    batches = [initial_batch]
    for run in runs[1:]:
        batch, batch_watermark = checkpoint_with_metric(
            facts.get_staged_after(run.visible(landed), watermark, run.time), max_time
        )
        batches.append(batch)
        watermark = batch_watermark or watermark
    loaded_facts = latest_per_key(
        union_by_name(batches), facts.FACT_KEY, ["load_timestamp"]
    )
    return facts.find_missed_changes(
        loaded_facts,
        build_staging_view(runs[-1].visible(landed), TRANSACTIONS, runs[-1].time),
    )


def fact_owner_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its point-in-time account version and the account's current owner.

    Account ownership can change, and audits need the owner at transaction time. The effective version is
    the account as staged at the start of the transaction's day, provided it had landed by then.
    """
    return timeline.join_owners_as_of(
        read_current(spark, data_dir, TRANSACTIONS),
        read_landed(spark, data_dir, ACCOUNTS),
    )


def customer_account_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which an account's owner, type and owner contact details were unchanged.

    Use this to look up the contact for an account on any given day. Intervals start at midnight and are
    contiguous; a balance change does not start a new one.
    """
    return timeline.build_account_timeline(
        read_landed(spark, data_dir, ACCOUNTS), read_landed(spark, data_dir, CUSTOMERS)
    )


def _build_staging_view(
    spark: SparkSession, data_dir: str, table: SourceTable, run_time: datetime
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    warehouse.raw.append({table: read_landed(spark, data_dir, table)})
    return warehouse.staging_view(table, run_time)


def _run_snapshot(
    warehouse: Warehouse, data_dir: str, table: SourceTable, run: Run
) -> Table:
    history_table = warehouse.tables[HISTORY_TABLES[table]]
    landed = run.visible(read_landed(warehouse.spark, data_dir, table))
    history.snapshot(
        history_table, build_staging_view(landed, table, run.time), table, run.time
    )
    return history_table


def _build_published_history(
    spark: SparkSession, data_dir: str, table: SourceTable, runs: Sequence[Run]
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    for run in runs:
        _run_snapshot(warehouse, data_dir, table, run)
    warehouse.publish()
    versions = spark.table(f"{warehouse.namespace}.{HISTORY_TABLES[table]}")
    return versions.select(
        table.key,
        *table.value_columns,
        "load_timestamp",
        "version_id",
        "valid_from",
        "valid_to",
    )


def _build_mart(
    spark: SparkSession, data_dir: str, table: SourceTable, runs: Sequence[Run]
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    mart = warehouse.tables[MART_TABLES[table]]
    for run in runs:
        mart.replace(
            marts.DIMENSION_BUILDERS[table](
                _run_snapshot(warehouse, data_dir, table, run).read()
            )
        )
    return mart.read()


def _run_fact_loads(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run],
    loader: facts.FactLoader,
    partitioning: Partitioning,
) -> DataFrame:
    fact_table = create_scratch_table(spark, "facts", partitioning)
    transactions, accounts = (
        read_landed(spark, data_dir, table) for table in (TRANSACTIONS, ACCOUNTS)
    )
    for run in runs:
        loader(
            fact_table,
            run.visible(transactions),
            get_current_rows(run.visible(accounts), ACCOUNTS),
            run.time,
        )
    return fact_table.read()


def _iter_nightly_account_replicas(
    spark: SparkSession, data_dir: str, extract_time: datetime
) -> Iterator[tuple[datetime, Table]]:
    """Yield `(run_time, replica)` after the initial extract, then at midnight after each day with changes.

    The feed is parsed once and partitioned by day. Changes that predate the extract go in the extract's day.
    """
    replica = create_scratch_table(spark, "accounts")
    batches = create_scratch_table(
        spark, "account-changes", Partitioning.by_day("seen_at")
    )
    extract = replicas.from_extract(read_extract(spark, data_dir, ACCOUNTS), ACCOUNTS)
    changes = parse_typed_changes(read_feed(spark, data_dir), ACCOUNTS).select(
        *extract.columns
    )
    timestamped_changes = changes.withColumn(
        "seen_at", greatest("broker_time", at(extract_time))
    )
    run_in_parallel(
        spark,
        [
            partial(replica.replace, extract),
            partial(batches.replace, timestamped_changes),
        ],
    )
    yield extract_time, replica
    for day in batches.partitions():
        replicas.apply_changes(
            replica, batches.read([day]).select(*extract.columns), ACCOUNTS.key, day
        )
        yield datetime.fromisoformat(day) + DAY, replica
