"""End-to-end runs and failure recovery scenarios over a dataset directory, each in an isolated warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract,
    struct,
    when,
)

from cdcmart.functions.fields import id_field
from cdcmart.functions.money import as_double, zero_if_null, total
from cdcmart.functions.rules import first_match
from cdcmart.functions.times import DAY, at
from cdcmart.ingest.landing import Landing
from cdcmart.ingest.revisions import LandedFiles
from cdcmart.operators.joins import lookup_join
from cdcmart.operators.latest import union_by_name, union_with_labels
from cdcmart.operators.merge import DuplicateKeyError
from cdcmart.plans import drills
from cdcmart.plans.daily import LAYERS, run_daily, run_report
from cdcmart.plans.erasure import erase_customers
from cdcmart.plans.flow import (
    run_pipeline,
    continuous_ingest,
    ingest,
    create_loaded_warehouse,
)
from cdcmart.plans.resync import find_differences, resync
from cdcmart.runs import EXTRACT_TIME, MIDWEEK, REPORT_TIME, RUNS, WEEK_END, Run
from cdcmart.schema import (
    ACCOUNTS,
    CUSTOMERS,
    FEED_ORDER,
    TABLES,
    TRANSACTIONS,
    SourceTable,
)
from cdcmart.sources.datasets import (
    read_all_extracts,
    read_all_landed,
    read_extract,
    read_feed,
    stream_feed,
)
from cdcmart.sources.feed import FeedReplayer
from cdcmart.storage.scratch import (
    eager_checkpoint,
    create_scratch_table,
    new_scratch_path,
)
from cdcmart.warehouse.catalog import FACT_TABLE, HISTORY_TABLES, MART_TABLES, Warehouse
from cdcmart.warehouse.facts import load_complete, merge_facts, with_owner
from cdcmart.warehouse.history import snapshot
from cdcmart.warehouse.staging import (
    select_staging_columns,
    get_current_rows,
    get_latest_images,
    build_staging_view,
)

logger = logging.getLogger(__name__)


def daily_warehouse_run(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = RUNS
) -> DataFrame:
    """Execute the daily runs and report control totals for all five tables after each.

    Each run merges both history tables, then the facts, and then rebuilds both marts. The totals are what
    an operator checks the next morning: counts of rows, ids, new rows and open rows, and sums of balances or amounts.
    """
    warehouse = Warehouse.temporary(spark)
    reports = []
    for run in runs:
        _load_arrivals(warehouse, data_dir, run)
        run_daily(warehouse, run.time)
        reports.append(run_report(warehouse.tables, run.time))
    return union_by_name(reports).drop("latest_stamp", "huge_values")


def run_selected_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call `run_daily` with five different layer selections and report every table's state after each.

    An operator reruns one layer after a fix and expects the others to be unchanged. The selections are:
    all layers; snapshots; marts; facts; snapshots and marts. `latest_stamp` is the most recent run
    reflected in a table.
    """
    warehouse = Warehouse.temporary(spark)
    selections_by_run = [
        [LAYERS],
        [["snapshots"], ["marts"]],
        [["facts"], ["snapshots", "marts"]],
    ]
    reports = []
    for run, layer_selections in zip(RUNS, selections_by_run):
        _load_arrivals(warehouse, data_dir, run)
        for layers in layer_selections:
            run_daily(warehouse, run.time, layers)
            reports.append(
                run_report(warehouse.tables, run.time).withColumn(
                    "call_no", lit(len(reports) + 1)
                )
            )
    return union_by_name(reports).select(
        "call_no", "table_name", "row_count", "latest_stamp"
    )


def daily_run_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject write failures into two of three daily runs, retry them, and summarize the tables per account.

    The second run fails on the fact table; the third writes the account history but fails on the customer history.
    """
    warehouse = Warehouse.temporary(spark)
    for run, failing_tables in zip(
        RUNS, [[], [FACT_TABLE], [HISTORY_TABLES[CUSTOMERS]]]
    ):
        _load_arrivals(warehouse, data_dir, run)
        drills.fail_next_write(warehouse, failing_tables)
        run_daily(warehouse, run.time, retries=1)

    versions = (
        warehouse.tables[MART_TABLES[ACCOUNTS]]
        .read()
        .select("account_id", "customer_id", "is_current")
    )
    fact_rows = (
        warehouse.tables[FACT_TABLE]
        .read()
        .select("account_id", "amount", lit(True).alias("is_fact"))
    )
    current_owner = when(
        col("is_current") & col("account_id").isNotNull(), col("customer_id")
    )
    accounts = (
        union_by_name([versions, fact_rows])
        .groupBy("account_id")
        .agg(
            F.count("is_current").alias("version_count"),
            count_if("is_current").alias("open_versions"),
            F.count("is_fact").alias("fact_rows"),
            total("amount").alias("fact_amount"),
            F.max(current_owner).alias("customer_id"),
        )
    )
    owner_version_counts = (
        warehouse.tables[MART_TABLES[CUSTOMERS]].read().groupBy("customer_id").count()
    )
    return lookup_join(accounts, owner_version_counts, "customer_id").select(
        "account_id",
        "version_count",
        "open_versions",
        "fact_rows",
        as_double("fact_amount"),
        zero_if_null("count").alias("owner_versions"),
    )


def land_change_feed_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = MIDWEEK
) -> DataFrame:
    """Stop, crash and restart the landing stream, and count the rows landed by each run.

    Run 1 lands the messages before `stop_at`. Run 2 receives the rest, crashes between writing a batch and
    committing it, and is restarted. Run 3 finds no new messages.
    """
    landing = Landing(spark, new_scratch_path(spark, "landing"))
    replayer = FeedReplayer(read_feed(spark, data_dir), cuts=[stop_at])
    feed = replayer.stream()
    batches = replayer.waves()
    next(batches)
    landing.start(feed, run_no=1).awaitTermination()
    next(batches)
    drills.crash_landing(landing, feed, run_no=2)
    landing.start(feed, run_no=2).awaitTermination()
    landing.start(feed, run_no=3).awaitTermination()
    return (
        landing.images()
        .groupBy("run_no", "source_table", "landing_date", "msg_partition")
        .agg(
            F.count("*").alias("landed_rows"),
            count_distinct("msg_offset").alias("distinct_offsets"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


def feed_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the landed history, then process the change feed through to the marts.

    Returns each fact with its account's current balance and its customer's current email.
    """
    warehouse, landing = create_loaded_warehouse(spark, data_dir, with_feed=False)
    run_daily(warehouse, REPORT_TIME)
    run_pipeline(stream_feed(spark, data_dir), landing, warehouse, WEEK_END)
    return _join_facts_with_dimensions(warehouse).drop(
        "related_account_id", "transaction_type"
    )


def daily_run_complete(
    spark: SparkSession, data_dir: str, second_run_time: datetime = datetime(2026, 3, 4)
) -> DataFrame:
    """Execute three end-to-end runs with complete fact loads, and return the facts joined to their dimensions.

    Each run merges the transactions with a raw row that no earlier run processed, and backfills owners
    that have since arrived. This picks up late-arriving rows and status changes without a full refresh.
    """
    warehouse, landing = create_loaded_warehouse(spark, data_dir, with_feed=False)
    run_daily(warehouse, REPORT_TIME, load_facts=load_complete)
    replayer = FeedReplayer(read_feed(spark, data_dir), cuts=[second_run_time])
    for _, run_time in zip(replayer.waves(), (second_run_time, WEEK_END)):
        run_pipeline(
            replayer.stream(), landing, warehouse, run_time, load_facts=load_complete
        )
    return _join_facts_with_dimensions(warehouse)


def run_layers_concurrently(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute a daily run concurrently with ingestion, then check that no data was lost.

    The run starts after the first half of the feed and overlaps the second. `ownerless_facts` counts its
    facts that have no owner even though the account landed no later than the run's transactions. Once the
    streams have drained, another run merges the rest. For each source table, the result counts the landed
    and raw rows, and the non-null ids in raw and in the warehouse (open mart rows, or facts).
    `complete` is true when both pairs of counts match and no owner was missed.
    """
    warehouse, landing = create_loaded_warehouse(spark, data_dir, with_feed=False)
    replayer = FeedReplayer(read_feed(spark, data_dir), cuts=[MIDWEEK])
    batches = replayer.waves()
    with continuous_ingest(
        replayer.stream(), landing, warehouse, "500 milliseconds", "1 second"
    ) as drain:
        next(batches)
        drain()
        next(batches)
        run_daily(warehouse, MIDWEEK, load_facts=load_complete)
        drain()
    missed_owner_count = when(
        col("source_table") == TRANSACTIONS.name, _find_missed_owners(warehouse).count()
    ).otherwise(0)
    run_daily(warehouse, WEEK_END, load_facts=load_complete)
    return (
        _summarize_completeness(warehouse, landing, read_all_landed(spark, data_dir))
        .withColumn("ownerless_facts", missed_owner_count.cast("bigint"))
        .withColumn(
            "complete",
            expr(
                "landed_rows = raw_rows AND raw_ids = warehouse_ids AND ownerless_facts = 0"
            ),
        )
    )


def live_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw and staging views once, run three loads, and report what another session sees after each.

    Analysts query these views between daily runs and expect each load to be visible immediately. The metrics
    are the raw and staged row counts, the number of distinct emails, account types or statuses, the monetary
    total and the latest timestamp.
    """
    warehouse = Warehouse.temporary(spark)
    reader_session = spark.newSession()
    landed = read_all_landed(spark, data_dir)
    run_daily(warehouse, REPORT_TIME, ["staging"])
    loads = [
        partial(
            warehouse.raw.append,
            {table: RUNS[1].visible(rows) for table, rows in landed.items()},
        ),
        partial(
            warehouse.raw.append,
            {table: RUNS[2].arrived(rows) for table, rows in landed.items()},
        ),
        partial(
            ingest,
            stream_feed(spark, data_dir),
            Landing(spark, f"{warehouse.root}/landing"),
            warehouse,
        ),
    ]
    report = create_scratch_table(spark, "view-figures")
    for load_no, load in enumerate(loads, start=1):
        load()
        metrics = union_with_labels(
            "source_table",
            {
                t.name: _compute_view_metrics(reader_session, warehouse.namespace, t)
                for t in TABLES
            },
        )
        report.append(metrics.select(lit(load_no).alias("load_no"), "*"))
    return report.read()


def expire_table_versions(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORT_TIME + DAY,
    retentions: Sequence[timedelta] = (7 * DAY, 0 * DAY),
) -> DataFrame:
    """Execute the daily runs, expire old versions with each retention period in turn, and report what remains.

    Every run writes a new copy of the marts and the open history rows, so storage would otherwise grow without bound.
    Returns one row per pass, table and run: whether that version is `retained`, its control totals if
    so, and the row count across the table's remaining files.
    """
    warehouse = Warehouse.temporary(spark)
    reports = []
    for run in RUNS:
        _load_arrivals(warehouse, data_dir, run)
        run_daily(warehouse, run.time)
    for pass_no, retention in enumerate(retentions, start=1):
        freed_bytes = {
            name: expired.freed_bytes
            for name, expired in warehouse.expire(retention, now).items()
        }
        logger.info("bytes freed with a retention of %s: %s", retention, freed_bytes)
        reports.append(
            eager_checkpoint(
                _summarize_retained_versions(warehouse).select(
                    lit(pass_no).alias("pass_no"), "*"
                )
            )
        )
    return union_by_name(reports)


def refuse_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to merge sources with duplicate keys into both history tables and the facts, and report the rejected keys.

    Merging such a source would permanently duplicate rows. After two runs, the merges are attempted with
    customers and transactions not deduplicated, and with accounts keyed by owner. Each duplicate key is reported
    with its stored row count after the rejection, which changes nothing, and after a valid third run with the same check.
    """
    warehouse = Warehouse.temporary(spark)
    landed = read_all_landed(spark, data_dir)
    last_run = RUNS[-1]
    for run in RUNS[:-1]:
        _load_arrivals(warehouse, data_dir, run)
        run_daily(warehouse, run.time, ["snapshots", "facts"])
    customers, transactions = (
        select_staging_columns(last_run.arrived(landed[t]), t, last_run.time)
        for t in (CUSTOMERS, TRANSACTIONS)
    )
    accounts = build_staging_view(landed[ACCOUNTS], ACCOUNTS, last_run.time)
    merges = {
        HISTORY_TABLES[CUSTOMERS]: partial(
            snapshot, current=customers, table=CUSTOMERS
        ),
        HISTORY_TABLES[ACCOUNTS]: partial(
            snapshot, current=accounts, table=ACCOUNTS, key=CUSTOMERS.key
        ),
        FACT_TABLE: partial(merge_facts, staged=transactions, accounts=accounts),
    }
    duplicate_keys = {
        name: _get_rejected_keys(warehouse, name, merge, last_run.time)
        for name, merge in merges.items()
    }
    report = (
        create_scratch_table(spark, "clashing-keys")
        .replace(union_with_labels("table_name", duplicate_keys))
        .read()
    )

    def add_stored_row_counts(report: DataFrame, column: str) -> DataFrame:
        keys = {
            name: warehouse.tables[name]
            .read()
            .select(_get_merge_key(name))
            .toDF("key_value")
            for name in merges
        }
        counts = (
            union_with_labels("table_name", keys)
            .groupBy("table_name", "key_value")
            .agg(F.count("*").alias(column))
        )
        return report.join(counts, ["table_name", "key_value"], "left").fillna(
            {column: 0}
        )

    report = add_stored_row_counts(report, "rows_after_refusal")
    _load_arrivals(warehouse, data_dir, last_run)
    run_daily(warehouse, last_run.time, ["snapshots", "facts"], refuse_duplicates=True)
    return add_stored_row_counts(report, "rows_after_run")


def recover_skipped_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load the row images skipped for a missing payload envelope, and report the outcome of each.

    A misconfigured converter silently loses such messages. They are backfilled into their original date
    partitions and keep their feed position, so later messages still take precedence. The `outcome` is `no_id`,
    `superseded` (by another row), `added` (new to staging) or `replaced` (overwrote a staged row).
    """
    warehouse, landing = create_loaded_warehouse(spark, data_dir)
    before_recovery = warehouse.pinned()
    recovered = landing.recover(read_feed(spark, data_dir)).withColumn(
        "id", id_field("image", "$.id")
    )
    warehouse.raw.load(landing.root)
    outcome = first_match(
        {
            "no_id": col("id").isNull(),
            "superseded": col("staged") != struct(*FEED_ORDER),
            "added": col("count").isNull(),
            "replaced": lit(True),
        }
    )

    def join_staging_state(table: SourceTable) -> DataFrame:
        table_rows = recovered.where(col("source_table") == table.name)
        candidate_images, prior_images = (
            lookup_join(state.images(table), table_rows, "id", "left_semi")
            for state in (warehouse, before_recovery)
        )
        staged = get_latest_images(candidate_images, table).select(
            "id", struct(*FEED_ORDER).alias("staged")
        )
        return lookup_join(
            lookup_join(table_rows, staged, "id"),
            prior_images.groupBy("id").count(),
            "id",
        )

    message_columns = ["source_table", "msg_partition", "msg_offset", "landing_date"]
    return union_by_name(map(join_staging_state, TABLES)).select(
        *message_columns, col("id").alias("row_id"), outcome.alias("outcome")
    )


def resync_from_source(
    spark: SparkSession, data_dir: str, run_time: datetime = REPORT_TIME + DAY
) -> DataFrame:
    """Resync rows that are missing or differ from the database extract, and report their state after the next run.

    Changes lost by CDC are never redelivered, so they can only be recovered from the source. Returns one row per
    correction: the original problem, the timestamp now in staging, and the open mart row or fact.
    """
    warehouse, landing = create_loaded_warehouse(spark, data_dir, with_feed=False)
    extracts = read_all_extracts(spark, data_dir)
    run_daily(warehouse, REPORT_TIME)
    differences = resync(warehouse, landing, extracts, EXTRACT_TIME, run_time)
    unresolved_counts = (
        union_by_name(find_differences(warehouse, extracts).values())
        .groupBy("problem")
        .count()
    )
    logger.info(
        "ids that still disagree with the extract: %s",
        dict(unresolved_counts.collect()),
    )

    def report_corrections(table: SourceTable, stored: DataFrame) -> DataFrame:
        is_fact = table is TRANSACTIONS
        staged = get_current_rows(warehouse.images(table), table).selectExpr(
            f"{table.key} AS row_id",
            f"{'transaction_time' if is_fact else 'created_at'} AS created_at",
        )
        written = stored.selectExpr(
            f"CAST({table.key} AS BIGINT) AS row_id",
            f"{'transaction_type' if is_fact else table.label} AS label",
            f"CAST({table.money or 'NULL'} AS DOUBLE) AS money",
            f"{'load_timestamp' if is_fact else 'effective_from'} AS written_at",
        )
        return (
            differences[table]
            .where("problem != 'extra'")
            .join(staged, "row_id", "left")
            .join(written, "row_id", "left")
        )

    return union_with_labels(
        "source_table",
        {
            t.name: report_corrections(t, rows)
            for t, rows in _read_current_tables(warehouse).items()
        },
    )


def erase_customer(
    spark: SparkSession, data_dir: str, customer_ids: Sequence[int] | None = None
) -> DataFrame:
    """Erase customer names and emails from landing, raw, the history and the mart, and report where they were found.

    Former customers may request erasure, and the bank must be able to prove that it complied. The daily runs
    populate the four stores first. If `customer_ids` is omitted, all landed customers that are no longer
    in the database extract are erased.
    """
    warehouse = Warehouse.temporary(spark)
    landed = read_all_landed(spark, data_dir)[CUSTOMERS]
    landed_files = LandedFiles(spark, f"{warehouse.root}/landing", CUSTOMERS)
    for run in RUNS:
        landed_files.add(run.arrived(landed))
        warehouse.raw.load(landed_files.root)
        run_daily(warehouse, run.time, ["snapshots", "marts"])
    deleted_ids = (
        landed.select("id")
        .distinct()
        .join(read_extract(spark, data_dir, CUSTOMERS), "id", "left_anti")
    )
    return erase_customers(
        warehouse,
        landed_files,
        deleted_ids if customer_ids is None else customer_ids,
        EXTRACT_TIME,
    ).report


def _read_current_tables(warehouse: Warehouse) -> dict[SourceTable, DataFrame]:
    current_dimensions = {
        table: warehouse.tables[name].read().where("effective_to IS NULL")
        for table, name in MART_TABLES.items()
    }
    return current_dimensions | {TRANSACTIONS: warehouse.tables[FACT_TABLE].read()}


def _join_facts_with_dimensions(warehouse: Warehouse) -> DataFrame:
    tables = _read_current_tables(warehouse)
    balances = tables[ACCOUNTS].select("account_id", "balance")
    emails = tables[CUSTOMERS].select("customer_id", "email")
    return lookup_join(
        lookup_join(tables[TRANSACTIONS], balances, "account_id"), emails, "customer_id"
    ).select(
        "transaction_id",
        "account_id",
        "customer_id",
        "related_account_id",
        "amount",
        "status",
        "transaction_type",
        "transaction_time",
        "load_timestamp",
        "balance",
        "email",
    )


def _find_missed_owners(warehouse: Warehouse) -> DataFrame:
    """Return facts with a null owner that could be resolved as of the last transaction batch their run processed."""
    facts = warehouse.tables[FACT_TABLE]
    batch_id = coalesce(
        regexp_extract("source_file", r"/batch=(\d+)/", 1).try_cast("int"), lit(-1)
    )
    processed = warehouse.raw.read(TRANSACTIONS).where(
        col("raw_version") <= facts.marks["raw_version"]
    )
    accounts = get_current_rows(
        warehouse.raw.images(ACCOUNTS).where(
            batch_id <= processed.agg(F.max(batch_id)).first()[0]
        ),
        ACCOUNTS,
    )
    unmatched_facts = facts.read().where("customer_id IS NULL").drop("customer_id")
    return with_owner(unmatched_facts, accounts).dropna(subset="customer_id")


def _compute_view_metrics(
    reader_session: SparkSession, namespace: str, table: SourceTable
) -> DataFrame:
    label_column, time_column = (
        ("status", "transaction_time")
        if table is TRANSACTIONS
        else (table.label, "created_at")
    )
    return reader_session.table(f"{namespace}.stage_{table.name}").agg(
        lit(reader_session.table(f"{namespace}_raw.{table.name}").count())
        .cast("bigint")
        .alias("raw_rows"),
        F.count("*").alias("staged_rows"),
        count_distinct(label_column).alias("label_count"),
        (total(table.money) if table.money else lit(None))
        .cast("double")
        .alias("money_total"),
        F.max(time_column).alias("latest_time"),
    )


def _summarize_retained_versions(warehouse: Warehouse) -> DataFrame:
    reader = warehouse.spark.read.schema("unused int").option(
        "recursiveFileLookup", True
    )
    stored_counts = {
        name: reader.parquet(f"{table.path}/data").groupBy().count()
        for name, table in warehouse.tables.items()
    }
    reports = [
        run_report(tables, run.time)
        for run in RUNS
        if (tables := warehouse.as_left_by(run.time))
    ]
    return (
        union_with_labels("table_name", stored_counts)
        .withColumn("run_time", explode(array(*(at(run.time) for run in RUNS))))
        .join(union_by_name(reports), ["table_name", "run_time"], "left")
        .selectExpr(
            "table_name",
            "run_time",
            "row_count IS NOT NULL AS retained",
            "row_count",
            "open_rows",
            "money_total",
            "count AS stored_rows",
        )
    )


def _get_merge_key(table_name: str) -> str:
    return TRANSACTIONS.key if table_name == FACT_TABLE else CUSTOMERS.key


def _get_rejected_keys(
    warehouse: Warehouse, table_name: str, merge: Callable, run_time: datetime
) -> DataFrame:
    """Return the duplicate keys a merge rejects. An injected failure aborts a valid merge, so the table is unchanged."""
    try:
        merge(
            drills.make_fail_once_table(warehouse.tables[table_name]),
            run_time=run_time,
            refuse_duplicates=True,
        )
    except DuplicateKeyError as error:
        logger.warning("%s refused a merge: %s", table_name, error)
        return error.clashes.toDF("key_value", "occurrences")
    except drills.PlannedFailure:
        logger.info("the source offered to %s repeats no key", table_name)
    return warehouse.spark.createDataFrame([], "key_value string, occurrences bigint")


def _summarize_completeness(
    warehouse: Warehouse,
    landing: Landing,
    landed_history: Mapping[SourceTable, DataFrame],
) -> DataFrame:
    counts = [
        count.withColumn("source_table", lit(table.name))
        for table, rows in _read_current_tables(warehouse).items()
        for count in (
            landed_history[table].agg(F.count("*").alias("landed_rows")),
            warehouse.raw.images(table).agg(
                F.count("*").alias("raw_rows"), count_distinct("id").alias("raw_ids")
            ),
            rows.agg(F.count(table.key).alias("warehouse_ids")),
        )
    ]
    return (
        union_by_name(
            [
                *counts,
                landing.images().select("source_table", lit(1).alias("landed_rows")),
            ]
        )
        .groupBy("source_table")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("landed_rows", "raw_rows", "raw_ids", "warehouse_ids")
            )
        )
    )


def _load_arrivals(warehouse: Warehouse, data_dir: str, run: Run) -> None:
    landed = read_all_landed(warehouse.spark, data_dir)
    warehouse.raw.append({table: run.arrived(rows) for table, rows in landed.items()})
