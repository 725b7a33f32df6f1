"""The transaction fact table and its load strategies.

Every loader takes the target table, transaction row images and staged accounts, and commits its run
time with the data, so reruns are idempotent. Loaders that merge forward their `options`, such as
`refuse_duplicates`, to the merge.

    load_full            full refresh
    load_past_watermark  cheapest, but misses late-arriving rows and most status changes
    load_with_lookback   also picks up late-arriving rows within a lookback window
    load_by_arrival      captures every transaction and change, and reads only new rows
    load_complete        also backfills the owners of accounts that arrived after their transactions
    load_once            insert-only, except for backfilling a missing owner
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, struct, when

from cdcmart.functions.rules import first_match
from cdcmart.functions.times import at
from cdcmart.operators.joins import lookup_join
from cdcmart.operators.merge import merge, upsert
from cdcmart.schema import TRANSACTIONS
from cdcmart.storage.scratch import held_with
from cdcmart.storage.table import NULL_PARTITION, HighWaterMarks, Partitioning, Table
from cdcmart.warehouse.staging import (
    normalize_images,
    filter_created_since,
    get_current_rows,
    get_latest_images,
    build_staging_view,
    staging_rank,
    with_string_ids,
)

logger = logging.getLogger(__name__)

FACT_KEY = ["transaction_id"]
BY_DAY = Partitioning.by_day("transaction_time", "transaction_date")
BY_OWNER_KNOWN = Partitioning.by_flag("has_owner", "customer_id IS NOT NULL")
DEFAULT_LOOKBACK = timedelta(hours=72)

# Takes the fact table, transaction row images, staged accounts and the run time.
FactLoader = Callable[[Table, DataFrame, DataFrame, datetime], None]

FACT_COLUMNS = (
    "transaction_id",
    "account_id",
    "customer_id",
    "amount",
    "related_account_id",
    "status",
    "transaction_type",
    "transaction_time",
    "load_timestamp",
)


def with_owner(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the `customer_id` for each row's `account_id`, cast to the same type; null if the account is unknown."""
    id_type = df.schema["account_id"].dataType
    owners = accounts.select(
        col("account_id").cast(id_type), col("customer_id").cast(id_type)
    )
    return lookup_join(df, owners, "account_id")


def get_watermark(facts: Table) -> datetime | None:
    """Return the latest `transaction_time` in a `BY_DAY` table, read from its last non-empty partition."""
    days = (day for day in reversed(facts.partitions()) if day != NULL_PARTITION)
    return next(
        filter(
            None,
            (
                facts.read([day]).agg(F.max("transaction_time")).first()[0]
                for day in days
            ),
        ),
        None,
    )


def get_staged_after(
    images: DataFrame, cutoff: datetime | None, run_time: datetime
) -> DataFrame:
    """Return the staged transactions strictly after `cutoff`, or no rows if `cutoff` is None."""
    recent_df = filter_created_since(images, cutoff) if cutoff else images.limit(0)
    return build_staging_view(recent_df, TRANSACTIONS, run_time).where(
        col("transaction_time") > at(cutoff)
    )


def merge_facts(
    facts: Table,
    staged: DataFrame,
    accounts: DataFrame,
    run_time: datetime,
    **options: Any,
) -> None:
    """Enrich staged transactions with their owners and upsert them by transaction ID."""
    enriched_df = with_owner(staged, accounts).select(*FACT_COLUMNS)
    upsert(facts, enriched_df, FACT_KEY, run_time.isoformat(), **options)


def load_full(
    facts: Table, images: DataFrame, accounts: DataFrame, run_time: datetime
) -> None:
    """Overwrite the table with all staged transactions."""
    enriched_df = with_owner(
        build_staging_view(images, TRANSACTIONS, run_time), accounts
    )
    facts.rebuild(enriched_df.select(*FACT_COLUMNS), run_time.isoformat())


def load_past_watermark(
    facts: Table,
    images: DataFrame,
    accounts: DataFrame,
    run_time: datetime,
    **options: Any,
) -> None:
    """Merge the transactions after the watermark, or run a full load if the table doesn't exist."""
    if not facts.exists():
        load_full(facts, images, accounts, run_time)
    elif not facts.has_applied(run_time.isoformat()):
        merge_facts(
            facts,
            get_staged_after(images, get_watermark(facts), run_time),
            accounts,
            run_time,
            **options,
        )


def load_with_lookback(
    facts: Table,
    images: DataFrame,
    accounts: DataFrame,
    run_time: datetime,
    lookback: timedelta = DEFAULT_LOOKBACK,
    **options: Any,
) -> None:
    """Merge the transactions after the watermark minus `lookback`, or all of them if there is no watermark."""
    if facts.has_applied(run_time.isoformat()):
        return
    # A row with a null ID never matches the merge key, so every run whose lookback covers it would insert it again.
    keyed_df = images.where(col("id").isNotNull())
    watermark = get_watermark(facts)
    staged = (
        get_staged_after(keyed_df, watermark - lookback, run_time)
        if watermark
        else build_staging_view(keyed_df, TRANSACTIONS, run_time)
    )
    merge_facts(facts, staged, accounts, run_time, **options)


def load_by_arrival(
    facts: Table,
    images: DataFrame,
    accounts: DataFrame,
    run_time: datetime,
    **options: Any,
) -> None:
    """Upsert the fact for every ID with an unprocessed row image, preserving `first_loaded`.

    Each fact stores the `staging_rank` of its image, so a new image only has to be ranked against the
    stored fact, not against the ID's full history.
    """
    if facts.has_applied(run_time.isoformat()):
        return
    unprocessed_df, high_water_marks = _get_unprocessed_images(images, facts)
    latest_df = get_latest_images(unprocessed_df, TRANSACTIONS).select(
        *TRANSACTIONS.columns,
        staging_rank(TRANSACTIONS, images.columns).alias("staging_rank"),
        at(run_time).alias("first_loaded"),
    )
    latest_df = with_string_ids(
        normalize_images(latest_df, TRANSACTIONS).withColumnRenamed(
            "txn_type", "transaction_type"
        )
    )

    def resolve_by_rank(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        row = struct(
            *(
                column
                for column in source_df.columns
                if column not in (*FACT_KEY, "first_loaded")
            )
        )
        # Facts written by another load strategy have no rank, so the incoming row takes precedence.
        target_df = target_df.unionByName(source_df.limit(0), allowMissingColumns=True)
        existing_df = target_df.select(
            *FACT_KEY, row.alias("stored"), col("first_loaded").alias("stored_since")
        )
        top_row = when(
            col("stored.staging_rank") > col("staging_rank"), col("stored")
        ).otherwise(row)
        merged_df = (
            source_df.join(existing_df, FACT_KEY, "left")
            .select(
                *FACT_KEY,
                top_row.alias("row"),
                coalesce("stored_since", "first_loaded").alias("first_loaded"),
            )
            .select(
                *FACT_KEY, "row.*", "first_loaded", at(run_time).alias("load_timestamp")
            )
        )
        return with_owner(merged_df, accounts)

    merge(
        facts,
        latest_df,
        FACT_KEY,
        resolve_by_rank,
        run_time.isoformat(),
        marks=high_water_marks,
        **options,
    )


def load_complete(
    facts: Table,
    images: DataFrame,
    accounts: DataFrame,
    run_time: datetime,
    **options: Any,
) -> None:
    """Backfill missing owners that are now known, leaving timestamps unchanged, then run `load_by_arrival`."""
    if facts.exists() and not facts.has_applied(run_time.isoformat()):
        orphans = facts.read().where("customer_id IS NULL").drop("customer_id")
        with held_with(
            with_owner(orphans, accounts).dropna(subset="customer_id"), F.count("*")
        ) as (matched_df, count):
            if count:
                upsert(facts, matched_df, FACT_KEY)
    load_by_arrival(facts, images, accounts, run_time, **options)


def load_once(
    facts: Table, images: DataFrame, accounts: DataFrame, run_time: datetime
) -> None:
    """Insert new IDs and backfill owners that have become known, setting `repaired_at`.

    All rows for a new ID have landed since the last run, so earlier images are not read. The
    table is partitioned `BY_OWNER_KNOWN`, so only the facts without an owner are rewritten.
    """
    orphan_partitions = ("false",)
    unprocessed_df, high_water_marks = _get_unprocessed_images(images, facts)
    staged = get_current_rows(unprocessed_df, TRANSACTIONS).withColumn(
        "first_loaded", at(run_time)
    )
    if facts.exists():
        new_df = staged.join(facts.read().select(*FACT_KEY), FACT_KEY, "left_anti")
        staged = new_df.unionByName(
            facts.read(orphan_partitions).select(*staged.columns)
        )
    is_repaired = col("customer_id").isNotNull() & (col("first_loaded") < at(run_time))
    enriched_df = with_owner(staged, accounts).withColumn(
        "repaired_at", when(is_repaired, at(run_time))
    )
    facts.write(enriched_df, orphan_partitions, run_time.isoformat(), high_water_marks)


def _get_unprocessed_images(
    images: DataFrame, facts: Table
) -> tuple[DataFrame, HighWaterMarks]:
    """Return the unprocessed row images with a non-null ID, and the high-water marks for the next run.

    Raw rows are tracked by `raw_version`. Flat rows are tracked by `landed_at`, so a run on those
    must see every row that landed before its run time.
    """
    high_water_marks = {}
    if "raw_version" in images.columns:
        processed_version = facts.marks.get("raw_version", 0)
        images = images.where(col("raw_version") > processed_version)
        max_version, null_id_count = images.agg(
            F.max("raw_version"), count_if(col("id").isNull())
        ).first()
        high_water_marks = {"raw_version": max_version or processed_version}
        if null_id_count:
            logger.warning(
                "%d new transaction rows have no id, and give no fact", null_id_count
            )
    elif facts.progress:
        images = images.where(
            col("landed_at") >= at(datetime.fromisoformat(facts.progress))
        )
    return images.where(col("id").isNotNull()), high_water_marks


def find_missed_changes(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the staged transactions that are missing or out of date in the stored facts.

    `problem` is `stale` if the stored fact differs, and `no_time` or `late` if it is missing.
    """
    values = struct(
        "account_id",
        "transaction_type",
        "amount",
        "related_account_id",
        "status",
        "transaction_time",
    )
    comparison_df = staged.dropna(subset=FACT_KEY).select(
        *FACT_KEY, values.alias("staged")
    )
    comparison_df = comparison_df.join(
        stored.select(*FACT_KEY, values.alias("stored")), FACT_KEY, "left"
    )
    is_missing = col("stored").isNull()
    problem = first_match(
        {
            "no_time": is_missing & col("staged.transaction_time").isNull(),
            "late": is_missing,
            "stale": col("staged") != col("stored"),
        }
    )
    return comparison_df.select(
        col("transaction_id").cast("bigint"),
        problem.alias("problem"),
        "staged.transaction_time",
        *(
            col(f"{side}.{c}").alias(f"{side}_{c}")
            for side in ("staged", "stored")
            for c in ("status", "amount")
        ),
    ).where(col("problem").isNotNull())
