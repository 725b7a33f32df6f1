"""Erase customer PII (names and emails) from the landing, raw, staging, history and mart layers.

A row matches a customer if it has their id, or has a null id and a non-empty email that ever landed under their id.
Its PII values are set to null. No rows are deleted, so row counts, validity periods and references are preserved.

Reports, stored violations, streaming tables and malformed messages are not redacted, nor are row images
that land after the erasure.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sha2,
    to_variant_object,
    transform_values,
    when,
)

from cdcmart.functions.fields import object_entries, has_value, id_field, text_field
from cdcmart.functions.times import day_of
from cdcmart.ingest.raw import file_schema
from cdcmart.ingest.revisions import LandedFiles
from cdcmart.operators.joins import lookup_join
from cdcmart.operators.latest import union_by_name, union_with_labels
from cdcmart.parallel import run_in_parallel
from cdcmart.schema import CUSTOMERS
from cdcmart.storage.scratch import held
from cdcmart.storage.table import Table
from cdcmart.warehouse.catalog import HISTORY_TABLES, MART_TABLES, Warehouse

PII_COLUMNS = ("first_name", "last_name", "email")

# Column names used across the stores for the full row image and for the time a row was first stored.
_IMAGE_COLUMNS = ("image", "v")
_STORED_AT_COLUMNS = ("landed_at", "broker_time", "valid_from", "effective_from")


class ErasureResult(NamedTuple):
    """A report of where PII was found, and the stale paths that must be deleted to remove it from storage."""

    report: DataFrame
    left_over: list[str]


def erase_customers(
    warehouse: Warehouse,
    landed_files: LandedFiles,
    customers: int | Iterable[int] | DataFrame,
    requested_at: datetime,
) -> ErasureResult:
    """Erase PII for one customer id, an iterable of ids, or a single-column DataFrame of ids.

    Must not run concurrently with a load or a daily run.

    The stores are rewritten and their earlier versions expired. Stale files are deleted if `warehouse`
    or `landed_files` wrote them, and otherwise returned in `left_over`. Only the affected landing files
    are rewritten, but the customer tables are rewritten in full, so batch requests where possible.
    `requested_at` is the idempotency key: a retry completes an interrupted erasure and is otherwise a no-op.

    The report has one row per customer, store and day. It contains `rows_found` and `values_erased`, which
    are persisted under `<root>/erasures`, and the store-wide `store_rows` and `values_left` after the erasure.
    """
    spark = warehouse.spark
    warehouse.raw.load(landed_files.root)
    derived_tables = {
        "history": warehouse.tables[HISTORY_TABLES[CUSTOMERS]],
        "mart": warehouse.tables[MART_TABLES[CUSTOMERS]],
    }
    tables = [*derived_tables.values(), warehouse.condensed[CUSTOMERS]]
    audit_table = Table(
        spark, f"{warehouse.root}/erasures/{requested_at:%Y%m%dT%H%M%S%f}"
    )

    def read_stores() -> DataFrame:
        stores = {
            "landing": landed_files.read(file_schema(CUSTOMERS)),
            "raw": warehouse.raw.read(CUSTOMERS),
        }
        stores |= {
            name: table.read()
            for name, table in derived_tables.items()
            if table.exists()
        }
        return union_with_labels(
            "store",
            {name: _normalize_store_rows(rows) for name, rows in stores.items()},
        )

    before_erasure = read_stores()
    with held(
        _resolve_identities(before_erasure, _to_customer_ids_df(spark, customers))
    ) as identities:
        audit_table.replace(
            _summarize_pii_locations(before_erasure, identities), progress=1
        )
        targets = identities.select("_identity", lit(True).alias("_wanted")).distinct()
        pii_rows = _find_rows_with_pii(
            landed_files.read(file_schema(CUSTOMERS)), targets
        )
        redact_landing = partial(
            landed_files.revise, pii_rows, partial(_redact_pii, wanted=targets)
        )
        run_in_parallel(
            spark,
            [
                redact_landing,
                *(partial(_redact_table, table, targets) for table in tables),
            ],
        )
        # Redact raw last, because a retry needs it to resolve the customers' emails.
        warehouse.raw.revise(CUSTOMERS, partial(_redact_table, wanted=targets))

    warehouse.publish()
    expiry_tasks = [
        landed_files.expire,
        *(table.forget_past for table in (*tables, warehouse.raw.tables[CUSTOMERS])),
    ]
    stale_paths = [
        path for paths in run_in_parallel(spark, expiry_tasks) for path in paths
    ]
    totals = (
        read_stores()
        .groupBy("store")
        .agg(count("*").alias("store_rows"), F.sum("filled").alias("values_left"))
    )
    report = (
        audit_table.read()
        .join(totals, "store")
        .select(*audit_table.schema.names, "store_rows", "values_left")
    )
    return ErasureResult(report, stale_paths)


def _to_customer_ids_df(
    spark: SparkSession, customers: int | Iterable[int] | DataFrame
) -> DataFrame:
    if not isinstance(customers, DataFrame):
        customers = spark.createDataFrame(
            [customers] if isinstance(customers, int) else list(customers), "bigint"
        )
    return customers.toDF("id").select(col("id").cast("bigint")).dropna().distinct()


def _get_image_columns(rows: DataFrame) -> list[str]:
    return [name for name in _IMAGE_COLUMNS if name in rows.columns]


def _id(rows: DataFrame) -> Column:
    top_level_columns = [
        col(name).try_cast("bigint")
        for name in ("id", CUSTOMERS.key)
        if name in rows.columns
    ]
    return coalesce(
        *top_level_columns,
        *(id_field(image, "$.id") for image in _get_image_columns(rows)),
    )


def _hash_email(rows: DataFrame) -> Column:
    top_level_columns = ["email"] if "email" in rows.columns else []
    email = coalesce(
        *top_level_columns,
        *(text_field(image, "$.email") for image in _get_image_columns(rows)),
    )
    return when(email != "", sha2(email, 256))


def _identity(rows: DataFrame) -> Column:
    """Return the join key that identifies a row: its id, falling back to its email hash."""
    return coalesce(_id(rows).cast("string"), _hash_email(rows))


def _count_pii_values(rows: DataFrame) -> Column:
    """Count the non-null PII values in each row."""
    flags = [col(name).isNotNull() for name in PII_COLUMNS if name in rows.columns]
    flags += [
        has_value(image, f"$.{name}")
        for image in _get_image_columns(rows)
        for name in PII_COLUMNS
    ]
    return sum(flag.cast("int") for flag in flags)


def _normalize_store_rows(rows: DataFrame) -> DataFrame:
    """Project a store's rows onto a common schema without plaintext PII."""
    return rows.select(
        _id(rows).alias("id"),
        _hash_email(rows).alias("email_digest"),
        _identity(rows).alias("_identity"),
        coalesce(
            *(day_of(name) for name in _STORED_AT_COLUMNS if name in rows.columns)
        ).alias("held_date"),
        _count_pii_values(rows).alias("filled"),
    )


def _resolve_identities(store_rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Map each `customer_id` to all of its identity keys: the id itself and its email hashes."""
    email_keys = (
        store_rows.select("id", "email_digest")
        .dropna()
        .distinct()
        .join(ids, "id", "left_semi")
    )
    id_keys = ids.select("id", col("id").cast("string"))
    return union_by_name(
        df.toDF("customer_id", "_identity") for df in (id_keys, email_keys)
    )


def _summarize_pii_locations(store_rows: DataFrame, identities: DataFrame) -> DataFrame:
    counts = store_rows.groupBy("_identity", "store", "held_date").agg(
        count("*").alias("rows_found"), F.sum("filled").alias("values_erased")
    )
    sums = (F.sum(name).alias(name) for name in ("rows_found", "values_erased"))
    return (
        lookup_join(identities, counts, "_identity", "inner")
        .groupBy("customer_id", "store", "held_date")
        .agg(*sums)
    )


def _find_rows_with_pii(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the rows that match an identity in `wanted` and still contain PII."""
    return lookup_join(
        rows.where(_count_pii_values(rows) > 0).withColumn(
            "_identity", _identity(rows)
        ),
        wanted,
        "_identity",
        "inner",
    )


def _redact_pii(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Set PII to null in rows that match an identity in `wanted`, preserving all rows and columns."""

    def redact_image(image: str) -> Column:
        fields = transform_values(
            object_entries(image),
            lambda name, value: when(~name.isin(*PII_COLUMNS), value),
        )
        return to_variant_object(fields)

    is_unmatched = col("_wanted").isNull()
    updates = {
        name: when(is_unmatched, col(name))
        for name in PII_COLUMNS
        if name in rows.columns
    }
    updates |= {
        name: when(is_unmatched, col(name)).otherwise(redact_image(name))
        for name in _get_image_columns(rows)
    }
    flagged_rows = lookup_join(
        rows.withColumn("_identity", _identity(rows)), wanted, "_identity"
    )
    return flagged_rows.withColumns(updates).drop("_identity", "_wanted")


def _redact_table(table: Table, wanted: DataFrame) -> None:
    if table.exists() and not _find_rows_with_pii(table.read(), wanted).isEmpty():
        table.replace(_redact_pii(table.read(), wanted))
