"""Enforce source database constraints on landed rows: fill defaults, reject invalid rows and cascade deletes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit

from cdcmart.functions.rules import all_matches, first_match
from cdcmart.operators.joins import lookup_join
from cdcmart.operators.latest import latest_per_key
from cdcmart.quality import constraints
from cdcmart.schema import LOG_ORDER, TABLES, TRANSACTIONS, SourceTable
from cdcmart.storage.scratch import eager_checkpoint
from cdcmart.warehouse.staging import get_latest_images


def fill_defaults(rows: DataFrame, table: SourceTable) -> DataFrame:
    """Replace nulls with the source's column defaults and count the replacements in `defaults_used`."""
    defaults = {
        field.name: field.default for field in table.fields if field.default is not None
    }
    null_count = sum((col(name).isNull().cast("int") for name in defaults), lit(0))
    return rows.withColumn("defaults_used", null_count).fillna(defaults)


def transaction_rules() -> dict[str, Column]:
    """Map each transaction validation rule to its violation predicate."""
    return {
        "amount": constraints.money_rules(TRANSACTIONS)["non_positive_amount"],
        "length": first_match(constraints.too_long(TRANSACTIONS)).isNotNull(),
        "reference": col("account_id").isNotNull() & col("account_found").isNull(),
        "required": first_match(constraints.missing(TRANSACTIONS)).isNotNull(),
        "transfer": constraints.classify_transfer_violation().isNotNull(),
        "type": constraints.unaccepted(TRANSACTIONS)["txn_type"],
    }


def validate_transactions(images: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each staged transaction with defaults applied, its owner, its `broken_rules` and an `accepted` flag."""
    staged = fill_defaults(get_latest_images(images, TRANSACTIONS), TRANSACTIONS)
    owners = accounts.select(
        "account_id", "customer_id", lit(True).alias("account_found")
    )
    return (
        lookup_join(staged, owners, "account_id")
        .select(
            *TRANSACTIONS.columns,
            "customer_id",
            all_matches(transaction_rules()).alias("broken_rules"),
        )
        .withColumn("accepted", col("broken_rules") == "")
    )


def cascade(
    changes: DataFrame, landed: Mapping[SourceTable, DataFrame]
) -> dict[SourceTable, DataFrame]:
    """Return every deleted `id` per table, landed or not, with the topmost deleted entity type as its `cause`.

    An id is deleted if its latest change in log order is a delete, or if its staged parent is deleted.
    """
    latest_changes = latest_per_key(changes, ["source_table", "row_id"], LOG_ORDER)
    direct_deletes = eager_checkpoint(
        latest_changes.where("is_delete").select(
            "source_table", col("row_id").alias("id")
        )
    )
    deleted_ids: dict[SourceTable, DataFrame] = {}
    for level, table in enumerate(TABLES):
        ids = direct_deletes.where(col("source_table") == table.name).select(
            "id", lit(level).alias("level")
        )
        if table.parent:
            staged = get_latest_images(
                landed[table].where(col("id").isNotNull()), table
            )
            deleted_parents = deleted_ids[table.parent].withColumnRenamed(
                "id", table.parent.key
            )
            orphans = lookup_join(
                staged, deleted_parents, table.parent.key, "inner"
            ).select("id", "level")
            ids = eager_checkpoint(
                ids.unionByName(orphans)
                .groupBy("id")
                .agg(F.min("level").alias("level"))
            )
        deleted_ids[table] = ids
    causes = array(*(lit(table.key.removesuffix("_id")) for table in TABLES))
    return {
        table: ids.select("id", get(causes, "level").alias("cause"))
        for table, ids in deleted_ids.items()
    }
