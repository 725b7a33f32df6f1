"""Validate a warehouse's raw and staged rows against all source rules."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from cdcmart.operators.joins import lookup_join
from cdcmart.operators.latest import union_by_name, deduplicate_by_key
from cdcmart.parallel import run_in_parallel
from cdcmart.quality import constraints
from cdcmart.schema import ARRIVAL_ORDER, CUSTOMERS, TABLES, TRANSACTIONS, SourceTable
from cdcmart.storage.scratch import held_with
from cdcmart.storage.table import Table
from cdcmart.warehouse.catalog import Warehouse
from cdcmart.warehouse.staging import get_latest_images

# Maps (rule, column) to a condition that is true when a row violates the rule.
Rules = Mapping[tuple[str, str], Column]


def check_rules(warehouse: Warehouse) -> DataFrame:
    """Write all violations to `<root>/quality` and return a pass/fail result per table, rule and column.

    Single-value rules run on the deduplicated raw rows, and cross-row rules run on the staged rows.
    """
    warehouse = warehouse.pinned()

    def check_layer(table: SourceTable, layer: str) -> DataFrame:
        df, rules = _RULE_BUILDERS_BY_LAYER[layer](warehouse, table)
        results = _evaluate_rules(
            df, rules, _get_violation_table(warehouse, table, layer)
        )
        return results.select(lit(table.name).alias("source_table"), "*")

    return union_by_name(
        run_in_parallel(
            warehouse.spark,
            [
                partial(check_layer, table, layer)
                for table in TABLES
                for layer in _RULE_BUILDERS_BY_LAYER
            ],
        )
    )


def read_violations(warehouse: Warehouse) -> DataFrame:
    """Read the violating rows from the latest check, with their `source_table`, `rule` and `column_name`."""
    return union_by_name(
        _get_violation_table(warehouse, table, layer)
        .read()
        .withColumn("source_table", lit(table.name))
        for table in TABLES
        for layer in _RULE_BUILDERS_BY_LAYER
    )


def _build_raw_rules(
    warehouse: Warehouse, table: SourceTable
) -> tuple[DataFrame, Rules]:
    condition_builders = {
        "required": constraints.missing,
        "length": constraints.too_long,
        "accepted": constraints.unaccepted,
    }
    rules = {
        (rule, column): condition
        for rule, builder in condition_builders.items()
        for column, condition in builder(table).items()
    }
    if table.money:
        rules["money", table.money] = greatest(*constraints.money_rules(table).values())
    return (
        deduplicate_by_key(
            warehouse.raw.images(table), [*reversed(ARRIVAL_ORDER), "id"]
        ),
        rules,
    )


def _build_staged_rules(
    warehouse: Warehouse, table: SourceTable
) -> tuple[DataFrame, Rules]:
    staged = get_latest_images(warehouse.versions(table).where("id IS NOT NULL"), table)
    if table is CUSTOMERS:
        duplicate_emails = staged.groupBy("email").count().where("count > 1")
        return lookup_join(staged, duplicate_emails, "email"), {
            ("unique", "email"): col("count").isNotNull()
        }
    foreign_key = table.parent.key
    parent_counts = (
        warehouse.raw.images(table.parent).groupBy(col("id").alias(foreign_key)).count()
    )
    rules = {
        ("reference", foreign_key): col(foreign_key).isNotNull() & col("count").isNull()
    }
    if table is TRANSACTIONS:
        rules["transfer", "related_account_id"] = (
            constraints.classify_transfer_violation().isNotNull()
        )
    return lookup_join(staged, parent_counts, foreign_key), rules


_RULE_BUILDERS_BY_LAYER = {"raw": _build_raw_rules, "staged": _build_staged_rules}


def _get_violation_table(warehouse: Warehouse, table: SourceTable, layer: str) -> Table:
    return Table(warehouse.spark, f"{warehouse.root}/quality/{layer}_{table.name}")


def _evaluate_rules(df: DataFrame, rules: Rules, violation_table: Table) -> DataFrame:
    rule_labels = {
        key: struct(lit(key[0]).alias("rule"), lit(key[1]).alias("column_name"))
        for key in rules
    }
    violated_rules = array_compact(
        array(*(when(condition, rule_labels[key]) for key, condition in rules.items()))
    )
    # Materialize valid rows as nulls, which use almost no space but can still be counted.
    row_results = df.withColumn("broken", violated_rules).selectExpr(
        "IF(size(broken) > 0, struct(*), NULL) AS row"
    )
    with held_with(row_results, count("*")) as (materialized, checked_count):
        violation_table.replace(
            materialized.select(inline("row.broken"), "row.*").drop("broken", "count")
        )
    all_rules = df.sparkSession.range(1).select(inline(array(*rule_labels.values())))
    return (
        union_by_name(
            [all_rules, violation_table.read().withColumn("failing", lit(True))]
        )
        .groupBy("rule", "column_name")
        .agg(
            lit(checked_count).cast("bigint").alias("checked_rows"),
            count("failing").alias("failing_rows"),
            count("msg_offset").alias("failing_from_feed"),
            count_distinct("id").alias("failing_ids"),
            (count("failing") == 0).alias("passed"),
        )
    )
