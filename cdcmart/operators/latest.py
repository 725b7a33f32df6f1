"""Helpers to select one row per key and to union DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, lit, row_number


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by`. Null keys are grouped like any other value.

    Spark applies the rank limit both before and after the shuffle, so even a hot key shuffles only
    one row per input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest `order_by` values per key, treating null as lowest."""
    return first_per_key(df, keys, [desc_nulls_last(column) for column in order_by])


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming its rows are identical. List the highest-cardinality key first.

    Unlike `distinct`, this supports VARIANT columns and preserves negative zero. Unlike
    `dropDuplicates`, it doesn't pass every column through an aggregation buffer.
    """
    return first_per_key(df, keys, keys)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames like `union_by_name`, with each one's label in a leading `label_column`."""
    return union_by_name(
        df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()
    )
