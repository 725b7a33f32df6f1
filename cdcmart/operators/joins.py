"""Joins that tolerate key skew on the left side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with few rows per key, letting adaptive query execution split hot keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A side that was just grouped by the join key, such
    as a staged table, needs no shuffle and so silently disables the skew join optimization. Adding
    a hash of the key to the join keys avoids both problems. It also lets Spark measure `lookup_df`
    after aggregation, and broadcast it if it is small enough.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*keys)
    if [df.schema[key].dataType for key in keys] != [
        lookup_df.schema[key].dataType for key in keys
    ]:
        raise TypeError(f"both sides must have the same types for {keys}")
    joined = df.withColumn("_route", key_hash).join(
        lookup_df.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")
