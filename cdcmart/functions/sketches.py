"""Approximate aggregates with fixed-size state, regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# A sketch retains the 2 ** 14 smallest hashes (128 KB). It is exact up to that cardinality, with ~0.8% error beyond.
_SKETCH_BITS = 14


def quantiles(value: Column | str, percentiles: Sequence[int]) -> Column:
    """Aggregate into approximate percentiles, without interpolation. Unpack with `quantile_columns`."""
    return percentile_approx(
        value, [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
    ).alias("quantiles")


def quantile_columns(percentiles: Sequence[int]) -> list[Column]:
    return [
        col("quantiles")[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]


def distinct_sketch(col_name: str) -> Column:
    """Aggregate a column's non-null values into a mergeable theta sketch."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return theta_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), _SKETCH_BITS
    )


def distinct_estimate(col_name: str) -> Column:
    """Aggregate a column's non-null values into an approximate distinct count."""
    return theta_sketch_estimate(distinct_sketch(col_name))


def merged_distinct_estimate(sketch_col: str) -> Column:
    """Aggregate theta sketches into an approximate distinct count of their union.

    Unlike HyperLogLog, the estimate is unaffected by input order or duplicates.
    """
    return theta_sketch_estimate(theta_union_agg(sketch_col, _SKETCH_BITS))
