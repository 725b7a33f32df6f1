"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from cdcmart.operators.ordered import scan, running_sum


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the `median` and `count` of the non-null values in `column` per key.

    For an even count, the median is the mean of the two middle values. Spark's built-in `median`
    collects all of a group's distinct values in one task; this ranks them across tasks and keeps
    only the middle values.
    """
    counts = (
        df.where(col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(count("*").alias("equal"))
    )
    equal = col("equal")
    below = col("below")
    above = col("above")
    ranked = scan(
        counts,
        keys,
        [column],
        before={"below": running_sum(equal)},
        after={"above": running_sum(equal)},
    )
    return (
        ranked.where(F.abs(below - above) <= equal)
        .groupBy(*keys)
        .agg(avg(column).alias("median"), F.max(below + equal + above).alias("count"))
    )
