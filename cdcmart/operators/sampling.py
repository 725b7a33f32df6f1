"""Stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from cdcmart.operators.joins import lookup_join
from cdcmart.storage.scratch import eager_checkpoint

_BUCKET_BITS = 16


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in_n: int, seed: int
) -> DataFrame:
    """Sample exactly `1 / one_in_n` of each stratum, rounded up, and add `stratum_rows` and `drawn`.

    Selects the rows with the lowest seeded hashes of the unique `key`, so the sample depends only
    on the keys and the seed. A histogram of the hashes determines each hash bucket's quota. Only
    buckets with a quota are ranked, each separately, so no stratum needs a full sort.
    """
    key_hash = xxhash64(lit(seed), key)
    bucket = struct(
        struct(*strata).alias("stratum"),
        shiftright(key_hash, 64 - _BUCKET_BITS).alias("bucket"),
    )
    bucketed = eager_checkpoint(df).withColumn("_cell", bucket)

    stratum_window = Window.partitionBy("_cell.stratum")
    preceding_count = F.sum("count").over(stratum_window.orderBy("_cell.bucket")) - col(
        "count"
    )
    quotas = (
        bucketed.groupBy("_cell")
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn("drawn", expr(f"(stratum_rows + {one_in_n - 1}) DIV {one_in_n}"))
        .select(
            "_cell",
            "stratum_rows",
            "drawn",
            (col("drawn") - preceding_count).alias("_quota"),
        )
        .where("_quota > 0")
    )
    return (
        lookup_join(bucketed, quotas, "_cell", "inner")
        .withColumn(
            "_place",
            row_number().over(Window.partitionBy("_cell").orderBy(key_hash, key)),
        )
        .where("_place <= _quota")
        .select(*df.columns, "stratum_rows", "drawn")
    )
