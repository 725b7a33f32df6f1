"""Partition documents into shards of nearly equal byte size using Karmarkar-Karp differencing.

Every indivisible group starts as a partial partition with all its bytes in one shard. The two
partial partitions with the largest spread are merged, pairing the heaviest shard of one with the
lightest of the other, until only one remains.

Each task runs this on a bounded batch. If the groups don't fit in one batch, each batch is first
partitioned into bundles, which become the groups of the next level. A bundle can still be assigned
to any shard, so the final level can compensate for a very large group.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    least,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from cdcmart.llm.frames import stored, materialize_keys
from cdcmart.operators.joins import lookup_join
from cdcmart.operators.ordered import running_count, scan
from cdcmart.storage.scratch import materialize_with_metric

BATCH_GROUPS = 20_000
_NO_ITEM = -1


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group_by: Column | None = None,
    batch_groups: int = BATCH_GROUPS,
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, `shard` and `slot` (consecutive from 0 within a shard).

    A row's size is its text's UTF-8 byte length plus one for a separator; null text is treated as empty.
    Rows with the same `group_by` value (the text by default) share a shard, even if that makes it
    oversized. Slots are ordered by id, nulls first, and each duplicate row gets its own slot.
    The result doesn't depend on how the input is partitioned.
    """
    sizes = stored(docs.select(*_measure_columns(group_by)))
    assigned = lookup_join(
        sizes, _assign_group_shards(sizes, n_shards, batch_groups), "group", "inner"
    )
    numbered = scan(
        assigned,
        ["shard"],
        ["doc_id", "group", "text_crc32"],
        before={"slot": running_count()},
    )
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    group_by: Column | None = None,
    batch_groups: int = BATCH_GROUPS,
) -> None:
    """Write rows as `document` structs to new Parquet partitions `path/shard=N`, sharded as in `assign_shards`.

    Every task writes to every shard, so no shard is bottlenecked on a single task.
    """
    rows = docs.select(*_measure_columns(group_by), struct("*").alias("document"))
    assigned = lookup_join(
        rows, _assign_group_shards(rows, n_shards, batch_groups), "group", "inner"
    )
    assigned.select("shard", "document").write.partitionBy("shard").parquet(path)


def largest_differencing(sizes: list[int], n_shards: int) -> np.ndarray:
    """Return each item's shard index using the largest differencing method."""

    def make_heap_entry(
        parts: Iterable[tuple[int, int]],
    ) -> tuple[int, list[tuple[int, int]]]:
        """Build a partial partition of per-shard (load, root item) pairs, keyed so the largest spread pops first."""
        sorted_parts = sorted(parts)
        return sorted_parts[0][0] - sorted_parts[-1][0], sorted_parts

    def merge_shards(left: tuple[int, int], right: tuple[int, int]) -> tuple[int, int]:
        child, root = sorted((left[1], right[1]))
        if child != _NO_ITEM:
            parents[child] = root
        return left[0] + right[0], root

    parents = np.arange(len(sizes))
    heap = [
        make_heap_entry([(0, _NO_ITEM)] * (n_shards - 1) + [(size, item)])
        for item, size in enumerate(sizes)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        ascending = heapq.heappop(heap)[1]
        descending = reversed(heapq.heappop(heap)[1])
        heapq.heappush(heap, make_heap_entry(map(merge_shards, ascending, descending)))
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return np.unique(parents, return_inverse=True)[1]


def _measure_columns(group_by: Column | None) -> list[Column]:
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        # Hash collisions are harmless: the colliding groups just share a shard.
        xxhash64(content if group_by is None else group_by).alias("group"),
    ]


def _assign_group_shards(
    sizes: DataFrame, n_shards: int, batch_groups: int
) -> DataFrame:
    if n_shards < 1 or batch_groups < 4 * n_shards:
        raise ValueError(
            "there must be a shard, and a batch must hold four groups for each"
        )
    groups = sizes.groupBy("group").agg(F.sum("size").alias("size"))
    return _place(*materialize_with_metric(groups, count("*")), n_shards, batch_groups)


def _place(
    groups: DataFrame, max_groups: int, n_shards: int, batch_groups: int
) -> DataFrame:
    """Recursively assign a `shard` to each `group`. `max_groups` is an upper bound on the group count."""

    def assign_bundles(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("group")
        return batch.assign(
            bundle=batch["batch"] * n_shards
            + largest_differencing(batch["size"].tolist(), n_shards)
        )

    # The final level balances best with many bundles, including some small ones. Produce a full batch
    # of bundles, and take the minimum of two hashes so batch sizes vary up to twice the mean.
    n_batches = (
        1
        if max_groups <= batch_groups
        else max(math.ceil(2 * max_groups / batch_groups), batch_groups // n_shards)
    )
    hash_buckets = [
        pmod(xxhash64("group", lit(salt)), lit(n_batches)) for salt in range(2)
    ]
    bundled = (
        groups.withColumn("batch", least(*hash_buckets))
        .groupBy("batch")
        .applyInPandas(
            assign_bundles, "group bigint, size bigint, batch bigint, bundle bigint"
        )
    )
    if n_batches == 1:
        return materialize_keys(
            bundled.select("group", col("bundle").cast("int").alias("shard"))
        )
    bundled = stored(bundled)
    bundles = bundled.groupBy("bundle").sum("size").toDF("group", "size")
    bundle_shards = _place(bundles, n_batches * n_shards, n_shards, batch_groups).toDF(
        "bundle", "shard"
    )
    return lookup_join(bundled, bundle_shards, "bundle", "inner").select(
        "group", "shard"
    )
