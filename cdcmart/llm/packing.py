"""Pack documents into training sequences of several allowed lengths using variable-capacity best-fit bin packing.

Chunks are processed longest first, and each goes to the open sequence it leaves the least free space in,
regardless of that sequence's length. If it fits in none, a new sequence is opened at the length with the lowest
cost per token that can hold it. Finally, every sequence shrinks to the cheapest length that holds its
contents (Crainic et al., "Efficient lower bounds and heuristics for the variable cost and size bin
packing problem", 2011). Tasks independently pack pseudo-random batches of bounded size.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    lit,
    sequence,
    sort_array,
    struct,
)

from cdcmart.llm.arrays import sequence_indices
from cdcmart.storage.scratch import materialize_with_metric

_PLAN_SCHEMA = (
    "doc_id bigint, version bigint, doc_offset bigint, n_tokens bigint,"
    " sequence_id bigint, sequence_offset bigint, capacity bigint"
)


def sequence_costs(
    lengths: Iterable[int], overhead: float = 64, attention_span: float = 65536
) -> dict[int, float]:
    """Return the training cost, in tokens, of each sequence length.

    Each sequence has a fixed `overhead`, and attention doubles the per-token cost at length `attention_span`.
    """
    return {
        length: overhead + length + length**2 / attention_span for length in lengths
    }


def plan_sequences(
    tokens: DataFrame, costs: Mapping[int, float], batch_pieces: int = 20_000
) -> DataFrame:
    """Assign document chunks to sequences, given the output of `tokenize` and the cost of each length.

    A chunk covers `n_tokens` tokens of a document starting at `doc_offset`, and is placed at `sequence_offset`
    in sequence `sequence_id` of length `capacity`. Only documents over the maximum length are
    split, into chunks of that length plus a remainder. Every row is packed, including duplicates and rows with a
    null id; a null or zero token count yields no chunks. Ties are broken by lowest id, and the result
    doesn't depend on how the input is partitioned.
    """
    max_length = max(costs)
    chunks = (
        tokens.select(
            *(col(name).cast("bigint") for name in ("doc_id", "version", "n_tokens"))
        )
        .where("n_tokens > 0")
        .withColumn(
            "doc_offset",
            explode(sequence(lit(0), col("n_tokens") - 1, lit(max_length))),
        )
        .groupBy(
            "doc_id",
            "version",
            "doc_offset",
            expr(f"least(n_tokens - doc_offset, {max_length}) AS n_tokens"),
        )
        .agg(count("*").alias("copies"))
    )
    chunks, n_chunks = materialize_with_metric(chunks, F.sum("copies"))

    def pack_batch(key: tuple[pa.Scalar, ...], batch: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending") for name in ("doc_id", "version", "doc_offset")
        ]
        batch = batch.sort_by([("n_tokens", "descending"), *tie_breakers])
        batch = batch.take(sequence_indices(batch["copies"].to_numpy())).drop_columns(
            ["batch", "copies"]
        )
        bins, offsets, capacities = pack_best_fit(batch["n_tokens"].to_pylist(), costs)
        sequence_ids = (key[0].as_py() << 32) + bins
        assignments = {
            "sequence_id": sequence_ids,
            "sequence_offset": offsets,
            "capacity": capacities[bins],
        }
        return pa.table(dict(zip(batch.column_names, batch.columns)) | assignments)

    return (
        _assign_batches(chunks, math.ceil((n_chunks or 1) / batch_pieces))
        .groupBy("batch")
        .applyInArrow(pack_batch, _PLAN_SCHEMA)
    )


def fill_sequences(plan: DataFrame, tokens: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return the token `ids`, padded to `capacity`, and the chunk offsets (`starts`) for each `sequence_id` in a plan."""
    doc_tokens = tokens.select(
        struct("doc_id", "version").alias("document"), "ids"
    ).dropDuplicates(["document"])
    chunk = struct(
        "sequence_offset",
        F.slice("ids", col("doc_offset") + 1, col("n_tokens")).alias("ids"),
    )
    padding = array_repeat(lit(pad_id), (col("capacity") - col("used")).cast("int"))
    return (
        plan.withColumn("document", struct("doc_id", "version"))
        .join(doc_tokens, "document")
        .groupBy("sequence_id", "capacity")
        .agg(
            sort_array(collect_list(chunk)).alias("pieces"),
            F.sum("n_tokens").alias("used"),
        )
        .select(
            "sequence_id",
            "capacity",
            concat(flatten("pieces.ids"), padding).alias("ids"),
            col("pieces.sequence_offset").alias("starts"),
        )
    )


def pack_best_fit(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items in the given order, returning each item's bin and offset, and each bin's final capacity."""
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    bins, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = next(capacity for capacity in by_unit_cost if capacity >= size)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities = [
        next(capacity for capacity in by_cost if capacity >= load) for load in loads
    ]
    return (
        np.array(bins, np.int64),
        np.array(offsets, np.int64),
        np.array(capacities, np.int64),
    )


def _assign_batches(chunks: DataFrame, n_batches: int) -> DataFrame:
    """Assign each chunk to a `batch` by hash, distributing its `copies` round-robin starting from that batch."""
    return (
        chunks.withColumn(
            "turn", expr(f"explode(sequence(0, least(copies, {n_batches}) - 1))")
        )
        .withColumn(
            "batch",
            expr(
                f"(pmod(xxhash64(doc_id, version, doc_offset), {n_batches}) + turn) % {n_batches}"
            ),
        )
        .withColumn("copies", expr(f"(copies - turn - 1) DIV {n_batches} + 1"))
        .drop("turn")
    )
