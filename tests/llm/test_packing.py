"""Tests for sequence packing: comparison with naive best fit, and document-to-sequence round trips."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cdcmart.llm.packing import (
    pack_best_fit,
    fill_sequences,
    plan_sequences,
    sequence_costs,
)
from cdcmart.llm.queries import TOKENIZER_FILE, sequence_plan
from cdcmart.llm.tokens import tokenize, get_vocabulary_path
from tests.compare import get_test_data_dir, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

COSTS = {10: 14.0, 20: 20.0, 40: 60.0}


def test_opens_bins_with_lowest_cost_per_token_then_shrinks_to_fit():
    bins, offsets, capacities = pack_best_fit([33, 12, 9, 7, 6], COSTS)
    assert (bins.tolist(), offsets.tolist(), capacities.tolist()) == (
        [0, 1, 2, 0, 1],
        [0, 0, 0, 33, 12],
        [40, 20, 10],
    )


@pytest.mark.parametrize("seed", range(5))
def test_bin_assignments_match_brute_force_best_fit(seed):
    sizes = sorted(random.Random(seed).choices(range(1, 41), k=200), reverse=True)
    remaining_capacities = []
    expected = []
    for size in sizes:
        if all(capacity < size for capacity in remaining_capacities):
            remaining_capacities.append(20 if size <= 20 else 40)
        expected.append(
            remaining_capacities.index(
                min(capacity for capacity in remaining_capacities if capacity >= size)
            )
        )
        remaining_capacities[expected[-1]] -= size
    assert pack_best_fit(sizes, COSTS)[0].tolist() == expected


def test_sequences_contain_each_token_once_regardless_of_partitioning(spark):
    rows = [*EDGE_CASE_ROWS, *((n, generate_text(n, n * 3)) for n in range(60))]
    costs = sequence_costs([64, 128, 256], 8, 2048)
    tokens = tokenize(documents(spark, rows), get_vocabulary_path(TOKENIZER_FILE))
    plan, repartitioned_plan = (
        plan_sequences(df, costs, batch_pieces=30)
        for df in (tokens, tokens.repartition(7))
    )
    sequences = {
        row.sequence_id: row
        for row in fill_sequences(plan, tokens, pad_id=-1).collect()
    }

    def get_token_ids(chunk) -> tuple:
        sequence = sequences[chunk.sequence_id]
        assert (
            chunk.sequence_offset in sequence.starts
            and len(sequence.ids) == chunk.capacity
        )
        return tuple(sequence.ids[chunk.sequence_offset :][: chunk.n_tokens])

    expected = [
        (row.doc_id, offset, tuple(row.ids[offset : offset + 256]))
        for row in tokens.collect()
        for offset in range(0, row.n_tokens, 256)
    ]
    assert Counter(
        (chunk.doc_id, chunk.doc_offset, get_token_ids(chunk))
        for chunk in plan.collect()
    ) == Counter(expected)
    assert sum(
        token_id != -1 for row in sequences.values() for token_id in row.ids
    ) == sum(len(chunk[2]) for chunk in expected)
    assert collect_sorted_rows(plan) == collect_sorted_rows(repartitioned_plan)


def test_heavily_duplicated_row_is_distributed_across_batches(spark):
    tokens = spark.range(3001).selectExpr(
        "IF(id < 2000, id, NULL) AS doc_id", "0 AS version", "5 AS n_tokens"
    )
    plan = plan_sequences(tokens, COSTS, batch_pieces=200)
    assert collect_sorted_rows(plan, "doc_id", "n_tokens") == collect_sorted_rows(
        tokens, "doc_id", "n_tokens"
    )
    assert (
        max(
            Counter(
                sequence_id >> 32
                for (sequence_id,) in collect_sorted_rows(plan, "sequence_id")
            ).values()
        )
        < 250
    )


def test_sequence_plan_query_has_low_padding_overhead(spark):
    sequences = (
        sequence_plan(spark, get_test_data_dir("sf0.01"))
        .groupBy("sequence_id", "capacity")
        .sum("n_tokens")
        .collect()
    )
    assert all(
        used <= capacity and (capacity == 512 or 2 * used > capacity)
        for _, capacity, used in sequences
    )
    assert sum(row[2] for row in sequences) > 0.99 * sum(row[1] for row in sequences)
