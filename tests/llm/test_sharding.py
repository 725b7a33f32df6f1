"""Tests that shards are balanced, keep groups together, and are independent of input partitioning."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import least, lit

from cdcmart.llm.queries import balanced_shards
from cdcmart.llm.sharding import assign_shards, largest_differencing, write_shards
from cdcmart.operators.ordered import MIN_SLICE_ROWS
from tests.compare import get_test_data_dir, sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_test_rows


def test_largest_differencing_matches_textbook_partition():
    sizes = [8, 7, 6, 5, 4]
    # Greedy largest-first assignment to the least-loaded shard would give 13 and 17.
    assert sorted(np.bincount(largest_differencing(sizes, 2), sizes)) == [14, 16]


def test_shards_stay_balanced_with_skewed_group_across_batches_and_levels(spark):
    duplicate_rows = [(-n, "a copy of the very same text") for n in range(1, 2000)]
    docs = documents(
        spark, [(n, f"{n:0{5 + n % 40}}") for n in range(9000)] + duplicate_rows
    )
    shard_sizes = collect_sorted_rows(
        assign_shards(docs, 4, batch_groups=160).groupBy("shard").sum("size"),
        "sum(size)",
    )
    assert max(shard_sizes)[0] < 1.005 * min(shard_sizes)[0]


@pytest.mark.parametrize("batch_groups", [20_000, 200])
def test_shard_sizes_are_balanced_and_duplicate_texts_are_colocated(
    spark, configure, batch_groups
):
    configure({MIN_SLICE_ROWS: 20})
    texts = dict(read_test_rows("sf0.01"))
    assignments = assign_shards(
        documents(spark, texts.items()), 8, batch_groups=batch_groups
    ).collect()
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in sorted(assignments):
        shard_sizes[row.shard] += row.size
        shards_by_text[texts[row.doc_id]].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) < 1.005 * min(shard_sizes.values())
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_all_edge_case_rows_are_assigned_regardless_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        assign_shards(documents(spark, EDGE_CASE_ROWS, partitions), 4)
        for partitions in (1, 5)
    )
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    assert collect_sorted_rows(
        single_partition_df, "doc_id", "size", "text_crc32"
    ) == sort_rows(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_rows
    )
    assert len(set(collect_sorted_rows(single_partition_df, "shard", "slot"))) == len(
        EDGE_CASE_ROWS
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )


def test_oversized_group_gets_a_dedicated_shard(spark, tmp_path):
    docs = documents(spark, [(n, f"{n:04}") for n in range(90)])
    write_shards(docs, str(tmp_path / "shards"), 4, group_by=least("doc_id", lit(60)))
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(output_df.groupBy("shard").count(), "count") == [
        (20,),
        (20,),
        (20,),
        (30,),
    ]
    assert collect_sorted_rows(output_df, "document.*") == collect_sorted_rows(docs)


def test_balanced_shards_query_reports_sharding_strategy(spark):
    assert set(
        collect_sorted_rows(
            balanced_shards(spark, get_test_data_dir("sf0.001")), "law", "grown_shard"
        )
    ) == {("bytes", None)}
