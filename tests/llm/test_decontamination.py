"""Tests for benchmark decontamination, validated against a brute-force n-gram search."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from cdcmart.llm import decontamination
from cdcmart.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from cdcmart.llm.queries import contamination_report
from cdcmart.llm.sieve import BLOOM_FILTER_BYTES_CONF
from tests.compare import get_test_data_dir, sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    Row,
    documents,
    read_test_rows,
    generate_text,
    words_of,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_ITEMS = [
    (10, generate_text(10, 40)),
    (9, generate_text(10, 20) + " " + generate_text(9, 10)),
    (2, "Two, words"),
    (1, "single"),
    (5, "five little words right here"),
    (7, "la " * 20),
    (None, "nameless item"),
    (3, None),
    (4, "?!"),
    (2, "Two, words"),
]
ROWS = [
    (
        1,
        f"{generate_text(1, 30)} {generate_text(10, 40).replace(' ', ', ')} {generate_text(2, 30)}",
    ),
    (2, generate_text(10, 12)),
    (3, " ".join(generate_text(10, 40).split()[12:25])),
    (4, "TWO_words " + generate_text(3, 38)),
    (5, "two words " + generate_text(3, 39)),
    (6, "single"),
    (7, "la " * 3000),
    (8, "five little words"),
    (9, "right here, nameless item"),
    *EDGE_CASE_ROWS,
]


def brute_force(rows: list[Row], items: list[Row]) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text, WORD_PATTERN)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    results = []
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in set(rows):
        words, hit_positions, matched_ids = words_of(text, WORD_PATTERN), set(), set()
        for start, length in (
            (start, length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ):
            if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                hit_positions.update(range(start, start + length))
                matched_ids.update(item_ids_by_ngram[ngram] - {None})
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids)),
                contaminated,
            )
        )
    return sort_rows(results)


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.mark.parametrize("block_bytes", [1 << 20, 130])
def test_contamination_matches_brute_force_for_any_block_size(
    spark, benchmark, block_bytes
):
    result_df = find_contamination(
        documents(spark, ROWS), benchmark, block_bytes=block_bytes
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == brute_force(ROWS, BENCHMARK_ITEMS)


@pytest.mark.parametrize("sieve_bytes", [1 << 20, 0])
def test_multiple_blocks_share_a_corpus_scan(
    spark, configure, monkeypatch, benchmark, sieve_bytes
):
    configure({BLOOM_FILTER_BYTES_CONF: sieve_bytes})
    monkeypatch.setattr(decontamination, "_BLOCKS_PER_SCREEN", 2)
    quarter_bytes = (
        sum(len(text.encode()) for _, text in set(BENCHMARK_ITEMS) if text) // 4 + 1
    )
    docs = documents(spark, ROWS)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    result_df = find_contamination(
        docs.mapInArrow(count_scanned_rows, docs.schema),
        benchmark,
        block_bytes=quarter_bytes,
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == brute_force(ROWS, BENCHMARK_ITEMS)
    assert rows_scanned.value == 2 * len(ROWS)


def test_only_one_block_is_broadcast_at_a_time(spark, monkeypatch, benchmark):
    original_broadcast = spark.sparkContext.broadcast
    broadcasts = []
    active_counts = []

    def count_active_broadcasts() -> int:
        return sum(broadcast._jbroadcast.isValid() for broadcast in broadcasts)

    def record_broadcast(value):
        broadcasts.append(original_broadcast(value))
        active_counts.append(count_active_broadcasts())
        return broadcasts[-1]

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_broadcast)
    result_df = find_contamination(documents(spark, ROWS), benchmark, block_bytes=130)
    assert len(broadcasts) > 4
    assert (max(active_counts), count_active_broadcasts()) == (2, 0)
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == brute_force(ROWS, BENCHMARK_ITEMS)


def test_long_texts_are_processed_in_multiple_batches(spark, benchmark):
    rows = [(n, f"{'x' * 400_000} {'clean' if n % 3 else 'single'}") for n in range(8)]
    result_df = find_contamination(
        documents(spark, rows, partitions=1), benchmark, block_bytes=300
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == brute_force(rows, BENCHMARK_ITEMS)


@pytest.mark.parametrize("percent", [100, 90, 70, 40])
def test_containment_threshold_implies_minimum_contiguous_match(percent):
    for length in range(1, 14):
        width, min_run_length = min(length, 3), OverlapConfig(
            containment_percent=percent
        ).unbroken_words(np.array(length))
        for match_mask in map("".join, product("=x", repeat=length)):
            shingles = [
                match_mask[start : start + width] for start in range(length - width + 1)
            ]
            if 100 * shingles.count("=" * width) >= percent * len(shingles):
                assert "=" * int(min_run_length) in match_mask


def test_contamination_report_hashes_matched_item_ids(spark):
    reference_rows = brute_force(
        read_test_rows("sf0.01"), read_test_rows("sf0.01", "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert (
        collect_sorted_rows(contamination_report(spark, get_test_data_dir("sf0.01")))
        == expected
    )


def test_lower_containment_threshold_tolerates_any_single_word_substitution(spark):
    item_words = [f"w{n}" for n in range(13)]
    rows = [
        (i, " ".join([*item_words[:i], "other", *item_words[i + 1 :]]))
        for i in range(13)
    ]
    rows.append(
        (13, " ".join(item_words).replace("w3", "other").replace("w8", "other"))
    )
    benchmark = spark.createDataFrame(
        [("only", " ".join(item_words))], "item_id string, text string"
    )
    result_df = find_contamination(
        documents(spark, rows), benchmark, OverlapConfig(containment_percent=70)
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_hit") == [
        *((i, 13) for i in range(13)),
        (13, 0),
    ]


def test_drops_only_rows_with_contaminated_text(spark, benchmark):
    docs = documents(spark, [*ROWS, (None, "single"), (9005, "single")])
    clean_df = docs.where(
        "NOT text <=> 'single' AND (doc_id IS NULL OR doc_id NOT IN (1, 3, 4, 7, 9))"
    )
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_rows(clean_df)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
