"""Tests for near-duplicate grouping, validated against brute-force pairwise Jaccard similarity."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cdcmart.llm.frames import BROADCAST_KEYS_CONF
from cdcmart.llm.minhash import SimilarityConfig, half_keys, shingle_sets
from cdcmart.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from cdcmart.llm.queries import near_duplicates
from tests.compare import get_test_data_dir, sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    Row,
    documents,
    apply_random_edits,
    read_test_rows,
    generate_text,
    words_of,
)


def brute_force(rows: list[Row], threshold_percent: int) -> list[tuple]:
    shingles_by_doc = {}
    for doc_id, text in rows:
        words = words_of(text)
        shingles_by_doc[doc_id] = {
            " ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
    component_ids = {doc_id: doc_id for doc_id in shingles_by_doc}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingles_by_doc.items(), 2
    ):
        n_shared = len(left_shingles & right_shingles)
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(left_shingles) + len(right_shingles) - n_shared
        ):
            low, high = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return sort_rows(
        (doc_id, len(shingles_by_doc[doc_id]), label, doc_id == label)
        for doc_id, label in component_ids.items()
    )


def test_near_duplicates_query_matches_brute_force(spark):
    assert collect_sorted_rows(
        near_duplicates(spark, get_test_data_dir("sf0.01"))
    ) == brute_force(read_test_rows("sf0.01"), 85)


@pytest.mark.parametrize(
    ("percent", "tile_shingles", "broadcast_keys"),
    [(80, 10**6, 1000), (85, 9 * 256, 0)],
)
def test_cluster_near_similarity_threshold_matches_brute_force(
    spark, configure, percent, tile_shingles, broadcast_keys
):
    configure({BROADCAST_KEYS_CONF: broadcast_keys})
    # Use about 256 shingles per document so that sketches of two different sizes are compared.
    texts = [generate_text(0, 260)]
    for seed in range(120):
        texts.append(
            apply_random_edits(texts[seed * 7 % len(texts) // 2], seed, 2 + seed % 6)
        )
    rows = [(i * 37 % 127, text) for i, text in enumerate(texts)]
    rows += [(200 + n, texts[5].upper()) for n in range(40)]
    expected = brute_force(rows, percent)
    assert 5 < sum(row[-1] for row in expected) < 100
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(
                documents(spark, rows), SimilarityConfig(percent), tile_shingles
            )
        )
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = []
    for doc_id, n_shared in ((0, 85), (2, 84)):
        words = [f"w{doc_id}x{n}" for n in range(104)]
        rows += [
            (doc_id, " ".join(words)),
            (doc_id + 1, " ".join(words[: n_shared + 4])),
        ]
    groups = find_near_duplicate_groups(documents(spark, rows), SimilarityConfig(85))
    assert collect_sorted_rows(groups, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_edge_case_rows_are_assigned_expected_groups(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, "ONE\tid"),
            (2, "a row without an id"),
            (3, "id one"),
            (4, ""),
        ],
    )
    groups = find_near_duplicate_groups(docs)
    assert groups.count() == docs.count()
    assert collect_sorted_rows(
        groups.where("NOT kept"), "doc_id", "n_shingles", "component_id"
    ) == [(9005, 1, 1)]
    assert collect_sorted_rows(groups.where("doc_id IS NULL")) == [
        (None, 0, None, True),
        (None, 1, None, True),
    ]


def test_heavily_duplicated_rows_are_compared_once(spark):
    rows = [
        (1, generate_text(1, 100)),
        (2, apply_random_edits(generate_text(1, 100), 0, 1)),
    ] * 20_000
    groups = (
        find_near_duplicate_groups(documents(spark, rows))
        .groupBy("doc_id", "component_id")
        .count()
    )
    assert collect_sorted_rows(groups) == [(1, 1, 20_000), (2, 1, 20_000)]


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    long_text = generate_text(1, 100_000)
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (3, long_text),
            (1, apply_random_edits(long_text, 1, 50)),
            (2, long_text),
            (2, long_text),
        ],
    )
    expected = docs.where("doc_id IS NULL OR doc_id NOT IN (2, 3)").distinct()
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        expected
    )


def test_half_key_collision_rate_matches_theoretical_probability():
    config, texts = SimilarityConfig(80), []
    for pair in range(400):
        words = [f"p{pair}w{n}" for n in range(104)]
        texts += [" ".join(words), " ".join(words[:84])]
    keys = half_keys(shingle_sets(pa.array(texts), 5), config)
    collisions = (keys[::2] == keys[1::2]).sum(axis=1)
    n_keys, collision_prob = keys.shape[1], 0.8**3
    assert collisions.mean() == pytest.approx(n_keys * collision_prob, rel=0.03)
    assert collisions.std() == pytest.approx(
        np.sqrt(n_keys * collision_prob * (1 - collision_prob)), rel=0.15
    )
