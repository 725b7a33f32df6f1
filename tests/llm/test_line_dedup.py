"""Tests for line deduplication, validated against brute-force pairwise edit distances."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cdcmart.llm.edits import is_within_edit_distance
from cdcmart.llm.frames import BROADCAST_KEYS_CONF
from cdcmart.llm.line_dedup import LineMatchConfig, dedupe_lines, remove_duplicate_lines
from cdcmart.llm.queries import deduplicated_lines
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


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force(rows: list[Row], config: LineMatchConfig) -> list[tuple]:
    def is_near_duplicate(left: tuple, right: tuple) -> bool:
        min_length = min(len(left), len(right))
        max_edits = config.max_edits * (
            1 if min_length < 32 else 2 if min_length < 48 else 3
        )
        is_candidate = (
            abs(len(left) - len(right)) <= max_edits
            and len(set(left) - set(right)) <= max_edits
        )
        return (
            is_candidate
            and min_length >= config.min_words
            and edit_distance(left, right) <= max_edits
        )

    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, exact_duplicates, near_duplicates = text.split("\n"), [], []
        for i, words in enumerate(tuple(words_of(line, lower=False)) for line in lines):
            if words and words in seen:
                exact_duplicates.append(i)
            elif any(is_near_duplicate(words, seen_words) for seen_words in seen):
                near_duplicates.append(i)
            seen.add(words)
        deduped_text = "\n".join(
            line
            for i, line in enumerate(lines)
            if i not in exact_duplicates + near_duplicates
        )
        results.append(
            (doc_id, deduped_text, len(lines), exact_duplicates, near_duplicates)
        )
    return results


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc", max_size=7), st.text("abc", max_size=7), st.integers(0, 3))
def test_bounded_check_matches_full_edit_distance(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


@pytest.mark.parametrize(
    ("match", "broadcast_keys"),
    [(LineMatchConfig(1, 6), 0), (LineMatchConfig(2, 7), 10**6)],
)
def test_small_vocabulary_lines_match_brute_force(
    spark, configure, match, broadcast_keys
):
    configure({BROADCAST_KEYS_CONF: broadcast_keys})
    rng = random.Random(0)

    def generate_line() -> str:
        return " ".join(
            rng.choices("aabc"[: 2 + match.max_edits], k=rng.randint(4, 11))
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(8))) for doc_id in range(50)
    ]
    expected = brute_force(rows, match)
    assert sum(len(row[-1]) for row in expected) > 50
    assert collect_sorted_rows(dedupe_lines(documents(spark, rows), match)) == expected


def test_deduplicated_lines_query_matches_brute_force(spark):
    expected = [
        (*row[:3], len(row[3]), len(row[4]))
        for row in brute_force(read_test_rows("sf0.001"), LineMatchConfig())
    ]
    assert (
        collect_sorted_rows(deduplicated_lines(spark, get_test_data_dir("sf0.001")))
        == expected
    )


def test_edit_distance_threshold_scales_with_line_length(spark):
    rows, expected = [], []
    for length, max_edits in [(31, 1), (32, 2), (47, 2), (48, 3), (106, 3), (5000, 3)]:
        for n_edits in range(1, 5):
            words = (line := generate_text(len(rows), length)).split()
            for position in (0, -1, 9, -10)[:n_edits]:
                words[position] = "other"
            expected.append((len(rows), [1] if n_edits <= max_edits else []))
            rows.append((len(rows), f"{line}\n{' '.join(words)}"))
    assert (
        collect_sorted_rows(
            dedupe_lines(documents(spark, rows)), "doc_id", "near_lines"
        )
        == expected
    )


def test_clusters_of_similar_long_lines_match_brute_force(spark, configure):
    configure({BROADCAST_KEYS_CONF: 0})
    rng = random.Random(0)
    lines = [
        *(generate_text(n, n) for n in range(29, 53)),
        "la " * 49 + "la",
        "tra la " * 16 + "la",
        *[generate_text(0, 50)] * 10,
    ]
    lines = [
        apply_random_edits(line, rng.random(), rng.randint(1, 3))
        for line in lines
        for _ in range(10)
    ]
    rows = list(enumerate(rng.sample(lines, len(lines))))
    assert collect_sorted_rows(dedupe_lines(documents(spark, rows))) == brute_force(
        rows, LineMatchConfig()
    )


def test_heavily_duplicated_rows_are_compared_once(spark):
    line = generate_text(1, 12)
    result_df = dedupe_lines(
        documents(spark, [(1, line), (2, apply_random_edits(line, 0, 1))] * 20_000)
    )
    assert collect_sorted_rows(result_df.groupBy("doc_id", "text").count()) == [
        (1, line, 20_000),
        (2, "", 20_000),
    ]


def test_keeps_first_occurrence_of_templated_and_long_lines_and_preserves_edge_cases(
    spark,
):
    long_line = generate_text(0, 50_000)
    template = "You are visitor number {} on this fine page"
    first_row = (0, f"{long_line}\n\n{template.format(0)}")
    templated_rows = [(n, f"{template.format(n)}\n\nown {n}\n") for n in range(2, 3000)]
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            first_row,
            (1, apply_random_edits(long_line, 1, 1)),
            *templated_rows,
            (9006, " One\tid\r\n "),
        ],
    )
    deduped_df = remove_duplicate_lines(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        *EDGE_CASE_ROWS,
        first_row,
        *((n, f"\nown {n}\n") for n, _ in templated_rows),
    ]
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(expected)
