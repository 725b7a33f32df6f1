"""Tests for scoring: lattice sums against enumerated segmentations, and the baseline against unigram counts."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from cdcmart.llm.lattice import Lattice, PieceVocabulary
from cdcmart.llm.queries import PIECE_MODEL_FILE, likelihood_scores
from cdcmart.llm.scoring import score_documents
from cdcmart.llm.tokens import get_vocabulary_path
from tests.compare import assert_same_rows, get_test_data_dir, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    Row,
    documents,
    read_test_rows,
    generate_text,
    words_of,
)

BASELINE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)
TOKEN_SCORES = {bytes([code]): -9.0 for code in range(256)}
TOKEN_SCORES |= {
    b" ": -3.0,
    b"a": -2.0,
    b" a": -2.5,
    b"ab": -1.0,
    b"bab": -4.0,
    b" abab": -5.0,
    "é".encode(): -3.0,
}
TOTAL_PROBABILITY = sum(map(math.exp, TOKEN_SCORES.values()))
WORDS = [b"a", b"abab", b"babab", "éabz".encode()]


def iter_segmentations(text: bytes) -> Iterator[list[bytes]]:
    if not text:
        yield []
    for piece in (piece for piece in TOKEN_SCORES if text.startswith(piece)):
        yield from ([piece, *rest] for rest in iter_segmentations(text[len(piece) :]))


def chance(pieces: list[bytes]) -> float:
    return math.prod(
        math.exp(TOKEN_SCORES[piece]) / TOTAL_PROBABILITY for piece in pieces
    )


def compute_expected_baseline(
    rows: list[Row], is_held_out: Callable[[int | None], bool]
) -> list[tuple]:
    tokenized_docs = [[*words_of(text), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()

    def compute_score(tokens: list) -> float:
        return math.fsum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )

    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            compute_score(tokens),
        )
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
    ]


@pytest.fixture(params=[4096, 2])
def any_stretch(request, monkeypatch) -> None:
    """Vary the lattice chunk size so that short test words also exercise the long-word code path."""
    monkeypatch.setattr("cdcmart.llm.lattice._STRETCH_BYTES", request.param)


def test_forward_algorithm_sums_over_all_segmentations(any_stretch):
    expected = [
        math.log(sum(map(chance, iter_segmentations(b" " + word)))) for word in WORDS
    ]
    assert Lattice(
        pa.array(WORDS), PieceVocabulary.of(TOKEN_SCORES)
    ).log_probabilities() == pytest.approx(expected)


def test_expected_counts_weight_segmentations_by_posterior(any_stretch):
    expected = Counter()
    counts = np.array([1, 2, 3, 4])
    for word, count in zip(WORDS, counts):
        segmentations = list(iter_segmentations(b" " + word))
        for segmentation in segmentations:
            for piece in segmentation:
                expected[piece] += (
                    count * chance(segmentation) / sum(map(chance, segmentations))
                )
    actual = Lattice(pa.array(WORDS), PieceVocabulary.of(TOKEN_SCORES)).expected_counts(
        counts
    )
    assert actual == pytest.approx([expected[piece] for piece in TOKEN_SCORES])


def test_document_score_sums_over_full_text_segmentations(spark):
    [row] = score_documents(
        documents(spark, [(1, "ABab\n a  bab")]),
        PieceVocabulary.of(TOKEN_SCORES),
        em_steps=0,
    ).collect()
    expected = 0.001 * sum(
        chance(segmentation) * 0.999 ** len(segmentation)
        for segmentation in iter_segmentations(b" abab a bab")
    )
    assert row.score == pytest.approx(math.log10(expected))


def test_edge_case_scores_are_independent_of_broadcast_limit(spark):
    rows = [*EDGE_CASE_ROWS, *((n, generate_text(n, 200)) for n in range(12))]
    docs = documents(spark, rows)
    held_out = col("doc_id") % 4 == 0
    no_broadcast_df, partial_broadcast_df, full_broadcast_df = (
        score_documents(docs, PieceVocabulary.of(TOKEN_SCORES), held_out, 1, limit)
        for limit in (0, 50, 10**6)
    )
    assert_same_rows(
        collect_sorted_rows(partial_broadcast_df, *BASELINE_COLUMNS),
        compute_expected_baseline(
            rows, lambda doc_id: doc_id is not None and doc_id % 4 == 0
        ),
    )
    assert all(
        -math.inf < score < 0
        for (score,) in collect_sorted_rows(partial_broadcast_df, "score")
    )
    for df in (no_broadcast_df, full_broadcast_df):
        assert_same_rows(
            collect_sorted_rows(df, *BASELINE_COLUMNS, "score"),
            collect_sorted_rows(partial_broadcast_df, *BASELINE_COLUMNS, "score"),
        )


def test_documents_are_scored_even_if_all_are_held_out(spark):
    scores = score_documents(
        documents(spark, [(1, "a b")]), PieceVocabulary.of(TOKEN_SCORES), lit(True)
    )
    assert collect_sorted_rows(scores, *BASELINE_COLUMNS) == [(1, True, 3, 0, 0, 0.0)]


def test_likelihood_scores_query_matches_baseline_and_training_improves_held_out_scores(
    spark,
):
    rows = read_test_rows("sf0.001")
    scores = likelihood_scores(spark, get_test_data_dir("sf0.001"))
    assert_same_rows(
        collect_sorted_rows(scores, *BASELINE_COLUMNS),
        compute_expected_baseline(
            rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1
        ),
    )
    untrained_df = score_documents(
        documents(spark, rows),
        PieceVocabulary.from_file(get_vocabulary_path(PIECE_MODEL_FILE)),
        em_steps=0,
    )
    untrained_scores = dict(collect_sorted_rows(untrained_df, "doc_id", "score"))
    assert all(
        row.score > untrained_scores[row.doc_id]
        for row in scores.where("held_out AND n_tokens > 50").collect()
    )
