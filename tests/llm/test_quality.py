"""Tests for quality filtering: word metrics against a Python reference, and compression-ratio bands."""

from __future__ import annotations

import base64
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, expr

from cdcmart.llm.quality import (
    QualityRules,
    assess_quality,
    fit_bands,
    keep_good_documents,
)
from cdcmart.llm.queries import quality_report
from tests.compare import get_test_data_dir, sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    read_test_rows,
    generate_text,
    words_of,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    repetition_rows = [
        (-1, "a a a a"),
        (-2, "x <b>\n \n \nx <b>\nx <b>\r"),
        (-3, generate_text(0, 300_000)),
    ]
    rows = [*read_test_rows("sf0.001"), *EDGE_CASE_ROWS, *repetition_rows]
    assert collect_sorted_rows(
        assess_quality(documents(spark, rows)), *METRIC_COLUMNS
    ) == sort_rows(compute_expected_metrics(*row) for row in rows)


def test_low_quality_text_is_rejected_with_expected_reason(spark):
    # Synthetic noise and boilerplate.
    noise = " ".join(
        base64.b64encode(random.Random(n).randbytes(30)).decode() for n in range(100)
    )
    boilerplate = " ".join(f"the_very_same_long_entry_{n}" for n in range(150))
    texts_by_reason = {
        None: generate_text(1, 600),
        "too_short": generate_text(2, 49),
        "repeated_words": " ".join([generate_text(3, 40)] * 2),
        "repetitive": boilerplate,
        "incompressible": noise,
        "odd_chunks": f"{boilerplate} {noise}",
    }
    docs = documents(spark, enumerate(texts_by_reason.values()))
    actual = collect_sorted_rows(assess_quality(docs), "doc_id", "reason", "kept")
    assert actual == [
        (n, reason, not reason) for n, reason in enumerate(texts_by_reason)
    ]
    assert collect_sorted_rows(keep_good_documents(docs)) == collect_sorted_rows(
        docs.where("doc_id = 0")
    )


def test_prose_of_any_length_is_kept(spark):
    docs = documents(
        spark,
        [
            (n_words, generate_text(n_words, n_words))
            for n_words in (50, 200, 1000, 20_000, 300_000)
        ],
    )
    assert keep_good_documents(docs).count() == 5


def test_bands_do_not_reject_documents_labelled_high_quality(spark):
    data_dir = get_test_data_dir("sf0.01")
    high_quality_df = quality_report(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1"), "doc_id"
    )
    assert set(
        collect_sorted_rows(high_quality_df.where("NOT base_failed"), "kept")
    ) == {(True,)}


def test_fitted_bands_reject_a_third_of_low_quality_documents_passing_word_rules(spark):
    data_dir = get_test_data_dir("sf0.1")
    labelled_df = quality_report(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    retention_rates = dict(
        labelled_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert retention_rates[1] > 0.995 and retention_rates[0] < 2 / 3


def test_duplicates_do_not_affect_fitted_bands(spark):
    rows = [*EDGE_CASE_ROWS, *((n, generate_text(n, 300)) for n in range(40))]
    assert fit_bands(documents(spark, rows + rows[-1:] * 100)) == fit_bands(
        documents(spark, rows)
    )


def generate_low_quality_text(kind: str, seed: int) -> str:
    """Generate synthetic text: 1 KB of boilerplate or noise, or 2 KB of prose mixed with either."""
    rng = random.Random(seed)
    noise = " ".join(base64.b64encode(rng.randbytes(12)).decode() for _ in range(62))
    return {
        "template": " ".join(f"same_entry_{100 * seed + n}" for n in range(62)),
        "noise": noise,
        "padded": " ".join(
            f"{generate_text(4 * seed + n, 46)} {'=' * 130}" for n in range(4)
        ),
        "noisy": f"{generate_text(seed, 150)} {noise[:900]}",
    }[kind]


def get_retained_ids(docs, rules: QualityRules) -> set[int]:
    return {
        doc_id
        for (doc_id,) in collect_sorted_rows(keep_good_documents(docs, rules), "doc_id")
    }


@pytest.mark.parametrize("kind", ["template", "noise"])
def test_low_quality_text_is_rejected_when_it_is_a_third_of_the_corpus(spark, kind):
    docs = documents(
        spark,
        [
            (
                n,
                (
                    generate_text(n, 130)
                    if n < 200
                    else generate_low_quality_text(kind, n)
                ),
            )
            for n in range(300)
        ],
    )
    assert get_retained_ids(docs, fit_bands(docs)) == set(range(200))


@pytest.mark.parametrize("crowd", ["near copies", "source"])
def test_large_cluster_within_configured_bands_does_not_skew_quartiles(spark, crowd):
    prefix, suffix = generate_low_quality_text("padded", 200).split(" =", 1)
    padded_texts = [
        (
            generate_low_quality_text("padded", n)
            if crowd == "source"
            else f"{apply_random_edits(prefix, n, 2)} ={suffix}"
        )
        for n in range(200, 300)
    ]
    docs = documents(
        spark, enumerate([*(generate_text(n, 270) for n in range(200)), *padded_texts])
    )
    if crowd == "source":
        docs = docs.withColumn("source", expr("IF(doc_id < 200, doc_id % 10, NULL)"))
    assert get_retained_ids(docs, QualityRules()) == set(range(300))
    assert get_retained_ids(docs, fit_bands(docs)) == set(range(200))


@pytest.mark.parametrize("n_prose", [0, 60])
def test_fitted_bands_stay_within_configured_limits(spark, n_prose):
    docs = documents(
        spark,
        [
            (
                n,
                (
                    generate_text(n, 270)
                    if n < n_prose
                    else generate_low_quality_text("noisy", n)
                ),
            )
            for n in range(100)
        ],
    )
    rules = QualityRules(max_odd_chunks=1)
    for size, low, high in fit_bands(docs, rules).bands:
        lower_limit, upper_limit = rules.limits(size)
        assert (
            lower_limit <= low <= lower_limit + (upper_limit - lower_limit) / 3 + 1e-9
            and high == upper_limit
        )
