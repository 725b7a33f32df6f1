"""Tests for PII detection: rules are checked against reference regexes and the model on held-out text.

All addresses and numbers in this module are synthetic test data.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from cdcmart.llm.boosting import BoostedTrees
from cdcmart.llm.calibration import Calibration, sigmoid, threshold_for_recall
from cdcmart.llm.personal_data import (
    find_personal_data,
    fit_personal_data_model,
    personal_data_spans,
    redact_personal_data,
)
from cdcmart.llm.queries import personal_data_findings, read_documents
from cdcmart.llm.starter_labels import generate_personal_data_labels
from tests.compare import final_plan, get_test_data_dir, sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_test_rows
from tests.llm.findings import (
    Rules,
    recall_and_precision,
    build_rule_report,
    find_rule_spans,
)


def extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match: re.Match) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(match)[::-1])
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


RULES: Rules = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_personal_data_model(generate_personal_data_labels(spark))


def test_rules_match_reference_regexes_on_fuzzed_text(spark, model):
    fragments = [*"@._-+ (é😀\n01", "a", "255.", "256", "0000007.", "1.2.3.4"]
    fragments += ["x@y.z", "4111 1111-1111 1111", "+1 555 0100"]
    texts = ["".join(random.Random(n).choices(fragments, k=25)) for n in range(1500)]
    for doc_id, spans in find_personal_data(
        documents(spark, enumerate(texts)), model
    ).collect():
        assert sorted(span[:3] for span in spans if span.by_rule) == sorted(
            find_rule_spans(texts[doc_id], RULES)
        )


def test_long_runs_and_many_spans_do_not_overflow_or_hang(spark, model):
    texts = [
        "7" * 300_000,
        "1 " * 50_000,
        "a" * 300_000 + " @",
        "x@" + "y." * 100_000 + "z",
    ]
    texts.append("me@example.org é " * 20_000)
    redacted = dict(
        collect_sorted_rows(
            redact_personal_data(documents(spark, enumerate(texts)), model),
            "doc_id",
            "text",
        )
    )
    assert [redacted[n] for n in (0, 2, 3, 4)] == [
        texts[0],
        texts[2],
        "[EMAIL]",
        "[EMAIL] é " * 20_000,
    ]


def test_redaction_depends_on_context_and_format(spark, model):
    cases = {
        "😀 write to kim.lee@example.org today": "😀 write to [EMAIL] today",
        "reach me: kim [at] example [dot] org": "reach me: [EMAIL]",
        "Please call 4155550123 or (415) 555-0199.": "Please call [PHONE] or [PHONE].",
        "my SSN: 219099999, from host 2001:db8::7334": "my SSN: [SSN], from host [IP]",
        "paid by card 4111 1111 1111 1112 then": "paid by card [CARD] then",
        "both +1 415 555 0123@example.org here": "both [PHONE] here",
    }
    non_pii_texts = [
        "Your order 4155550123 has shipped",
        "tracking 4111111111111112",
        "on 2024-05-17 at 12:25:31 sharp",
    ]
    unchanged_rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*non_pii_texts, "look at example.com"], 100),
    ]
    docs = documents(spark, [*enumerate(cases), *unchanged_rows])
    redacted_df = redact_personal_data(docs, model)
    assert redacted_df.columns == docs.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == sort_rows(
        [*enumerate(cases.values()), *unchanged_rows]
    )


def test_model_has_high_recall_and_precision_on_held_out_data(spark, model):
    predicted_spans = personal_data_spans(col("text"), model)
    recall, precision = recall_and_precision(
        generate_personal_data_labels(spark, 2000, seed=1), predicted_spans
    )
    assert recall > 0.97 and precision > 0.95


def test_detection_runs_in_the_jvm_without_a_shuffle(spark, model):
    plan = final_plan(
        find_personal_data(read_documents(spark, get_test_data_dir("sf0.001")), model)
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_personal_data_findings_query_counts_and_hashes_rule_spans(spark):
    findings = personal_data_findings(spark, get_test_data_dir("sf0.01"))
    assert collect_sorted_rows(findings.drop("spans")) == sorted(
        build_rule_report(*row, RULES) for row in read_test_rows("sf0.01")
    )


def test_training_requires_positive_and_negative_examples(spark):
    with pytest.raises(ValueError, match="too few labelled texts"):
        fit_personal_data_model(
            generate_personal_data_labels(spark, 200).where("size(spans) = 0")
        )


def test_boosted_trees_learn_feature_interaction_and_sql_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 10, (600, 3)).astype(float)
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 5)
    trees = BoostedTrees.fit(features[:400], labels[:400], count=10)
    assert ((trees.margins(features) > 0) == labels).all()
    features_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "features array<double>"
    )
    margins = [
        row[0]
        for row in features_df.select(trees.margin(features_df.features)).collect()
    ]
    assert margins == pytest.approx(trees.margins(features))


def test_calibration_recovers_true_parameters_and_thresholds_meet_target_recall():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    calibration = Calibration.fit(
        margins, rng.random(20_000) < sigmoid(0.5 * margins - 1)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (0.5, -1), abs=0.05
    )
    positive_scores = np.array([0.1, 0.2, 0.3, 0.8, 0.9])
    assert [
        threshold_for_recall(positive_scores, recall) for recall in (1, 0.8, 0.4)
    ] == [0.1, 0.2, 0.5]
