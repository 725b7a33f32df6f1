"""Shared helpers for the PII and secret detection tests."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame

# Maps each kind of finding to its regex pattern and match validator.
Rules = dict[str, tuple[str, Callable[[re.Match], bool]]]


def find_rule_spans(text: str | None, rules: Rules) -> list[tuple[int, int, str]]:
    """Return `(start, end, kind)` for each valid match, sorted by start offset and then by rule order."""
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[0])


def build_rule_report(doc_id: int, text: str | None, rules: Rules) -> tuple:
    spans = find_rule_spans(text, rules)
    serialized_spans = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
    counts = (sum(span[2] == kind for span in spans) for kind in rules)
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def recall_and_precision(
    labelled_df: DataFrame, predictions: Column
) -> tuple[float, float]:
    """Return recall (true spans fully covered by a prediction) and precision (model spans overlapping a true span)."""
    recall_hits, precision_hits = [], []
    for true_spans, predicted_spans in labelled_df.select(
        "spans", predictions
    ).collect():
        recall_hits += [
            any(
                pred.start <= label.start and label.end <= pred.end
                for pred in predicted_spans
            )
            for label in true_spans
        ]
        model_spans = [pred for pred in predicted_spans if not pred.by_rule]
        precision_hits += [
            any(
                pred.start < label.end and label.start < pred.end
                for label in true_spans
            )
            for pred in model_spans
        ]
    return sum(recall_hits) / len(recall_hits), sum(precision_hits) / len(
        precision_hits
    )
