"""Detect and redact credentials using regex candidates and a character-level CNN.

Exact rules match well-known formats, and their spans are always kept. Broad patterns generate candidates
for any other value that could be a secret. The network scores every candidate in context, and a calibrated
threshold tuned for recall filters the broad matches. Scanning requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cdcmart.llm.calibration import (
    CALIBRATION_FOLDS,
    Calibration,
    require_both_classes,
    threshold_for_recall,
)
from cdcmart.llm.char_network import CharNetwork, Snippet
from cdcmart.llm.frames import slice_by_bytes, use_small_arrow_batches
from cdcmart.llm.spans import (
    CONTEXT_AFTER,
    CONTEXT_BEFORE,
    SPANS_TYPE,
    drop_nested_spans,
    redact,
)


@dataclass(frozen=True)
class _SpanPattern:
    """A regex compatible with both `re` and RE2. Its capture `group` is a candidate if `valid` matches within it."""

    kind: str
    by_rule: bool
    pattern: str
    group: int = 0
    valid: str = ""


_SPAN_PATTERNS = (
    _SpanPattern(
        "assign",
        True,
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""",
        valid=r"""^[^:=]*[:=] *+["']?+.{6}""",
    ),
    _SpanPattern("access", True, "AKIA[A-Z0-9]{16,}"),
    _SpanPattern("hex", True, "[0-9a-f]{24,}"),
    # Colons in a URL are not key-value separators, so consume the start of a URL without capturing it.
    _SpanPattern(
        "setting",
        False,
        r"""\w://[^\s?]*|[\w"'] {0,3}[:=] {0,3}["']?([^\s"',;]{6,})""",
        group=1,
        valid=".",
    ),
    _SpanPattern("url_password", False, r"://[^\s:/@]+:([^\s/@]+)@", group=1),
    _SpanPattern(
        "token", False, r"[\w+/-]{16,}(?:\.[\w-]{8,})*={0,2}", valid="[0-9]|[a-z][A-Z]"
    ),
    _SpanPattern(
        "private_key",
        False,
        r"-----BEGIN [A-Z ]+-----\s+([\w+/=]+(?:\s+[\w+/=]+)*)",
        group=1,
    ),
)

KINDS = tuple(span_pattern.kind for span_pattern in _SPAN_PATTERNS)


@dataclass(frozen=True)
class SecretModel:
    network: CharNetwork
    calibration: Calibration
    threshold: float


@dataclass(frozen=True)
class _Candidate:
    row: int
    start: int
    end: int
    generator: _SpanPattern
    snippet: Snippet


def fit_secret_model(
    labelled: DataFrame, min_recall: float = 0.99, max_texts: int = 20_000
) -> SecretModel:
    """Train on rows with a short `text` and its ground-truth `spans` (`start`, `end`); null means no spans.

    A candidate is positive if its overlap with a span covers at least half of the longer of the two.
    Up to `max_texts` rows are sampled by hash and collected. A quarter of them are held out to
    calibrate the model and to choose a threshold that achieves `min_recall` on that set.
    """
    hashed = labelled.select(xxhash64("text").alias("lot"), "text", "spans")
    sample = hashed.orderBy("lot").limit(max_texts).collect()
    candidates = list(
        _generate_candidates(pa.array([row.text for row in sample], pa.string()))
    )

    def is_positive(cand: _Candidate) -> bool:
        return any(
            2 * (min(cand.end, span.end) - max(cand.start, span.start))
            >= max(cand.end - cand.start, span.end - span.start)
            for span in sample[cand.row].spans or ()
        )

    labels = np.array([is_positive(cand) for cand in candidates], np.bool_)
    calibration_mask = np.array(
        [sample[cand.row].lot % CALIBRATION_FOLDS == 0 for cand in candidates], np.bool_
    )
    require_both_classes(labels, calibration_mask)

    def select_snippets(mask: np.ndarray) -> list[Snippet]:
        return [candidates[i].snippet for i in np.flatnonzero(mask)]

    network = CharNetwork.fit(
        select_snippets(~calibration_mask), labels[~calibration_mask]
    )
    margins = network.margins(select_snippets(calibration_mask))
    calibration_labels = labels[calibration_mask]
    calibration = Calibration.fit(margins, calibration_labels)
    threshold = threshold_for_recall(
        calibration.probabilities(margins[calibration_labels]), min_recall
    )
    return SecretModel(network, calibration, threshold)


def secret_spans(text: Column, model: SecretModel) -> Column:
    """Return all rule-based spans plus any others the model detects, sorted by start offset."""
    use_small_arrow_batches(SparkSession.active())
    return_type = DataType.fromDDL(SPANS_TYPE)

    @arrow_udf(return_type)
    def scan_for_secrets(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(_scan(texts[rows], model), to_arrow_type(return_type))
                for rows in slice_by_bytes(texts)
            ]
        )

    return drop_nested_spans(scan_for_secrets(text))


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return `doc_id` and `spans` for every input row, regardless of id or duplicates. Null text has no spans."""
    return docs.select(
        "doc_id", secret_spans(col("text").cast("string"), model).alias("spans")
    )


def redact_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Replace secrets with `[ASSIGN]`, `[TOKEN]`, etc., preserving all rows and columns. Null text stays null."""
    text = col("text").cast("string")
    return docs.withColumn("text", redact(text, secret_spans(text, model)))


def _generate_candidates(texts: pa.Array) -> Iterator[_Candidate]:
    for span_pattern in _SPAN_PATTERNS:
        regex, validation_regex = re.compile(
            span_pattern.pattern, re.ASCII
        ), re.compile(span_pattern.valid)
        # Prefilter with RE2, which quickly finds the matching texts but doesn't return match offsets.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, span_pattern.pattern)
        ).to_pylist():
            text = texts[row].as_py()
            for start, end in (
                match.span(span_pattern.group) for match in regex.finditer(text)
            ):
                if validation_regex.search(value := text[start:end]):
                    snippet = (
                        text[max(start - CONTEXT_BEFORE, 0) : start],
                        value,
                        text[end : end + CONTEXT_AFTER],
                    )
                    yield _Candidate(row, start, end, span_pattern, snippet)


def _scan(texts: pa.Array, model: SecretModel) -> list[list[tuple]]:
    candidates = list(_generate_candidates(texts))
    probabilities = model.calibration.probabilities(
        model.network.margins([cand.snippet for cand in candidates])
    )
    spans = [[] for _ in range(len(texts))]
    for cand, probability in zip(candidates, probabilities):
        if cand.generator.by_rule or probability >= model.threshold:
            spans[cand.row].append(
                (
                    cand.start,
                    cand.end,
                    cand.generator.kind,
                    cand.generator.by_rule,
                    probability,
                )
            )
    return spans
