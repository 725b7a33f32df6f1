"""Detect and redact personal data (PII) using gradient-boosted trees over candidate spans.

Strict rules find unambiguous matches, whose spans are always kept. Looser patterns then generate candidates
that may overlap: the same digits can match as a phone, card and social security number at once.
The trees score each candidate on its format and context, and a calibrated threshold per kind filters them.

Detection is a single column expression: it runs row by row in the JVM and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    create_map,
    exists,
    exp,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from cdcmart.llm.boosting import BoostedTrees
from cdcmart.llm.calibration import (
    CALIBRATION_FOLDS,
    Calibration,
    require_both_classes,
    threshold_for_recall,
)
from cdcmart.llm.spans import SPANS_TYPE, let, find_matches, drop_nested_spans, redact

KINDS = ("email", "ip", "card", "phone", "ssn", "iban")


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def checksum_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .try_cast("int")
        )

    terms = transform(split(reverse(digits), ""), checksum_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


@dataclass(frozen=True)
class _SpanPattern:
    """A regex for one kind of PII. Texts without its `trigger` can't match, and matches must pass `valid` if set."""

    kind: str
    trigger: str
    pattern: str
    valid: Callable[[Column], Column] | None = None


_TRIGGERS = {
    "digit": "[0-9]",
    "at_sign": "@",
    "colon": ":",
    "at_word": r"[ \[(](?i:at)[ \])]",
}

# The possessive quantifiers and lookbehinds don't change what matches. They keep matching linear and
# avoid stack overflows on very long runs of letters or digits.
_RULES = (
    _SpanPattern(
        "email",
        "at_sign",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    _SpanPattern(
        "ip",
        "digit",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: ~value.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]"),
    ),
    _SpanPattern(
        "card",
        "digit",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: length(_extract_digits(value)).between(14, 19)
        & _passes_luhn(_extract_digits(value)),
    ),
    _SpanPattern(
        "phone",
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
)

_CANDIDATE_PATTERNS = (
    _SpanPattern(
        "email", "at_sign", r"(?U)(?<![\w.%+'-])[\w.%+'-]++ ?@ ?[\w-]++(?:\.[\w-]++)*+"
    ),
    _SpanPattern(
        "email",
        "at_word",
        r"(?i)(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[a-z][\w-]++)++",
    ),
    _SpanPattern(
        "ip", "digit", r"(?<![0-9])[0-9]{1,3}(?:(?:\[\.\]|\.)[0-9]{1,3}){3}(?![0-9])"
    ),
    _SpanPattern(
        "ip", "colon", r"(?<![\w:])\p{XDigit}{1,4}(?::\p{XDigit}{0,4}){2,7}(?![\w:])"
    ),
    _SpanPattern(
        "card",
        "digit",
        r"(?<!\w)(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4,6}){2,3})(?!\w)",
    ),
    _SpanPattern(
        "phone", "digit", r"(?<![\w+-])\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?!\w)"
    ),
    _SpanPattern(
        "ssn", "digit", r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"
    ),
    _SpanPattern(
        "iban",
        "digit",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
)

# Context keywords that precede each kind of PII, and keywords that precede non-personal numbers.
_CONTEXT_CUES = {
    "email": "mail|contact|write|reach|send|correo|courriel",
    "ip": r"\bip\b|host|server|client|address|login",
    "card": "card|visa|amex|paid|payment|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobile|\bcell|fax|handy|móvil",
    "ssn": r"\bssn\b|social security|taxpayer",
    "iban": "iban|account|transfer|konto|compte|cuenta",
}
_NON_PII_CUES = r"order|invoice|tracking|isbn|serial|version|build|\bref|ticket|\bsku|\bpart\b|total|timestamp|\bid\b"

# Each pattern's match count within a candidate is a model feature.
_FORMAT_PATTERNS = (
    "(?s).",
    "[0-9]",
    r"\p{L}",
    "[0-9]+",
    " ",
    r"\.",
    "-",
    ":",
    "::",
    r"\(",
    r"\[",
    r"^\+",
    r"^\(?0",
    "^1",
    r"(?<![0-9])[0-9]{4}$",
    r"(?<![0-9])[0-9]{3}$",
    r"^[0-9]{3}(?![0-9])",
    r"^(?:19|20)[0-9]{2}\b|\b(?:19|20)[0-9]{2}$",
    r"\.\p{L}{2,6}$",
    r"(?i)\bdot\b",
    "@",
)


@dataclass(frozen=True)
class PersonalDataModel:
    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]


def fit_personal_data_model(
    labelled: DataFrame, min_recall: float = 0.98, max_candidates: int = 50_000
) -> PersonalDataModel:
    """Train on rows of `text` and ground-truth `spans` (`start`, `end`, `kind`), treating null spans as empty.

    A candidate is positive if its intersection over union with a span of the same kind is at least 0.8. At most
    `max_candidates`, sampled by hash, are collected. Candidates from a quarter of the texts are held out
    to calibrate the model and to set each kind's threshold so that it reaches `min_recall` on them.
    """

    def matches_candidate(span: Column) -> Column:
        starts = (span["start"], col("found.start"))
        ends = (span["end"], col("found.end"))
        intersection = least(*ends) - greatest(*starts)
        union = greatest(*ends) - least(*starts)
        return (span["kind"] == col("found.kind")) & (5 * intersection >= 4 * union)

    text = col("text")
    candidates = let(
        _match_triggers(text),
        lambda triggers: _generate_candidates(text, triggers, _CANDIDATE_PATTERNS),
    )
    sample = (
        labelled.select(
            xxhash64(text).alias("lot"), "spans", explode(candidates).alias("found")
        )
        .select(
            "lot",
            _extract_features(col("found")).alias("features"),
            coalesce(exists("spans", matches_candidate), lit(False)).alias("label"),
            "found.kind",
        )
        .orderBy("lot", "features", "label")
        .limit(max_candidates)
        .collect()
    )
    features = np.array([row.features for row in sample])
    kinds = np.array([row.kind for row in sample])
    labels = np.array([row.label for row in sample], np.bool_)
    is_holdout = np.array(
        [row.lot % CALIBRATION_FOLDS == 0 for row in sample], np.bool_
    )
    require_both_classes(labels, is_holdout)

    trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
    margins = trees.margins(features)
    calibration = Calibration.fit(margins[is_holdout], labels[is_holdout])
    probabilities = calibration.probabilities(margins)
    positives = is_holdout & labels
    thresholds = {
        kind: threshold_for_recall(
            probabilities[positives & (kinds == kind)], min_recall
        )
        for kind in KINDS
    }
    return PersonalDataModel(trees, calibration, thresholds)


def personal_data_spans(text: Column, model: PersonalDataModel) -> Column:
    """Return a text's PII spans ordered by start: all rule matches, plus any additional spans the model detects."""
    thresholds = create_map(
        *(lit(part) for pair in model.thresholds.items() for part in pair)
    )

    def build_span(candidate: Column, by_rule: bool, probability: Column) -> Column:
        return struct(
            candidate["start"],
            candidate["end"],
            candidate["kind"],
            lit(by_rule),
            probability,
        )

    def score_candidate(candidate: Column) -> Column:
        logit = (
            model.calibration.slope
            * let(_extract_features(candidate), model.trees.margin)
            + model.calibration.intercept
        )
        return build_span(candidate, False, 1 / (1 + exp(-logit)))

    def select_spans(triggers: Column) -> Column:
        rule_spans = transform(
            _generate_candidates(text, triggers, _RULES),
            lambda match: build_span(match, True, lit(1.0)),
        )
        scored_spans = transform(
            _generate_candidates(text, triggers, _CANDIDATE_PATTERNS), score_candidate
        ).cast(SPANS_TYPE)
        accepted_spans = F.filter(
            scored_spans, lambda span: span["probability"] >= thresholds[span["kind"]]
        )
        return concat(rule_spans.cast(SPANS_TYPE), accepted_spans)

    return drop_nested_spans(let(_match_triggers(text), select_spans))


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Return `doc_id` and `spans` for every input row, including duplicates and null ids. Null text has no spans."""
    return docs.select(
        "doc_id", personal_data_spans(col("text").cast("string"), model).alias("spans")
    )


def redact_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Replace PII spans with placeholders such as `[EMAIL]`, keeping all rows and columns. Null text stays null."""
    text = col("text").cast("string")
    return docs.withColumn("text", redact(text, personal_data_spans(text, model)))


def _match_triggers(text: Column) -> Column:
    return struct(
        *(text.rlike(pattern).alias(name) for name, pattern in _TRIGGERS.items())
    )


def _generate_candidates(
    text: Column, triggers: Column, span_patterns: tuple[_SpanPattern, ...]
) -> Column:
    def match_pattern(span_pattern: _SpanPattern) -> Column:
        matches = find_matches(text, span_pattern.pattern)
        if span_pattern.valid:
            matches = F.filter(
                matches, lambda match: span_pattern.valid(match["value"])
            )
        candidates = transform(
            matches, lambda match: match.withField("kind", lit(span_pattern.kind))
        )
        return when(triggers[span_pattern.trigger], candidates).otherwise(array())

    return concat(*map(match_pattern, span_patterns))


def _extract_features(candidate: Column) -> Column:
    kind = candidate["kind"]
    value = candidate["value"]
    before = lower(candidate["before"])
    after = candidate["after"]
    features = [
        *(kind == name for name in KINDS),
        *(regexp_count(value, lit(pattern)) for pattern in _FORMAT_PATTERNS),
        coalesce(_passes_luhn(_extract_digits(value)), lit(False)),
        coalesce(
            *(
                when(kind == name, before.rlike(cue))
                for name, cue in _CONTEXT_CUES.items()
            )
        ),
        before.rlike("|".join(_CONTEXT_CUES.values())),
        before.rlike(_NON_PII_CUES),
        before.rlike(r"[$€£#] ?$"),
        after.rlike(r"^ ?(?:[%€]|(?:usd|eur|kg|km|ms|bytes)\b)"),
        after.rlike(r"^(?:[@/]|\.[0-9])"),
    ]
    return array(*(feature.cast("double") for feature in features))
