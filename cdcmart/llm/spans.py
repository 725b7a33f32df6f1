"""Column expressions for finding, filtering and redacting text spans.

Span offsets are zero-based code point positions with an exclusive end. Every expression operates on a
single row and is linear in the text length, up to a log factor, regardless of the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_prepend,
    concat,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

# `by_rule` is true for spans matched by an exact rule and false for those detected only by a model.
SPANS_TYPE = "array<struct<start: int, end: int, kind: string, by_rule: boolean, probability: double>>"

CONTEXT_BEFORE = 32
CONTEXT_AFTER = 16


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` uses it inside higher-order functions."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in a logarithmic number of passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def get_levels(array: Column) -> Column:
        return sequence(lit(0), log2(size(array) + 1).cast("int"))

    return let(values, lambda bound: aggregate(get_levels(bound), bound, scan_step))


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches with their `start`, `end`, `value` and `before`/`after` context.

    Context is truncated at adjacent matches. The pattern must not match the empty string.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(value: Column, i: Column, ends: Column) -> Column:
            return struct(
                (ends[i] - length(value)).alias("start"),
                ends[i].alias("end"),
                value.alias("value"),
                right(gaps[i], lit(CONTEXT_BEFORE)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_AFTER)).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        ends = prefix_scan(segment_lengths, lambda acc, x: acc + x)
        return let(
            ends,
            lambda bound: transform(
                values, lambda value, i: build_match(value, i, bound)
            ),
        )

    def split_and_locate(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return when(size(values) > 0, matches).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), split_and_locate)


def drop_nested_spans(spans: Column) -> Column:
    """Sort spans by start, longest first, and drop model-detected spans contained in another span."""

    def to_sort_entry(span: Column) -> Column:
        return struct(
            span["start"],
            -span["end"],
            ~span["by_rule"],
            -span["probability"],
            span.alias("span"),
        )

    def drop_contained(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans, lambda span, i: span["by_rule"] | (span["end"] > max_ends[i])
        )

    sorted_spans = sort_array(transform(spans, to_sort_entry))["span"]
    return let(
        sorted_spans,
        lambda bound: let(
            _running_max_end(bound), lambda max_ends: drop_contained(bound, max_ends)
        ),
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a `[KIND]` placeholder.

    `spans` must be sorted by start. Overlapping spans are merged and take the first span's kind.
    """

    def replace_spans(spans: Column, max_ends: Column, chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            segment = concat(
                slice_text(max_ends[i], span["start"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )
            return when(span["start"] >= max_ends[i], segment)

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_text(array_max(max_ends), size(chars)),
        )

    def apply_redactions(spans: Column) -> Column:
        chars = split(text, "")
        result = let(
            _running_max_end(spans),
            lambda max_ends: let(
                chars, lambda bound: replace_spans(spans, max_ends, bound)
            ),
        )
        return when(size(spans) > 0, result).otherwise(text)

    return let(spans, apply_redactions)


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum end offset before each span, followed by the overall maximum."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)
