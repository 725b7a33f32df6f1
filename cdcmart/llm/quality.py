"""Filter out repetitive and incompressible text by its zstandard compression ratio.

Prose compresses to a narrow band of ratios, which decreases as texts get longer. Text below the band
is repetitive, and text above it is noise such as encoded data. The check runs on both the whole
document and fixed-size chunks, because a repetitive part and a noisy part can cancel out.

The default bands are wide enough for prose in general. `fit_bands` narrows them to a corpus.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from cdcmart.llm.arrays import count_per_sequence, to_list_array, sequence_indices
from cdcmart.llm.frames import (
    Columns,
    slice_by_bytes,
    map_batches,
    stored,
    select_texts,
    use_small_arrow_batches,
)
from cdcmart.llm.minhash import SimilarityConfig, half_keys, shingle_sets
from cdcmart.llm.words import (
    WHITE_SPACE,
    Words,
    is_in_byte_set,
    split_words,
    text_bytes,
)
from cdcmart.operators.joins import lookup_join
from cdcmart.storage.scratch import held

SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3

# (text size in bytes, min ratio, max ratio), where the ratio is compressed size / uncompressed size.
PROSE_BANDS = (
    (64, 0.50, 1.30),
    (256, 0.42, 0.95),
    (1024, 0.35, 0.76),
    (4096, 0.29, 0.69),
    (16384, 0.25, 0.65),
    (65536, 0.21, 0.62),
    (1048576, 0.16, 0.60),
)
_BANDS_PER_DOUBLING = 2
# When fitting, the initial bands act as a prior worth this many documents per length bucket.
_PRIOR_DOCUMENTS = 10
# Fitting raises a lower bound by at most this fraction of the initial band's width.
_MAX_RISE = 1 / 3
# Eight keys per text. Two texts with 80% similarity have a 3 in 10,000 chance of sharing no key.
_NEAR_DUPLICATE_CONFIG = SimilarityConfig(half_key_hashes=2, miss_chance=0.05)

_REPORT_TYPE = pa.struct(
    {
        **dict.fromkeys(
            ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
            pa.int64(),
        ),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "reason": pa.string(),
        "ratio": pa.float64(),
        **dict.fromkeys(
            ["n_chunks", "n_repetitive_chunks", "n_noisy_chunks"], pa.int64()
        ),
    }
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    A document needs at least `min_words` words, of which at most `max_repeat_percent` may be in repeated
    trigrams. Its compression ratio at zstandard `level` must be within `bands`, and the fraction of
    its `chunk_bytes`-sized chunks outside them must not exceed `max_odd_chunks`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1024
    max_odd_chunks: float = 0.3

    def limits(self, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper ratio bounds for a text size, interpolated on a log scale."""
        sizes, lows, highs = zip(*self.bands)
        log_size = np.log(np.maximum(size, 1))
        return np.interp(log_size, np.log(sizes), lows), np.interp(
            log_size, np.log(sizes), highs
        )


def fit_bands(
    docs: DataFrame, rules: QualityRules = QualityRules(), min_margin: float = 0.1
) -> QualityRules:
    """Return `rules` with a narrower band per length bucket, fitted on the texts that pass `rules`.

    The lower bound is raised to Tukey's fence (Q1 - 1.5 * IQR), but stays at least a fraction
    `min_margin` below the median and within the lowest third of the initial band. The upper bound is
    unchanged, since prose that compresses worse than the rest is not noise. Buckets with few documents
    stay close to the initial bands.

    Exact and near duplicates count as one text. If there is a `source` column, each source's weight
    in a bucket is capped at the median source size or ten texts, whichever is larger.
    """
    histogram = _ratio_histogram(_deduplicate_texts(docs, rules)).collect()
    length_buckets, ratios, counts, weights = (
        np.array(histogram, np.float64).reshape(-1, 4).T
    )

    def fit_band(bucket: int) -> tuple[int, float, float]:
        size = round(2 ** (bucket / _BANDS_PER_DOUBLING))
        mask = length_buckets == bucket
        low, high = rules.limits(size)
        if mask.any():
            q1, median, q3 = np.percentile(
                ratios[mask], [25, 50, 75], weights=weights[mask], method="inverted_cdf"
            )
            fence = min(q1 - 1.5 * (q3 - q1), (1 - min_margin) * median)
            data_weight = counts[mask].sum() / (counts[mask].sum() + _PRIOR_DOCUMENTS)
            low += np.clip(data_weight * (fence - low), 0, _MAX_RISE * (high - low))
        return size, float(low), float(high)

    return replace(
        rules,
        bands=tuple(
            map(fit_band, range(4 * _BANDS_PER_DOUBLING, 31 * _BANDS_PER_DOUBLING))
        ),
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return quality metrics, a `kept` flag and any rejection `reason` per input row, regardless of its id.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    characters in `SYMBOLS`, `n_dup_lines` the non-blank lines that duplicate an earlier line,
    and `n_repeat_words` the words in repeated trigrams. `base_failed` reflects only the
    word-based rules. A null or empty text has no words and a null `ratio`, and is rejected.
    """
    return (
        select_texts(docs)
        .select("doc_id", _report_column(col("text"), rules).alias("report"))
        .select("doc_id", "report.*")
    )


def keep_good_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter to the rows that pass `assess_quality`, preserving all columns. Requires no shuffle."""
    return docs.where(_report_column(col("text").cast("string"), rules)["kept"])


def _deduplicate_texts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Deduplicate the texts that pass `rules` and return their `length` bucket, `source` and `ratio`.

    A text is retained only if it ranks first for every one of its MinHash keys.
    """
    n_keys = 2 * _NEAR_DUPLICATE_CONFIG.collection_size

    def compute_features(batch: pa.RecordBatch) -> Columns:
        report = _assess_batch(batch["text"], rules)
        keys = half_keys(
            shingle_sets(batch["text"], _NEAR_DUPLICATE_CONFIG.shingle_words),
            _NEAR_DUPLICATE_CONFIG,
        )
        return {
            **{name: batch[name] for name in ("version", "length", "source")},
            **{name: report.field(name) for name in ("kept", "ratio")},
            "keys": to_list_array(keys.ravel(), n_keys * np.arange(len(batch) + 1)),
        }

    text = col("text").cast("string")
    source = col("source") if "source" in docs.columns else lit(None)
    texts = docs.select(
        text.alias("text"),
        xxhash64(text).alias("version"),
        F.round(_BANDS_PER_DOUBLING * log2(octet_length(text)))
        .cast("int")
        .alias("length"),
        xxhash64(source.cast("string")).alias("source"),
    )
    schema = "version bigint, length int, source bigint, kept boolean, ratio double, keys array<bigint>"
    return (
        map_batches(texts, compute_features, schema)
        .where("kept")
        .select(
            "version",
            "length",
            "source",
            F.round("ratio", 3).alias("ratio"),
            explode("keys").alias("key"),
        )
        .groupBy("length", "key")
        .agg(F.min(struct("version", "source", "ratio")).alias("first"))
        .groupBy("length", "first.version", "first.source", "first.ratio")
        .count()
        .where(col("count") == n_keys)
        .select("length", "source", "ratio")
    )


def _ratio_histogram(texts: DataFrame) -> DataFrame:
    """Return the text count and total weight per `length` and `ratio`, down-weighting large sources."""
    with held(texts.groupBy("length", "source", "ratio").count()) as counts:
        source_sizes = counts.groupBy("length", "source").agg(
            F.sum("count").alias("size")
        )
        size_caps = source_sizes.groupBy("length").agg(
            greatest(F.median("size"), lit(_PRIOR_DOCUMENTS)).alias("usual")
        )
        joined = lookup_join(
            lookup_join(counts, source_sizes, ["length", "source"]), size_caps, "length"
        )
        # Use decimals so the sum doesn't depend on aggregation order.
        weight = (col("count") * least("size", "usual") / col("size")).cast(
            "decimal(28, 14)"
        )
        return stored(
            joined.groupBy("length", "ratio").agg(
                F.sum("count").alias("n"), F.sum(weight).alias("weight")
            )
        )


def _report_column(text: Column, rules: QualityRules) -> Column:
    use_small_arrow_batches(SparkSession.active())

    @arrow_udf(from_arrow_type(_REPORT_TYPE))
    def quality_report(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_assess_batch(texts[rows], rules) for rows in slice_by_bytes(texts)]
        )

    return quality_report(text)


def _assess_batch(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    data, bounds = text_bytes(texts)
    contents = [data[start:end].tobytes() for start, end in pairwise(bounds)]
    words = split_words(texts)
    is_space_or_continuation = is_in_byte_set(
        data, WHITE_SPACE + bytes(range(0x80, 0xC0))
    )
    report = {
        "n_words": words.counts,
        "word_chars": np.diff(bounds)
        - count_per_sequence(is_space_or_continuation, bounds),
        "n_symbols": count_per_sequence(is_in_byte_set(data, SYMBOLS), bounds),
        "n_dup_lines": [_count_duplicate_lines(content) for content in contents],
        "n_repeat_words": _count_repeated_words(words),
        **_compute_compression_stats(contents, rules),
    }
    low, high = rules.limits(np.diff(bounds))
    n_outlier_chunks = report["n_repetitive_chunks"] + report["n_noisy_chunks"]
    failures = {
        "too_short": words.counts < rules.min_words,
        "repeated_words": 100 * report["n_repeat_words"]
        > rules.max_repeat_percent * words.counts,
        "repetitive": report["ratio"] < low,
        "incompressible": report["ratio"] > high,
        "odd_chunks": n_outlier_chunks > rules.max_odd_chunks * report["n_chunks"],
    }
    report["base_failed"] = failures["too_short"] | failures["repeated_words"]
    report["kept"] = ~np.any(list(failures.values()), axis=0)
    report["reason"] = np.select(list(failures.values()), list(failures), None)
    columns = [
        pa.array(report[field.name], field.type, from_pandas=True)
        for field in _REPORT_TYPE
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_REPORT_TYPE))


def _count_duplicate_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    text_indices = sequence_indices(words.counts)
    starts = np.flatnonzero(
        text_indices[: 1 - _REPEAT_WINDOW] == text_indices[_REPEAT_WINDOW - 1 :]
    )
    ngram_ids = text_indices[starts]
    for offset in range(_REPEAT_WINDOW):
        ngram_ids = pd.factorize(
            ngram_ids * len(words.vocabulary) + words.ids[starts + offset]
        )[0]
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(len(text_indices), np.bool_)
    covered[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return count_per_sequence(covered, words.bounds)


def _compute_compression_stats(
    contents: list[bytes], rules: QualityRules
) -> dict[str, np.ndarray]:
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    chunks_per_text = [
        _split_into_chunks(content, rules.chunk_bytes) for content in contents
    ]
    counts = np.array([len(chunks) for chunks in chunks_per_text])
    ratios = (
        np.array(
            [len(compress(chunk)) for chunks in chunks_per_text for chunk in chunks]
        )
        / rules.chunk_bytes
    )
    low, high = rules.limits(rules.chunk_bytes)
    return {
        "ratio": np.array(
            [
                len(compress(content)) / len(content) if content else np.nan
                for content in contents
            ]
        ),
        "n_chunks": counts,
        "n_repetitive_chunks": np.bincount(
            sequence_indices(counts)[ratios < low], minlength=len(counts)
        ),
        "n_noisy_chunks": np.bincount(
            sequence_indices(counts)[ratios > high], minlength=len(counts)
        ),
    }


def _split_into_chunks(content: bytes, size: int) -> list[bytes]:
    """Split into chunks of exactly `size` bytes; the last two may overlap. Shorter input yields no chunks."""
    last_start = len(content) - size
    return (
        [
            content[start : start + size]
            for start in (*range(0, last_start, size), last_start)
        ]
        if last_start >= 0
        else []
    )
