"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Exact duplicates are found by digest. Each distinct line then emits its deletion variants as hashed join keys,
is joined to the earliest line of each pattern with the same key, and is removed if it is within the edit distance.
A template with any number of instances therefore yields one pair per line. Lines that share no segment with a
different line provably have no near duplicate, so they skip variant generation. Bloom filters limit the shuffled
text to the remaining candidate lines and the documents that have lines to remove.

Long lines allow more edits, which would produce too many variants. Each edit changes at most three of a
line's shingles, so long lines are matched by prefix filtering on their rarest shingles (Xiao et al.,
"Ed-Join", 2008). This filter also has no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cdcmart.llm.arrays import (
    lengths_to_bounds,
    to_list_array,
    sequence_indices,
    concat_ranges,
    window_hashes,
)
from cdcmart.llm.edits import (
    deletion_variants,
    end_keys,
    segment_keys,
    is_within_edit_distance,
)
from cdcmart.llm.frames import (
    Columns,
    map_batches,
    version_join_condition,
    stored,
    materialize_keys,
    select_texts,
    select_versioned_texts,
)
from cdcmart.llm.sieve import PagedBloomFilter, join_by_id
from cdcmart.llm.spans import let
from cdcmart.llm.words import split_words
from cdcmart.operators.joins import lookup_join
from cdcmart.operators.latest import deduplicate_by_key
from cdcmart.storage.scratch import held, held_with

_POSITION_FIELD = "place struct<doc_id: bigint, version: bigint, number: int>"
_SHINGLE_WORDS = 3
_SKETCH_LONGS = 8
# Each round compares a still-unmatched line with this many times more of the lines that share its keys.
_ROUND_GROWTH_FACTOR = 32


@dataclass(frozen=True)
class LineMatchConfig:
    """Criteria for treating two lines as duplicates.

    Lines are compared as case-sensitive sequences of words, split on ASCII whitespace. They
    match if they are equal, or if both have at least `min_words` words and differ by at most `max_edits`
    word insertions, deletions or substitutions. A line of n words has about n ** max_edits variants.

    The edit limit scales with the shorter line: `max_edits` for each full `stretch_words` words, up to
    `max_stretches` times. The defaults allow one edit, two from 32 words, and three from 48.
    """

    max_edits: int = 1
    min_words: int = 8
    stretch_words: int = 16
    max_stretches: int = 3

    def __post_init__(self) -> None:
        if not 0 <= 2 * self.max_edits < self.min_words:
            raise ValueError("min_words must be more than twice max_edits")
        if self.max_stretches < 1:
            raise ValueError("max_stretches must be at least 1")
        if self.stretch_words <= self.max_edits * max(
            _SHINGLE_WORDS, self.max_stretches
        ):
            raise ValueError(
                "stretch_words must be more than max_edits times the greater of 3 and max_stretches"
            )

    @property
    def long_words(self) -> int:
        """The minimum word count at which the edit limit can exceed `max_edits`."""
        return max(2 * self.stretch_words, self.min_words)

    def bound(self, n_words: int) -> int:
        """Return the edit limit for a pair whose shorter line has `n_words` words."""
        return self.max_edits * min(
            max(n_words // self.stretch_words, 1), self.max_stretches
        )


def dedupe_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, original `n_lines`, `exact_lines` and `near_lines` for each input row.

    The last two hold the zero-based numbers of lines removed as exact or near duplicates of an earlier line,
    whether or not that line is kept. Lines are split on line feeds and ordered by document id (nulls
    first), then line number. Blank lines are kept, and null text stays null with zero lines. Rows with the same
    id and text count as one document and get the same result; different texts with one id are ordered by hash.
    """
    empty_array = array().cast("array<int>")
    return _with_duplicate_lines(select_texts(docs), config).select(
        "document.doc_id",
        _remaining_text().alias("text"),
        zeroifnull(array_size(split("text", "\n"))).cast("bigint").alias("n_lines"),
        *(
            coalesce(name, empty_array).alias(name)
            for name in ("exact_lines", "near_lines")
        ),
    )


def remove_duplicate_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate each row's text as in `dedupe_lines`, dropping rows that become blank as a result."""
    row = struct("document.*").withField("text", _remaining_text())
    return (
        _with_duplicate_lines(docs, config)
        .select(row.alias("row"), col("repeats.version").isNull().alias("untouched"))
        .where(col("untouched") | col("row.text").rlike(r"\S"))
        .select("row.*")
    )


def _with_duplicate_lines(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Left join the documents (aliased `document`) to their duplicate line numbers (aliased `repeats`)."""
    docs, duplicates = docs.alias("document"), _repeats(docs, config).alias("repeats")
    return join_by_id(
        docs, duplicates, version_join_condition(docs, duplicates), "left"
    )


def _remaining_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        removed_numbers = concat("repeats.exact_lines", "repeats.near_lines")
        remaining_numbers = array_except(
            sequence(lit(0), size(lines) - 1), removed_numbers
        )
        return array_join(
            transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    text = col("document.text").cast("string")
    return when(col("repeats.version").isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )


def _repeats(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return `exact_lines` and `near_lines` for each document that has lines to remove."""

    def collect_line_numbers(is_exact: bool) -> Column:
        return sort_array(
            collect_set(when(col("exact") == is_exact, col("place.number")))
        )

    with (
        held(_fingerprint_lines(docs, config)) as lines,
        held(_generate_variants(docs, _find_candidates(lines), config)) as variants,
    ):
        exact_duplicates = _find_exact_duplicates(lines).withColumn("exact", lit(True))
        near_duplicates = _find_near_duplicates(variants, config).withColumn(
            "exact", lit(False)
        )
        by_document = exact_duplicates.union(near_duplicates).groupBy(
            "place.doc_id", "place.version"
        )
        return stored(
            by_document.agg(
                collect_line_numbers(True).alias("exact_lines"),
                collect_line_numbers(False).alias("near_lines"),
            )
        )


def _with_position(df: DataFrame) -> DataFrame:
    """Combine the columns that identify and order lines into a `place` struct."""
    position_cols = ("doc_id", "version", "number")
    return df.withColumn("place", struct(*position_cols)).drop(*position_cols)


def _fingerprint_lines(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return each non-blank line's position (`place`), 128-bit digest (`high`, `low`) and `segments`."""

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
        line_counts = lines.value_lengths().to_numpy()
        words = split_words(lines.flatten())
        hashes = words.hashes()
        non_blank = np.flatnonzero(words.counts)
        starts = words.bounds[non_blank]
        lengths = words.counts[non_blank]
        digests = b"".join(
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in zip(starts, starts + lengths)
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        # Lines near the length threshold get both kinds of keys, since their matches may be either short or long.
        is_short = (lengths >= config.min_words) & (
            lengths < config.long_words + config.max_edits
        )
        is_long = lengths >= config.long_words
        short_keys = segment_keys(
            hashes, starts[is_short], lengths[is_short], config.max_edits
        )
        long_keys = end_keys(
            hashes,
            starts[is_long],
            lengths[is_long],
            config.max_edits * config.max_stretches,
            config.long_words,
        )
        n_short_keys = is_short * short_keys.shape[1]
        n_long_keys = is_long * long_keys.shape[1]
        line_order = np.argsort(
            np.append(sequence_indices(n_short_keys), sequence_indices(n_long_keys)),
            kind="stable",
        )
        return {
            **{
                name: batch[name].take(sequence_indices(line_counts)[non_blank])
                for name in ("doc_id", "version")
            },
            "number": concat_ranges(0, line_counts)[non_blank],
            "high": high,
            "low": low,
            "segments": to_list_array(
                np.append(short_keys, long_keys)[line_order],
                lengths_to_bounds(n_short_keys + n_long_keys),
            ),
        }

    schema = "doc_id bigint, version bigint, number int, high bigint, low bigint, segments array<bigint>"
    return _with_position(
        map_batches(select_versioned_texts(docs), fingerprint_batch, schema)
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return the positions of lines that exactly duplicate an earlier line."""
    first_occurrences = lines.groupBy("high", "low").agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    first_occurrences = materialize_keys(
        first_occurrences.where("copies > 1").drop("copies")
    )
    return (
        lookup_join(lines, first_occurrences, ["high", "low"], "inner")
        .where("place != first")
        .select("place")
    )


def _find_candidates(lines: DataFrame) -> DataFrame:
    """Return the first position of each distinct line that shares a segment with a different line."""
    segments = lines.withColumn("segment", explode("segments"))
    shared_segments = (
        segments.groupBy("segment")
        .agg((F.min("high") != F.max("high")).alias("shared"))
        .where("shared")
    )
    candidates = segments.join(
        materialize_keys(shared_segments.select("segment")), "segment", "left_semi"
    )
    return stored(
        candidates.groupBy("high", "low")
        .agg(F.min("place").alias("place"))
        .select("place")
    )


def _generate_variants(
    docs: DataFrame, candidates: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return each candidate line's `place` and `text`, with the `keys` and `patterns` of its deletion variants."""

    def add_variants(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        hashes = words.hashes()
        variants = [
            deletion_variants(hashes[start:end], config.max_edits)
            for start, end in pairwise(words.bounds)
        ]
        keys, patterns = zip(*variants)
        return {
            **dict(zip(batch.column_names, batch.columns)),
            "keys": keys,
            "patterns": patterns,
        }

    numbered_lines = posexplode(split("text", "\n")).alias("number", "text")
    key = xxhash64("place")
    lines = PagedBloomFilter.of(candidates, key).passing(
        _with_position(
            select_versioned_texts(docs).select("doc_id", "version", numbered_lines)
        ),
        key,
    )
    lines = deduplicate_by_key(lines, ["place"]).join(candidates, "place", "left_semi")
    schema = "doc_id bigint, version bigint, number int, text string, keys array<bigint>, patterns array<bigint>"
    return _with_position(
        map_batches(lines.select("place.*", "text"), add_variants, schema)
    )


def _find_near_duplicates(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return the positions of lines within the edit limit of an earlier line."""
    variants = lines.select("place", inline(arrays_zip("keys", "patterns"))).toDF(
        "place", "key", "pattern"
    )
    shared_keys = materialize_keys(
        lines.select(explode("keys").alias("key"))
        .groupBy("key")
        .count()
        .where("count > 1")
    )
    variants = stored(variants.join(shared_keys, "key", "left_semi"))
    earliest = (
        variants.groupBy("key", "pattern")
        .agg(F.min("place").alias("earlier"))
        .drop("pattern")
    )
    pairs = (
        lookup_join(variants, earliest, "key", "inner")
        .where("earlier < place")
        .select("place", "earlier")
        .distinct()
    )
    duplicates = _verify_pairs(pairs, lines, config)
    return (
        _add_long_line_duplicates(stored(duplicates), lines, config)
        if config.bound(config.long_words) > config.max_edits
        else duplicates
    )


def _add_long_line_duplicates(
    duplicates: DataFrame, lines: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Add the positions of long lines that match an earlier line under their higher edit limit.

    Each line is compared with the earlier lines that share its keys, in rounds of increasing size, until one matches.
    """
    with (
        held(_shingle_long_lines(lines, config)) as long_lines,
        held_with(
            _assign_rounds(_select_rarest_shingles(long_lines)), F.max("turn")
        ) as (keys, last_round),
    ):
        members = keys.join(long_lines.select("place", "outline"), "place")
        for round_index in range((last_round or 0) + 1):
            round_members = members.where(col("turn") == round_index).selectExpr(
                "key", "place AS earlier", "outline AS other"
            )
            pairs = lookup_join(
                members.join(duplicates, "place", "left_anti"),
                round_members,
                "key",
                "inner",
            ).where("earlier < place")
            pairs = (
                pairs.where(_may_match(col("outline"), col("other")))
                .select("place", "earlier")
                .distinct()
            )
            duplicates = stored(
                duplicates.union(_verify_pairs(pairs, lines, config)).distinct()
            )
    return duplicates


def _shingle_long_lines(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return each long line's `place`, distinct `shingles` and `outline` (word count, edit limit and parity sketches)."""

    def build_sketch(hashes: np.ndarray) -> np.ndarray:
        n_bits = 64 * _SKETCH_LONGS
        return np.packbits(
            np.bincount((hashes % n_bits).astype(np.int64), minlength=n_bits) & 1
        ).view(np.int64)

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        hashes = words.hashes()
        long_indices = np.flatnonzero(words.counts >= config.long_words)
        hashes_by_line = [
            hashes[words.bounds[i] : words.bounds[i + 1]] for i in long_indices
        ]
        shingles = [
            np.unique(window_hashes(line_hashes, _SHINGLE_WORDS)).view(np.int64)
            for line_hashes in hashes_by_line
        ]
        return {
            "place": batch["place"].take(long_indices),
            "shingles": shingles,
            "n_words": words.counts[long_indices],
            "bound": [config.bound(len(line_hashes)) for line_hashes in hashes_by_line],
            "word_bits": [build_sketch(line_hashes) for line_hashes in hashes_by_line],
            "shingle_bits": [build_sketch(line_shingles) for line_shingles in shingles],
        }

    schema = f"{_POSITION_FIELD}, shingles array<bigint>, n_words int, bound int, word_bits array<bigint>, shingle_bits array<bigint>"
    signature = struct("n_words", "bound", "word_bits", "shingle_bits").alias("outline")
    return map_batches(lines.select("place", "text"), shingle_batch, schema).select(
        "place", "shingles", signature
    )


def _select_rarest_shingles(long_lines: DataFrame) -> DataFrame:
    """Select each line's rarest shingles as `key`: one more than its edits can change, minus any unique to that line."""
    min_overlap = size("shingles") - _SHINGLE_WORDS * col("outline.bound")
    shingles = long_lines.select(
        "place", min_overlap.alias("needed"), explode("shingles").alias("key")
    )
    shared_keys = materialize_keys(shingles.groupBy("key").count().where("count > 1"))
    rarest = F.slice(
        col("ranked.key"), 1, greatest(size("ranked") - col("needed") + 1, lit(0))
    )
    return stored(
        shingles.join(shared_keys, "key")
        .groupBy("place", "needed")
        .agg(sort_array(collect_list(struct("count", "key"))).alias("ranked"))
        .select("place", explode(rarest).alias("key"))
    )


def _assign_rounds(keys: DataFrame) -> DataFrame:
    """Assign a comparison round (`turn`) to each line of a shared key. The earliest line goes in the first round."""
    groups = (
        keys.groupBy("key")
        .agg(F.min("place").alias("first"), count("*").alias("size"))
        .where("size > 1")
    )
    hash_slot = when(col("place") == col("first"), 0).otherwise(
        pmod(xxhash64("place"), col("size"))
    )
    round_index = floor(log(float(_ROUND_GROWTH_FACTOR), hash_slot + 1))
    return lookup_join(keys, groups, "key", "inner").select(
        "place", "key", round_index.alias("turn")
    )


def _may_match(left: Column, right: Column) -> Column:
    """Prefilter a pair by its `outline` structs, returning false only if the lines exceed the edit limit.

    Each sketch bit is the parity of the number of hashes mapped to it, so adding or removing a hash flips one bit.
    """

    def hamming_distance(field: str) -> Column:
        return sum(
            bit_count(left[field][i].bitwiseXOR(right[field][i]))
            for i in range(_SKETCH_LONGS)
        )

    edit_limit = least(left["bound"], right["bound"])
    words_within_limit = (
        hamming_distance("word_bits") + F.abs(left["n_words"] - right["n_words"])
        <= 2 * edit_limit
    )
    return words_within_limit & (
        hamming_distance("shingle_bits") <= 2 * _SHINGLE_WORDS * edit_limit
    )


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return the `place` of each pair whose line is within the edit limit of the `earlier` line."""

    def is_near_duplicate(text: bytes, earlier_text: bytes) -> bool:
        words = text.split()
        earlier_words = earlier_text.split()
        return is_within_edit_distance(
            words, earlier_words, config.bound(min(len(words), len(earlier_words)))
        )

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        texts = (
            batch[name].cast(pa.binary()).to_pylist()
            for name in ("text", "earlier_text")
        )
        return {"place": batch["place"].filter(list(map(is_near_duplicate, *texts)))}

    texts = lines.select("place", "text")
    pairs = lookup_join(
        lookup_join(pairs, texts, "place", "inner"),
        texts.toDF("earlier", "earlier_text"),
        "earlier",
        "inner",
    )
    return map_batches(pairs.drop("earlier"), verify_batch, _POSITION_FIELD)
