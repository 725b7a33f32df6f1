"""Find benchmark passages in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles with their offsets. A passage missing at
most m of them must contain one of any m + 1, so only a window's m + 1 rarest shingles (its prefix) are
joined with the document shingles (Chaudhuri et al. 2006; Xiao et al. 2008). Each match gives a
candidate start position. If the window fits in the document there, it is verified word by word.

The benchmark is processed in blocks of bounded size. Each block is broadcast for two scans, one to
count shingle frequencies and one to join, so the search shuffles no text. With multiple blocks, one
Bloom filter scan of the corpus is shared by a group of blocks: it excludes documents that cannot
contain any of their windows, and only the remaining candidates are joined. A block's matches are
materialized and its broadcasts released before the next block is read, so memory usage does not grow
with the benchmark.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_set,
    expr,
    flatten,
    greatest,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cdcmart.llm.arrays import (
    lengths_to_bounds,
    sequence_indices,
    concat_ranges,
    slice_by_weight,
    mix64,
    window_hashes,
)
from cdcmart.llm.frames import (
    Columns,
    map_batches,
    map_partitions,
    version_join_condition,
    shared_with_tasks,
    stored,
    materialize_keys,
    select_versioned_texts,
)
from cdcmart.llm.sieve import PagedBloomFilter, join_by_id
from cdcmart.llm.words import NOT_ALPHANUMERIC, Words, split_words
from cdcmart.operators.latest import union_by_name
from cdcmart.storage.scratch import held_with, materialize_with_metric

_NO_WORD = -1
_COMPARISON_BATCH_WORDS = 1_000_000
# With the default block and Bloom filter sizes, the false positive rate is about 1 in 20,000 n-grams.
_BLOCKS_PER_SCREEN = 16
_PREFILTER_PROBES = 8
_MATCHES_SCHEMA = (
    "doc_id bigint, version bigint, n_words bigint, item_ids array<string>,"
    " passages array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching benchmark passages and flagging contaminated documents.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. A
    passage of the same length matches if it has at least `containment_percent` of the window's
    `shingle_words`-word shingles at the same offsets; 100 requires an exact match. A document is
    contaminated if it has matching passages and they cover at least `min_hit_percent` of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment_percent: int = 100
    min_hit_percent: int = 5

    def unbroken_words(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return, per item length, how many consecutive words a matching passage must share with its window.

        If m shingles are missing, the rest form at most m + 1 runs, and the longest is at least their mean length.
        """
        window_lengths = np.clip(item_lengths, 1, self.window_words)
        width = np.minimum(window_lengths, self.shingle_words)
        n_shingles = window_lengths - width + 1
        n_required = np.maximum(-(-self.containment_percent * n_shingles // 100), 1)
        return -(-n_required // (n_shingles - n_required + 1)) + width - 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each document's `n_words`, matched `passages`, their word count `n_hit`, `item_ids` and `contaminated`.

    `benchmark` has `item_id` and `text` columns. Words are runs of ASCII letters, digits and characters
    from other scripts, with A-Z lowercased. Passages are ranges of word positions, and item ids are
    sorted as strings. A null text has no words, and an item with a null id is matched but not listed.
    Rows with the same id and text are deduplicated; `version` distinguishes other rows with a shared
    or null id. About `block_bytes` of benchmark text are held in memory at a time.
    """
    items, n_blocks = _assign_blocks(benchmark, block_bytes)
    results = []
    for first_block in range(0, n_blocks, _BLOCKS_PER_SCREEN):
        texts = select_versioned_texts(docs)
        block_ids = range(first_block, min(first_block + _BLOCKS_PER_SCREEN, n_blocks))
        if len(block_ids) > 1:
            prefiltered = _prefilter_texts(
                texts, items.where(col("block").isin(*block_ids)), overlap
            )
            results.append(prefiltered.drop("text"))
            texts = prefiltered.where("text IS NOT NULL")
        for block_id in block_ids:
            windows = _Windows.of(
                items.where(col("block") == block_id).toArrow(), overlap
            )
            results.append(_find_block_matches(texts, windows, overlap))

    def merge_arrays(column: str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(column)))).alias(column)

    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= overlap.min_hit_percent * col("n_words")
    )
    return (
        union_by_name(results)
        .groupBy("doc_id", "version", "n_words")
        .agg(merge_arrays("passages"), merge_arrays("item_ids"))
        .withColumn("n_hit", _count_covered_positions(col("passages")))
        .withColumn("contaminated", is_contaminated)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows whose own text is flagged by `find_contamination`, preserving all columns."""
    findings = find_contamination(docs, benchmark, overlap)
    flagged = materialize_keys(
        findings.where("contaminated").select("doc_id", "version")
    )
    return join_by_id(docs, flagged, version_join_condition(docs, flagged), "left_anti")


@dataclass(frozen=True)
class _Windows:
    """The distinct windows in a block of benchmark items.

    `words` and `tokens` have one row per window, padded with -1. For each offset, `words` holds an
    index into `vocabulary` and `tokens` an index into `shingles`. The items containing window i are
    `item_ids[item_bounds[i] : item_bounds[i + 1]]`.
    """

    vocabulary: pd.Index
    shingles: pd.Index
    widths: list[int]
    words: np.ndarray
    tokens: np.ndarray
    item_ids: np.ndarray
    item_bounds: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, overlap: OverlapConfig) -> _Windows:
        words = _split_normalized_words(items["text"].combine_chunks())
        window_counts = np.where(
            words.counts > 0, np.maximum(words.counts - overlap.window_words + 1, 1), 0
        )
        item_indices = sequence_indices(window_counts)
        lengths = np.minimum(words.counts, overlap.window_words)[item_indices]
        offsets = np.arange(lengths.max(initial=1))
        positions = concat_ranges(words.bounds[:-1], window_counts)[:, None] + offsets
        rows = np.where(
            offsets < lengths[:, None], words.ids.take(positions, mode="clip"), _NO_WORD
        )
        rows, first_indices, window_ids = np.unique(
            rows, axis=0, return_index=True, return_inverse=True
        )

        widths = np.minimum(lengths[first_indices], overlap.shingle_words)
        has_shingle = offsets <= (lengths[first_indices] - widths)[:, None]
        keys = np.zeros(rows.shape, np.uint64)
        for width in np.unique(widths):
            mask = has_shingle & (widths == width)[:, None]
            keys[mask] = window_hashes(mix64(words.ids), width)[
                positions[first_indices][mask]
            ]
        tokens = np.full(rows.shape, _NO_WORD, np.int32)
        tokens[has_shingle], shingles = pd.factorize(keys[has_shingle])

        item_ids = items["item_id"].to_numpy()[item_indices[np.argsort(window_ids)]]
        vocabulary = pd.Index(words.distinct(), dtype=object)
        item_bounds = lengths_to_bounds(np.bincount(window_ids))
        return cls(
            vocabulary,
            pd.Index(shingles),
            np.unique(widths).tolist(),
            rows,
            tokens,
            item_ids,
            item_bounds,
        )

    def translate(self, words: Words) -> np.ndarray:
        """Encode each word as its index in the benchmark vocabulary, or -1 if it is out of vocabulary."""
        return self.vocabulary.get_indexer(words.distinct())[words.ids]

    def occurrences(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and token ids of the benchmark shingles found in the encoded words."""
        hashes = mix64(ids)
        unknown_cumsum = lengths_to_bounds(ids == _NO_WORD)
        positions = [np.empty(0, np.int64)]
        tokens = [np.empty(0, np.int64)]
        for width in self.widths:
            starts = np.flatnonzero(unknown_cumsum[width:] == unknown_cumsum[:-width])
            token_ids = self.shingles.get_indexer(window_hashes(hashes, width)[starts])
            positions.append(starts[token_ids >= 0])
            tokens.append(token_ids[token_ids >= 0])
        return np.concatenate(positions), np.concatenate(tokens)

    def needed(
        self, window_ids: np.ndarray | slice, overlap: OverlapConfig
    ) -> np.ndarray:
        """Return the minimum number of shingles required to match each window."""
        return -(
            -overlap.containment_percent
            * (self.tokens[window_ids] >= 0).sum(axis=1)
            // 100
        )

    def prefixes(
        self, frequency: np.ndarray, overlap: OverlapConfig
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build an inverted index of prefix tokens: posting list bounds, and each posting's window id and offset."""
        token_frequency = np.append(frequency, np.inf)[self.tokens]
        rank = np.argsort(np.argsort(token_frequency, axis=1, kind="stable"), axis=1)
        max_missing = (self.tokens >= 0).sum(axis=1) - self.needed(slice(None), overlap)
        window_ids, offsets = np.nonzero(
            (rank <= max_missing[:, None]) & (self.tokens >= 0)
        )
        order = np.argsort(tokens := self.tokens[window_ids, offsets])
        return (
            lengths_to_bounds(np.bincount(tokens, minlength=len(self.shingles))),
            window_ids[order],
            offsets[order],
        )

    def contained(
        self,
        window_ids: np.ndarray,
        ids: np.ndarray,
        starts: np.ndarray,
        overlap: OverlapConfig,
    ) -> np.ndarray:
        """Check whether each window matches the encoded words at its candidate start position."""
        expected = self.words[window_ids]
        actual = ids.take(starts[:, None] + np.arange(expected.shape[1]), mode="clip")
        word_matches = (expected == actual) | (expected == _NO_WORD)
        shingle_matches = word_matches & (self.tokens[window_ids] >= 0)
        for shift in range(1, overlap.shingle_words):
            shingle_matches[:, :-shift] &= word_matches[:, shift:]
        return shingle_matches.sum(axis=1) >= self.needed(window_ids, overlap)


def _split_normalized_words(texts: pa.Array) -> Words:
    return split_words(texts, NOT_ALPHANUMERIC, lower=True)


def _assign_blocks(benchmark: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the deduplicated items with a hash-assigned `block` column, and the number of blocks."""
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).where("text != ''")
    items, total_bytes = materialize_with_metric(
        items.distinct(), F.sum(octet_length("text"))
    )
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    return (
        items.withColumn("block", pmod(xxhash64("item_id", "text"), n_blocks)),
        n_blocks,
    )


def _prefilter_texts(
    texts: DataFrame, items: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Materialize each row's `n_words`, setting `text` to null unless it passes the Bloom filter.

    A text passes if it may share an n-gram of length `unbroken_words` with an item.
    """

    def hash_ngrams(batch: pa.RecordBatch) -> Columns:
        words = _split_normalized_words(batch["text"])
        hashes = words.hashes()
        widths = overlap.unbroken_words(words.counts)
        ngram_counts = words.counts - widths + 1
        starts = concat_ranges(words.bounds[:-1], ngram_counts)
        widths = np.repeat(widths, ngram_counts)
        keys = np.zeros(len(starts), np.uint64)
        for width in np.unique(widths):
            keys[widths == width] = window_hashes(hashes, width)[
                starts[widths == width]
            ]
        return {"key": keys.view(np.int64), "width": widths}

    def prefilter_batch(batch: pa.RecordBatch) -> Columns:
        words = _split_normalized_words(batch["text"])
        hashes = words.hashes()
        text_indices = sequence_indices(words.counts)
        is_candidate = np.zeros(len(batch), np.bool_)
        for width in widths:
            is_candidate[text_indices[probe_filter(window_hashes(hashes, width))]] = (
                True
            )
        candidate_texts = batch["text"].take(
            pa.array(np.arange(len(batch)), mask=~is_candidate)
        )
        return {
            "doc_id": batch["doc_id"],
            "version": batch["version"],
            "n_words": words.counts,
            "text": candidate_texts,
        }

    with ExitStack() as stack:
        with held_with(
            map_batches(items, hash_ngrams, "key bigint, width bigint"),
            collect_set("width"),
        ) as (keys, widths):
            probe_filter = PagedBloomFilter.of(
                keys, col("key"), _PREFILTER_PROBES
            ).for_tasks(stack)
        return stored(
            map_batches(
                texts,
                prefilter_batch,
                "doc_id bigint, version bigint, n_words bigint, text string",
            )
        )


def _find_block_matches(
    texts: DataFrame, windows: _Windows, overlap: OverlapConfig
) -> DataFrame:
    """Materialize one row per text with its matching passages and item ids for a single block."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        block = _Windows(**broadcast_windows.value)
        counts = np.zeros(len(block.shingles), np.int64)
        for batch in batches:
            np.add.at(
                counts,
                block.occurrences(
                    block.translate(_split_normalized_words(batch["text"]))
                )[1],
                1,
            )
        yield {"token": np.flatnonzero(counts), "count": counts[counts > 0]}

    def match_batch(batch: pa.RecordBatch) -> Columns:
        words = _split_normalized_words(batch["text"])
        passages, item_ids = _match_windows(
            words,
            _Windows(**broadcast_windows.value),
            broadcast_prefixes.value,
            overlap,
        )
        key_columns = {"doc_id": batch["doc_id"], "version": batch["version"]}
        return {
            **key_columns,
            "n_words": words.counts,
            "item_ids": item_ids,
            "passages": passages,
        }

    with shared_with_tasks(texts.sparkSession, vars(windows)) as broadcast_windows:
        partial_counts = map_partitions(
            texts.select("text"), count_shingles, "token bigint, count bigint"
        )
        tokens, counts = partial_counts.groupBy("token").sum("count").toArrow().columns
        frequency = np.bincount(
            tokens.to_numpy(), counts.to_numpy(), len(windows.shingles)
        )
        with shared_with_tasks(
            texts.sparkSession, windows.prefixes(frequency, overlap)
        ) as broadcast_prefixes:
            return stored(map_batches(texts, match_batch, _MATCHES_SCHEMA))


def _match_windows(
    words: Words,
    block: _Windows,
    prefix_index: tuple[np.ndarray, ...],
    overlap: OverlapConfig,
) -> tuple[list, list]:
    """Return, for each text, the word ranges that match a window and the item ids of those windows."""
    bounds, posting_windows, posting_offsets = prefix_index
    ids = block.translate(words)
    positions, tokens = block.occurrences(ids)
    n_postings = bounds[tokens + 1] - bounds[tokens]
    hit_mask = np.zeros(len(ids), np.bool_)
    windows_by_text = defaultdict(set)
    for chunk in slice_by_weight(
        n_postings, _COMPARISON_BATCH_WORDS // block.words.shape[1]
    ):
        postings = concat_ranges(bounds[tokens[chunk]], n_postings[chunk])
        shingle_starts = np.repeat(positions[chunk], n_postings[chunk])
        window_ids, starts = (
            posting_windows[postings],
            shingle_starts - posting_offsets[postings],
        )
        text_indices = np.searchsorted(words.bounds, shingle_starts, side="right") - 1
        lengths = (block.words[window_ids] != _NO_WORD).sum(axis=1)
        in_bounds = np.flatnonzero(
            (starts >= words.bounds[text_indices])
            & (starts + lengths <= words.bounds[text_indices + 1])
        )
        verified = in_bounds[
            block.contained(window_ids[in_bounds], ids, starts[in_bounds], overlap)
        ]
        hit_mask[concat_ranges(starts[verified], lengths[verified])] = True
        for text_index, window_id in zip(
            text_indices[verified].tolist(), window_ids[verified].tolist()
        ):
            windows_by_text[text_index].add(window_id)

    passages = [[] for _ in words.counts]
    item_ids = [[] for _ in words.counts]
    for text_index, window_ids in windows_by_text.items():
        edges = np.flatnonzero(
            np.diff(
                hit_mask[words.bounds[text_index] : words.bounds[text_index + 1]],
                prepend=False,
                append=False,
            )
        )
        passages[text_index] = list(zip(edges[::2], edges[1::2]))
        items = (
            block.item_ids[
                block.item_bounds[window_id] : block.item_bounds[window_id + 1]
            ]
            for window_id in window_ids
        )
        item_ids[text_index] = sorted(set().union(*items) - {None})
    return passages, item_ids


def _count_covered_positions(passages: Column) -> Column:
    """Count the positions covered by at least one of the sorted ranges."""

    def add_passage(acc: Column, passage: Column) -> Column:
        max_end = greatest(acc["reach"], passage["end"])
        total = acc["total"] + max_end - greatest(acc["reach"], passage["start"])
        return struct(total.alias("total"), max_end.alias("reach"))

    return aggregate(
        passages, expr("named_struct('total', 0L, 'reach', 0L)"), add_passage
    )["total"]
