"""Score documents by their marginal probability under a subword lattice, with a word-unigram baseline.

Pieces never cross word boundaries, so a document's lattice is a chain of word lattices, and its forward
probability is the product of theirs. The forward algorithm therefore runs once per distinct word in the
corpus. Pieces and their initial scores come from an existing vocabulary. The scores are re-estimated
by expectation maximisation (EM) over the word counts of all training documents.

The most frequent words are broadcast, which keeps the hot keys and most tokens out of the shuffle.
All other words are joined, so scores are exact regardless of which words are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from cdcmart.llm.arrays import (
    lengths_to_bounds,
    count_per_sequence,
    to_list_array,
    sequence_indices,
)
from cdcmart.llm.frames import (
    Columns,
    map_batches,
    map_partitions,
    stored,
    select_texts,
)
from cdcmart.llm.lattice import Lattice, PieceVocabulary
from cdcmart.llm.words import split_words
from cdcmart.operators.joins import lookup_join
from cdcmart.storage.scratch import materialize_with_metric

_SMOOTHING = 0.5
# The initial scores act as a prior worth this many observed pieces, including one end-of-document token.
_PRIOR_PIECES = 1000
_MAX_BROADCAST_WORD_BYTES = 32
_LATTICE_BATCHES = {"sized_by": "word", "batch_bytes": 1 << 16}
# Per-word metrics that are summed for each document.
_SUM_COLUMNS = ("n_known", "base_score", "score")


def score_documents(
    docs: DataFrame,
    vocab: PieceVocabulary,
    held_out: Column | None = None,
    em_steps: int = 2,
    max_broadcast_words: int = 400_000,
) -> DataFrame:
    """Return each row's log10 probability as `score`, under a model trained on the rows not `held_out`.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-document token is appended.
    Let c be a token's training count, N the total (`train_tokens`) and V the number of distinct
    training tokens. `n_known` of the `n_tokens` have c > 0, and `base_score` sums
    log10((c + 0.5) / (N + 0.5 * (V + 1))). `perplexity` is the lattice model's per-token perplexity.
    With `em_steps=0` the model uses the vocabulary's initial scores.

    `held_out` is a predicate on `doc_id` and `text`, with null treated as false. Null text is treated as
    empty. Rows are not deduplicated by id, so a duplicate row is counted and scored each time.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = select_texts(docs).withColumn("held_out", is_held_out)
    n_train_docs = texts.where("NOT held_out").count()
    words, totals = materialize_with_metric(
        _count_words(texts), expr("array(zeroifnull(sum(count)), count_if(count > 0))")
    )
    train_tokens = totals[0] + n_train_docs
    distinct_tokens = totals[1] + (n_train_docs > 0)
    vocab, end_score = _estimate_piece_scores(
        words.where("count > 0"), n_train_docs, vocab, em_steps
    )

    def base_score(count: Column) -> Column:
        return log10(
            (count + _SMOOTHING) / (train_tokens + _SMOOTHING * (distinct_tokens + 1))
        )

    baseline = {
        "n_known": (col("count") > 0).cast("double"),
        "base_score": base_score(col("count")),
    }
    words = stored(_with_lattice_scores(words, vocab).withColumns(baseline))
    n_tokens = col("n_words") + 1
    score = col("score") + end_score / math.log(10)
    return _sum_over_words(texts, words, max_broadcast_words).select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("n_known").cast("bigint") + int(n_train_docs > 0)).alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (col("base_score") + base_score(lit(n_train_docs))).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Count occurrences of each `word` in the training documents (`count`) and in all documents (`uses`)."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"], lower=True)
        train_mask = ~np.repeat(
            batch["held_out"].to_numpy(zero_copy_only=False), words.counts
        )
        counts = np.bincount(words.ids[train_mask], minlength=len(words.vocabulary))
        return {
            "word": words.vocabulary,
            "count": counts,
            "uses": np.bincount(words.ids),
        }

    batch_counts = map_batches(
        texts,
        count_batch,
        "word binary, count bigint, uses bigint",
        batch_bytes=4 << 20,
    )
    return batch_counts.groupBy("word").agg(
        F.sum("count").alias("count"), F.sum("uses").alias("uses")
    )


def _estimate_piece_scores(
    words: DataFrame, n_docs: int, vocab: PieceVocabulary, steps: int
) -> tuple[PieceVocabulary, float]:
    """Re-estimate piece scores with EM and return the updated vocabulary and the end-of-document score."""
    prior = np.append(np.exp(vocab.scores) * (_PRIOR_PIECES - 1), 1)

    def fit_from_counts(counts: np.ndarray) -> tuple[PieceVocabulary, float]:
        scores = np.log(counts / counts.sum())
        return replace(vocab, scores=scores[:-1]), float(scores[-1])

    current_vocab, end_score = fit_from_counts(prior)
    for _ in range(steps):
        current_vocab, end_score = fit_from_counts(
            prior + np.append(_expected_counts(words, current_vocab), n_docs)
        )
    return current_vocab, end_score


def _expected_counts(words: DataFrame, vocab: PieceVocabulary) -> np.ndarray:
    vocab_bc = words.sparkSession.sparkContext.broadcast(vars(vocab))
    vocab_size = len(vocab.scores)

    def accumulate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size)
        for batch in batches:
            counts += Lattice(
                batch["word"], PieceVocabulary(**vocab_bc.value)
            ).expected_counts(batch["count"].to_numpy())
        yield {"piece": np.flatnonzero(counts), "count": counts[counts > 0]}

    expected = map_partitions(
        words.select("word", "count"),
        accumulate_counts,
        "piece bigint, count double",
        **_LATTICE_BATCHES,
    )
    piece_ids, counts = expected.groupBy("piece").sum("count").toArrow().columns
    return np.bincount(piece_ids.to_numpy(), counts.to_numpy(), vocab_size)


def _with_lattice_scores(words: DataFrame, vocab: PieceVocabulary) -> DataFrame:
    vocab_bc = words.sparkSession.sparkContext.broadcast(vars(vocab))

    def score_batch(batch: pa.RecordBatch) -> Columns:
        scores = Lattice(
            batch["word"], PieceVocabulary(**vocab_bc.value)
        ).log_probabilities() / math.log(10)
        return {**dict(zip(batch.column_names, batch.columns)), "score": scores}

    return map_batches(
        words,
        score_batch,
        "word binary, count bigint, uses bigint, score double",
        **_LATTICE_BATCHES,
    )


def _get_frequent_words(words: DataFrame, limit: int) -> pa.Table:
    """Return all short words at or above a frequency cutoff, chosen to yield at most `limit` words."""
    short_words = words.where(length("word") <= _MAX_BROADCAST_WORD_BYTES)
    frequency_bucket = floor(4 * log2("uses"))
    min_bucket = math.inf
    for bucket, count in sorted(
        short_words.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        limit -= count
        if limit >= 0:
            min_bucket = bucket
    return (
        short_words.where(frequency_bucket >= min_bucket)
        .select("word", *_SUM_COLUMNS)
        .toArrow()
    )


def _sum_over_words(
    texts: DataFrame, words: DataFrame, max_broadcast_words: int
) -> DataFrame:
    """Return each text's `n_words` and the sums of its per-word metrics."""
    frequent_bc = texts.sparkSession.sparkContext.broadcast(
        _get_frequent_words(words, max_broadcast_words)
    )

    def sum_frequent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        frequent_index = pd.Index(frequent_bc.value["word"].to_numpy(), dtype=object)
        metrics = {
            name: np.append(frequent_bc.value[name].to_numpy(), 0)
            for name in _SUM_COLUMNS
        }
        for batch in batches:
            tokens = split_words(batch["text"], lower=True)
            positions, text_indices = frequent_index.get_indexer(tokens.distinct())[
                tokens.ids
            ], sequence_indices(tokens.counts)
            rare_words = tokens.vocabulary.take(tokens.ids[positions < 0]).cast(
                pa.binary()
            )
            yield {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_words": tokens.counts,
                "rare": to_list_array(
                    rare_words,
                    lengths_to_bounds(count_per_sequence(positions < 0, tokens.bounds)),
                ),
                **{
                    name: np.bincount(text_indices, values[positions], len(batch))
                    for name, values in metrics.items()
                },
            }

    schema = "doc_id bigint, held_out boolean, n_words bigint, rare array<binary>"
    partial_sums = map_partitions(
        texts,
        sum_frequent_words,
        ", ".join([schema, *(f"{name} double" for name in _SUM_COLUMNS)]),
    )
    # Materialize the generated row ids so they stay the same across later reads.
    partial_sums = stored(partial_sums.withColumn("row", monotonically_increasing_id()))
    rare_sums = (
        lookup_join(
            partial_sums.select("row", explode("rare").alias("word")),
            words,
            "word",
            "inner",
        )
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS))
    )
    totals = {name: col(name) + zeroifnull(f"rare_{name}") for name in _SUM_COLUMNS}
    return partial_sums.join(rare_sums, "row", "left").withColumns(totals)
