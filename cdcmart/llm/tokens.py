"""Tokenize texts using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cdcmart.llm.arrays import lengths_to_bounds, to_list_array, concat_ranges
from cdcmart.llm.frames import Columns, map_partitions, select_versioned_texts
from cdcmart.llm.words import is_in_byte_set, dictionary_encode_pieces, text_bytes

# UTF-8 lead bytes that can't start a whitespace character: Unicode spaces start with C2 or E1 to E3.
_NON_WHITESPACE_BYTES = {*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)}
_REMEMBERED_BYTES = 10 << 20
_PIECES_PER_CALL = 256

# A record batch, its concatenated token ids, and each row's bounds within those ids.
EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class Encoder:
    """Produces the same ids as the underlying tokenizer, with `end_id` appended to each text.

    No special tokens are added, but any that appear literally in a text are handled by the tokenizer.

    Byte-level tokenizers never merge across the space before a word, so texts are split there and
    the encoded pieces are cached. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        config = json.loads(tokenizer_json)
        self._token_bytes = (
            _token_bytes(config) if _splits_before_words(config) else None
        )
        self._word_starts = bytes(
            _NON_WHITESPACE_BYTES
            - {token["content"].encode()[0] for token in config["added_tokens"]}
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's bounds. Null text is treated as empty."""
        if self._token_bytes is None:
            ids, bounds = self._encode_whole(texts.fill_null("").to_pylist())
        else:
            ids, bounds = self._encode_in_pieces(*text_bytes(texts))
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_bounds(
            [len(ids) for ids in encoded]
        )

    def _encode_in_pieces(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_boundary = np.append(self._opens_word(data), True)
        is_boundary[bounds] = True
        piece_bounds = np.flatnonzero(is_boundary)
        piece_indices, distinct_pieces = dictionary_encode_pieces(data, piece_bounds)
        entries = self._entries(distinct_pieces)[piece_indices]
        counts = self._bounds[entries + 1] - self._bounds[entries]
        return (
            self._ids[concat_ranges(self._bounds[entries], counts)],
            lengths_to_bounds(counts)[np.searchsorted(piece_bounds, bounds)],
        )

    def _opens_word(self, data: np.ndarray) -> np.ndarray:
        return (data == ord(" ")) & np.append(
            is_in_byte_set(data[1:], self._word_starts), False
        )

    def _entries(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any misses."""
        if self._pieces.nbytes > _REMEMBERED_BYTES:
            self._forget()
        pieces = distinct_pieces.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, pieces), np.int64, len(pieces))
        slots = np.searchsorted(self._hashes, hashes)
        entries = self._by_hash.take(slots, mode="clip")
        misses = np.flatnonzero(
            pc.not_equal(self._pieces.take(entries), distinct_pieces)
        )
        entries[misses] = len(self._pieces) + np.arange(len(misses))
        self._pieces = pa.concat_arrays([self._pieces, distinct_pieces.take(misses)])
        self._remember(pieces[misses].tolist())
        misses = misses[np.argsort(hashes[misses])]
        self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
        self._by_hash = np.insert(self._by_hash, slots[misses], entries[misses])
        return entries

    def _remember(self, pieces: list[bytes]) -> None:
        """Encode and cache pieces. For speed, join them into a few long texts and split the ids afterwards."""
        joined = b"".join(pieces)
        bounds = lengths_to_bounds(list(map(len, pieces)))
        can_concat = self._opens_word(np.frombuffer(joined, np.uint8))[bounds[:-1]] & (
            np.diff(bounds) > 1
        )
        can_concat[::_PIECES_PER_CALL] = False
        chunk_bounds = bounds[np.append(~can_concat, True)]
        ids, _ = self._encode_whole(
            [joined[start:end].decode() for start, end in pairwise(chunk_bounds)]
        )
        ends = np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds[1:])
        self._bounds = np.append(self._bounds, len(self._ids) + ends)
        self._ids = np.append(self._ids, ids)

    def _forget(self) -> None:
        """Reset the cache to just the empty piece. Flat arrays use a third of the memory of a dict."""
        self._pieces = pa.array([b""], pa.large_binary())
        self._hashes, self._by_hash = np.zeros(1, np.int64), np.zeros(1, np.int32)
        self._ids, self._bounds = np.empty(0, np.uint32), np.zeros(2, np.int64)


def map_encoded(
    rows: DataFrame,
    tokenizer_file: str,
    end_id: int,
    func: Callable[[Iterator[EncodedBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's encoded batches through `func`. Only the driver reads the tokenizer file."""
    tokenizer_broadcast = rows.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        # Disable tokenizer parallelism by default, since each task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer_broadcast.value, end_id)
        return func((batch, *encoder.encode(batch["text"])) for batch in batches)

    return map_partitions(rows, encode_partition, schema)


def tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int = 0, with_ids: bool = True
) -> DataFrame:
    """Return each row's `doc_id`, `version`, `n_tokens` and, optionally, its `ids` terminated by `end_id`."""

    def build_columns(batches: Iterator[EncodedBatch]) -> Iterator[Columns]:
        for batch, ids, bounds in batches:
            key_columns = {"doc_id": batch["doc_id"], "version": batch["version"]}
            yield {
                **key_columns,
                "n_tokens": np.diff(bounds),
                "ids": to_list_array(ids.view(np.int32), bounds),
            }

    schema = "doc_id bigint, version bigint, n_tokens bigint" + (
        ", ids array<int>" if with_ids else ""
    )
    return map_encoded(
        select_versioned_texts(docs), tokenizer_file, end_id, build_columns, schema
    )


def _splits_before_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return each token's byte length, indexed by id. Byte-level vocabularies use one character per byte."""
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)
