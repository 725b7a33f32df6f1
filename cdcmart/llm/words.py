"""Split a batch of texts into words without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cdcmart.llm.arrays import lengths_to_bounds

# Sets of ASCII bytes that separate words.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts.

    `ids` index into `vocabulary`, which holds each distinct word's UTF-8 bytes. The words of text i
    range from `bounds[i]` to `bounds[i + 1]`, and `starts` holds their byte offsets in `text_bytes`.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def distinct(self) -> np.ndarray:
        """Return the vocabulary as Python bytes objects."""
        return self.vocabulary.to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.distinct()),
            np.uint64,
            len(self.vocabulary),
        )[self.ids]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's bounds. Null text is treated as empty."""
    _, offsets, data = (
        binary_texts := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(binary_texts) + 1, binary_texts.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def is_in_byte_set(data: np.ndarray, wanted: bytes) -> np.ndarray:
    """Return a mask of the bytes in `data` that appear in `wanted`."""
    return np.frombuffer(
        data.tobytes().translate(bytes(code in wanted for code in range(256))), np.bool_
    )


def dictionary_encode_pieces(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Split `data` at `bounds` and dictionary-encode the pieces, returning the indices and the dictionary."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, buffers
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> Words:
    """Split texts into words on `separators`. `lower` lowercases ASCII letters only."""
    data, bounds = text_bytes(pc.ascii_lower(texts) if lower else texts)
    is_word_byte = ~is_in_byte_set(data, separators)
    continues_word = np.zeros(len(data) + 1, np.bool_)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    ids, vocabulary = dictionary_encode_pieces(
        data[is_word_byte], lengths_to_bounds(ends - starts)
    )
    return Words(ids, vocabulary, np.searchsorted(starts, bounds), starts)
