"""Token ids match the reference tokenizer and round-trip through the bit-packed files."""

from __future__ import annotations

import zlib
from functools import cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from cdcmart.llm import tokens
from cdcmart.llm.queries import TOKENIZER_FILE, packed_token_index
from cdcmart.llm.token_files import (
    TokenFileReader,
    pack_bits,
    unpack_bits,
    write_token_files,
)
from cdcmart.llm.tokens import Encoder, get_vocabulary_path
from tests.compare import get_test_data_dir, sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    Row,
    documents,
    read_test_rows,
    generate_text,
)

FRAGMENTS = [*" \n\t 　\x85\x1c'<.é漢😀1", "  ", "word", "'s", "<|endoftext|>"]


@cache
def both_encoders(name: str) -> tuple[Encoder, Tokenizer]:
    return Encoder(Path(get_vocabulary_path(name)).read_text(), 0), Tokenizer.from_file(
        get_vocabulary_path(name)
    )


def compute_expected_encoding(rows: list[Row]) -> list[tuple]:
    """Return (document id, start offset, token count, token ids) for each row, in file order."""
    rows = sort_rows(rows)
    ids = [
        [
            *both_encoders(TOKENIZER_FILE)[1]
            .encode(text or "", add_special_tokens=False)
            .ids,
            0,
        ]
        for _, text in rows
    ]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            ids,
        )
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4),
    st.sampled_from([TOKENIZER_FILE, TOKENIZER_FILE, "word_bpe_49k.json"]),
)
def test_cached_encoding_matches_tokenizer(texts, name):
    encoder, tokenizer = both_encoders(name)
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 100)
    for seed in range(4):
        text = generate_text(seed, 2000)
        assert (
            both_encoders(TOKENIZER_FILE)[0].encode(pa.array([text]))[0].tolist()
            == compute_expected_encoding([(0, text)])[0][-1]
        )


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31, 32])
def test_bit_packing_uses_exact_width_and_supports_random_access(bits):
    rng = np.random.default_rng(bits)
    ids = rng.integers(0, 2**bits, 101, np.uint32)
    indices = rng.permutation(101)
    payload = pack_bits(ids, bits)
    assert len(payload) == -(-101 * bits // 8)
    assert (unpack_bits(payload, bits, indices) == ids[indices]).all()


def test_pack_bits_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="3 bits"):
        pack_bits(np.array([8]), 3)


def test_edge_case_rows_round_trip_in_order_and_support_range_reads(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [*EDGE_CASE_ROWS, *((n, generate_text(n, 30 * n)) for n in range(30))]
    path = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, rows),
        path,
        get_vocabulary_path(TOKENIZER_FILE),
        block_tokens=1000,
    )
    reader = TokenFileReader(spark, path)
    expected = compute_expected_encoding(rows)
    all_ids = list(chain.from_iterable(row[-1] for row in expected))
    assert (reader.bits, reader.n_tokens) == (16, len(all_ids))
    assert collect_sorted_rows(reader.documents()) == expected
    for start, count in [
        (0, 1),
        (777, 20_000),
        (len(all_ids) - 3, 10),
        (len(all_ids), 5),
    ]:
        assert reader.read(start, count).tolist() == all_ids[start : start + count]


def test_small_vocabulary_uses_minimal_bit_width(spark, tmp_path):
    tokenizer = Tokenizer(
        models.WordLevel({word: token_id for token_id, word in enumerate("_abcd")}, "_")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tiny.json"))
    docs_df = documents(spark, [(2, "d c"), (1, "a b d")])
    reader = write_token_files(
        docs_df, str(tmp_path / "tokens"), str(tmp_path / "tiny.json")
    )
    assert (reader.bits, reader.read(0, 9).tolist()) == (3, [1, 2, 4, 0, 4, 3, 0])


def test_packed_token_index_matches_tokenizer(spark):
    expected = [
        (*row[:3], zlib.crc32(np.array(row[3], "<u4")))
        for row in compute_expected_encoding(read_test_rows("sf0.01"))
    ]
    assert (
        collect_sorted_rows(packed_token_index(spark, get_test_data_dir("sf0.01")))
        == expected
    )
