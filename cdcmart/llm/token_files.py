"""Store a corpus's token ids bit-packed at the minimum width for its vocabulary.

    <path>/blocks/          Parquet, one row per block of whole documents
    <path>/manifest.json    the bit width, the end id, and the starting token offset of each part

Each task writes one part, a range partition of the documents. In a block's `payload`, id i starts at
bit i * bits, least significant bit first, which allows random access. `offset` is the block's token
offset within its part. Parquet is only the container: it lets Spark commit the files on any file
system and skip blocks by offset. The manifest is written last.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, left, lit
from tokenizers import Tokenizer

from cdcmart.llm.arrays import lengths_to_bounds, to_list_array, slice_by_weight
from cdcmart.llm.frames import Columns, map_partitions, select_texts
from cdcmart.llm.tokens import EncodedBatch, map_encoded
from cdcmart.storage.files import FileSystem

_BLOCK_SCHEMA = "part int, offset bigint, end_offset bigint, doc_ids array<bigint>, lengths array<bigint>, payload binary"


def pack_bits(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack the ids into `bit_width` bits each, zero-padding the result to a byte boundary."""
    if int(ids.max(initial=0)) >> bit_width:
        raise ValueError(f"id {ids.max()} doesn't fit in {bit_width} bits")
    bit_matrix = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bit_width], bitorder="little").tobytes()


def unpack_bits(payload: bytes, bit_width: int, indices: np.ndarray) -> np.ndarray:
    """Unpack the ids at `indices`, extracting each from the 64-bit word that starts at its first byte."""
    words = np.ndarray(len(payload), "<i8", bytes(payload) + bytes(8), strides=(1,))
    bit_offsets = indices * bit_width
    return (
        (words[bit_offsets >> 3] >> (bit_offsets & 7)) & ((1 << bit_width) - 1)
    ).astype("<u4")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    block_tokens: int = 1 << 16,
) -> TokenFileReader:
    """Tokenize every row, append `end_id`, and write the ids to a new directory in ascending `doc_id` order.

    Null text is treated as empty and produces only the end id. Null `doc_id`s sort first, ties are
    ordered by text, and rows are not deduplicated. A block holds up to `block_tokens` ids, or a single
    document that exceeds that limit.
    """
    bit_width = max(
        *Tokenizer.from_file(tokenizer_file).get_vocab().values(), end_id, 1
    ).bit_length()

    def pack_blocks(batches: Iterator[EncodedBatch]) -> Iterator[Columns]:
        partition_id, tokens_written = TaskContext.get().partitionId(), 0
        for batch, ids, bounds in batches:
            lengths = np.diff(bounds)
            block_slices = list(slice_by_weight(lengths, block_tokens))
            yield {
                "part": [partition_id] * len(block_slices),
                "offset": [
                    tokens_written + bounds[block.start] for block in block_slices
                ],
                "end_offset": [
                    tokens_written + bounds[block.stop] for block in block_slices
                ],
                "doc_ids": [
                    batch["doc_id"][block].to_pylist() for block in block_slices
                ],
                "lengths": [lengths[block] for block in block_slices],
                "payload": [
                    pack_bits(ids[bounds[block.start] : bounds[block.stop]], bit_width)
                    for block in block_slices
                ],
            }
            tokens_written += len(ids)

    spark = docs.sparkSession
    # Spark collects a sample of the range keys, so include only enough text to split a skewed doc_id.
    partitioned_df = select_texts(docs).repartitionByRange(
        "doc_id", left("text", lit(16))
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    map_encoded(
        sorted_df, tokenizer_file, end_id, pack_blocks, _BLOCK_SCHEMA
    ).write.parquet(f"{path}/blocks")
    part_sizes = dict(
        spark.read.schema(_BLOCK_SCHEMA)
        .parquet(f"{path}/blocks")
        .groupBy("part")
        .max("end_offset")
        .collect()
    )
    part_starts = accumulate(
        (part_sizes.get(part, 0) for part in range(max(part_sizes, default=0) + 1)),
        initial=0,
    )
    manifest = {"bits": bit_width, "end_id": end_id, "part_starts": list(part_starts)}
    FileSystem(spark, path).publish_text(f"{path}/manifest.json", json.dumps(manifest))
    return TokenFileReader(spark, path)


class TokenFileReader:
    """Reader for the output of `write_token_files`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        manifest = json.loads(
            FileSystem(spark, path).read_text(f"{path}/manifest.json")
        )
        self.bits: int = manifest["bits"]
        self.n_tokens: int = manifest["part_starts"][-1]
        self._part_starts = np.array(manifest["part_starts"])
        self._blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Return one row per document with `doc_id`, its global token offset `start`, `n_tokens` and `ids`.

        `ids` is an array, or a binary of little-endian unsigned 32-bit integers if `as_bytes` is set.
        """
        bit_width = self.bits
        part_starts = self._part_starts

        def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block in (block for batch in batches for block in batch.to_pylist()):
                bounds = lengths_to_bounds(block["lengths"])
                ids = unpack_bits(block["payload"], bit_width, np.arange(bounds[-1]))
                yield {
                    "doc_id": block["doc_ids"],
                    "start": part_starts[block["part"]] + block["offset"] + bounds[:-1],
                    "n_tokens": block["lengths"],
                    "ids": (
                        list(map(bytes, np.split(ids, bounds[1:-1])))
                        if as_bytes
                        else to_list_array(ids, bounds)
                    ),
                }

        schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
        return map_partitions(self._blocks, unpack_blocks, schema, sized_by="payload")

    def read(self, start: int, count: int) -> np.ndarray:
        """Read up to `count` ids from global token offset `start`, fetching only the overlapping blocks."""
        starts, end = self._part_starts, start + count
        predicate = lit(False)
        for part in np.flatnonzero((starts[:-1] < end) & (starts[1:] > start)):
            predicate |= expr(
                f"part = {part} AND offset < {end - starts[part]} AND end_offset > {start - starts[part]}"
            )
        chunks = [np.empty(0, "<u4")]
        for block in sorted(
            self._blocks.where(predicate)
            .select("part", "offset", "end_offset", "payload")
            .collect()
        ):
            block_start = starts[block.part] + block.offset
            block_end = starts[block.part] + block.end_offset
            chunks.append(
                unpack_bits(
                    block.payload,
                    self.bits,
                    np.arange(max(start, block_start), min(end, block_end))
                    - block_start,
                )
            )
        return np.concatenate(chunks)
