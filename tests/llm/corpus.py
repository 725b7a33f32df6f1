"""Small synthetic test corpora, and reference implementations of rules shared by several operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import get_test_data_dir

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "version",
    "row",
    "kept",
    "spans",
    "group",
    "size",
    "shard",
    "n_words",
    "exact_lines",
    "untouched",
    "rows",
)

EDGE_CASE_ROWS: list[Row] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (None, "A row without an id"),
    (None, None),
    (9004, "A row that comes twice"),
    (9004, "A row that comes twice"),
    (9005, "One id"),
    (9005, "with two texts"),
    (-(2**63), "Ünï côde 漢字　😀 İK \x00 \x1c \x85 end"),
    (2**63 - 1, "x" * 20_000),
]

_SYLLABLES = [
    start + end
    for start in "b ch d l m r st t".split()
    for end in "a en i or é".split()
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from random synthetic words, some of which occur frequently."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[index : index + num_deleted] = [
            f"new{rng.randrange(10**6)}"
        ] * num_inserted
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Row], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        pa.schema({"doc_id": "int64", "text": "string"}),
    )
    return (
        spark.createDataFrame(table)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})
        .repartition(partitions)
    )


def read_test_rows(scale_factor: str, table: str = "documents") -> list[Row]:
    arrow_table = pq.read_table(f"{get_test_data_dir(scale_factor)}/{table}.parquet")
    return list(zip(arrow_table.column(0).to_pylist(), arrow_table["text"].to_pylist()))


def words_of(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", lower: bool = True
) -> list[str]:
    text = text or ""
    return re.findall(pattern, text.encode().lower().decode() if lower else text)
