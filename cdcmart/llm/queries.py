"""Each operator with production settings, over a folder with `documents.parquet` and `benchmark.parquet`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from cdcmart.llm import personal_data, secret_scan
from cdcmart.llm.decontamination import find_contamination
from cdcmart.llm.lattice import PieceVocabulary
from cdcmart.llm.line_dedup import dedupe_lines
from cdcmart.llm.minhash import SimilarityConfig
from cdcmart.llm.near_duplicates import find_near_duplicate_groups
from cdcmart.llm.packing import plan_sequences, sequence_costs
from cdcmart.llm.quality import assess_quality, fit_bands
from cdcmart.llm.scoring import score_documents
from cdcmart.llm.sharding import assign_shards
from cdcmart.llm.starter_labels import (
    generate_personal_data_labels,
    generate_secret_labels,
)
from cdcmart.llm.token_files import write_token_files
from cdcmart.llm.tokens import tokenize, get_vocabulary_path
from cdcmart.storage.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""
    model = personal_data.fit_personal_data_model(generate_personal_data_labels(spark))
    findings = personal_data.find_personal_data(read_documents(spark, data_dir), model)
    return _span_report(
        findings, personal_data.KINDS, counted=("email", "ip", "card", "phone")
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing by byte size and co-locating identical texts."""
    return assign_shards(read_documents(spark, data_dir), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, min_percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the retained representative."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(min_percent)
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word metrics, compression ratios and filter result, using corpus-fitted bands."""
    docs = read_documents(spark, data_dir)
    return assess_quality(docs, fit_bands(docs))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a count and digest of the matched items."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_token_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as bit-packed token ids, then read back each document's offset, length and checksum."""
    tokenizer_path = get_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    files = write_token_files(
        read_documents(spark, data_dir),
        new_scratch_path(spark, "tokens"),
        tokenizer_path,
    )
    return files.documents(as_bytes=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near-duplicate lines removed, and the count of each."""
    return dedupe_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        "n_lines",
        size("exact_lines").cast("bigint").alias("n_exact"),
        size("near_lines").cast("bigint").alias("n_near"),
    )


def likelihood_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log probability, with a fifth of the documents held out from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    vocab = PieceVocabulary.from_file(
        get_vocabulary_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    return score_documents(read_documents(spark, data_dir), vocab, held_out)


def sequence_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Plan how to pack each document's tokens into training sequences of five lengths."""
    tokens = tokenize(
        read_documents(spark, data_dir),
        get_vocabulary_path(TOKENIZER_FILE, tokenizer_dir),
        with_ids=False,
    )
    return plan_sequences(tokens, sequence_costs(SEQUENCE_LENGTHS))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the rule-based matches."""
    model = secret_scan.fit_secret_model(generate_secret_labels(spark))
    findings = secret_scan.find_secrets(read_documents(spark, data_dir), model)
    return _span_report(
        findings, secret_scan.KINDS, counted=("assign", "access", "hex")
    )


def _span_report(
    findings: DataFrame, kinds: Sequence[str], counted: Sequence[str]
) -> DataFrame:
    """Build a report with spans formatted as `kind:start:end`, sorted by start and then by position in `kinds`."""
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def to_sort_entry(span: Column) -> Column:
        label = concat_ws(":", span["kind"], span["start"], span["end"])
        rank = array_position(lit(list(kinds)), span["kind"])
        return struct(span["start"], rank, span["end"], label.alias("label"))

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sort_entry))["label"], ",")

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return findings.select(
        "doc_id",
        *map(count_kind, counted),
        digest,
        format_spans(col("spans")).alias("spans"),
    )
