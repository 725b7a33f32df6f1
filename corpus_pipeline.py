"""Filter, deduplicate, decontaminate and pack raw documents into a training sequence plan.

Each stage takes the Spark session, the previous stage's output and the dataset directory. All stages
except the last preserve the input columns. The first stage drops null and empty texts, and the third
drops duplicate rows that share an id. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cdcmart.llm.decontamination import drop_contaminated
from cdcmart.llm.line_dedup import remove_duplicate_lines
from cdcmart.llm.near_duplicates import drop_near_duplicates
from cdcmart.llm.packing import plan_sequences, sequence_costs
from cdcmart.llm.quality import fit_bands, keep_good_documents
from cdcmart.llm.queries import (
    SEQUENCE_LENGTHS,
    TOKENIZER_FILE,
    read_benchmark,
    read_documents,
)
from cdcmart.llm.tokens import tokenize, get_vocabulary_path
from cdcmart.storage.files import FileSystem
from cdcmart.storage.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, too short, repetitive or noisy documents, using compression ratio bands fitted to the corpus."""
    return keep_good_documents(docs, fit_bands(docs))


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicates of earlier lines, drop documents left empty, and recompute `n_chars` if present."""
    deduped_docs = remove_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_docs
    return deduped_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Rows with no words or a null id are retained."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark. Rows with no words are retained."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens, plus an EOS token, into sequences. Null text yields only the EOS token."""
    return plan_sequences(
        tokenize(docs, get_vocabulary_path(TOKENIZER_FILE), with_ids=False),
        sequence_costs(SEQUENCE_LENGTHS),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedupe_lines),
    ("near_dedup", dedupe_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each output is published to `output_dir/<stage>` only once it is complete. The default location is in
    the shared checkpoint directory. Rerunning with the same `output_dir` skips completed stages.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    fs = FileSystem(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not fs.exists(path := f"{output_dir}/{name}"):
            with fs.draft_folder(output_dir) as temp_dir:
                stage(spark, docs, sf_dir).write.parquet(temp_dir)
                fs.publish(temp_dir, path)
        docs = spark.read.parquet(path)
    return docs
