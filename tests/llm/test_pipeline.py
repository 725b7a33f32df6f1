"""End-to-end pipeline tests, plus empty-corpus checks for every query."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from cdcmart.llm import queries
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    Row,
    documents,
    apply_random_edits,
    generate_text,
)

ITEM = generate_text(100, 40)
FOOTER = generate_text(101, 12)


def write_corpus(spark, data_dir: Path, rows: list[Row]) -> str:
    documents(spark, rows).withColumn("n_chars", length("text")).write.parquet(
        str(data_dir / "documents.parquet")
    )
    spark.range(1).select(
        col("id").alias("item_id"), lit(ITEM).alias("text")
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_pipeline_applies_each_stage_and_rerun_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    rows = [
        *[(1, f"{generate_text(1, 300)}\n{FOOTER}")] * 2,
        (2, f"{generate_text(2, 300)}\n{apply_random_edits(FOOTER, 0, 1)}"),
        (3, generate_text(1, 300)),
        (4, apply_random_edits(generate_text(2, 300), 0, 3)),
        (5, f"{generate_text(5, 300)} {ITEM}"),
        (6, "spam and " * 100),
        (7, generate_text(7, 20_000)),
        (8, apply_random_edits(generate_text(2, 300), 1, 4)),
        (None, generate_text(8, 100)),
        *EDGE_CASE_ROWS,
    ]
    data_dir = write_corpus(spark, tmp_path, rows)
    output_dir = str(tmp_path / "output")
    plan = corpus_pipeline.run(spark, data_dir, output_dir)

    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [
        [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")] for df in stage_dfs
    ] == [
        [None, 1, 1, 2, 3, 4, 5, 7, 8],
        [None, 1, 1, 2, 5, 7, 8],
        [None, 1, 2, 5, 7],
        [None, 1, 2, 7],
    ]
    assert all(
        df.dtypes == queries.read_documents(spark, data_dir).dtypes for df in stage_dfs
    )
    assert collect_sorted_rows(
        stage_dfs[-1].where("doc_id = 2"), "text", "n_chars"
    ) == [(generate_text(2, 300), len(generate_text(2, 300)))]
    assert collect_sorted_rows(plan.select("doc_id").distinct()) == collect_sorted_rows(
        stage_dfs[-1], "doc_id"
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, output_dir)
    ) == collect_sorted_rows(plan)


@pytest.mark.parametrize(
    "query",
    [
        queries.personal_data_findings,
        queries.balanced_shards,
        queries.near_duplicates,
        queries.quality_report,
        queries.contamination_report,
        queries.packed_token_index,
        queries.deduplicated_lines,
        queries.likelihood_scores,
        queries.sequence_plan,
        queries.secret_findings,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(spark, tmp_path, [])).collect() == []
