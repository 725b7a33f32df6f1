"""Tests that the Bloom filter has no false negatives and that prefiltered joins match regular joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, xxhash64

from cdcmart.llm.frames import version_join_condition, stored, select_versioned_texts
from cdcmart.llm.sieve import BLOOM_FILTER_BYTES_CONF, PagedBloomFilter, join_by_id
from tests.compare import final_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.mark.parametrize(
    ("limit", "most_passing"), [(1 << 20, 12_000), (4096, 35_000), (0, 100_000)]
)
def test_no_false_negatives_in_sql_or_numpy_for_any_filter_size(
    spark, configure, limit, most_passing
):
    configure({BLOOM_FILTER_BYTES_CONF: limit})
    df = spark.range(100_000).withColumn("key", xxhash64("id"))
    key = col("key")
    bloom_filter = PagedBloomFilter.of(stored(df.where("id < 10000")), key)
    candidate_ids = [
        row_id for (row_id,) in collect_sorted_rows(bloom_filter.passing(df, key), "id")
    ]
    assert (
        candidate_ids[:10_000] == list(range(10_000))
        and len(candidate_ids) <= most_passing
    )
    assert bloom_filter.stopped(df, key).count() == 100_000 - len(candidate_ids)
    assert (
        bloom_filter.for_tasks()(df.toArrow()["key"].to_numpy()).tolist()
        == candidate_ids
    )
    assert (
        bloom_filter.pages is None
        or bloom_filter.pages.agg(F.sum(length("bitmap"))).first()[0] <= limit
    )


def test_bloom_filter_does_not_shuffle_text(spark):
    docs = stored(documents(spark, EDGE_CASE_ROWS))
    key = xxhash64("doc_id")
    plan = final_plan(
        PagedBloomFilter.of(stored(docs.select("doc_id")), key).passing(docs, key)
    )
    assert all(
        "hashpartitioning(page#" in line
        for line in plan.splitlines()
        if " Exchange " in line
    )


@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_bloom_filter_join_matches_regular_join(spark, configure, limit):
    configure(
        {BLOOM_FILTER_BYTES_CONF: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    docs = stored(
        documents(spark, EDGE_CASE_ROWS).withColumns({"page": lit(1), "bitmap": lit(2)})
    )
    findings = stored(
        select_versioned_texts(docs)
        .where("text IS NULL OR text LIKE '% id' OR doc_id = 9004")
        .drop("text")
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        condition = version_join_condition(docs, findings)
        assert collect_sorted_rows(
            join_by_id(docs, findings, condition, how)
        ) == collect_sorted_rows(docs.join(findings, condition, how))
