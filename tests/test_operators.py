"""Tests for the generic operators: parity with pure Python reference implementations and behaviour under key skew."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from cdcmart.operators import scd2
from cdcmart.operators.band_join import forward_band_join
from cdcmart.operators.joins import lookup_join
from cdcmart.operators.latest import latest_per_key, deduplicate_by_key
from cdcmart.operators.median import exact_median
from cdcmart.operators.ordered import (
    MIN_SLICE_ROWS,
    OrderedGroups,
    as_of_join,
    running_count,
    running_max,
    nearest_non_null,
    scan,
    running_sum,
)
from tests.compare import assert_same_rows, final_plan, collect_sorted_rows

SCHEMA = "key bigint, id bigint, time bigint, value bigint"


@pytest.fixture(params=[5, 10_000], ids=["sliced", "whole"])
def slicing(request, configure):
    configure({MIN_SLICE_ROWS: request.param})


def generate_random_rows(
    seed: int, num_rows: int = 400, nulls: bool = True
) -> list[tuple]:
    rng = random.Random(seed)

    def sample_value(choices):
        return None if nulls and rng.random() < 0.2 else rng.choice(choices)

    return [
        (
            sample_value([7] * 20 + [*range(15)]),
            row_id,
            sample_value(range(40)),
            sample_value(range(-50, 50)),
        )
        for row_id in range(num_rows)
    ]


def test_scan_matches_per_key_reference(spark, slicing):
    rows = generate_random_rows(1)
    value_col = col("value")
    sparse_col = when(col("value") > 45, col("value"))
    scanned_df = scan(
        spark.createDataFrame(rows, SCHEMA),
        ["key"],
        ["time", "id"],
        before={
            "n": running_count(),
            "total": running_sum(value_col),
            "last": nearest_non_null(sparse_col),
        },
        after={"highest": running_max(value_col), "next": nearest_non_null(sparse_col)},
    )
    sorted_rows = sorted(rows, key=lambda row: (row[2] is not None, row[2], row[1]))
    expected = []
    for i, row in enumerate(sorted_rows):
        preceding = [other[3] for other in sorted_rows[:i] if other[0] == row[0]]
        following = [
            other[3]
            for other in sorted_rows[i + 1 :]
            if other[0] == row[0] and other[3] is not None
        ]
        last_value = next((v for v in reversed(preceding) if v and v > 45), None)
        next_value = next((v for v in following if v > 45), None)
        expected.append(
            (
                *row,
                len(preceding),
                sum(filter(None, preceding)),
                last_value,
                max(following, default=None),
                next_value,
            )
        )
    assert_same_rows(collect_sorted_rows(scanned_df), expected)


def test_chained_scan_excludes_filtered_out_rows(spark, slicing):
    rows = generate_random_rows(8)
    filtered_groups = (
        OrderedGroups.of(spark.createDataFrame(rows, SCHEMA), ["key"], ["id"])
        .scan(before={"place": running_count()})
        .where("place % 60 = 0")
        .scan(after={"next_id": nearest_non_null(col("id"))})
    )
    expected = []
    for key in {row[0] for row in rows}:
        ids = [row[1] for row in rows if row[0] == key][::60]
        expected += zip(ids, [*ids[1:], None])
    assert_same_rows(
        collect_sorted_rows(filtered_groups.rows, "id", "next_id"), expected
    )


def test_scan_distributes_hot_key_across_partitions(spark, configure):
    configure(
        {MIN_SLICE_ROWS: 100, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    scanned_df = scan(
        spark.range(20_000).withColumn("key", lit(7)),
        ["key"],
        ["id"],
        before={"n": running_count()},
    )
    result_pdf = scanned_df.select(
        "id", "n", spark_partition_id().alias("task")
    ).toPandas()
    assert (result_pdf.id == result_pdf.n).all()
    assert result_pdf.task.value_counts().max() < 10_000


def test_scan_plan_stays_small_with_hundreds_of_slices(spark, configure):
    configure({MIN_SLICE_ROWS: 20, "spark.sql.shuffle.partitions": 250})
    scanned_df = scan(
        spark.range(4000).withColumn("key", lit(7)),
        ["key"],
        ["id"],
        before={"n": running_count()},
    )
    assert (
        scanned_df._jdf.queryExecution().optimizedPlan().toString().count("element_at")
        <= 20
    )
    assert scanned_df.where("id != n").count() == 0


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_as_of_join_matches_nearest_event(spark, configure, forward, inclusive):
    configure({MIN_SLICE_ROWS: 5})
    probes = generate_random_rows(2)
    events = generate_random_rows(3, 120)
    input_dfs = [spark.createDataFrame(rows, SCHEMA) for rows in (probes, events)]
    joined_df = as_of_join(
        *input_dfs,
        ["key"],
        "time",
        forward=forward,
        inclusive=inclusive,
        tie_break=["id"],
    )
    expected = []
    for probe_key, probe_id, probe_time, _ in probes:
        candidates = [
            (event_time, event_id)
            for event_key, event_id, event_time, _ in events
            if None not in (probe_key, probe_time, event_time)
            and event_key == probe_key
            if (
                inclusive
                if event_time == probe_time
                else (event_time > probe_time) == forward
            )
        ]
        expected.append(
            (probe_id, (min if forward else max)(candidates, default=(None, None))[1])
        )
    assert collect_sorted_rows(joined_df, "id", "match.id") == expected


def test_forward_band_join_matches_brute_force(spark, slicing):
    events = generate_random_rows(4, nulls=False)
    probes = [
        (key, probe_id, time, low, low + probe_id % 45 - 2)
        for key, probe_id, time, low in generate_random_rows(5, nulls=False)
    ]
    joined_df = forward_band_join(
        spark.createDataFrame(
            probes, "key bigint, id bigint, time bigint, low bigint, high bigint"
        ),
        spark.createDataFrame(events, SCHEMA),
        ["key"],
    )
    expected = []
    for key, probe_id, time, low, high in probes:
        if candidates := [
            (event_time, event_id)
            for k, event_id, event_time, value in events
            if k == key and event_time > time and low <= value <= high
        ]:
            expected.append((probe_id, min(candidates)[1]))
    assert collect_sorted_rows(joined_df, "probe.id", "event.id") == expected


def test_exact_median(spark, slicing):
    rows = generate_random_rows(6)
    groups = defaultdict(list)
    for key, _, _, value in rows:
        if value is not None:
            groups[key].append(value)
    expected = [
        (key, float(median(values)), len(values)) for key, values in groups.items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            exact_median(spark.createDataFrame(rows, SCHEMA), ["key"], "value")
        ),
        expected,
    )


def test_latest_per_key_reduces_before_shuffle(spark):
    df = spark.createDataFrame(generate_random_rows(7), SCHEMA)
    for plan in map(
        final_plan,
        [latest_per_key(df, ["key"], ["id"]), deduplicate_by_key(df, ["id"])],
    ):
        assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_lookup_join_allows_aqe_skew_handling_unlike_plain_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "IF(id % 10 > 0, 7, id % 1001) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(3000).groupBy((col("id") % 1000).alias("key")).count()
    assert "skew=true" in final_plan(
        lookup_join(facts_df, lookup_df, "key")
        .groupBy("key", "count")
        .agg(F.max("payload"))
    )
    assert "skew=true" not in final_plan(facts_df.join(lookup_df, "key", "left"))


def test_scd2_handles_updates_reverts_deletes_and_missing_keys(spark):
    days = [datetime(2026, 1, day) for day in range(1, 5)]
    snapshots = [
        [
            (1, "a", "x", False),
            (2, None, "x", False),
            (3, "a", "x", False),
            (4, "a", "x", True),
        ],
        [
            (1, "b", "x", False),
            (2, None, "untracked change", False),
            (3, None, None, True),
        ],
        [(1, "a", "x", False), (3, None, None, True), (None, "a", "x", False)],
        [(3, "a", "x", False), (None, "a", "x", False)],
    ]
    closed_rows, open_versions_df = [], None
    for day, snapshot in zip(days, snapshots):
        snapshot_df = spark.createDataFrame(
            snapshot, "key int, tracked string, other string, is_deleted boolean"
        )
        versions_df = scd2.apply_snapshot(
            open_versions_df, snapshot_df, "key", ["tracked"], day
        )
        closed_rows += collect_sorted_rows(versions_df.where("valid_to IS NOT NULL"))
        open_versions_df = spark.createDataFrame(
            versions_df.where("valid_to IS NULL").collect(), versions_df.schema
        )
    assert_same_rows(
        closed_rows + collect_sorted_rows(open_versions_df),
        [
            (1, "a", "x", days[0], days[1], "changed"),
            (1, "b", "x", days[1], days[2], "changed"),
            (1, "a", "x", days[2], None, None),
            (2, None, "x", days[0], None, None),
            (3, "a", "x", days[0], days[1], "deleted"),
            (3, "a", "x", days[3], None, None),
            (None, "a", "x", days[2], None, None),
            (None, "a", "x", days[3], None, None),
        ],
    )


def test_scd2_period_violations_are_reported_by_type(spark):
    periods = [
        ("sound", 1, 2, "changed"),
        ("sound", 2, 3, "deleted"),
        ("sound", 5, None, None),
        ("gap", 1, 2, "changed"),
        ("gap", 3, None, None),
        ("overlap", 1, None, None),
        ("overlap", 2, None, None),
        ("no_open_version", 1, 2, "changed"),
        ("empty_period", 2, 2, "deleted"),
    ]
    history_df = spark.createDataFrame(
        periods, "key string, valid_from int, valid_to int, end_reason string"
    )
    violations = collect_sorted_rows(
        scd2.find_period_violations(history_df, "key"), "key", "fault"
    )
    assert violations == [
        (name, name) for name in ("empty_period", "gap", "no_open_version", "overlap")
    ]
