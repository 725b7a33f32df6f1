"""Intermediate results stored under `spark.checkpoint.dir` so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cdcmart.storage.files import FileSystem
from cdcmart.storage.table import Partitioning, Table


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cdcmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_checkpoint_dir(spark)}/cdcmart/{prefix}-{uuid.uuid4().hex}"


def create_scratch_table(
    spark: SparkSession, prefix: str, partitioning: Partitioning | None = None
) -> Table:
    """Return a table at a new scratch path."""
    return Table(spark, new_scratch_path(spark, prefix), partitioning)


def eager_checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint the rows and evaluate an aggregate over them in the same pass."""
    observation = Observation()
    checkpointed_df = eager_checkpoint(rows.observe(observation, metric.alias("value")))
    return checkpointed_df, _get_observed_metric(observation, checkpointed_df, metric)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like `checkpoint_with_metric`, but write to Parquet so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate. In an iterative self-join, that estimate is
    squared on every iteration, until computing it takes longer than the job itself.
    """
    observation = Observation()
    materialized_df = _write(
        rows.observe(observation, metric.alias("value")),
        new_scratch_path(rows.sparkSession, "step"),
    )
    return materialized_df, _get_observed_metric(observation, materialized_df, metric)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the rows as temporary Parquet files for the duration of a `with` block.

    Every read then sees the same rows and benefits from column pruning. Accurate size statistics let
    Spark broadcast the rows in a join if they are below its threshold, and shuffle them otherwise.
    """
    scratch_dir = f"{get_checkpoint_dir(rows.sparkSession)}/cdcmart"
    with FileSystem(rows.sparkSession, scratch_dir).draft_folder(scratch_dir) as path:
        yield _write(rows, path)


@contextmanager
def held_with(rows: DataFrame, metric: Column) -> Iterator[tuple[DataFrame, Any]]:
    """Temporarily materialize the rows and evaluate an aggregate over them in the same pass."""
    observation = Observation()
    with held(rows.observe(observation, metric.alias("value"))) as materialized_df:
        yield materialized_df, _get_observed_metric(
            observation, materialized_df, metric
        )


def _write(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_observed_metric(
    observation: Observation, materialized_df: DataFrame, metric: Column
) -> Any:
    # Spark drops the observation when it optimizes away an empty plan.
    metrics = observation.get
    return metrics["value"] if metrics else materialized_df.agg(metric).first()[0]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows for reuse across actions within a `with` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
