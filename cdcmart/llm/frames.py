"""DataFrame helpers for batching text to numpy, materializing results and joining them back to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cdcmart.llm.arrays import slice_by_weight
from cdcmart.storage.scratch import materialize_with_metric

# Session config: the maximum number of keys to broadcast to avoid shuffling a large table.
BROADCAST_KEYS_CONF = "spark.cdcmart.llm.broadcastKeys"
_DEFAULT_BROADCAST_KEYS = 500_000

# Bytes of text per numpy batch. Temporary arrays are tens of times larger.
BATCH_BYTES = 1 << 20
# Spark's default limit is 64 MB, and each task holds several off-heap copies of a batch.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size for the rest of the session, unless it is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that operators expect."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )


def select_versioned_texts(docs: DataFrame) -> DataFrame:
    """Select ids and texts with a `version` hash that distinguishes texts with duplicate or null ids."""
    return select_texts(docs).withColumn("version", xxhash64("text"))


def version_join_condition(docs: DataFrame, results: DataFrame) -> Column:
    """Build the condition for joining documents to results derived from `select_versioned_texts`."""
    version = xxhash64(docs["text"].cast("string"))
    return docs["doc_id"].eqNullSafe(results["doc_id"]) & (
        version == results["version"]
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most `max_bytes`, unless a single text exceeds the limit."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    sized_by: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream each partition through `func` in Arrow batches of bounded text size."""
    use_small_arrow_batches(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch[sized_by], batch_bytes)
        )
        for columns in func(sub_batches):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    **kwargs: Any,
) -> DataFrame:
    """Like `map_partitions`, but apply a stateless function to each batch."""
    return map_partitions(rows, lambda batches: map(func, batches), schema, **kwargs)


@contextmanager
def shared_with_tasks(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast a value and destroy it on exit. DataFrames that use it must be materialized inside the block."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet files in the shared checkpoint directory."""
    return materialize_with_metric(rows, F.count("*"))[0]


def materialize_keys(rows: DataFrame) -> DataFrame:
    """Materialize a table of fixed-width keys, adding a broadcast hint if its row count is within the limit.

    Larger tables fall back to a shuffle join, with the same result.
    """
    limit = int(
        rows.sparkSession.conf.get(BROADCAST_KEYS_CONF, str(_DEFAULT_BROADCAST_KEYS))
    )
    rows, count = materialize_with_metric(rows, F.count("*"))
    return F.broadcast(rows) if (count or 0) <= limit else rows
