"""Streaming sources for the change feed: Kafka, a directory of files, or a replay from a table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    percentile_approx,
    substring_index,
    unix_millis,
)

from cdcmart.functions.times import at, from_epoch_millis
from cdcmart.schema import FEED_SCHEMA, TABLES, TOPIC_PREFIX
from cdcmart.storage.files import FileSystem
from cdcmart.storage.scratch import new_scratch_path

# Process a backlog in batches to limit how much work is repeated after a failure.
DEFAULT_BATCH_FILES = 5000


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic_prefix: str = TOPIC_PREFIX,
    batch_messages: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to the captured tables' topics from the earliest offsets. Requires Spark's Kafka connector.

    Large partitions are split across tasks. `options`, such as credentials, are passed to the connector.
    """
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(f"{topic_prefix}.{table.name}" for table in TABLES),
        "startingOffsets": "earliest",
        "minPartitions": spark.sparkContext.defaultParallelism,
        **({"maxOffsetsPerTrigger": batch_messages} if batch_messages else {}),
        **(options or {}),
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the feed schema and normalize the topic prefix."""
    return records.select(
        concat(lit(f"{TOPIC_PREFIX}."), substring_index("topic", ".", -1)).alias(
            "topic"
        ),
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        from_epoch_millis(unix_millis("timestamp")).alias("broker_time"),
        col("key").cast("string").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def read_folder_stream(
    spark: SparkSession, folder: str, batch_files: int | None = None
) -> DataFrame:
    """Stream messages from Parquet files as they arrive in a directory."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("recursiveFileLookup", True)
    if batch_files:
        reader = reader.option("maxFilesPerTrigger", batch_files)
    return reader.parquet(folder)


class FeedReplayer:
    """Replays recorded messages as a stream, in batches (waves) split at the broker times in `cuts`.

    Used to backfill a streaming job from an archive whose files may not be in broker order.
    """

    def __init__(self, messages: DataFrame, cuts: Sequence[datetime]) -> None:
        self._messages = messages
        self._root = new_scratch_path(messages.sparkSession, "replay")
        self._files = FileSystem(messages.sparkSession, self._root)
        self._wave_count = len(cuts) + 1
        wave_index = sum(
            ((col("broker_time") >= at(cutoff)).cast("int") for cutoff in cuts), lit(0)
        )
        messages.withColumn("wave", wave_index).write.partitionBy("wave").parquet(
            f"{self._root}/held"
        )
        self._files.make_folder(f"{self._root}/delivered")

    @classmethod
    def in_even_waves(cls, messages: DataFrame, num_waves: int = 3) -> FeedReplayer:
        """Create a replayer that splits the messages into waves of roughly equal size."""
        quantiles = [n / num_waves for n in range(1, num_waves + 1)]
        upper_bounds = (
            messages.agg(percentile_approx("broker_time", quantiles, 100)).first()[0]
            or []
        )
        return cls(messages, upper_bounds[:-1])

    def stream(self) -> DataFrame:
        return read_folder_stream(
            self._messages.sparkSession, f"{self._root}/delivered", DEFAULT_BATCH_FILES
        )

    def waves(self) -> Iterator[int]:
        """Publish one wave per iteration, even if it is empty, and yield its index."""
        for wave_index in range(self._wave_count):
            staged_path = f"{self._root}/held/wave={wave_index}"
            if not self._files.exists(staged_path):
                self._messages.limit(0).write.parquet(staged_path)
            self._files.publish(staged_path, f"{self._root}/delivered/{wave_index}")
            yield wave_index
