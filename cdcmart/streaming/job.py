"""Base classes for the streaming jobs.

A job applies a streaming transformation to the feed and appends each output micro-batch to its
journal table. It then merges that batch from the journal into its result tables. This way the stream
is evaluated once per batch, and the merge is a regular batch job on Parquet files of a known size.

The checkpoint and the tables share one base directory. Every table records the last batch it has
applied, so replaying a batch after a crash is idempotent.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from cdcmart.functions.times import HOUR
from cdcmart.operators.joins import lookup_join
from cdcmart.operators.merge import merge
from cdcmart.sources.feed import FeedReplayer
from cdcmart.storage.table import NULL_PARTITION, Partitioning, Table
from cdcmart.streaming.runner import start_stream

_MAX_PUSHED_KEYS = 10_000


@dataclass(frozen=True)
class MicroBatch:
    """The micro-batch with ID `number`, committed to `journal` immediately after version `after`."""

    number: int
    journal: Table
    after: int

    @cached_property
    def rows(self) -> DataFrame:
        return self.journal.read(after=self.after)

    @cached_property
    def partitions(self) -> list[str]:
        """The journal partitions that contain rows from this batch."""
        return self.journal.partitions(after=self.after)

    def with_earlier_rows(self, key: str) -> DataFrame:
        """Return all journal rows for this batch's keys. The journal's partitioning must derive from `key`.

        For a typical batch, the key filter is pushed down so the scan can skip unrelated Parquet pages.
        """
        keys_df = self.rows.select(key).distinct()
        journal_df = self.journal.read(self.partitions)
        if len(key_rows := keys_df.take(_MAX_PUSHED_KEYS + 1)) > _MAX_PUSHED_KEYS:
            return lookup_join(journal_df, keys_df, key, "left_semi")
        return journal_df.where(
            f"{key} IN ({', '.join(f'{value}L' for (value,) in key_rows) or 'NULL'})"
        )

    def replace_its_keys(self, table: Table, df: DataFrame, key: str) -> None:
        """Replace all rows for this batch's keys with `df`. `table` must be partitioned like the journal."""
        merge(
            table,
            self.rows.select(key).distinct(),
            [key],
            lambda *_: df,
            self.number,
            partitions=self.partitions,
        )


class StreamJob(ABC):
    """Base class for jobs that transform the feed and apply each output micro-batch to stored tables."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        journal_partitioning: Partitioning | None = None,
    ) -> None:
        self.spark = spark
        self.home = base_path
        self.journal = self.table("journal", journal_partitioning)

    @abstractmethod
    def transform(self, feed: DataFrame) -> DataFrame:
        """Apply the job's streaming transformation to the feed."""

    def record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch of transformed rows to the journal."""
        if self.journal.has_applied(batch_id):
            # Spark only commits the state of a replayed batch once the batch has been consumed.
            batch_df.write.format("noop").mode("append").save()
        self.journal.append(batch_df, batch_id)

    def apply(self, batch: MicroBatch) -> None:
        """Merge a batch from the journal into the result tables. A no-op if the journal is the result."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, running at the trigger interval `every` or until caught up."""
        return self._start(self.transform(feed), every)

    def backfill(self, replayer: FeedReplayer) -> None:
        """Process a recorded feed, restarting the stream from its checkpoint for each replay chunk."""
        stream_df = self.transform(replayer.stream())
        for _ in replayer.waves():
            self._start(stream_df).awaitTermination()

    def table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        return Table(self.spark, f"{self.home}/{name}", partitioning)

    def _start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_stream(stream_df, f"{self.home}/_progress", self._on_batch, every)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.record(batch_df, batch_id)
        self.apply(MicroBatch(batch_id, self.journal, self.journal.version - 1))


class PeriodJob(StreamJob):
    """A job whose result at time t depends only on events between t - `memory` and t + `reach`.

    The journal is partitioned by the `period` containing each event's `time`. A batch recomputes only
    the periods it can affect, so data may arrive arbitrarily late. The period must be a whole number of
    hours and should be no shorter than the trigger interval.
    """

    memory = reach = timedelta(0)
    result_time: str

    def __init__(
        self, spark: SparkSession, base_path: str, period: timedelta = HOUR
    ) -> None:
        if period < HOUR or period % HOUR:
            raise ValueError("the period must be a whole number of hours")
        super().__init__(spark, base_path, Partitioning.by_period("time", period))
        self.results = self.table(
            "results", Partitioning.by_period(self.result_time, period)
        )
        self._offsets = range(
            -math.ceil(self.memory / period), math.ceil(self.reach / period) + 1
        )

    @abstractmethod
    def compute(self, events: DataFrame) -> DataFrame:
        """Compute the result rows from journal events."""

    def apply(self, batch: MicroBatch) -> None:
        affected = {
            period - offset
            for period in parse_period_numbers(batch.partitions)
            for offset in self._offsets
        }
        events = self.journal.read(
            {str(period + offset) for period in affected for offset in self._offsets}
        )
        result_df = self.compute(events)
        period = (
            col("period")
            if "period" in result_df.columns
            else expr(self.results.partitioning.expression)
        )
        self.results.write(
            result_df.where(period.isin(affected)),
            set(map(str, affected)),
            batch.number,
        )

    def result(self) -> DataFrame:
        return self.results.read().drop("period")


def parse_period_numbers(partitions: list[str]) -> list[int]:
    """Parse partition values as period numbers, skipping the partition for null timestamps."""
    return [int(partition) for partition in partitions if partition != NULL_PARTITION]
