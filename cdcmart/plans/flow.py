"""End-to-end pipeline from CDC messages to marts, with one-shot or continuous ingestion."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cdcmart.ingest.landing import Landing
from cdcmart.plans.daily import run_daily
from cdcmart.sources.datasets import read_all_landed, stream_feed
from cdcmart.warehouse.catalog import Warehouse


def ingest(feed: DataFrame, landing: Landing, warehouse: Warehouse) -> None:
    """Land all available messages and load them into the raw tables."""
    landing.start(feed).awaitTermination()
    warehouse.raw.load(landing.root)


def create_loaded_warehouse(
    spark: SparkSession, data_dir: str, with_feed: bool = True
) -> tuple[Warehouse, Landing]:
    """Create a temporary warehouse and load the landed history in `data_dir`, and optionally its feed, into raw."""
    warehouse = Warehouse.temporary(spark)
    landing = Landing(spark, f"{warehouse.root}/landing")
    warehouse.raw.append(read_all_landed(spark, data_dir))
    if with_feed:
        ingest(stream_feed(spark, data_dir), landing, warehouse)
    return warehouse, landing


def run_pipeline(
    feed: DataFrame,
    landing: Landing,
    warehouse: Warehouse,
    run_time: datetime,
    **options: Any,
) -> None:
    """Land all available messages, load the new files, and execute the daily run with the given `options`.

    Every step checkpoints its progress, so repeating an interrupted call resumes where it stopped.
    """
    ingest(feed, landing, warehouse)
    run_daily(warehouse, run_time, **options)


def repeat(
    spark: SparkSession, step: Callable[[], None], every: str, stop: threading.Event
) -> None:
    """Call `step` immediately, then again after each `every` interval (e.g. "1 minute") until `stop` is set."""
    [interval] = spark.sql(f"SELECT INTERVAL {every}").first()
    step()
    while not stop.wait(interval.total_seconds()):
        step()


@contextmanager
def continuous_ingest(
    feed: DataFrame,
    landing: Landing,
    warehouse: Warehouse,
    land_every: str = "10 seconds",
    load_every: str = "1 minute",
) -> Iterator[Callable[[], None]]:
    """Land and load messages in the background for the duration of a `with` block.

    Daily runs can execute concurrently, in this process or another. They need no lock: loads see
    only completed landing directories, runs see only completed loads, and each table has a single writer.
    Yields a function that blocks until every message delivered so far is in the raw tables.
    """
    stop_event = threading.Event()
    load_lock = threading.Lock()

    def load() -> None:
        with load_lock:
            warehouse.raw.load(landing.root)

    def drain() -> None:
        landing_query.processAllAvailable()
        load()

    warehouse.publish_staging()
    with ExitStack() as stack:
        landing_query = landing.start(feed, every=land_every)
        stack.callback(landing_query.stop)
        load_future = stack.enter_context(ThreadPoolExecutor(1)).submit(
            repeat, warehouse.spark, load, load_every, stop_event
        )
        stack.callback(load_future.result)
        stack.callback(stop_event.set)
        yield drain
