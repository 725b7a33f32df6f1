"""Start checkpointed streaming queries and await their termination."""

from __future__ import annotations

import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cdcmart.session import defaults

# Defaults for every stream, unless overridden in the session. RocksDB keeps state off-heap. Without artifact
# isolation a stream has no class loader of its own, so it reuses generated code across restarts.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STREAM_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.artifact.isolation.enabled": "false",
}
_START_LOCK = threading.Lock()


def start_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    on_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each batch's new or updated rows to `on_batch`, resuming from `checkpoint_path`.

    With a trigger interval such as "1 minute", the query runs until stopped; otherwise it terminates
    once it has caught up. After a crash, the last batch is replayed with the same batch ID.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    # A query copies the session config on start, so the config can be restored immediately afterwards.
    with _START_LOCK, defaults(stream_df.sparkSession, _STREAM_DEFAULTS):
        return writer.trigger(**trigger).foreachBatch(on_batch).start()


def await_all(
    queries: Sequence[StreamingQuery], stop_event: threading.Event | None = None
) -> None:
    """Wait until all queries terminate or `stop_event` is set. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            if stop_event and stop_event.is_set():
                break
    finally:
        for query in queries:
            query.stop()


@contextmanager
def stop_request() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, so the signal doesn't interrupt a Spark call."""
    stop_event = threading.Event()
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)
