"""Forward range join that finds the next event within a value band without a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, first, inline, lit, struct

from cdcmart.operators.latest import first_per_key, union_by_name
from cdcmart.operators.ordered import as_of_join, running_count, scan

_LOW, _EVENT, _HIGH = range(3)

# The blocks that contain an event: one per level, up to the largest that a band can cover.
_CONTAINING_BLOCKS_SQL = """
    inline(transform(sequence(0, length(bin(below + 1 + above)) - 1),
                     level -> struct(level, shiftright(below, level) AS block)))"""

# The blocks that cover the rank range [start, stop). At each level, only the first and last
# complete blocks in the range can be left uncovered by the level above.
_RANGE_BLOCKS_SQL = """
    inline(array_compact(flatten(transform(
        transform(sequence(0, length(bin(stop - start)) - 1),
                  level -> struct(level, -shiftright(-start, level) AS lo, shiftright(stop, level) AS hi)),
        span -> array(
            IF(span.lo < span.hi AND span.lo % 2 = 1, struct(span.level AS level, span.lo AS block), NULL),
            IF(span.lo < span.hi AND span.hi % 2 = 1, struct(span.level AS level, span.hi - 1 AS block), NULL)
        )))))"""


def forward_band_join(
    probes: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each probe to the earliest later event with the same key and a value within its band.

    Probes have the columns `id`, `time`, `low` and `high`; events have `id`, `time` and `value`.
    These must be non-null, and ids must be unique. Band bounds are inclusive, and ties on event time
    are broken by lowest id. Returns one row per matched probe, with the structs `probe` and `event`.

    Each key's events are ranked by value, which turns a band into a range of ranks. As in a segment
    tree, ranks are grouped into aligned blocks of size 1, 2, 4 and so on. Each range and each event
    maps to O(log n) blocks, so an as-of join per block processes O(n log n) rows even if all rows
    share one key.
    """
    bounds = array(
        struct(col("low").alias("value"), lit(_LOW).alias("role")),
        struct(col("high").alias("value"), lit(_HIGH).alias("role")),
    )
    bounds_and_events = union_by_name(
        [
            probes.select(
                *keys,
                "id",
                "time",
                struct(*probes.columns).alias("probe"),
                inline(bounds),
            ),
            events.select(
                *keys, "id", "time", "value", struct(*events.columns).alias("event")
            ),
        ]
    ).fillna({"role": _EVENT})
    is_event = col("role") == _EVENT
    ranked = scan(
        bounds_and_events,
        keys,
        ["value", "role", "id"],
        before={"below": running_count(is_event)},
        after={"above": running_count(is_event)},
    )

    event_blocks = ranked.where(is_event).select(
        *keys, "id", "time", "event", expr(_CONTAINING_BLOCKS_SQL)
    )
    probe_blocks = (
        ranked.where(~is_event & (col("probe.low") <= col("probe.high")))
        .groupBy(*keys, "id", "time")
        .agg(
            F.min("below").alias("start"),
            F.max("below").alias("stop"),
            first("probe").alias("probe"),
        )
        .where("start < stop")
        .select(*keys, "id", "time", "probe", expr(_RANGE_BLOCKS_SQL))
    )
    matches = as_of_join(
        probe_blocks,
        event_blocks,
        [*keys, "level", "block"],
        "time",
        forward=True,
        inclusive=False,
        tie_break=["id"],
    ).where(col("match").isNotNull())
    return first_per_key(matches, ["id"], ["match.time", "match.id"]).select(
        "probe", "match.event"
    )
