"""Skew-tolerant running totals, neighbour lookups and as-of joins over ordered rows.

A standard window sends all rows of a key to one task. This module samples the data to find hot keys
and the boundaries that split them into evenly sized slices. Each slice is its own window partition,
and partial aggregates of the other slices are joined in from a small lookup table. Sampling affects
only the slice boundaries: results are exact and match those of a standard window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from cdcmart.operators.latest import union_by_name
from cdcmart.storage.scratch import checkpoint_with_metric

# Session config key: keys with fewer rows than this are never split.
MIN_SLICE_ROWS = "spark.cdcmart.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 200_000
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of `value` over the rows preceding or following the current row.

    `outward` aggregates a window frame that runs from the farthest row to the nearest, `whole`
    aggregates a slice given a function that selects its nearest row, and `join` combines a farther
    partial result with a nearer one.
    """

    value: Column
    outward: Callable[[Column], Column]
    whole: Callable[[Column, Callable[[Column], Column]], Column]
    join: Callable[[Column, Column], Column]


# The aggregates that a scan adds, keyed by output column name.
WindowAggregates = Mapping[str, WindowAggregate]


def running_sum(value: Column) -> WindowAggregate:
    """Return an aggregate that sums the non-null values, or is 0 if there are none."""
    return WindowAggregate(
        value,
        F.sum,
        lambda v, _: F.sum(v),
        lambda far, near: zeroifnull(far) + zeroifnull(near),
    )


def running_count(condition: Column | None = None) -> WindowAggregate:
    """Return an aggregate that counts all rows, or only those matching `condition`."""
    return running_sum((lit(True) if condition is None else condition).cast("bigint"))


def running_max(value: Column) -> WindowAggregate:
    """Return an aggregate for the maximum non-null value."""
    return WindowAggregate(value, F.max, lambda v, _: F.max(v), greatest)


def nearest_non_null(value: Column) -> WindowAggregate:
    """Return an aggregate for the nearest non-null value.

    Wrap `value` in a struct to get the adjacent row's value even if it is null.
    """
    return WindowAggregate(
        value,
        lambda v: last(v, ignorenulls=True),
        lambda v, pick_nearest: pick_nearest(v),
        lambda far, near: coalesce(near, far),
    )


@dataclass(frozen=True)
class _OutputColumn:
    """An output column that aggregates the rows preceding or following each row."""

    name: str
    fold: WindowAggregate
    looks_back: bool

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        direction = asc_nulls_first if self.looks_back else desc_nulls_last
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return self.fold.outward(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def slice_total(self, order_by: Sequence[str]) -> Column:
        nearest_by = max_by if self.looks_back else min_by
        return self.fold.whole(
            self.fold.value,
            lambda v: nearest_by(v, when(v.isNotNull(), struct(*order_by))),
        )

    @property
    def carry(self) -> str:
        return f"_carry_{self.name}"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and ordered, so that multiple scans and filters can share one shuffle.

    Rows are sorted by the `order` columns, ascending with nulls first. Tied rows have no defined
    order and are never split across slices. Null keys are grouped like any other value.
    """

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Checkpoint the rows, and split keys that are too large for one task into slices."""
        rows, row_count = checkpoint_with_metric(rows, count("*"))
        boundaries = _compute_slice_boundaries(rows, row_count, keys, order_by)
        return cls(
            _assign_slices(rows, *boundaries, keys, order_by) if boundaries else rows,
            keys,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_is_cut", "_slice")

    def where(self, condition: Column | str) -> OrderedGroups:
        return replace(self, _rows=self._rows.where(condition))

    def scan(
        self,
        before: WindowAggregates | None = None,
        after: WindowAggregates | None = None,
    ) -> OrderedGroups:
        """Add columns that aggregate each key's rows strictly `before` or `after` each row."""
        outputs = [
            _OutputColumn(name, aggregate, True)
            for name, aggregate in (before or {}).items()
        ]
        outputs += [
            _OutputColumn(name, aggregate, False)
            for name, aggregate in (after or {}).items()
        ]
        if "_slice" in self._rows.columns:
            group_by = [*self.keys, "_slice"]
            rows = _broadcast_join(self._rows, self._carries(outputs), group_by)
        else:
            group_by = self.keys
            rows = self._rows.withColumns({o.carry: lit(None) for o in outputs})
        aggs = [
            o.fold.join(col(o.carry), o.over(o.fold.value, group_by, self.order)).alias(
                o.name
            )
            for o in outputs
        ]
        return replace(self, _rows=rows.select(*self._rows.columns, *aggs))

    def _carries(self, outputs: Sequence[_OutputColumn]) -> DataFrame:
        """For each slice, compute the partial aggregates over its key's preceding or following slices."""
        carry_columns = [
            o.over(col(o.name), self.keys, ["_slice"]).alias(o.carry) for o in outputs
        ]
        return (
            self._rows.where("_is_cut")
            .groupBy(*self.keys, "_slice")
            .agg(*(o.slice_total(self.order).alias(o.name) for o in outputs))
            .select(*self.keys, "_slice", *carry_columns)
        )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: WindowAggregates | None = None,
    after: WindowAggregates | None = None,
) -> DataFrame:
    """Run a single `OrderedGroups.scan` over the rows."""
    return OrderedGroups.of(rows, keys, order_by).scan(before, after).rows


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    *,
    forward: bool = False,
    inclusive: bool = True,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Join each row to its key's nearest event, adding the event's non-key columns as a `match` struct.

    The match is the last event up to the row's time or, with `forward`, the first from that time on.
    Events with the same time are ordered by `tie_break`. `match` is null for unmatched rows, and null
    keys or times never match. Both sides are unioned and scanned in time order to avoid a pairwise join.
    """
    rows_sort_first = forward == inclusive
    order_by = [time_column, "_side", "_tie", "_spread"]
    candidates = events.dropna(subset=[*keys, time_column]).select(
        *keys,
        time_column,
        lit(1).alias("_side"),
        struct(*tie_break or [time_column]).alias("_tie"),
        struct(*(column for column in events.columns if column not in keys)).alias(
            "_event"
        ),
    )
    probes = rows.withColumn("_side", lit(0 if rows_sort_first else 2))
    # A unique id lets rows with the same key and time be split across slices too.
    combined = union_by_name([probes, candidates]).withColumn(
        "_spread", monotonically_increasing_id()
    )
    aggregates = {"match": nearest_non_null(col("_event"))}
    scanned = scan(
        combined, keys, order_by, **{"after" if forward else "before": aggregates}
    )
    return scanned.where("_side != 1").select(
        *rows.columns, when(col(time_column).isNotNull(), col("match")).alias("match")
    )


def _compute_slice_boundaries(
    rows: DataFrame, row_count: int, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, int] | None:
    """Return each hot key's sorted slice boundaries (`_cuts`) and the maximum boundary count per key.

    Returns None if no key needs splitting.
    """
    conf = rows.sparkSession.conf
    max_slices = 2 * int(conf.get("spark.sql.shuffle.partitions"))
    min_rows = int(conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS)))
    rows_per_slice = max(min_rows, math.ceil(row_count / max_slices))
    if row_count <= rows_per_slice:
        return None
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    boundaries, max_boundaries = checkpoint_with_metric(
        rows.sample(samples_per_slice / rows_per_slice, seed=0)
        .withColumn(
            "_place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .where(col("_place") % samples_per_slice == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct(*order_by))).alias("_cuts")),
        F.max(size("_cuts")),
    )
    return (boundaries, max_boundaries) if max_boundaries else None


def _assign_slices(
    rows: DataFrame,
    boundaries: DataFrame,
    max_boundaries: int,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add `_is_cut` (whether the row's key is split) and `_slice` (the number of boundaries up to the row).

    Never filter on `_slice`. Spark would inline the steps of the binary search into the filter, and
    each step triples the size of that expression.
    """
    df = _broadcast_join(rows, boundaries, keys).withColumns(
        {"_is_cut": col("_cuts").isNotNull(), "_slice": lit(0)}
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_slice = col("_slice") + (1 << bit)
        reaches_boundary = try_element_at("_cuts", candidate_slice) <= struct(*order_by)
        df = df.withColumn(
            "_slice", when(reaches_boundary, candidate_slice).otherwise(col("_slice"))
        )
    return df.drop("_cuts")


def _broadcast_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left join to a broadcast table with at most one row per slice.

    There are about two slices per shuffle partition, so the broadcast doesn't grow with the data.
    """
    aliases = {key: f"_twin_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(
        broadcast(lookup_df.withColumnsRenamed(aliases)), join_condition, "left"
    ).drop(*aliases.values())
