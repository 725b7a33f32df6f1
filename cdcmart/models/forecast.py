"""A seasonal forecast of hourly transaction counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    explode,
    expr,
    greatest,
    lit,
    sqrt,
    weekday,
    when,
)

from cdcmart.functions.times import DAY, HOUR, at, floor_time, seconds_between
from cdcmart.schema import TRANSACTION_TYPES

WEEK = 7 * DAY

# Pseudocount added to every weekday and hour, to shrink the seasonal factors towards 1 when data is sparse.
_PRIOR_COUNT = 5


def forecast_hourly_counts(
    transactions: DataFrame, start: datetime, weekly_decay: float = 0.7
) -> DataFrame:
    """Return forecast and actual counts per transaction type and hour for the week beginning at `start`.

    All earlier weeks are aligned by hour of week and exponentially weighted by `weekly_decay`.
    The forecast is the type's weighted hourly mean times day-of-week and hour-of-day factors shared
    by all types. After the first aggregation, all work runs on a fixed-size grid.
    """
    hour = col("hour_start")
    txn_time = col("transaction_time")
    weeks_ago = ceil(
        seconds_between(floor_time(txn_time, HOUR), at(start)) / WEEK.total_seconds()
    )
    observed_df = transactions.where(
        col("txn_type").isin(*TRANSACTION_TYPES) & (txn_time < at(start + WEEK))
    ).select("txn_type", floor_time(txn_time, HOUR) + lit(WEEK) * weeks_ago, weeks_ago)
    grid_df = transactions.sparkSession.range(0, WEEK // HOUR, 1, 1).select(
        explode(lit(list(TRANSACTION_TYPES))),
        at(start) + lit(HOUR) * col("id"),
        lit(None),
    )
    weight = when(col("age") > 0, F.pow(weekly_decay, col("age") - 1)).otherwise(0)
    counts_df = (
        observed_df.union(grid_df)
        .toDF("txn_type", "hour_start", "age")
        .groupBy("txn_type", "hour_start")
        .agg(
            expr("count_if(age = 0) AS actual_count"),
            F.sum(weight).alias("known"),
            F.max("age").alias("age"),
        )
    )
    weekday_window = Window.partitionBy(weekday(hour))
    hour_window = Window.partitionBy(F.hour(hour))
    history_weeks = greatest(F.max("age").over(Window.partitionBy("txn_type")), lit(1))
    total_weight = (1 - F.pow(weekly_decay, history_weeks)) / (1 - weekly_decay)
    totals_df = counts_df.withColumns(
        {
            "level": avg("known").over(Window.partitionBy("txn_type")) / total_weight,
            "on_weekday": F.sum("known").over(weekday_window) + _PRIOR_COUNT,
            "at_hour": F.sum("known").over(hour_window) + _PRIOR_COUNT,
        }
    )

    def seasonal_factor(total_col: str) -> Column:
        return col(total_col) / avg(total_col).over(Window.partitionBy("txn_type"))

    forecast = col("level") * seasonal_factor("on_weekday") * seasonal_factor("at_hour")
    return totals_df.select(
        "txn_type", hour, "actual_count", forecast.alias("forecast_count")
    )


def compute_forecast_rmse(forecast_df: DataFrame) -> dict[str, float]:
    """Return the root mean squared error per transaction type."""
    rmse = sqrt(avg(F.pow(col("actual_count") - col("forecast_count"), 2)))
    return dict(forecast_df.groupBy("txn_type").agg(rmse).collect())
