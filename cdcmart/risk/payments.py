"""Account-level risk checks: duplicate payments, transaction velocity, round trips and dormancy."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    hour,
    inline,
    lit,
    struct,
    when,
)

from cdcmart.functions.money import exceeds_sum_limit, to_cents
from cdcmart.functions.times import (
    DAY,
    HOUR,
    at,
    day_of,
    floor_time,
    seconds_between,
    is_within_interval,
)
from cdcmart.operators.band_join import forward_band_join
from cdcmart.operators.joins import lookup_join
from cdcmart.operators.ordered import (
    running_count,
    running_max,
    nearest_non_null,
    scan,
    running_sum,
)
from cdcmart.schema import COMPLETED, TRANSFER
from cdcmart.storage.scratch import eager_checkpoint

# Sliding-window event types, in tie-breaking order for events with the same timestamp.
_ENTERS, _LEAVES_HOUR, _LEAVES_DAY, _MEASURED = range(4)


def transfers(transactions: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Return transfers between two different accounts that have the given status."""
    accounts_differ = col("account_id") != col("related_account_id")
    return transactions.where(
        (col("txn_type") == TRANSFER) & (col("status") == status) & accounts_differ
    )


def find_suspected_duplicates(
    transactions: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find transactions within `max_gap` of a previous one with the same account, type, amount and receiver."""
    match_cols = ["account_id", "txn_type", "amount", "related_account_id"]
    order_cols = ["transaction_time", "transaction_id"]
    payments = transactions.dropna(
        subset=["account_id", "amount", "transaction_time"]
    ).select(*match_cols, *order_cols)
    time_cols = ["previous.transaction_time", "transaction_time"]
    return (
        scan(
            payments,
            match_cols,
            order_cols,
            before={"previous": nearest_non_null(struct(*order_cols))},
        )
        .where(is_within_interval(*time_cols, max_gap))
        .select(
            "transaction_id",
            col("previous.transaction_id").alias("previous_id"),
            "account_id",
            "amount",
            seconds_between(*time_cols).alias("gap_seconds"),
        )
    )


def compute_velocity(transactions: DataFrame) -> DataFrame:
    """Compute account activity over trailing 1-hour and 24-hour windows for each transaction.

    A sliding window frame would take quadratic time on a high-volume account. Instead, each transaction
    emits an entry event at its timestamp and expiry events one hour and one day later. Any transaction
    in a window either entered earlier on the same calendar day, or entered the previous day and expires
    later on this one. One forward and one backward scan per account and day therefore give all metrics.
    """
    txn_time = col("transaction_time")
    event_type = col("role")
    amount = col("amount")

    def build_event(type_code: int, event_time: Column, value: Column) -> Column:
        return struct(
            lit(type_code).alias("role"),
            event_time.alias("moment"),
            value.cast("double").alias("amount"),
        )

    event_structs = array(
        build_event(_ENTERS, txn_time, amount),
        build_event(_LEAVES_HOUR, txn_time + lit(HOUR), lit(None)),
        build_event(_LEAVES_DAY, txn_time + lit(DAY), amount),
        build_event(_MEASURED, txn_time, lit(None)),
    )
    events = (
        transactions.dropna(subset=["account_id", "transaction_time"])
        .select("account_id", "transaction_id", inline(event_structs))
        .withColumn("day", day_of("moment"))
    )
    entering_amount = when(event_type == _ENTERS, amount)
    expiring_amount = when(event_type == _LEAVES_DAY, amount)
    entered_yesterday = hour("moment") == 0
    running_metrics = scan(
        events,
        ["account_id", "day"],
        ["moment", "role", "transaction_id"],
        before={
            "today_count": running_count(event_type == _ENTERS),
            "today_total": running_sum(to_cents(entering_amount)),
            "today_max": running_max(entering_amount),
            "today_over_an_hour": running_count(
                (event_type == _LEAVES_HOUR) & ~entered_yesterday
            ),
        },
        after={
            "yesterday_count": running_count(event_type == _LEAVES_DAY),
            "yesterday_total": running_sum(to_cents(expiring_amount)),
            "yesterday_max": running_max(expiring_amount),
            "yesterday_in_hour": running_count(
                (event_type == _LEAVES_HOUR) & entered_yesterday
            ),
        },
    )
    return running_metrics.where(event_type == _MEASURED).selectExpr(
        "transaction_id",
        "account_id",
        "moment AS transaction_time",
        "today_count - today_over_an_hour + yesterday_in_hour AS count_1h",
        "today_count + yesterday_count AS count_24h",
        "CAST(today_total + yesterday_total AS DOUBLE) AS amount_24h",
        "greatest(today_max, yesterday_max) AS max_amount_24h",
    )


def find_round_trips(
    transactions: DataFrame, max_gap: timedelta = 2 * DAY, min_return_percent: int = 90
) -> DataFrame:
    """Match each transfer to its earliest return transfer within `max_gap`.

    A return is a later transfer in the opposite direction for `min_return_percent` to 100 percent of the amount.
    """
    valid_transfers = eager_checkpoint(
        transfers(transactions)
        .where("amount > 0 AND transaction_time IS NOT NULL")
        .where(~exceeds_sum_limit("amount"))
        .selectExpr(
            "transaction_id AS id",
            "transaction_time AS time",
            "account_id AS sender",
            "related_account_id AS receiver",
            "amount",
        )
    )
    rounded_amount = to_cents("amount")
    join_keys = ["sender", "receiver", "period"]
    # Time buckets are `max_gap` wide, so a return can only match a transfer in the same or previous bucket.
    time_bucket = floor_time("time", max_gap)
    outbound = valid_transfers.withColumns(
        {
            "period": time_bucket,
            "low": rounded_amount * min_return_percent,
            "high": rounded_amount * 100,
        }
    )
    returns = valid_transfers.withColumns(
        {
            "sender": col("receiver"),
            "receiver": col("sender"),
            "value": rounded_amount * 100,
        }
    )
    returns = returns.withColumn(
        "period", explode(array(time_bucket, time_bucket - lit(max_gap)))
    )
    # Most account pairs transfer in one direction only, so filter them out before the band join.
    outbound = lookup_join(
        outbound, returns.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    returns = lookup_join(
        returns, outbound.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    return (
        forward_band_join(outbound, returns, join_keys)
        .where(is_within_interval("probe.time", "event.time", max_gap))
        .select(
            col("probe.id").alias("transaction_id"),
            col("probe.sender").alias("account_id"),
            col("probe.receiver").alias("related_account_id"),
            "probe.amount",
            col("event.id").alias("return_id"),
            col("event.amount").alias("return_amount"),
            seconds_between("probe.time", "event.time").alias("gap_seconds"),
        )
    )


def dormant(
    accounts: DataFrame,
    transactions: DataFrame,
    as_of: datetime,
    idle: timedelta = 30 * DAY,
) -> DataFrame:
    """Find accounts whose latest completed transaction, sent or received, is earlier than `as_of - idle`.

    Accounts with no activity fall back to `created_at`, and are included if that is also null.
    """
    receiver_id = when(col("txn_type") == TRANSFER, col("related_account_id"))
    latest_activity = (
        transactions.where(col("status") == COMPLETED)
        .select(
            "transaction_time",
            explode(array("account_id", receiver_id)).alias("account_id"),
        )
        .groupBy("account_id")
        .agg(F.max("transaction_time").alias("last_activity"))
    )
    idle_since = coalesce("last_activity", "created_at")
    idle_days = datediff(lit(as_of.date()), day_of(idle_since))
    return (
        accounts.join(latest_activity, "account_id", "left")
        .where(idle_since.isNull() | (idle_since < at(as_of - idle)))
        .select(
            "account_id",
            "customer_id",
            "balance",
            "last_activity",
            idle_days.alias("idle_days"),
        )
    )
