"""Tests for parsing JSON fields, timestamps and monetary amounts."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.functions import try_parse_json

from cdcmart.functions import fields, times
from cdcmart.functions.money import to_cents


def assert_expression_results(spark, input_type, expression, cases):
    """Assert that `expression` maps each key of `cases`, supplied as column `x`, to its expected value."""
    df = spark.createDataFrame([(value,) for value in cases], f"x {input_type}")
    if input_type == "string":
        df = df.withColumn("v", try_parse_json("x"))
    assert dict(df.select("x", expression).collect()) == cases


def test_id_field_accepts_only_integral_numbers_and_digit_strings(spark):
    valid = {
        "12": 12,
        "12.0": 12,
        "1.2e1": 12,
        "-5": -5,
        '"007"': 7,
        str(2**63 - 1): 2**63 - 1,
        "1e18": 10**18,
    }
    invalid = [
        "12.5",
        "1e-30",
        '"12.0"',
        '"-5"',
        '" 7"',
        '"7\\n"',
        '""',
        "true",
        "null",
        "[1]",
        str(2**63),
        "1e19",
    ]
    assert_expression_results(
        spark, "string", fields.id_field("v", "$"), valid | dict.fromkeys(invalid)
    )


def test_money_field_accepts_only_numbers_and_plain_decimal_strings(spark):
    valid = {"12": 12.0, "0.1": 0.1, "1e-7": 1e-7, '"-12.50"': -12.5, '"3"': 3.0}
    invalid = [
        '"1e2"',
        '"NaN"',
        '".5"',
        '"5."',
        '"+5"',
        '"AAAAH/s="',
        "true",
        "null",
        "{}",
    ]
    assert_expression_results(
        spark, "string", fields.money_field("v", "$"), valid | dict.fromkeys(invalid)
    )


def test_text_field_accepts_only_strings(spark):
    cases = {'" a\\u00e9 "': " aé ", '""': "", '"5"': "5"} | dict.fromkeys(
        ["5", "1.5", "true", "null", '["a"]']
    )
    assert_expression_results(spark, "string", fields.text_field("v", "$"), cases)


def test_parse_time_is_strict_and_drops_utc_offset(spark):
    valid = {
        "2026-01-02T03:04:05Z": datetime(2026, 1, 2, 3, 4, 5),
        "2026-01-02T03:04:05.5+02:00": datetime(2026, 1, 2, 3, 4, 5, 500_000),
        "2026-03-08T02:30:00.000001-05:00": datetime(2026, 3, 8, 2, 30, 0, 1),
    }
    invalid = [
        "infinity",
        "2026-01-02T03:04:05",
        "2026-01-02T03:04:05Z\n",
        "2026-01-02T03:04:05.1234567Z",
        "2026-02-29T00:00:00Z",
        "2026-01-02T24:00:00Z",
        "2026-01-02T23:59:60Z",
    ]
    assert_expression_results(
        spark, "string", times.parse_time("x"), valid | dict.fromkeys(invalid)
    )


def test_time_arithmetic_ignores_dst(spark):
    dst_gap_time = datetime(2026, 3, 8, 2, 40, 5, 7)
    time_col = times.at(dst_gap_time)
    result_df = spark.range(1).select(
        times.format_time(time_col),
        times.floor_time(time_col, timedelta(minutes=15)),
        times.seconds_between(times.at(datetime(2026, 3, 8)), time_col),
        times.week_of(time_col),
        times.next_midnight(time_col),
    )
    assert tuple(result_df.first()) == (
        "2026-03-08T02:40:05.000007Z",
        datetime(2026, 3, 8, 2, 30),
        9605.000007,
        date(2026, 3, 2),
        datetime(2026, 3, 9),
    )


def test_from_epoch_millis_returns_null_when_out_of_range(spark):
    cases = {
        1500: datetime(1970, 1, 1, 0, 0, 1, 500_000),
        -1000: datetime(1969, 12, 31, 23, 59, 59),
        2**62: None,
    }
    assert_expression_results(spark, "bigint", times.from_epoch_millis("x"), cases)


def test_to_cents_rounds_decimal_representation_half_away_from_zero(spark):
    cases = {
        1.005: "1.01",
        -2.675: "-2.68",
        0.004: "0.00",
        1e16: "10000000000000000.00",
    }
    assert_expression_results(
        spark,
        "double",
        to_cents("x"),
        {value: Decimal(expected) for value, expected in cases.items()},
    )
