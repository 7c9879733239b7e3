"""Tests for the money, text and time column expressions."""

import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.functions import money, text, times
from larder.sources.literals import create_literal_df
from tests.support import collect_rows


def evaluate(spark, expression, values, data_type):
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(expression))]


@pytest.mark.parametrize("decimal_type", [money.PRICE_TYPE, money.DISCOUNT_TYPE])
def test_fast_float_rounding_matches_decimal_cast(spark, decimal_type):
    rng = random.Random(3)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-4, 9) for _ in range(5000)]
    values += [eighths / 8 for eighths in range(-40, 40)] + [
        half_cents / 200 for half_cents in range(-400, 400)
    ]
    values += [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        99.995,
        99_999_992.0,
        1e8,
        9e16,
        3e38,
    ]
    actual = evaluate(
        spark, money.round_float_to_decimal("value", decimal_type), values, "float"
    )
    assert actual == evaluate(
        spark, money.round_to_decimal("value", decimal_type), values, "float"
    )


def test_rounds_half_away_from_zero_and_returns_null_for_overflow_or_nan(spark):
    results = evaluate(
        spark,
        money.round_to_decimal("value", money.PRICE_TYPE),
        [0.125, -0.125, 1e8, math.nan],
        "double",
    )
    assert results == [Decimal("0.13"), Decimal("-0.13"), None, None]


def test_mean_price_avoids_double_rounding(spark):
    mean_just_below_midpoint = money.mean_price(F.col("value"), F.lit(2_000_000_001))
    assert evaluate(
        spark, mean_just_below_midpoint, [Decimal(1000)], "decimal(38,2)"
    ) == [Decimal("0.000000")]


def test_whitespace_functions_handle_unicode_spaces(spark):
    padded = ["　\t a   b \n"]
    assert evaluate(spark, text.strip_whitespace("value"), padded, "string") == [
        "a   b"
    ]
    assert evaluate(spark, text.normalize_whitespace("value"), padded, "string") == [
        "a b"
    ]


def test_case_folding_does_not_depend_on_position(spark):
    assert evaluate(
        spark, text.fold_case("value"), ["ΟΔΟΣ", "οδος", "İÉ"], "string"
    ) == ["οδοσ", "οδοσ", "ié"]


@pytest.mark.parametrize(
    "original",
    ["", "it's", 'a "b"', "back\\slash\\", "${spark.app.name}", "売上\n\\u0041%_"],
)
def test_sql_string_literal_round_trips(spark, original):
    assert spark.sql(f"SELECT {text.sql_text(original)}").first()[0] == original


def test_truncates_to_utc_date_and_minute_including_before_epoch(spark):
    timestamps = [
        datetime(2025, 6, 29, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 30, tzinfo=UTC),
    ]
    assert evaluate(spark, times.utc_date("value"), timestamps, "timestamp") == [
        date(2025, 6, 29),
        date(1969, 12, 31),
    ]
    expected_minutes = [datetime(2025, 6, 29, 23, 59), datetime(1969, 12, 31, 23, 59)]
    assert (
        evaluate(spark, times.utc_minute("value"), timestamps, "timestamp")
        == expected_minutes
    )


def test_parse_utc_accepts_only_complete_valid_timestamps(spark):
    assert evaluate(
        spark, times.parse_utc("value"), ["2025-06-30T09:15:02.120"], "string"
    ) == [datetime(2025, 6, 30, 9, 15, 2, 120000)]
    invalid = [
        "2025-06-31T09:15:02.120",
        "2025-06-30T24:00:00.000",
        "0000-01-01T00:00:00.000",
        "12:00:00",
        "2025",
        "",
    ]
    assert evaluate(spark, times.parse_utc("value"), invalid, "string") == [None] * len(
        invalid
    )
