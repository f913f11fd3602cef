"""Test money, time and filename expressions against exact arithmetic and hand-written cases."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from daybook.functions import filenames, money
from daybook.functions.literals import sql_list
from daybook.functions.times import DayRange, parse_order_time
from daybook.operators.staging import cast_sales
from tests.builders import make_raw_df, sale
from tests.compare import rows


def evaluate_expressions(spark, texts, *expressions) -> dict:
    """Evaluate expressions on the `text` column and return the results keyed by input text."""
    df = spark.sql(f"SELECT explode(array({sql_list(texts)})) AS text")
    return {
        text: tuple(values) for text, *values in rows(df.select("text", *expressions))
    }


def round_half_up(value: Decimal, scale: int) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)


def test_price_rounding_uses_decimal_not_binary_representation(spark):
    rng = random.Random(4)
    halfway_values = [
        f"{rng.choice('+-')}{rng.randrange(10**digits)}.{rng.randrange(10_000):04d}5"
        for digits in range(1, 10)
        for _ in range(200)
    ]
    typed = cast_sales(
        make_raw_df(spark, [sale(1, unit_price=float(text)) for text in halfway_values])
    )
    prices = [price for _, price in rows(typed, "row_id", "unit_price")]
    assert prices == [round_half_up(Decimal(text), 4) for text in halfway_values]


def test_rounded_mean_avoids_double_rounding_near_half_cent(spark):
    with localcontext(prec=60):
        cases = [
            (sign * (count * Decimal("19.995") + Decimal(offset).scaleb(-8)), count)
            for count in (1, 3, 7_000_001, 10**12)
            for offset in (-1, 0, 1)
            for sign in (1, -1)
        ]
        expected = sorted(
            (total, count, round_half_up(total / count, 2)) for total, count in cases
        )
    sums = spark.createDataFrame(cases, "total decimal(38,8), orders bigint")
    assert (
        rows(sums.withColumn("mean", money.rounded_mean("total", "orders"))) == expected
    )


def test_parse_order_time_preserves_wall_clock_time(spark):
    expected = {
        "2025-03-01": datetime(2025, 3, 1),
        " 2025-03-01 07:05 ": datetime(2025, 3, 1, 7, 5),
        "2025-03-01T23:30:00-05:00": datetime(2025, 3, 1, 23, 30),
        "2025-03-01T23:59:59.9999999Z": datetime(2025, 3, 1, 23, 59, 59, 999_999),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        **dict.fromkeys(
            ["2025", "2025-3-1", "2025-02-29", "2025-03-01T24:00:00", "today"]
        ),
    }
    actual = evaluate_expressions(spark, expected, parse_order_time("text"))
    assert actual == {text: (time,) for text, time in expected.items()}


def test_parses_feed_and_date_only_from_valid_filenames(spark):
    malformed = [
        "_2025-03-01.csv",
        "a_b_2025-03-01.csv",
        "a_2025-02-30.csv",
        "a_2025-03-01 2.csv",
    ]
    expected = {
        "it's\\here_2025-03-01.csv": ("it's\\here", date(2025, 3, 1)),
        **dict.fromkeys(malformed, (None, None)),
    }
    assert (
        evaluate_expressions(
            spark, expected, *filenames.parse_feed_and_date("text").values()
        )
        == expected
    )


def test_month_to_date_range_on_first_day_covers_previous_month():
    march = DayRange(date(2025, 3, 1), date(2025, 3, 31))
    assert DayRange.month_so_far(datetime(2025, 4, 1, 2)) == march
    april_first_in_utc = datetime(2025, 4, 2, 8, tzinfo=timezone(timedelta(hours=9)))
    assert DayRange.month_so_far(april_first_in_utc) == march
    with pytest.raises(ValueError, match="before its start"):
        DayRange(march.last, march.first)
