"""Test sketches against exact results and fitted models against held-out data."""

from __future__ import annotations

import bisect
import math
import random
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, when

from daybook.functions.times import DayRange
from daybook.operators import drift, forecasts, outliers, pricing
from daybook.operators.dedup import dedup_across_files
from daybook.operators.staging import cast_sales
from daybook.queries import estimates
from daybook.queries.catalog import all_queries
from daybook.queries.common import raw_sales, staged_orders
from tests.builders import (
    make_csv,
    landing,
    order_id,
    make_raw_df,
    sale,
    make_staged_df,
)
from tests.compare import rows

ESTIMATE_QUERY_NAMES = [
    name
    for name, query in all_queries().items()
    if query.__module__ == estimates.__name__
]


def group_by_key(pairs) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@pytest.fixture(params=["larger_export", "awkward_export"])
def export(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", ESTIMATE_QUERY_NAMES)
def test_empty_input_returns_no_estimates(spark, empty_export, name):
    assert all_queries()[name](spark, empty_export).collect() == []


@pytest.mark.parametrize(
    "name", [name for name in ESTIMATE_QUERY_NAMES if not name.startswith("approx")]
)
def test_edge_case_estimates_are_finite_and_deterministic(spark, awkward_export, name):
    result = rows(all_queries()[name](spark, awkward_export))
    assert result
    assert all(
        math.isfinite(value)
        for row in result
        for value in row
        if isinstance(value, float)
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        assert rows(all_queries()[name](spark, awkward_export)) == result
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_approx_unique_customers_is_within_five_percent(spark, larger_export):
    def get_periods(day: date) -> list[tuple]:
        monday = day - timedelta(days=day.weekday())
        return [
            ("day", day),
            ("week", monday),
            ("month", day.replace(day=1)),
            ("all", None),
        ]

    sales = rows(staged_orders(spark, larger_export), "sale_date", "customer_id")
    exact = group_by_key(
        (period, customer) for day, customer in sales for period in get_periods(day)
    )
    actual = rows(estimates.approx_unique_customers(spark, larger_export))
    assert {(grain, start) for grain, start, _, _ in actual} == set(exact)
    for grain, start, order_count, estimate in actual:
        customer_count = len(set(exact[grain, start]) - {None})
        assert order_count == len(exact[grain, start])
        assert abs(estimate - customer_count) <= max(2, 0.05 * customer_count)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, export):
    measures = ("net", "unit_price", "discount_pct")
    orders = rows(staged_orders(spark, export), "sale_date", *measures)
    exact = group_by_key(
        ((day, name), float(value))
        for day, *values in orders
        for name, value in zip(measures, values)
    )
    actual = rows(estimates.approx_daily_quantiles(spark, export))
    assert len(actual) == 4 * len(exact)
    for day, measure, percentile, count, value in actual:
        values = sorted(exact[day, measure])
        min_rank = bisect.bisect_left(values, value) + 1
        max_rank = bisect.bisect_right(values, value)
        target_rank = count * percentile / 100
        tolerance = 0.005 * count + 1
        assert count == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def find_reference_outliers(orders: list[tuple]) -> list[tuple]:
    """Find price outliers per product by iterative sigma clipping, using exact fractions."""
    removed = []
    for product, remaining in group_by_key(
        (p, (Fraction(price), oid)) for oid, p, price in orders
    ).items():
        clipped, round_no = [], 0
        while product is not None:
            round_no += 1
            mean = sum(price for price, _ in remaining) / len(remaining)
            threshold = (
                Fraction(7, 2) ** 2
                * sum((price - mean) ** 2 for price, _ in remaining)
                / len(remaining)
            )
            inliers = [
                (price, oid)
                for price, oid in remaining
                if (price - mean) ** 2 <= threshold
            ]
            if len(inliers) == len(remaining):
                break
            clipped += [(oid, round_no) for _, oid in set(remaining) - set(inliers)]
            remaining = inliers
        removed += [
            (oid, iteration, pytest.approx(float(mean)))
            for oid, iteration in sorted(clipped)
        ]
    return sorted(removed, key=lambda row: row[0])


def test_outliers_match_reference_sigma_clipping(spark, export):
    orders = rows(staged_orders(spark, export), "order_id", "product_id", "unit_price")
    actual = rows(
        estimates.price_outliers(spark, export), "order_id", "round_no", "usual_price"
    )
    assert actual == find_reference_outliers(orders)


@pytest.mark.parametrize("tail", [2, 500])
def test_detects_outliers_requiring_many_clipping_iterations(spark, tail):
    prices = [10 + cents / 100 for cents in range(60)] + [
        (-8.0) ** power for power in range(2, 10)
    ]
    orders = make_staged_df(
        spark, [sale(n, unit_price=price) for n, price in enumerate(prices)]
    )
    expected = find_reference_outliers(
        rows(orders, "order_id", "product_id", "unit_price")
    )
    assert max(round_no for _, round_no, _ in expected) >= 7
    actual = outliers.price_outliers(orders, tail=tail)
    assert rows(actual, "order_id", "round_no", "usual_price") == expected


def test_imputation_recovers_held_out_prices(spark, larger_export):
    typed = cast_sales(dedup_across_files(raw_sales(spark, larger_export)))
    is_held_out = expr("pmod(xxhash64(order_id), 10) = 0")
    true_prices = dict(
        rows(
            typed.filter(is_held_out).dropna(subset="unit_price"),
            "order_id",
            "unit_price",
        )
    )
    masked = typed.withColumn("unit_price", when(~is_held_out, col("unit_price")))
    imputed = pricing.estimate_missing_prices(
        masked, pricing.estimate_usual_prices(masked)
    )
    within_tolerance = [
        abs(estimate - true_prices[oid]) <= abs(true_prices[oid]) / 10
        for oid, estimate in rows(imputed, "order_id", "estimated_price")
        if oid in true_prices
    ]
    assert len(within_tolerance) > 0.95 * len(true_prices)
    assert fmean(within_tolerance) > 0.95


def test_imputation_falls_back_to_nearest_day_with_prices(spark):
    sales = [sale(n, order_timestamp="2025-03-01", unit_price=5.0) for n in range(3)]
    sales += [
        sale(n, order_timestamp="2025-03-09", unit_price=8.0) for n in range(3, 6)
    ]
    sales += [
        sale(6, order_timestamp="2025-03-08", unit_price=None, qty=2, discount_pct=0.5)
    ]
    sales += [sale(7, product_id="P999", unit_price=None)]
    typed = cast_sales(make_raw_df(spark, sales))
    imputed = pricing.estimate_missing_prices(
        typed, pricing.estimate_usual_prices(typed)
    )
    assert rows(imputed, "order_id", "estimated_price", "estimated_net") == [
        (order_id(6), 8, 8)
    ]


def test_corrupted_orders_get_the_highest_scores(spark):
    rng = random.Random(2)
    sales = [
        sale(
            i,
            product_id=f"P00{i % 4}",
            unit_price=round(10 ** (i % 4) * rng.uniform(0.98, 1.02), 2),
            **rng.choice(
                [{"qty": rng.randint(1, 3)}, {"qty": 40, "discount_pct": 0.3}]
            ),
        )
        for i in range(3_000)
    ]
    # Deliberately corrupt some orders; the last combines two common values that never co-occur.
    corruptions = [{"unit_price": 100.0}, {"qty": -500}, {"discount_pct": 15.0}]
    corruptions.append({"qty": 40, "discount_pct": 0.0})
    for order, overrides in zip(sales, corruptions):
        order.update(overrides)
    orders = make_staged_df(spark, sales)
    scores = pricing.score_corrupt_orders(orders, pricing.estimate_usual_prices(orders))
    assert scores.count() == len(sales)
    top_scored = rows(
        scores.orderBy(desc("score")).limit(len(corruptions)), "order_id", "main_reason"
    )
    assert [oid for oid, _ in top_scored] == [
        order_id(i) for i in range(len(corruptions))
    ]
    assert [reason for _, reason in top_scored[:3]] == ["price", "qty", "discount"]


def test_top_one_percent_of_scores_includes_all_contract_violations(
    spark, larger_export
):
    violation_expr = (
        "qty > 100 OR unit_price NOT BETWEEN 0.01 AND 10000 OR discount_pct > 1"
    )
    scores = estimates.score_corrupt_orders(spark, larger_export)
    ranked_flags = [
        flag for _, flag in reversed(rows(scores.selectExpr("score", violation_expr)))
    ]
    assert sum(ranked_flags[: len(ranked_flags) // 100]) == sum(ranked_flags) > 0


def test_revenue_forecast_outperforms_training_mean(spark, larger_export):
    orders = staged_orders(spark, larger_export).filter(
        estimates.TRAINING_DAYS.covers("sale_date")
    )
    totals = orders.groupBy("region", "sale_date").agg(F.sum("net").alias("net"))
    daily_revenue = rows(totals, "region", "net")
    means = {
        region: fmean(amounts)
        for region, amounts in group_by_key(daily_revenue).items()
    }
    forecast = rows(estimates.forecast_region_revenue(spark, larger_export).dropna())
    error = fmean(abs(actual - predicted) for _, _, actual, predicted in forecast)
    assert error < fmean(
        abs(actual - means[region]) for region, _, actual, _ in forecast
    )


def test_forecast_ignores_gaps_spikes_and_orders_after_training_period(spark):
    def get_baseline_revenue(day: date) -> float:
        return 300.0 if day.weekday() == 5 else 100.0

    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(42)]
    prices = {day: get_baseline_revenue(day) for day in days[:35] if day != days[9]} | {
        days[20]: 9_000.0
    }
    prices |= dict.fromkeys(days[35:41], 7.0)
    sales = [
        sale(day.toordinal(), order_timestamp=str(day), unit_price=prices[day])
        for day in prices
    ]
    training = DayRange(days[0], days[34])
    horizon = DayRange(days[35], days[41])
    forecast = forecasts.forecast_region_revenue(
        make_staged_df(spark, sales), training, horizon
    )
    assert rows(forecast) == [
        ("North", day, prices.get(day), get_baseline_revenue(day)) for day in days[35:]
    ]


def test_forecast_tracks_steady_growth(spark):
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(56)]
    sales = [
        sale(i, order_timestamp=str(day), unit_price=100 * 1.005**i)
        for i, day in enumerate(days)
    ]
    training = DayRange(days[0], days[41])
    horizon = DayRange(days[42], days[-1])
    forecast = forecasts.forecast_region_revenue(
        make_staged_df(spark, sales), training, horizon
    )
    actual, predicted = zip(*rows(forecast, "actual_revenue", "expected_revenue"))
    assert predicted == pytest.approx([float(amount) for amount in actual], rel=0.025)


def test_earliest_training_days_affect_fitted_level(spark):
    history = spark.range(45).selectExpr(
        "stack(2, 'low start', -20, 'high start', 20) AS (series, start)",
        "date_add(DATE'2025-01-01', int(id)) AS day",
        "id",
    )
    history = history.selectExpr(
        "series", "day", "100 + id % 5 + if(id < 17, start, 0) AS value"
    )
    levels = dict(rows(forecasts.fit_weekly_model(history), "series", "level"))
    assert levels["low start"] < levels["high start"]


def test_file_row_count_forecast_outperforms_feed_mean(spark, larger_export):
    training = raw_sales(spark, larger_export).filter(
        r"_source_file RLIKE r'_[\d-]{10}\.csv$'"
    )
    counts = rows(training.groupBy("_source_file").agg(count_distinct("order_id")))
    means = {
        feed: fmean(n)
        for feed, n in group_by_key((f.split("_")[0], n) for f, n in counts).items()
    }
    columns = ("feed", "row_count", "expected_rows", "is_unusual")
    forecast = rows(estimates.expected_file_rows(spark, larger_export), *columns)
    assert all(
        is_unusual != (estimate / 2 <= count <= estimate * 2)
        for _, count, estimate, is_unusual in forecast
    )
    error = median(abs(count - estimate) for _, count, estimate, _ in forecast)
    assert error < median(abs(count - means[feed]) for feed, count, _, _ in forecast)


def test_matches_schema_with_renamed_reordered_added_and_dropped_columns(
    spark, sample_export
):
    raw = raw_sales(spark, sample_export)
    holdout = raw.filter("row_id % 5 = 0 AND product_name NOT RLIKE '[,\"]'").dropna()
    mapping = {
        "c1": "unit_price",
        "c2": "customer_id",
        "c3": "region",
        "c4": "qty",
        "c5": "order_timestamp",
        "c6": "discount_pct",
        "c7": "product_name",
        "c8": "order_id",
    }
    lines = [
        ",".join([*map(str, values), "web"])
        for values in rows(holdout, *mapping.values())
    ]
    files = {"a.csv": make_csv(*lines, header=",".join([*mapping, "channel"]))}
    column_profiles = drift.learn_column_shapes(raw.filter("row_id % 5 <> 0"))
    proposals = drift.match_drifted_columns(landing(spark, files), column_profiles)
    assert dict(rows(proposals, "source_name", "proposed_column")) == {
        **mapping,
        "channel": None,
    }
