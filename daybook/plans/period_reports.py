"""Reports over a date range. Each reads only the days it needs, from the marts where possible."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame

from daybook.functions.times import DayRange, sold_on
from daybook.operators import facts, forecasts, history, pricing, reports, sketches
from daybook.operators.staging import cast_sales
from daybook.plans import raw_table
from daybook.plans.models import with_marts
from daybook.schema import DAILY_REVENUE, DAILY_SALES_TOTALS, PRODUCT_HISTORY
from daybook.sources.warehouse import Snapshot, Warehouse

TRAINING_WINDOW = timedelta(weeks=8)


@dataclass(frozen=True)
class Period:
    """A range of sale dates within a warehouse snapshot."""

    version: Snapshot
    days: DayRange

    @property
    def orders(self) -> DataFrame:
        return raw_table.staged_orders(self.version, sold_on(self.days))

    @property
    def totals(self) -> DataFrame:
        return self.version.read(DAILY_SALES_TOTALS).filter(
            self.days.covers("sale_date")
        )


def _corrupt_orders(period: Period) -> DataFrame:
    return pricing.score_corrupt_orders(
        period.orders, pricing.estimate_usual_prices(period.orders)
    )


def _missing_prices(period: Period) -> DataFrame:
    typed_orders = cast_sales(
        raw_table.stored_orders(period.version, sold_on(period.days))
    )
    return pricing.estimate_missing_prices(
        typed_orders, pricing.estimate_usual_prices(typed_orders)
    )


def _period_over_period(period: Period) -> DataFrame:
    return reports.period_over_period(period.version.read(DAILY_REVENUE), period.days)


def _prices_as_of(period: Period) -> DataFrame:
    return history.price_as_of_join(period.orders, period.version.read(PRODUCT_HISTORY))


def _revenue_forecast(period: Period) -> DataFrame:
    start = period.days.first
    training_days = DayRange(start - TRAINING_WINDOW, start - timedelta(days=1))
    orders = replace(
        period, days=DayRange(training_days.first, period.days.last)
    ).orders
    return forecasts.forecast_region_revenue(orders, training_days, period.days)


REPORTS: dict[str, Callable[[Period], DataFrame]] = {
    "categories": lambda period: reports.category_mix(
        facts.roll_up_products(period.totals)
    ),
    "corrupt_orders": _corrupt_orders,
    "daily_quantiles": lambda period: sketches.approx_daily_quantiles(period.orders),
    "headline_kpis": lambda period: reports.headline_kpis(period.orders),
    "missing_prices": _missing_prices,
    "period_over_period": _period_over_period,
    "prices_as_of": _prices_as_of,
    "products": lambda period: reports.product_ranking(
        facts.roll_up_products(period.totals)
    ),
    "regions": lambda period: reports.region_performance(
        facts.roll_up_regions(period.totals)
    ),
    "return_rates": lambda period: facts.product_return_rate(period.orders),
    "revenue_forecast": _revenue_forecast,
    "unique_customers": lambda period: sketches.approx_unique_customers(period.orders),
}


def run_report(warehouse: Warehouse, name: str, days: DayRange) -> DataFrame:
    """Run one of the `REPORTS` on the latest snapshot without modifying the warehouse."""
    return REPORTS[name](Period(with_marts(warehouse), days))
