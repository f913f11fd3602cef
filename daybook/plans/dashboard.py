"""Finance dashboard, with all metrics read from a single committed warehouse snapshot."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.times import DayRange
from daybook.operators import quality_log, reports
from daybook.plans.models import with_marts
from daybook.runtime import run_concurrently
from daybook.schema import (
    DAILY_REVENUE,
    DQ_FINDINGS,
    PRODUCT_RETURNS,
    PRODUCT_SUMMARY,
    REGION_SUMMARY,
)
from daybook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dashboard:
    """A snapshot of the data marts and data quality log, isolated from concurrent loads."""

    daily: DataFrame
    products: DataFrame
    returns: DataFrame
    regions: DataFrame
    log: DataFrame

    def panels(self) -> DataFrame:
        """Return card and chart data as rows of `panel`, `position`, `label` and `value`."""
        regions, categories = run_concurrently(
            self.daily.sparkSession,
            lambda: reports.region_ranking(self.regions),
            lambda: reports.category_mix(self.products),
        )
        # The daily fact table has one row per day, so an unpartitioned window is safe.
        daily_series = self.daily.selectExpr(
            "*", "row_number() OVER (ORDER BY sale_date) AS position"
        )
        panels = [
            _build_card_rows("kpi", reports.daily_totals(self.daily)),
            _build_chart_rows("daily", daily_series, "sale_date", "net_revenue"),
            _build_chart_rows("region", regions, "region", "net_revenue"),
            _build_chart_rows(
                "product",
                reports.top_products(self.products),
                "product_name",
                "net_revenue",
            ),
            _build_chart_rows("category", categories, "category", "revenue"),
            _build_card_rows("quality", quality_log.status_counts(self.log)),
        ]
        return reduce(DataFrame.unionByName, panels)

    def detail_tables(self, date_range: DayRange) -> dict[str, DataFrame]:
        """Return the detail tables keyed by name. Periods are compared within `date_range`."""
        return {
            "daily_revenue": reports.daily_revenue_series(self.daily),
            "period_comparison": self.period_comparison(date_range),
            "product_ranking": reports.product_ranking(self.products),
            "return_rates": self.return_rates(),
            "dq_status_panel": quality_log.status_panel(self.log),
        }

    def period_comparison(self, date_range: DayRange) -> DataFrame:
        """Return period-over-period revenue by day, week and month, numbered within each grain."""
        position_expr = (
            "row_number() OVER (PARTITION BY grain ORDER BY period_start) AS position"
        )
        periods = reports.period_over_period(self.daily, date_range)
        return periods.selectExpr("*", position_expr).orderBy("grain", "position")

    def return_rates(self) -> DataFrame:
        return reports.return_ranking(self.returns)


def open_dashboard(spark: SparkSession, warehouse_path: str) -> Dashboard:
    """Build a dashboard from the latest warehouse snapshot without modifying the warehouse."""
    snapshot = with_marts(Warehouse(spark, warehouse_path))
    tables = (
        DAILY_REVENUE,
        PRODUCT_SUMMARY,
        PRODUCT_RETURNS,
        REGION_SUMMARY,
        DQ_FINDINGS,
    )
    return Dashboard(*map(snapshot.read, tables))


def _build_chart_rows(
    panel: str, df: DataFrame, label_col: str, value_col: str
) -> DataFrame:
    return df.selectExpr(
        f"'{panel}' AS panel",
        "position",
        f"string({label_col}) AS label",
        f"double({value_col}) AS value",
    )


def _build_card_rows(panel: str, metrics: DataFrame) -> DataFrame:
    cards = [
        f"{position}, '{name}', double({name})"
        for position, name in enumerate(metrics.columns, 1)
    ]
    return metrics.selectExpr(
        f"'{panel}' AS panel",
        f"stack({len(cards)}, {', '.join(cards)}) AS (position, label, value)",
    )
