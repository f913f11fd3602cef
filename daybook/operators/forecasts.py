"""Forecasts of regional revenue and file row counts per feed, for anomaly detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, ln

from daybook.functions.filenames import base_name, parse_feed_and_date
from daybook.functions.numbers import rounded_quartiles
from daybook.functions.times import DayRange
from daybook.operators.facts import net_revenue
from daybook.rules import REGIONS
from daybook.runtime import pin

# Half-life of the recency weights. Every observation still contributes to a series' level.
HALF_LIFE_DAYS = 21
LATEST_WEIGHT = 1000

# Approximate time scale of trend damping, which keeps the prediction for any date finite.
DAMPING_DAYS = 180

# A day or file is an outlier if it differs from its expected size by more than this factor.
OUTLIER_FACTOR = 2


def fit_weekly_model(history: DataFrame) -> DataFrame:
    """Fit one row of parameters per `series` for `predict`, given one `value` per series and `day`.

    The model multiplies a per-series level by a weekday factor and a damped trend shared by all
    series. The history includes the same incomplete and corrupt days the model must detect, so
    levels and factors are medians and the trend excludes outliers. Each level uses all of its
    series' days, weighted by recency. Days without a row are treated as missing.
    """
    observed = pin(
        history.selectExpr(
            "series",
            "day",
            "double(value) AS value",
            "percentile(double(value), 0.5) OVER (PARTITION BY series) AS typical",
            "max(day) OVER (PARTITION BY series) AS last_day",
        )
    )
    ratios = observed.filter("typical > 0 AND value > 0").selectExpr(
        "*", "value / typical AS share"
    )
    median_ratio = rounded_quartiles("share", digits=3)[1]
    ratio_by_weekday = dict(
        ratios.groupBy(F.weekday("day")).agg(median_ratio).collect()
    )
    factors = lit([ratio_by_weekday.get(weekday, 1.0) for weekday in range(7)])
    (growth,) = (
        ratios.withColumn("surplus", ln(col("share") / factors[F.weekday("day")]))
        .filter(f"abs(surplus) < ln({OUTLIER_FACTOR})")
        .selectExpr(
            f"coalesce(round(regr_slope(surplus, {_damped_days_sql('day')}), 4), 0)"
        )
        .first()
    )
    shared_params = {"factors": factors, "growth": lit(growth)}
    weight = f"1 + floor({LATEST_WEIGHT} * pow(2, datediff(day, last_day) / {HALF_LIFE_DAYS}))"
    return (
        observed.withColumns(shared_params)
        .groupBy("series", "last_day", *shared_params)
        .agg(
            expr(
                f"percentile(value / {_seasonal_trend_sql('day')}, 0.5, {weight}) AS level"
            )
        )
    )


def predict(date_col: str) -> Column:
    """Return the forecast for a date, using the model columns from `fit_weekly_model`."""
    return expr(f"level * {_seasonal_trend_sql(date_col)}")


def _seasonal_trend_sql(date_col: str) -> str:
    return (
        f"(factors[weekday({date_col})] * exp(growth * {_damped_days_sql(date_col)}))"
    )


def _damped_days_sql(date_col: str) -> str:
    return f"{DAMPING_DAYS} * tanh(datediff({date_col}, last_day) / {DAMPING_DAYS})"


def forecast_region_revenue(
    orders: DataFrame, training: DayRange, horizon: DayRange
) -> DataFrame:
    """Return forecast and actual daily revenue for each known region over the horizon."""
    daily = pin(
        orders.filter(col("region").isin(*REGIONS))
        .groupBy(col("region").alias("series"), col("sale_date").alias("day"))
        .agg(net_revenue().alias("value"))
    )
    return (
        fit_weekly_model(daily.filter(training.covers("day")))
        .withColumn("day", explode(horizon.days()))
        .withColumn("expected", predict("day"))
        .join(daily, ["series", "day"], "left")
        .selectExpr(
            "series AS region",
            "day AS sale_date",
            "value AS actual_revenue",
            "round(expected, 2) AS expected_revenue",
        )
    )


def expected_file_rows(raw: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compare each loadable file's order count with the forecast for its feed and weekday.

    The model is trained only on files in the raw table whose names parse into a feed and date.
    """
    order_counts = (
        raw.select("_source_file", "order_id")
        .distinct()
        .groupBy("_source_file")
        .count()
        .withColumns(parse_feed_and_date("_source_file"))
        .selectExpr("feed AS series", "file_date AS day", "count AS value")
    )
    model = fit_weekly_model(pin(order_counts).dropna()).withColumnRenamed(
        "series", "feed"
    )
    return (
        profiles.filter("loadable")
        .withColumn("filename", base_name("path"))
        .withColumns(parse_feed_and_date("filename"))
        .join(model, "feed")
        .withColumn("expected", predict("file_date"))
        .selectExpr(
            "path",
            "feed",
            "file_date",
            "order_count AS row_count",
            "expected AS expected_rows",
            f"""order_count < expected / {OUTLIER_FACTOR}
                OR order_count > expected * {OUTLIER_FACTOR} AS is_unusual""",
        )
    )
