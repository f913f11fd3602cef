"""Usual daily product prices, used to impute missing prices and score corrupt orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from daybook.functions.numbers import rounded_quartiles
from daybook.operators.filters import filter_without_pushdown
from daybook.operators.joins import lookup_join
from daybook.operators.staging import REQUIRED_COLUMN_REASONS

# With fewer orders than this, the median could itself be an outlier.
MIN_TRUSTED_ORDERS = 3

# Minimum price bucket width, in log2 units. Closer prices count as similar for any product.
MIN_STEP = 0.25

_PRODUCT_DAY_KEYS = ["product_id", "sale_date"]
_VALID_EXCEPT_PRICE = " AND ".join(
    f"{name} IS NOT NULL" for name in REQUIRED_COLUMN_REASONS if name != "unit_price"
)

# Coarse buckets for price relative to the usual price, quantity and discount. There are fewer
# than 90, 130 and 25 respectively, which bounds the size of the combinations table.
_CLASS_EXPRESSIONS = {
    "price": """CASE WHEN unit_price <= 0 THEN -42 + int(sign(unit_price))
                     WHEN coalesce(usual_price, 0) <= 0 THEN 0
                     ELSE int(greatest(-40, least(40, rint(log2(price_ratio) / step)))) END""",
    "qty": "if(qty = 0, 0, int(sign(qty) * (1 + floor(2 * log2(abs(double(qty)))))))",
    "discount": """CASE WHEN discount_pct < 0 THEN -1 WHEN discount_pct > 1 THEN 21
                        ELSE int(rint(20 * double(discount_pct))) END""",
}


def estimate_usual_prices(typed_sales: DataFrame) -> DataFrame:
    """Estimate `usual_price` for each product and day in typed, deduplicated rows.

    Prices change in steps, so the daily median is preferred. A day with too few priced orders
    falls back to the nearest day with enough, then to the median of the product's daily medians.
    The price is null for a product with no valid orders. `step` is the log2 spread of the product's
    typical prices, which is large for a catch-all product id.
    """
    daily_stats = (
        filter_without_pushdown(typed_sales, _VALID_EXCEPT_PRICE)
        .groupBy(*_PRODUCT_DAY_KEYS, "unit_price")
        .agg(F.expr("count(unit_price) AS orders"))
        .groupBy(*_PRODUCT_DAY_KEYS)
        .agg(
            rounded_quartiles("unit_price", "orders").alias("quartiles"),
            F.expr("sum(orders) AS orders"),
        )
        .selectExpr(
            "*", "quartiles[0] AS low", "quartiles[1] AS median", "quartiles[2] AS high"
        )
    )
    trusted_median = (
        f"if(orders >= {MIN_TRUSTED_ORDERS}, struct(sale_date AS day, median), NULL)"
    )
    product_percentile = "percentile({}) OVER (PARTITION BY product_id)".format
    date_window = "PARTITION BY product_id ORDER BY sale_date"
    nearest_trusted = """
        if(earlier IS NULL OR later.day - sale_date < sale_date - earlier.day, later, earlier)"""
    return daily_stats.selectExpr(
        *_PRODUCT_DAY_KEYS,
        f"last({trusted_median}, true) OVER ({date_window}) AS earlier",
        f"last({trusted_median}, true) OVER ({date_window} DESC) AS later",
        f"{product_percentile('median, 0.5')} AS overall",
        f"try_divide({product_percentile('high, 0.75')}, {product_percentile('low, 0.25')}) AS span",
    ).selectExpr(
        *_PRODUCT_DAY_KEYS,
        f"cast(coalesce({nearest_trusted}.median, overall) AS decimal(15,4)) AS usual_price",
        f"greatest(log2(span), {MIN_STEP}D) AS step",
    )


def estimate_missing_prices(
    typed_sales: DataFrame, usual_prices: DataFrame
) -> DataFrame:
    """Impute prices from `estimate_usual_prices` for orders that are missing only a price.

    This estimates the revenue lost to null spikes; it is not used in reported revenue.
    """
    unpriced = typed_sales.filter(f"unit_price IS NULL AND {_VALID_EXCEPT_PRICE}")
    return lookup_join(
        unpriced, usual_prices.dropna(), _PRODUCT_DAY_KEYS, "order_id"
    ).selectExpr(
        "order_id",
        "sale_date",
        "product_id",
        "qty",
        "discount_pct",
        "usual_price AS estimated_price",
        "qty * usual_price * (1 - discount_pct) AS estimated_net",
    )


def score_corrupt_orders(orders: DataFrame, usual_prices: DataFrame) -> DataFrame:
    """Compute each staged order's anomaly score from its price, quantity and discount.

    Each feature gets a rarity score, where 3 means the rarest 0.1%, and `main_reason` names the
    highest. `joint_score` does the same for their combination, whose likelihood blends its count
    among other orders with its expected count under independence. `score` averages the highest
    feature score and `joint_score`, so a rare combination of common values stands out, but an
    impossible value scores higher. An order without a product has no usual price to compare with.
    """
    bucketed = (
        lookup_join(
            orders, usual_prices.dropna(), _PRODUCT_DAY_KEYS, "order_id", "left"
        )
        .selectExpr(
            "*", "try_divide(double(unit_price), double(usual_price)) AS price_ratio"
        )
        .selectExpr(
            "*",
            *[f"{expr} AS {name}_class" for name, expr in _CLASS_EXPRESSIONS.items()],
        )
    )
    class_columns = [f"{name}_class" for name in _CLASS_EXPRESSIONS]
    scores = _score_combinations(bucketed.groupBy(*class_columns).count())
    return bucketed.join(broadcast(scores), class_columns, "left").select(
        "order_id",
        "sale_date",
        "product_id",
        "qty",
        "unit_price",
        "discount_pct",
        "usual_price",
        *[f"{name}_score" for name in _CLASS_EXPRESSIONS],
        "joint_score",
        "score",
        "main_reason",
    )


def _score_combinations(combinations: DataFrame) -> DataFrame:
    def rarity_sql(likelihood: str) -> str:
        return f"log10(total / sum(count) OVER (ORDER BY {likelihood}))"

    independent_probability = " * ".join(
        f"({name}_count / total)" for name in _CLASS_EXPRESSIONS
    )
    score_structs = ", ".join(
        f"struct({name}_score AS score, '{name}' AS name)"
        for name in _CLASS_EXPRESSIONS
    )
    return (
        combinations.selectExpr("*", "sum(count) OVER () AS total")
        .selectExpr(
            "*",
            *[
                f"sum(count) OVER (PARTITION BY {name}_class) AS {name}_count"
                for name in _CLASS_EXPRESSIONS
            ],
        )
        .selectExpr(
            "*",
            *[
                f"{rarity_sql(f'{name}_count')} AS {name}_score"
                for name in _CLASS_EXPRESSIONS
            ],
            f"{rarity_sql(f'count - 1 + sqrt(total * {independent_probability})')} AS joint_score",
        )
        .selectExpr("*", f"greatest({score_structs}) AS rarest")
        .selectExpr(
            "*",
            "(rarest.score + joint_score) / 2 AS score",
            "if(rarest.score > 0, rarest.name, NULL) AS main_reason",
        )
    )
