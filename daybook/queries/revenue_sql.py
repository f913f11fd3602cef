"""DuckDB SQL equivalents of the queries in `daybook.queries.revenue`."""

from daybook.queries.common_sql import (
    DAILY_COLUMNS,
    FACT_CTES,
    STAGED_CTES,
    daily,
    mean,
)

_TYPED_COLUMNS = """order_id, sold_at AS order_timestamp, customer_id, product_id, product_name,
    category, qty, price::DOUBLE AS unit_price, discount::DOUBLE AS discount_pct, region,
    _source_file, _loaded_at"""

_PRODUCT_COLUMNS = """product_id, product_name, category, order_count, total_units_sold,
    net_revenue::DOUBLE AS net_revenue, avg_unit_price::DOUBLE AS avg_unit_price,
    avg_discount_pct::DOUBLE AS avg_discount_pct"""

_PRODUCT_TIEBREAKERS = (
    "product_id NULLS LAST, product_name NULLS LAST, category NULLS LAST"
)

_REPORT_CTES = f"""{FACT_CTES},
ranked_products AS (
    SELECT *,
           row_number() OVER (ORDER BY net_revenue DESC, {_PRODUCT_TIEBREAKERS})::INTEGER
               AS revenue_position,
           row_number() OVER (ORDER BY total_units_sold DESC, {_PRODUCT_TIEBREAKERS})::INTEGER
               AS units_position
    FROM products),
ranked_regions AS (
    SELECT *, row_number() OVER (ORDER BY net_revenue DESC, region NULLS LAST)::INTEGER AS position
    FROM regions),
categories AS (
    SELECT category, sum(net_revenue) AS revenue, sum(total_units_sold)::BIGINT AS units,
           row_number() OVER (ORDER BY sum(net_revenue) DESC, category NULLS LAST)::INTEGER
               AS position
    FROM products GROUP BY category),
totals AS (
    SELECT coalesce(sum(net_revenue), 0)::DOUBLE AS total_revenue,
           coalesce(sum(order_count), 0)::BIGINT AS total_orders,
           coalesce(sum(unique_customers), 0)::BIGINT AS total_customers,
           {mean("sum(daily.avg_order_value)")}::DOUBLE AS avg_order_value
    FROM daily)"""

DEDUP_ACROSS_FILES = (
    f"WITH {STAGED_CTES} SELECT * EXCLUDE (wins, kept_row_id) FROM copies WHERE wins"
)

CAST_SALES = f"WITH {STAGED_CTES} SELECT row_id, {_TYPED_COLUMNS} FROM priced"

STAGE_SALES = f"""WITH {STAGED_CTES}
SELECT {_TYPED_COLUMNS}, gross::DOUBLE AS gross, net::DOUBLE AS net FROM staged"""

LINE_REVENUE = f"""WITH {STAGED_CTES}
SELECT order_id, sale_date, gross::DOUBLE AS gross, (gross * discount)::DOUBLE AS discount,
       net::DOUBLE AS net
FROM staged"""

DAILY_REVENUE = f"WITH {FACT_CTES} SELECT {DAILY_COLUMNS} FROM daily"

DAILY_REVENUE_SERIES = f"{DAILY_REVENUE} ORDER BY sale_date"

REVENUE_FOR_DAY = f"""WITH {FACT_CTES}
SELECT sale_date, net_revenue::DOUBLE AS net_revenue FROM daily WHERE sale_date = '2025-02-17'"""

PERIOD_OVER_PERIOD = f"""WITH {FACT_CTES},
calendar AS (
    SELECT DATE '2025-01-01' + i::INTEGER AS sale_date, unnest(['day', 'week', 'month']) AS grain
    FROM range(59) days(i)),
periods AS (
    SELECT grain, date_trunc(grain, sale_date)::DATE AS period_start, sum(net_revenue) AS revenue,
           lag(sum(net_revenue)) OVER (PARTITION BY grain ORDER BY period_start) AS previous
    FROM calendar LEFT JOIN daily USING (sale_date) GROUP BY grain, period_start)
SELECT grain, period_start, revenue::DOUBLE AS net_revenue, previous::DOUBLE AS previous_revenue,
       (revenue - previous)::DOUBLE AS delta,
       100 * (revenue - previous)::DOUBLE / nullif(previous, 0)::DOUBLE AS pct_change,
       revenue IS NULL AS is_gap
FROM periods"""

HEADLINE_KPIS = f"""WITH {_REPORT_CTES}
SELECT *, (SELECT count(DISTINCT customer_id) FROM staged) AS distinct_customers,
       (SELECT {mean("sum(net)")}::DOUBLE FROM staged) AS weighted_order_value
FROM totals"""

PRODUCT_SUMMARY = f"WITH {FACT_CTES} SELECT {_PRODUCT_COLUMNS} FROM products"

TOP_PRODUCTS = f"""WITH {_REPORT_CTES}
SELECT revenue_position AS position, product_id, product_name, net_revenue::DOUBLE AS net_revenue,
       total_units_sold, avg_discount_pct::DOUBLE AS avg_discount_pct
FROM ranked_products WHERE revenue_position <= 12"""

PRODUCT_RANKING = f"""WITH {_REPORT_CTES}
SELECT {_PRODUCT_COLUMNS}, revenue_position, units_position FROM ranked_products"""

PRODUCT_RETURN_RATE = f"""WITH {STAGED_CTES}
SELECT product_id, count(*) AS order_count, count(*) FILTER (qty < 0) AS return_orders,
       coalesce(sum(qty) FILTER (qty > 0), 0)::BIGINT AS units_sold,
       coalesce(-sum(qty) FILTER (qty < 0), 0)::BIGINT AS units_returned,
       round(coalesce(-sum(net) FILTER (qty < 0), 0), 2)::DOUBLE AS refunded,
       units_returned / nullif(units_sold, 0) AS return_rate
FROM staged GROUP BY product_id"""

CATEGORY_MIX = f"""WITH {_REPORT_CTES}
SELECT category, revenue::DOUBLE AS revenue, units,
       revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS revenue_share, position
FROM categories"""

REGION_SUMMARY = f"""WITH {FACT_CTES}
SELECT region, order_count, net_revenue::DOUBLE AS net_revenue FROM regions"""

REGION_RANKING = f"""WITH {_REPORT_CTES}
SELECT region, order_count, net_revenue::DOUBLE AS net_revenue, position FROM ranked_regions"""

REGION_PERFORMANCE = f"""WITH {_REPORT_CTES},
agreed AS (SELECT * FROM regions WHERE region IN ('North', 'South', 'East', 'West'))
SELECT *, CASE WHEN vs_mean > 0 THEN 'over' WHEN vs_mean < 0 THEN 'under'
               WHEN vs_mean = 0 THEN 'even' END AS performance
FROM (SELECT region, order_count, net_revenue::DOUBLE AS net_revenue, position,
             net_revenue::DOUBLE / nullif(sum(net_revenue) OVER (), 0)::DOUBLE AS share,
             (SELECT sum(r.net_revenue - a.net_revenue)::DOUBLE / nullif(count(*), 0)
              FROM agreed a) AS vs_mean
      FROM ranked_regions r)"""

MATERIALIZE_MARTS = f"""WITH {FACT_CTES},
totals AS (
    SELECT 'stg_sales' AS model, count(*) AS row_count, count(*) AS order_count,
           round(sum(net), 2) AS net_revenue
    FROM staged
    UNION ALL SELECT 'fct_daily_revenue', count(*), sum(order_count), sum(net_revenue) FROM daily
    UNION ALL SELECT 'fct_product_summary', count(*), sum(order_count), sum(net_revenue)
              FROM products
    UNION ALL SELECT 'fct_region_summary', count(*), sum(order_count), sum(net_revenue)
              FROM regions)
SELECT model, row_count, coalesce(order_count, 0)::BIGINT AS order_count,
       coalesce(net_revenue, 0)::DOUBLE AS net_revenue
FROM totals
UNION ALL SELECT 'dim_products_scd2', count(*), NULL, NULL FROM snapshots"""

DASHBOARD_REFRESH = f"""WITH {_REPORT_CTES}
SELECT 'kpi' AS panel, unnest([1, 2, 3, 4]) AS position,
       unnest(['total_revenue', 'total_orders', 'total_customers', 'avg_order_value']) AS label,
       unnest([total_revenue, total_orders, total_customers, avg_order_value]) AS value
FROM totals
UNION ALL SELECT 'daily', row_number() OVER (ORDER BY sale_date)::INTEGER, sale_date::VARCHAR,
                 net_revenue FROM daily
UNION ALL SELECT 'region', position, region, net_revenue FROM ranked_regions
UNION ALL SELECT 'product', revenue_position, product_name, net_revenue FROM ranked_products
          WHERE revenue_position <= 12
UNION ALL SELECT 'category', position, category, revenue FROM categories
UNION ALL SELECT 'quality', unnest([1, 2, 3]), unnest(['failures', 'warnings', 'passing']),
                 unnest([count(*) FILTER (status = 'FAIL'), count(*) FILTER (status = 'WARN'),
                         count(*) FILTER (status = 'PASS')])
          FROM (SELECT DISTINCT check_name, status, detail, file FROM dq_log)"""

DASHBOARD_DETAILS = f"""WITH {STAGED_CTES},
returns AS (
    SELECT product_id, product_name, category, round(sum(net), 2)::DOUBLE AS net_revenue,
           coalesce(sum(qty) FILTER (qty > 0), 0)::BIGINT AS units_bought,
           coalesce(-sum(qty) FILTER (qty < 0), 0)::BIGINT AS units_returned,
           units_returned / nullif(units_bought, 0) AS return_rate
    FROM staged GROUP BY product_id, product_name, category)
SELECT panel, position::INTEGER AS position, period_start, product_id, product_name, category,
       net_revenue, previous_revenue, pct_change, units_bought, units_returned, return_rate
FROM (SELECT *, grain AS panel,
             row_number() OVER (PARTITION BY grain ORDER BY period_start) AS position
      FROM ({PERIOD_OVER_PERIOD})
      UNION ALL BY NAME
      SELECT *, 'product' AS panel,
             row_number() OVER (ORDER BY return_rate DESC NULLS LAST, {_PRODUCT_TIEBREAKERS}) AS position
      FROM returns)"""

RESTATE_LATE_DATA = f"""WITH {FACT_CTES},
early AS (SELECT * FROM staged WHERE _loaded_at <= '2025-02-18 12:00:00'),
stored AS (
    SELECT sale_date, order_count AS stored_orders, net_revenue::DOUBLE AS previous_net_revenue
    FROM ({daily("early")}))
SELECT {DAILY_COLUMNS}, previous_net_revenue,
       CASE WHEN stored_orders IS NULL THEN 'inserted'
            WHEN stored_orders < order_count THEN 'restated' ELSE 'kept' END AS action
FROM daily LEFT JOIN stored USING (sale_date)"""
