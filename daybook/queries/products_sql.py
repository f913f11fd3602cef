"""DuckDB SQL equivalents of the queries in `daybook.queries.products`."""

from daybook.queries.common_sql import FACT_CTES, mean, snapshots, versions

_CHANGE_CTES = f"""{FACT_CTES},
changes AS (
    SELECT * FROM snapshots WINDOW earlier AS (PARTITION BY product_id ORDER BY effective_date)
    QUALIFY avg_price IS DISTINCT FROM lag(avg_price) OVER earlier
         OR product_name IS DISTINCT FROM lag(product_name) OVER earlier
         OR category IS DISTINCT FROM lag(category) OVER earlier)"""

OPENING_PRICE_SNAPSHOT = f"""WITH {FACT_CTES}
SELECT * REPLACE (avg_price::DOUBLE AS avg_price, effective_date::VARCHAR AS effective_date)
FROM snapshots"""

PRODUCT_SCD2 = f"WITH {FACT_CTES} {versions('snapshots')}"

PRODUCT_SCD2_DAILY_MEAN = f"""WITH {FACT_CTES},
means AS (
    SELECT s.product_id, s.product_name, s.category, effective_date,
           {mean("sum(price)")} AS avg_price
    FROM snapshots s JOIN staged o
        ON s.product_id IS NOT DISTINCT FROM o.product_id AND effective_date = sale_date
    GROUP BY 1, 2, 3, 4)
{versions("means")}"""

PRODUCT_SCD2_CHANGES = f"WITH {_CHANGE_CTES} {versions('changes')}"

PRICE_AS_OF_JOIN = f"""WITH {_CHANGE_CTES}
SELECT order_id, sale_date, o.product_id, price::DOUBLE AS unit_price, net::DOUBLE AS net,
       v.product_name AS version_name, avg_price::DOUBLE AS avg_price,
       effective_date::VARCHAR AS effective_date
FROM staged o ASOF LEFT JOIN changes v
    ON o.product_id = v.product_id AND sale_date >= effective_date"""

REVENUE_AT_CURRENT_PRICE = f"""WITH {FACT_CTES},
latest AS (
    SELECT product_id, arg_max(avg_price, effective_date) AS current_price
    FROM snapshots GROUP BY product_id),
repriced AS (
    SELECT product_id, current_price, round(sum(net), 2) AS own,
           round(sum(qty * (1 - discount)::DECIMAL(20,4) * avg_price), 2) AS at_version,
           round(sum(qty * (1 - discount)::DECIMAL(20,4) * current_price), 2) AS at_current
    FROM staged JOIN latest USING (product_id)
         JOIN (SELECT *, effective_date AS sale_date FROM snapshots) USING (product_id, sale_date)
    GROUP BY product_id, current_price)
SELECT product_id, current_price::DOUBLE AS current_price, own::DOUBLE AS net_revenue,
       at_version::DOUBLE AS net_at_version_price, at_current::DOUBLE AS net_at_current_price,
       (at_current - at_version)::DOUBLE AS distortion
FROM repriced"""

MERGE_PRODUCT_HISTORY = f"""WITH {FACT_CTES},
early AS (SELECT * FROM staged WHERE _loaded_at <= '2025-02-18 12:00:00'),
early_snapshots AS ({snapshots("early")}),
stored AS ({versions("early_snapshots")}),
merged AS ({versions("snapshots")})
SELECT merged.*,
       CASE WHEN stored.effective_date IS NULL THEN 'inserted'
            WHEN stored IS NOT DISTINCT FROM merged THEN 'kept' ELSE 'updated' END AS action
FROM merged LEFT JOIN stored
    ON merged.product_id IS NOT DISTINCT FROM stored.product_id
   AND merged.effective_date = stored.effective_date"""
