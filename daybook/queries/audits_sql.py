"""DuckDB SQL reference implementations of the queries in `daybook.queries.audits`."""

from daybook.queries.common_sql import (
    FACT_CTES,
    FIELD_NAMES,
    PARSED_CTES,
    STAGED_CTES,
    priced,
    revenue_change,
)

_BEFORE = "TIMESTAMP '2025-02-18 12:00:00'"
_AFTER = "TIMESTAMP '2025-02-19 12:00:00'"

INVESTIGATE_DAY = f"""WITH {STAGED_CTES},
moves AS (
    SELECT _source_file AS source_file, sum(net) AS known_after,
           coalesce(sum(net) FILTER (_loaded_at <= {_BEFORE}), 0) AS known_before,
           count(*) FILTER (_loaded_at > {_BEFORE}) AS orders_added
    FROM staged WHERE sale_date = '2025-02-17' AND _loaded_at <= {_AFTER} GROUP BY source_file)
SELECT source_file, known_before::DOUBLE AS net_before, known_after::DOUBLE AS net_after,
       (known_after - known_before)::DOUBLE AS net_change, orders_added, loaded_at AS registered_at,
       (SELECT count(*) FROM dq_log WHERE file = source_file AND status = 'FAIL') AS failures,
       (SELECT count(*) FROM dq_log WHERE file = source_file AND status = 'WARN') AS warnings
FROM moves LEFT JOIN loaded_files ON filename = source_file"""

EXPLAIN_REVENUE_CHANGE = (
    f"WITH {STAGED_CTES} FROM ({revenue_change('priced', _BEFORE, _AFTER)})"
)

ROWS_PER_SOURCE_FILE = f"""WITH {STAGED_CTES}
SELECT _source_file AS source_file, count(*) AS row_count, max(_loaded_at) AS loaded_at
FROM copies WHERE wins AND contains(_source_file, '2025-02-17') GROUP BY source_file"""

FILE_LOAD_HISTORY = """
SELECT filename, loaded_at, row_number() OVER (ORDER BY loaded_at, filename)::INTEGER AS position
FROM loaded_files WHERE contains(filename, '2025-02-17')"""

TOP_ORDER_LINES = f"""WITH {STAGED_CTES}
SELECT row_number() OVER (ORDER BY round(net, 2) DESC, order_id)::INTEGER AS position, order_id,
       qty, price::DOUBLE AS unit_price, discount::DOUBLE AS discount_pct,
       round(net, 2)::DOUBLE AS line_revenue
FROM staged WHERE sale_date = '2025-02-17' QUALIFY position <= 20"""

REVENUE_AUDIT_TRAIL = f"""WITH {FACT_CTES},
failed AS (
    SELECT file AS filename, count(*) AS failures FROM dq_log WHERE status = 'FAIL' GROUP BY file)
SELECT sale_date, net_revenue::DOUBLE AS net_revenue, order_count, loaded_at AS file_loaded_at,
       filename AS source_file, coalesce(failures, 0) AS dq_failures
FROM loaded_files LEFT JOIN failed USING (filename)
     JOIN daily ON contains(filename, sale_date::VARCHAR)"""

REVENUE_LINEAGE = f"""WITH {STAGED_CTES}
SELECT sale_date, _source_file AS source_file, count(*) AS order_count,
       round(sum(net), 2)::DOUBLE AS net_revenue, max(_loaded_at) AS loaded_at,
       contains(source_file, sale_date::VARCHAR) AS named_for_day
FROM staged GROUP BY sale_date, source_file"""

FIRST_SEEN_DISCOUNTS = f"""WITH {STAGED_CTES},
firsts AS (
    SELECT *, count(*) OVER (PARTITION BY product_id, discount) AS order_count FROM staged
    QUALIFY row_number() OVER (PARTITION BY product_id, discount ORDER BY sold_at, order_id) = 1)
SELECT product_id, discount::DOUBLE AS discount_pct, sale_date AS first_date,
       order_id AS first_order_id, _source_file AS source_file, order_count,
       (SELECT max(o.discount)::DOUBLE FROM staged o
        WHERE o.product_id IS NOT DISTINCT FROM f.product_id AND o.sale_date < f.sale_date)
           AS highest_before
FROM firsts f"""

REVENUE_BY_LOAD = f"""WITH {STAGED_CTES},
standings AS (
    SELECT sale_date, _loaded_at::DATE AS load_date, count(*) AS orders_added,
           round(sum(sum(net)) OVER (PARTITION BY sale_date ORDER BY load_date), 2) AS revenue
    FROM staged GROUP BY sale_date, load_date)
SELECT sale_date, load_date, orders_added, revenue::DOUBLE AS net_revenue,
       previous::DOUBLE AS previous_revenue,
       100 * (revenue - previous)::DOUBLE / nullif(previous, 0)::DOUBLE AS pct_change
FROM (SELECT *, lag(revenue) OVER (PARTITION BY sale_date ORDER BY load_date) AS previous
      FROM standings)"""

REVENUE_ARRIVAL_LAG = f"""WITH {STAGED_CTES}
SELECT (_loaded_at::DATE - sale_date)::INTEGER AS lag_days, count(*) AS order_count,
       round(sum(net), 2)::DOUBLE AS net_revenue,
       sum(count(*)) OVER (ORDER BY lag_days) / (SELECT count(*) FROM staged)
           AS cumulative_order_share
FROM staged GROUP BY lag_days"""

EXCLUDED_ROWS = f"""WITH {STAGED_CTES}
SELECT row_id, order_id, _source_file AS source_file,
       CASE WHEN NOT wins THEN 'duplicate' WHEN order_id IS NULL THEN 'no_order_id'
            WHEN price IS NULL THEN 'no_price' WHEN qty IS NULL THEN 'no_qty'
            ELSE 'bad_timestamp' END AS reason,
       if(wins, NULL, kept_row_id) AS kept_row_id
FROM priced WHERE NOT (wins AND valid)"""

_DIFFERENCES = ", ".join(
    f"if(loser.{name} IS DISTINCT FROM winner.{name}, '{name}', NULL)"
    for name in FIELD_NAMES
)

IGNORED_CORRECTIONS = f"""WITH {STAGED_CTES}
SELECT loser.row_id, loser.order_id, loser._source_file AS source_file, loser.kept_row_id,
       concat_ws(',', {_DIFFERENCES}) AS changed_columns,
       if(winner.valid, winner.net, NULL)::DOUBLE AS kept_net,
       if(loser.valid, loser.net, NULL)::DOUBLE AS offered_net
FROM priced loser JOIN priced winner ON loser.kept_row_id = winner.row_id
WHERE loser.order_id IS NOT NULL AND changed_columns <> ''"""

ROW_RECONCILIATION = f"""WITH {PARSED_CTES},
fates AS (
    SELECT path, net,
           CASE WHEN EXISTS (SELECT 1 FROM raw_sales r
                             WHERE r.order_id IS NOT DISTINCT FROM o.order_id) THEN 'already_stored'
                WHEN path > min(path) OVER (PARTITION BY order_id) THEN 'in_other_file'
                WHEN valid THEN 'counted' ELSE 'invalid' END AS fate
    FROM ({priced("first_lines")}) o)
SELECT path, row_count AS received, row_count - order_count AS repeated_in_file,
       count(*) FILTER (fate = 'already_stored') AS already_stored,
       count(*) FILTER (fate = 'in_other_file') AS in_other_file,
       count(*) FILTER (fate = 'invalid') AS invalid,
       count(*) FILTER (fate = 'counted') AS counted,
       round(coalesce(sum(net) FILTER (fate = 'counted'), 0), 2)::DOUBLE AS net_revenue
FROM file_counts LEFT JOIN fates USING (path) GROUP BY path, row_count, order_count"""

REGISTRY_RECONCILIATION = """
WITH stored AS (
    SELECT _source_file AS filename, count(*) AS row_count,
           last(_file_hash ORDER BY _loaded_at, row_id) AS raw_hash
    FROM raw_sales GROUP BY _source_file),
names AS (
    SELECT filename, coalesce(row_count, 0) AS row_count, raw_hash, file_hash AS registry_hash,
           unnest(['unregistered', 'no_rows', 'hash_mismatch', 'unchecked']) AS problem
    FROM stored FULL JOIN loaded_files USING (filename))
SELECT filename, problem, row_count, raw_hash, registry_hash FROM names
WHERE CASE problem
          WHEN 'unregistered' THEN registry_hash IS NULL
          WHEN 'no_rows' THEN row_count = 0
          WHEN 'hash_mismatch' THEN raw_hash <> registry_hash
          ELSE row_count > 0 AND filename NOT IN (SELECT file FROM dq_log) END"""

LINKED_FILES = """
WITH RECURSIVE shared AS (
    SELECT order_id, name, min(name) OVER (PARTITION BY order_id) AS hub
    FROM (SELECT DISTINCT order_id, _source_file AS name FROM raw_sales WHERE order_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY order_id) > 1),
links AS (SELECT name, hub AS neighbour FROM shared UNION SELECT hub, name FROM shared),
reached(origin, name) AS (
    SELECT name, name FROM shared GROUP BY name HAVING min(hub) = name
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (name) WHERE origin < neighbour),
members AS (SELECT name AS source_file, min(origin) AS group_file FROM reached GROUP BY name)
SELECT *, count(*) OVER (PARTITION BY group_file) AS group_size,
       (SELECT count(*) FROM shared WHERE name = source_file) AS shared_orders
FROM members"""
