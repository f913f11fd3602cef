"""DuckDB SQL equivalents of the queries in `daybook.queries.quality`."""

from daybook.queries.common_sql import FIELD_LIST, FIELD_NAMES, STAGED_CTES

CHECK_CROSS_FILE_DUPLICATES = f"""WITH {STAGED_CTES}
SELECT _loaded_at::DATE AS load_date, if(bool_and(wins), 'PASS', 'FAIL') AS status,
       count(*) AS rows_loaded, count(*) FILTER (NOT wins) AS duplicates_removed
FROM copies GROUP BY load_date"""

CONTRACT_VIOLATIONS = f"""WITH {STAGED_CTES},
judged AS (
    SELECT row_id, _source_file AS source_file, order_id, unnest({FIELD_LIST}) AS column_name,
           unnest([{", ".join(f"{name} IS NULL" for name in FIELD_NAMES)}]) AS is_null,
           unnest([
               if(regexp_full_match(order_id, 'ORD[0-9]{{15}}'), NULL, 'pattern'),
               if(sold_at IS NOT NULL, NULL, 'timestamp'),
               if(regexp_full_match(customer_id, 'C[0-9]{{5}}'), NULL, 'pattern'),
               if(in_catalog, NULL, 'allowed'),
               NULL,
               if(category IN ('Electronics', 'Grocery', 'Apparel', 'Stationery', 'Home'),
                  NULL, 'allowed'),
               if(qty BETWEEN 1 AND 100, NULL, 'range'),
               if(unit_price BETWEEN 0.01 AND 10000, NULL, 'range'),
               if(discount_pct BETWEEN 0 AND 1, NULL, 'range'),
               if(region IN ('North', 'South', 'East', 'West'), NULL, 'allowed')]) AS broken
    FROM priced LEFT JOIN (SELECT product_id, true AS in_catalog FROM product_catalog)
        USING (product_id))
SELECT row_id, source_file, order_id, column_name, if(is_null, 'required', broken) AS rule
FROM judged WHERE is_null OR broken IS NOT NULL"""

CHECK_PRODUCT_REFERENCE = f"""WITH {STAGED_CTES}
SELECT order_id, o.product_id, o.product_name, c.product_name AS catalog_name,
       if(c.product_id IS NULL, 'unknown_product', 'name_mismatch') AS reason
FROM staged o LEFT JOIN product_catalog c ON o.product_id = c.product_id
WHERE c.product_id IS NULL OR o.product_name IS DISTINCT FROM c.product_name"""

COLUMN_PROFILE = """
WITH numbers AS (
    SELECT _source_file AS source_file,
           unnest(['qty', 'unit_price', 'discount_pct']) AS column_name,
           unnest([qty::DOUBLE, unit_price, discount_pct]) AS number
    FROM raw_sales)
SELECT source_file, column_name, count(*) AS row_count, count(*) - count(value) AS missing,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value
FROM (SELECT *, if(isfinite(number), number, NULL) AS value FROM numbers)
GROUP BY source_file, column_name"""

FEED_SCORECARD = f"""WITH {STAGED_CTES},
loaded AS (
    SELECT split_part(_source_file, '_', 1) AS feed, count(DISTINCT _source_file) AS files,
           count(*) AS rows_loaded, count(*) FILTER (NOT wins) AS duplicate_rows,
           count(*) FILTER (wins AND NOT valid) AS invalid_rows,
           sum(net) FILTER (wins AND valid) AS net
    FROM priced GROUP BY feed),
logged AS (
    SELECT split_part(file, '_', 1) AS feed,
           count(DISTINCT file) FILTER (status = 'FAIL') AS failed_files
    FROM dq_log WHERE file <> '' GROUP BY feed)
SELECT feed, coalesce(files, 0) AS files, coalesce(rows_loaded, 0) AS rows_loaded,
       coalesce(duplicate_rows, 0) AS duplicate_rows, coalesce(invalid_rows, 0) AS invalid_rows,
       coalesce(failed_files, 0) AS failed_files, round(coalesce(net, 0), 2)::DOUBLE AS net_revenue
FROM loaded FULL JOIN logged USING (feed)"""

DQ_STATUS_PANEL = """
SELECT check_name, status, detail, file, max(run_ts) AS last_run,
       coalesce(list_position(['FAIL', 'WARN'], status) - 1, 2) AS severity
FROM dq_log GROUP BY check_name, status, detail, file"""

DQ_STATUS_COUNTS = """
SELECT count(*) FILTER (status = 'FAIL') AS failures, count(*) FILTER (status = 'WARN') AS warnings,
       count(*) FILTER (status = 'PASS') AS passing
FROM (SELECT DISTINCT check_name, status, detail, file FROM dq_log)"""

RECENT_FINDINGS = """
SELECT * FROM dq_log
QUALIFY list_contains(['FAIL', 'WARN'], status)
    AND max(run_ts) OVER () <= run_ts + INTERVAL 48 HOURS"""

DEDUP_FINDINGS = """
SELECT * EXCLUDE (status) FROM dq_log WHERE contains(check_name, 'Dup') AND status = 'FAIL'"""
