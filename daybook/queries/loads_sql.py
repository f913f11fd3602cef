"""DuckDB SQL equivalents of the queries in `daybook.queries.loads`."""

from daybook.queries.common_sql import (
    ADDED_COLUMNS,
    FILE_CHECK_CTES,
    DAILY_COLUMNS,
    FACT_CTES,
    FIELDS,
    FILE_CTES,
    FILE_DECISION_CTES,
    MARCH_CALENDAR_CTES,
    PARSED_CTES,
    PENDING_CTE,
    STAGED_CTES,
    added_by_path,
    daily,
    priced,
    revenue_change,
)

_RUN_TIME = "TIMESTAMP '2025-04-08 02:00:00'"

_LOAD_CTES = f"""{FILE_CHECK_CTES}, {MARCH_CALENDAR_CTES}, {PENDING_CTE},
candidates AS (
    SELECT {FIELDS}, _source_file, _file_hash, _loaded_at, NULL AS _source_path, row_id
    FROM raw_sales
    UNION ALL
    SELECT {FIELDS}, filename, file_hash, {_RUN_TIME}, path, NULL
    FROM first_lines JOIN pending USING (path)),
raw_after AS (
    SELECT * EXCLUDE (row_id) FROM candidates
    QUALIFY row_number() OVER (PARTITION BY order_id
                               ORDER BY _source_path NULLS FIRST, _loaded_at, row_id) = 1),
registry_after AS (
    SELECT filename, coalesce(new_hash, file_hash) AS file_hash,
           if(new_hash IS NULL, loaded_at, {_RUN_TIME}) AS loaded_at,
           CASE WHEN new_hash IS NULL THEN 'kept' WHEN file_hash IS NULL THEN 'inserted'
                ELSE 'updated' END AS action
    FROM loaded_files FULL JOIN (
        SELECT filename, arg_max(file_hash, path) AS new_hash FROM pending
        WHERE path IN (SELECT path FROM records) GROUP BY filename) USING (filename)),
run_findings AS (
    SELECT 'Freshness/Missing Files' AS check_name, count(*) AS measure,
           'days without a file: ' || coalesce(string_agg(day::VARCHAR, ', ' ORDER BY day), 'none')
               AS detail
    FROM missing_days
    UNION ALL
    SELECT 'Duplicates (cross-file)', count(*) - (SELECT count(*) FROM raw_after) AS removed,
           count(*) - (SELECT count(*) FROM raw_after) || ' rows lost to an earlier copy'
    FROM candidates),
findings AS (
    SELECT {_RUN_TIME} AS run_ts, check_name, f.status,
           CASE check_name
               WHEN 'Parse' THEN 'skipped whole: ' || fault
               WHEN 'Schema Drift' THEN if(
                   f.status = 'PASS', 'the column names are the agreed ones',
                   printf('not agreed [%s]; not delivered [%s]', extra_columns, missing_columns))
               WHEN 'Null Spike' THEN
                   printf('%s is empty in %d of %d records', column_name, measure, record_count)
               WHEN 'Row Count' THEN printf('%d orders, not 100 to 15000', measure)
               ELSE printf('%d of %d records repeat an order', measure, record_count)
           END AS detail,
           filename AS file, path, column_name, measure
    FROM file_findings f JOIN pending USING (path) JOIN outlines USING (path)
         LEFT JOIN drift USING (path)
    UNION ALL
    SELECT {_RUN_TIME}, check_name, if(measure > 0, 'FAIL', 'PASS'), detail, '', '', '', measure
    FROM run_findings)"""

INCREMENTAL_INGEST = f"WITH {_LOAD_CTES} SELECT * EXCLUDE (_source_path) FROM raw_after"

APPEND_RAW = f"WITH {_LOAD_CTES} SELECT * FROM raw_after WHERE _source_path IS NOT NULL"

INGEST_FINDINGS = f"WITH {_LOAD_CTES} SELECT * FROM findings"

APPEND_DQ_LOG = (
    f"WITH {_LOAD_CTES} SELECT * FROM findings UNION ALL BY NAME SELECT * FROM dq_log"
)

UPSERT_REGISTRY = f"WITH {_LOAD_CTES} SELECT * FROM registry_after"

RESUME_INGEST = f"""WITH {_LOAD_CTES},
logged AS (
    SELECT file FROM findings UNION ALL SELECT file FROM dq_log WHERE run_ts = {_RUN_TIME}),
names AS (SELECT filename FROM registry_after UNION SELECT _source_file FROM raw_after)
SELECT filename, (SELECT count(*) FROM raw_after WHERE _source_file = filename) AS row_count,
       file_hash, loaded_at, (SELECT count(*) FROM logged WHERE file = filename) AS findings
FROM names LEFT JOIN registry_after USING (filename)"""

SCHEDULED_INGEST = f"""WITH {PARSED_CTES},
runs AS (
    SELECT unnest([TIMESTAMP '2025-03-10 02:00:00', TIMESTAMP '2025-03-19 02:00:00', {_RUN_TIME}])
           AS run_ts),
loads AS (
    SELECT path, run_ts AS loaded_at FROM files JOIN runs ON arrived_at <= run_ts
    WHERE path IN (SELECT path FROM records)
    QUALIFY row_number() OVER (PARTITION BY filename, file_hash ORDER BY run_ts, path) = 1),
offers AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at, path) = 1 AS wins
    FROM first_lines JOIN loads USING (path)),
priced_offers AS ({priced("offers")})
SELECT run_ts,
       (SELECT count(*) FROM files WHERE arrived_at <= run_ts) AS files_seen,
       (SELECT count(*) FROM loads WHERE loaded_at = run_ts) AS files_loaded,
       (SELECT count(*) FROM offers WHERE loaded_at = run_ts) AS rows_offered,
       (SELECT count(*) FROM offers WHERE loaded_at = run_ts AND NOT wins) AS duplicates_removed,
       (SELECT count(*) FROM offers WHERE loaded_at <= run_ts AND wins) AS total_rows,
       (SELECT round(coalesce(sum(net), 0), 2)::DOUBLE FROM priced_offers
        WHERE loaded_at <= run_ts AND wins AND valid) AS net_revenue
FROM runs"""

BACKFILL_WAREHOUSE = f"""WITH {PARSED_CTES},
winners AS (
    SELECT * FROM first_lines QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY path) = 1),
counted AS (SELECT * FROM ({priced("winners")}) WHERE valid)
SELECT {DAILY_COLUMNS} FROM ({daily("counted")})"""

NIGHTLY_REFRESH = f"""WITH {_LOAD_CTES}, {FACT_CTES},
counted AS (SELECT * FROM ({priced("raw_after")}) WHERE valid)
SELECT {DAILY_COLUMNS}, previous_net_revenue
FROM ({daily("counted")})
LEFT JOIN (SELECT sale_date, net_revenue::DOUBLE AS previous_net_revenue FROM daily)
    USING (sale_date)"""

QUALITY_GATE = f"""WITH {FILE_CHECK_CTES}
SELECT path, if(reason IS NULL, 'PASS', 'HALT') AS decision, reason, column_count, duplicate_share,
       count(reason) OVER () > 0 AS run_halted
FROM (SELECT path, column_count,
             if(row_count = 0, 0, (row_count - order_count) / row_count) AS duplicate_share,
             CASE WHEN column_count <> 10 THEN 'column_count'
                  WHEN 10 * (row_count - order_count) > row_count THEN 'duplicates' END AS reason
      FROM drift LEFT JOIN file_counts USING (path))"""

QUARANTINE_FILES = f"""WITH {FILE_DECISION_CTES}
SELECT path, if(hold IS NULL, 'accepted', 'quarantined') AS outcome, hold AS reason,
       if(fault IS NULL, record_count, NULL) AS row_count
FROM judged"""

RELEASE_QUARANTINE = f"""WITH {FILE_DECISION_CTES},
winners AS (
    SELECT * FROM first_lines JOIN judged USING (path)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY hold IS NOT NULL, path) = 1)
SELECT path, hold AS reason, if(order_count IS NULL, 'held', 'released') AS outcome,
       coalesce(order_count, 0) AS rows_offered, {ADDED_COLUMNS}
FROM judged LEFT JOIN file_counts USING (path) LEFT JOIN ({added_by_path("winners")}) USING (path)
WHERE hold IS NOT NULL"""

COMPACT_WAREHOUSE = f"""WITH {STAGED_CTES}
SELECT sale_date, count(*) FILTER (wins) AS kept_rows, count(*) FILTER (NOT wins) AS duplicate_rows,
       count(DISTINCT _source_file) FILTER (wins) AS source_files,
       count(*) FILTER (wins AND valid) AS order_count,
       round(coalesce(sum(net) FILTER (wins AND valid), 0), 2)::DOUBLE AS net_revenue
FROM priced GROUP BY sale_date"""

WITHDRAW_DELIVERIES = f"""WITH {STAGED_CTES},
spiked AS (
    SELECT _source_file, _file_hash FROM raw_sales GROUP BY ALL
    HAVING 20 * (count(*) - least(count(order_id), count(unit_price), count(qty))) > count(*)),
winners AS (
    SELECT row_id FROM raw_sales ANTI JOIN spiked USING (_source_file, _file_hash)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at, row_id) = 1)
SELECT sale_date, count(*) FILTER (wins AND NOT counts) AS orders_withdrawn,
       count(*) FILTER (counts AND NOT wins) AS orders_reinstated,
       count(*) FILTER (counts) AS order_count,
       count(DISTINCT customer_id) FILTER (counts) AS unique_customers,
       round(coalesce(sum(net) FILTER (counts), 0), 2)::DOUBLE AS net_revenue,
       round(coalesce(sum(net) FILTER (wins), 0), 2)::DOUBLE AS previous_net_revenue
FROM (SELECT *, row_id IN (FROM winners) AS counts FROM priced WHERE valid)
WHERE wins OR counts GROUP BY sale_date"""

DELIVERY_FINDINGS = f"""WITH {FILE_CTES}, {MARCH_CALENDAR_CTES},
arrived AS (SELECT * FROM files WHERE arrived_at <= {_RUN_TIME}),
due AS (
    SELECT DISTINCT feed, day AS file_date, day + INTERVAL 26 HOURS AS due_at
    FROM arrived, march WHERE feed IS NOT NULL),
firsts AS (
    SELECT feed, file_date, due_at, path, arrived_at
    FROM due LEFT JOIN arrived USING (feed, file_date)
    QUALIFY row_number() OVER (PARTITION BY feed, file_date ORDER BY arrived_at, path) = 1),
findings AS (
    SELECT 'Delivery Deadline' AS check_name,
           if(arrived_at <= due_at + INTERVAL 2 HOURS, 'WARN', 'FAIL') AS status,
           if(path IS NULL, 'not delivered',
              date_sub('minute', due_at, arrived_at) || ' minutes after it was due') AS detail,
           coalesce(path, feed || '_' || file_date || '.csv') AS path
    FROM firsts WHERE arrived_at > due_at OR arrived_at IS NULL
    UNION ALL
    SELECT 'File Name', 'WARN', 'the name tells no feed and date', path FROM arrived
    WHERE feed IS NULL
    UNION ALL
    SELECT 'Late Arrival', 'WARN', 'delivered to the late folder', path FROM arrived WHERE is_late)
SELECT {_RUN_TIME} AS run_ts, check_name, status, detail, string_split(path, '/')[-1] AS file, path,
       '' AS column_name, NULL::BIGINT AS measure
FROM findings"""

_ALL_COPIES_CTES = f"""{PARSED_CTES}, {PENDING_CTE},
all_copies AS (
    SELECT *, row_number() OVER load_order = 1 AS wins,
           first_value(path) OVER load_order AS first_path,
           first_value(record_no) OVER load_order AS first_record_no
    FROM (SELECT {FIELDS}, _loaded_at, NULL AS path, row_id AS record_no FROM raw_sales
          UNION ALL
          SELECT {FIELDS}, {_RUN_TIME}, path, record_no
          FROM typed_records JOIN pending USING (path))
    WINDOW load_order AS (PARTITION BY order_id ORDER BY _loaded_at, path NULLS FIRST, record_no)),
priced AS ({priced("all_copies")})"""

EXPLAIN_LOAD = f"""WITH {_ALL_COPIES_CTES}
FROM ({revenue_change("priced", f"{_RUN_TIME} - INTERVAL 1 MICROSECOND", _RUN_TIME)})"""

DROPPED_RECORDS = f"""WITH {_ALL_COPIES_CTES}
SELECT path, record_no, order_id,
       CASE WHEN NOT wins THEN 'duplicate' WHEN order_id IS NULL THEN 'no_order_id'
            WHEN price IS NULL THEN 'no_price' WHEN qty IS NULL THEN 'no_qty'
            ELSE 'bad_timestamp' END AS reason,
       if(wins, NULL, first_path) AS kept_path, if(wins, NULL, first_record_no) AS kept_record_no
FROM priced WHERE path IS NOT NULL AND NOT (wins AND valid)"""
