"""DuckDB SQL reference implementations of the queries in `daybook.queries.files`."""

from daybook.queries.common_sql import (
    FILE_CHECK_CTES,
    FIELD_LIST,
    FIELD_NAMES,
    FIELDS,
    FILE_CTES,
    MARCH_CALENDAR_CTES,
    PARSED_CTES,
    PENDING_CTE,
    priced,
)

DISCOVER_FILES = f"""WITH {FILE_CTES}
SELECT path, filename, is_late, arrived_at, size_bytes, file_hash, feed, file_date FROM files"""

FILE_FINGERPRINT = f"WITH {FILE_CTES} SELECT path, size_bytes, file_hash FROM files"

PENDING_FILES = f"""WITH {FILE_CTES}, {PENDING_CTE}
SELECT *, if(filename IN (SELECT filename FROM loaded_files), 'changed', 'new') AS reason
FROM pending"""

DUPLICATE_CONTENT_FILES = f"""WITH {FILE_CTES}
SELECT path, file_hash, if(registered IS NULL, 'landing', 'registry') AS seen_in,
       coalesce(registered, first_path) AS duplicate_of
FROM (SELECT path, file_hash,
             (SELECT min(l.filename) FROM loaded_files l WHERE l.file_hash = f.file_hash)
                 AS registered,
             first_value(path) OVER (PARTITION BY file_hash ORDER BY arrived_at, path) AS first_path
      FROM files f)
WHERE registered IS NOT NULL OR first_path <> path"""

CHECK_MISSING_DATES = f"""WITH {FILE_CTES}, {MARCH_CALENDAR_CTES}
SELECT if(count(*) > 0, 'FAIL', 'PASS') AS status, 31::BIGINT AS expected_days,
       count(*) AS missing_days,
       coalesce(string_agg(day::VARCHAR, ',' ORDER BY day), '') AS missing_dates
FROM missing_days"""

CHECK_DELIVERY_SLA = f"""WITH {FILE_CTES}, {MARCH_CALENDAR_CTES},
due AS (
    SELECT feed, unnest((SELECT list(day) FROM march)) AS file_date
    FROM (SELECT DISTINCT feed FROM files WHERE feed IS NOT NULL)),
first_files AS (
    SELECT * FROM files
    QUALIFY row_number() OVER (PARTITION BY feed, file_date ORDER BY arrived_at, path) = 1)
SELECT feed, file_date, path, arrived_at, is_late,
       CASE WHEN arrived_at <= file_date + INTERVAL 26 HOURS THEN 'PASS'
            WHEN arrived_at <= file_date + INTERVAL 28 HOURS THEN 'WARN' ELSE 'FAIL' END AS status
FROM due LEFT JOIN first_files USING (feed, file_date)
UNION ALL SELECT NULL, NULL, path, arrived_at, is_late, 'MISNAMED' FROM files WHERE feed IS NULL"""

ALIGN_COLUMNS = f"""WITH {PARSED_CTES}
SELECT path, column_name, place::INTEGER AS source_position, header[place] AS source_name,
       if(list_contains(header, column_name), 'name', 'position') AS matched_by
FROM (SELECT path, header, unnest({FIELD_LIST}) AS column_name, unnest(positions) AS place
      FROM layouts)"""

READ_SALES_CSV = f"WITH {PARSED_CTES} SELECT * FROM records"

DEDUP_WITHIN_FILE = f"WITH {PARSED_CTES} SELECT * FROM first_lines"

ADD_LINEAGE = f"""WITH {PARSED_CTES}
SELECT first_lines.*, filename AS _source_file, file_hash AS _file_hash,
       TIMESTAMP '2025-04-08 02:00:00' AS _loaded_at
FROM first_lines JOIN files USING (path)"""

_TRIMMED_FIELDS = ", ".join(
    f"nullif(trim({name}, ' ' || chr(9)), '') AS {name}" for name in FIELD_NAMES
)

CLEAN_ROWS = f"""WITH {PARSED_CTES}
SELECT path, min(record_no) AS record_no, {FIELDS}, count(*) AS copies
FROM (SELECT path, record_no, {_TRIMMED_FIELDS} FROM records) GROUP BY path, {FIELDS}"""

CHECK_PARSE = f"""WITH {PARSED_CTES}
SELECT path, 'FAIL' AS status, fault AS reason FROM outlines WHERE fault IS NOT NULL"""

CHECK_SCHEMA_DRIFT = f"WITH {FILE_CHECK_CTES} SELECT * FROM drift"

CHECK_NULL_SPIKE = f"WITH {FILE_CHECK_CTES} SELECT * FROM null_spikes"

CHECK_FILE_DUPLICATES = f"""WITH {PARSED_CTES}
SELECT path, if(row_count > order_count, 'FAIL', 'PASS') AS status, row_count,
       row_count - order_count AS duplicates
FROM file_counts"""

CHECK_ROW_COUNT = f"""WITH {PARSED_CTES}
SELECT path, 'WARN' AS status, order_count AS row_count,
       if(order_count < 100, 'low', 'high') AS direction
FROM file_counts WHERE order_count NOT BETWEEN 100 AND 15000"""

CHECK_UNREADABLE_VALUES = f"""WITH {PARSED_CTES},
readings AS (
    SELECT path, record_no,
           unnest(['order_timestamp', 'qty', 'unit_price', 'discount_pct']) AS column_name,
           unnest([s.order_timestamp, s.qty, s.unit_price, s.discount_pct]) AS sent,
           unnest([t.sold_at IS NULL, t.qty IS NULL, t.unit_price IS NULL, t.discount_pct IS NULL])
               AS lost
    FROM records s JOIN ({priced("typed_records")}) t USING (path, record_no))
SELECT path, column_name, count(*) AS unreadable_rows, min(record_no) AS first_record_no,
       arg_min(sent, record_no) AS example
FROM readings WHERE lost AND sent IS NOT NULL GROUP BY path, column_name"""
