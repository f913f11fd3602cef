"""DuckDB SQL batch equivalents of the queries in `daybook.queries.streams`."""

from daybook.queries.common_sql import (
    ADDED_COLUMNS,
    FILE_CHECK_CTES,
    DAILY_COLUMNS,
    FACT_CTES,
    FIELDS,
    FILE_DECISION_CTES,
    MARCH_CALENDAR_CTES,
    PARSED_CTES,
    added_by_path,
    daily,
    priced,
    versions,
)

STREAM_INGEST = f"""WITH {PARSED_CTES}
SELECT {FIELDS}, filename AS _source_file, file_hash AS _file_hash, arrived_at AS _loaded_at
FROM first_lines JOIN files USING (path)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, path) = 1"""

STREAM_GUARDED_INGEST = f"""WITH {FILE_DECISION_CTES}, {MARCH_CALENDAR_CTES},
winners AS (
    SELECT first_lines.* FROM first_lines JOIN judged USING (path) JOIN files USING (path)
    WHERE halt IS NULL AND hold IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, path) = 1)
SELECT path, file_date,
       CASE WHEN halt IS NOT NULL THEN 'halted' WHEN hold IS NOT NULL THEN 'quarantined'
            ELSE 'accepted' END AS outcome,
       coalesce(halt, hold) AS reason, {ADDED_COLUMNS}
FROM files JOIN judged USING (path) LEFT JOIN ({added_by_path("winners")}) USING (path)
UNION ALL SELECT '', day, 'missing', NULL, 0, 0 FROM missing_days"""

WATCH_LANDING_FOLDER = f"""WITH {PARSED_CTES},
arrivals AS (
    SELECT path, filename, files.file_hash, known.file_hash AS known_hash,
           row_number() OVER (ORDER BY arrived_at, path) AS turn,
           path IN (SELECT path FROM records) AS has_rows
    FROM files LEFT JOIN loaded_files known USING (filename)),
outcomes AS (
    SELECT *,
        CASE WHEN file_hash = known_hash THEN 'skipped'
             WHEN NOT has_rows THEN 'rejected'
             WHEN turn > min(turn) OVER (PARTITION BY filename, file_hash) THEN 'skipped'
             WHEN known_hash IS NOT NULL THEN 'reloaded'
             WHEN turn > min(turn) OVER (PARTITION BY filename, has_rows) THEN 'reloaded'
             ELSE 'loaded' END AS outcome
    FROM arrivals),
loads AS (SELECT * FROM outcomes WHERE outcome IN ('loaded', 'reloaded')),
winners AS (
    SELECT first_lines.* FROM first_lines JOIN loads USING (path)
    ANTI JOIN raw_sales stored ON stored.order_id IS NOT DISTINCT FROM first_lines.order_id
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY turn) = 1)
SELECT path, file_hash, outcome, {ADDED_COLUMNS}, coalesce(last_hash, known_hash) AS registry_hash
FROM outcomes LEFT JOIN ({added_by_path("winners")}) USING (path)
     LEFT JOIN (SELECT filename, arg_max(file_hash, turn) AS last_hash FROM loads GROUP BY ALL)
         USING (filename)"""

STREAM_FILE_ALERTS = f"""WITH {FILE_CHECK_CTES}
SELECT path, check_name, column_name, arrived_at, is_late
FROM file_findings JOIN files USING (path) WHERE status = 'FAIL'"""

STREAM_DAILY_REVENUE = f"WITH {FACT_CTES} SELECT {DAILY_COLUMNS} FROM daily"

STREAM_CURRENT_PRICES = f"""WITH {FACT_CTES}
SELECT * EXCLUDE (expiry_date, is_current) FROM ({versions("snapshots")}) WHERE is_current"""

STREAM_DQ_PANEL = """
SELECT check_name, status, detail, file, min(run_ts) AS first_run, max(run_ts) AS last_run,
       count(*) AS times_logged
FROM dq_log GROUP BY check_name, status, detail, file"""

STREAM_REFRESH = f"""WITH winners AS ({STREAM_INGEST}),
counted AS (SELECT * FROM ({priced("winners")}) WHERE valid)
SELECT {DAILY_COLUMNS} FROM ({daily("counted")})"""
