"""Shared CTEs for the DuckDB SQL reference implementations of the queries.

The SQL favours readability over performance and is independent of the Spark code it tests.
"""

FIELDS = (
    "order_id, order_timestamp, customer_id, product_id, product_name, category, qty, unit_price,"
    " discount_pct, region"
)
FIELD_NAMES = FIELDS.split(", ")
FIELD_LIST = str(FIELD_NAMES)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ](?:[01]\d|2[0-3]):[0-5]\d"
_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",][^,]*|)'


def mean(total: str, count: str = "count(*)", places: int = 2) -> str:
    """Build SQL for a mean rounded half away from zero, using integer arithmetic."""
    scaled_total = f"replace(({total})::DECIMAL(38,8)::VARCHAR, '.', '')::HUGEINT"
    divisor = f"({count}::HUGEINT * {10 ** (8 - places)})"
    scaled_mean = f"sign({scaled_total}) * ((2 * abs({scaled_total}) + {divisor}) // nullif(2 * {divisor}, 0))"
    return f"(({scaled_mean})::DECIMAL(30,0) * {10**-places})"


def priced(source: str) -> str:
    """Build SQL that adds the staging columns and a validity flag to every row of `source`."""
    return rf"""
    SELECT *, sold_at::DATE AS sale_date, qty::DECIMAL(20,0) * price AS gross,
           gross * (1 - discount)::DECIMAL(8,4) AS net,
           order_id IS NOT NULL AND net IS NOT NULL AND sold_at IS NOT NULL AS valid
    FROM (
        SELECT *,
            CASE WHEN regexp_full_match(
                          trim(order_timestamp, ' '),
                          '{_DATE_PATTERN}({_TIME_PATTERN}(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?')
                      AND NOT starts_with(trim(order_timestamp, ' '), '0000')
                 THEN try_cast(regexp_extract(
                     order_timestamp, '{_DATE_PATTERN}({_TIME_PATTERN}(:\d\d(\.\d{{1,6}})?)?)?') AS TIMESTAMP)
            END AS sold_at,
            try_cast(unit_price::VARCHAR AS DECIMAL(14,4)) AS price,
            coalesce(try_cast(discount_pct::VARCHAR AS DECIMAL(7,4)), 0) AS discount
        FROM {source})"""


def daily(orders: str) -> str:
    """Build SQL that aggregates staged orders into the daily fact table."""
    return f"""
    SELECT sale_date, count(*) AS order_count, count(DISTINCT customer_id) AS unique_customers,
           round(sum(net), 2) AS net_revenue, round(sum(gross), 2) AS gross_revenue,
           {mean("sum(net)")} AS avg_order_value
    FROM {orders} GROUP BY sale_date"""


def snapshots(orders: str) -> str:
    """Build SQL for each product's name, category and price at its earliest sale time per day."""
    return f"""
    SELECT product_id, product_name, category, {mean("sum(price)")} AS avg_price,
           sale_date AS effective_date
    FROM {orders} GROUP BY product_id, product_name, category, sale_date, sold_at
    QUALIFY row_number() OVER (
        PARTITION BY product_id, sale_date
        ORDER BY sold_at, product_name NULLS LAST, category NULLS LAST) = 1"""


def versions(source: str) -> str:
    """Build SQL that adds SCD Type 2 validity ranges to snapshots, formatted for output."""
    return f"""
    SELECT product_id, product_name, category, avg_price::DOUBLE AS avg_price,
           effective_date::VARCHAR AS effective_date,
           coalesce(next_date::VARCHAR, '9999-12-31') AS expiry_date,
           next_date IS NULL AS is_current
    FROM (SELECT *, lead(effective_date) OVER (PARTITION BY product_id ORDER BY effective_date)
                    AS next_date
          FROM {source})"""


def revenue_change(source: str, before_ts: str, after_ts: str) -> str:
    """Build SQL for daily revenue change by cause, from priced rows with a `wins` dedup flag."""
    return f"""
    WITH known AS (
        SELECT *, _loaded_at > {before_ts} AS arrived FROM {source} WHERE _loaded_at <= {after_ts}),
    causes AS (
        SELECT sale_date, cause, count(*) AS row_count, coalesce(sum(net), 0)::DOUBLE AS amount
        FROM (SELECT sale_date, 'arrivals' AS cause, net FROM known WHERE arrived
              UNION ALL SELECT sale_date, 'duplicates_removed', -net FROM known
                        WHERE arrived AND NOT wins
              UNION ALL SELECT sale_date, 'invalid_excluded', -net FROM known
                        WHERE arrived AND wins AND NOT valid)
        GROUP BY sale_date, cause),
    days AS (
        SELECT sale_date, sum(net) FILTER (NOT arrived) AS known_before, sum(net) AS known_after
        FROM known WHERE wins AND valid GROUP BY sale_date)
    SELECT causes.*, coalesce(known_before, 0)::DOUBLE AS net_before,
           coalesce(known_after, 0)::DOUBLE AS net_after
    FROM causes LEFT JOIN days USING (sale_date)"""


def added_by_path(deduped_rows: str) -> str:
    """Build SQL for the rows and revenue added per path. Left-join it to use `ADDED_COLUMNS`."""
    return f"""
    SELECT path, count(*) AS won, sum(net) FILTER (valid) AS net_won
    FROM ({priced(deduped_rows)}) GROUP BY path"""


def _parse_number_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '{_NUMBER_PATTERN}')
                         AND isfinite(try_cast({column} AS DOUBLE))
                    THEN try_cast({column} AS DOUBLE) END"""


def _parse_integer_sql(column: str) -> str:
    """Build SQL to parse an integer, returning NULL if rounding changes the significant digits."""
    rounded = f"try_cast({_parse_number_sql(column)} AS INTEGER)"
    significant_digits = (
        f"trim(replace(split_part(lower({column}), 'e', 1), '.', ''), ' +-0')"
    )
    return f"if({significant_digits} = trim({rounded}::VARCHAR, '-0'), {rounded}, NULL)"


DAILY_COLUMNS = """sale_date, order_count, unique_customers, net_revenue::DOUBLE AS net_revenue,
    gross_revenue::DOUBLE AS gross_revenue, avg_order_value::DOUBLE AS avg_order_value"""

ADDED_COLUMNS = """coalesce(won, 0) AS rows_added,
    round(coalesce(net_won, 0), 2)::DOUBLE AS net_added"""

STAGED_CTES = f"""
copies AS (
    SELECT *, row_number() OVER load_order = 1 AS wins,
           first_value(row_id) OVER load_order AS kept_row_id
    FROM raw_sales WINDOW load_order AS (PARTITION BY order_id ORDER BY _loaded_at, row_id)),
priced AS ({priced("copies")}),
staged AS (SELECT * FROM priced WHERE wins AND valid)"""

FACT_CTES = f"""{STAGED_CTES},
daily AS ({daily("staged")}),
products AS (
    SELECT product_id, product_name, category, count(*) AS order_count,
           sum(qty)::BIGINT AS total_units_sold, round(sum(net), 2) AS net_revenue,
           {mean("sum(price)")} AS avg_unit_price,
           {mean("sum(discount * 100)", places=1)} AS avg_discount_pct
    FROM staged GROUP BY product_id, product_name, category),
regions AS (
    SELECT region, count(*) AS order_count, round(sum(net), 2) AS net_revenue
    FROM staged GROUP BY region),
snapshots AS ({snapshots("staged")})"""

FILE_CTES = rf"""
listed AS (
    SELECT *, string_split(path, '/')[-1] AS filename FROM landing_files
    WHERE path IN (filename, 'late_arrivals/' || filename)
      AND ends_with(filename, '.csv') AND NOT starts_with(filename, '.')),
files AS (
    SELECT *, path <> filename AS is_late, strlen(content) AS size_bytes, md5(content) AS file_hash,
           if(contains(filename, '_0000'), NULL,
              try_cast(regexp_extract(filename, '^[^_]+_({_DATE_PATTERN})\.csv$', 1) AS DATE)) AS file_date,
           if(file_date IS NULL, NULL, split_part(filename, '_', 1)) AS feed
    FROM listed)"""

_ALIGNED_FIELDS = ", ".join(
    f"picked[{position}] AS {name}" for position, name in enumerate(FIELD_NAMES, 1)
)

PARSED_CTES = rf"""{FILE_CTES},
texts AS (
    SELECT path, list_filter(
               regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r\n|\r|\n'),
               lambda line: trim(line, ' ') <> '') AS lines
    FROM files),
lines AS (
    SELECT path, line_no, regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') AS well_quoted,
           list_transform(
               regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1),
               lambda f: if(starts_with(f, '"'),
                            replace(substr(f, 2, length(f) - 2), '""', '"'), f)) AS fields
    FROM (SELECT path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts)),
outlines AS (
    SELECT path, header, greatest(line_count - 1, 0) AS record_count,
           CASE WHEN header IS NULL THEN 'no_header' WHEN NOT well_quoted THEN 'bad_quotes'
                WHEN widest > len(header) THEN 'too_many_fields' END AS fault
    FROM files LEFT JOIN (
        SELECT path, count(*) AS line_count, bool_and(well_quoted) AS well_quoted,
               max(len(fields)) AS widest,
               list_transform(arg_min(fields, line_no), lambda name: trim(name, ' ')) AS header
        FROM lines GROUP BY path) USING (path)),
layouts AS (
    SELECT path, header,
           list_transform({FIELD_LIST}, lambda name: coalesce(
               list_position(header, name), spare[list_position(absent, name)])) AS positions
    FROM (SELECT path, header,
                 list_filter({FIELD_LIST}, lambda name: NOT list_contains(header, name)) AS absent,
                 list_filter(range(1, 11), lambda i: NOT list_contains({FIELD_LIST}, header[i])
                                                     OR list_position(header, header[i]) < i)
                     AS spare
          FROM outlines WHERE fault IS NULL AND len(header) = 10)),
records AS (
    SELECT path, line_no - 1 AS record_no, {_ALIGNED_FIELDS}
    FROM (SELECT path, line_no, list_transform(positions, lambda p: if(
                     fields[p] IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None'),
                     NULL, fields[p])) AS picked
          FROM lines JOIN layouts USING (path) WHERE line_no > 1)),
typed_records AS (
    SELECT * REPLACE (
        {_parse_integer_sql("qty")} AS qty,
        {_parse_number_sql("unit_price")} AS unit_price,
        {_parse_number_sql("discount_pct")} AS discount_pct)
    FROM records),
first_lines AS (
    SELECT * FROM typed_records
    QUALIFY row_number() OVER (PARTITION BY path, order_id ORDER BY record_no) = 1),
file_counts AS (
    SELECT path, (SELECT count(*) FROM records r WHERE r.path = l.path) AS row_count,
           (SELECT count(*) FROM first_lines f WHERE f.path = l.path) AS order_count
    FROM layouts l)"""

FILE_CHECK_CTES = f"""{PARSED_CTES},
drift AS (
    SELECT path, if(len(extra) + len(missing) > 0, 'FAIL', 'PASS') AS status,
           len(header)::INTEGER AS column_count,
           coalesce(array_to_string(list_sort(extra), ','), '') AS extra_columns,
           coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns
    FROM (SELECT path, header,
                 list_distinct(list_filter(header, lambda n: NOT list_contains({FIELD_LIST}, n)))
                     AS extra,
                 list_filter({FIELD_LIST}, lambda n: NOT list_contains(header, n)) AS missing
          FROM outlines WHERE fault IS NULL)),
null_spikes AS (
    SELECT path, column_name, if(20 * null_rows > row_count, 'FAIL', 'WARN') AS status, row_count,
           null_rows, null_rows / row_count AS null_share
    FROM (SELECT path, count(*) AS row_count,
                 unnest(['order_id', 'unit_price', 'qty']) AS column_name,
                 count(*) - unnest([count(order_id), count(unit_price), count(qty)]) AS null_rows
          FROM records GROUP BY path)
    WHERE null_rows > 0),
file_findings AS (
    SELECT path, 'Parse' AS check_name, 'FAIL' AS status, '' AS column_name,
           NULL::BIGINT AS measure
    FROM outlines WHERE fault IS NOT NULL
    UNION ALL SELECT path, 'Schema Drift', status, '', NULL FROM drift
    UNION ALL SELECT path, 'Null Spike', status, column_name, null_rows FROM null_spikes
    UNION ALL SELECT path, 'Duplicates (intra-file)', if(row_count > order_count, 'FAIL', 'PASS'),
                     '', row_count - order_count FROM file_counts
    UNION ALL SELECT path, 'Row Count', 'WARN', '', order_count FROM file_counts
              WHERE order_count NOT BETWEEN 100 AND 15000)"""

FILE_DECISION_CTES = f"""{FILE_CHECK_CTES},
judged AS (
    SELECT path, record_count, fault,
           CASE WHEN column_count <> 10 THEN 'column_count'
                WHEN 10 * (row_count - order_count) > row_count THEN 'duplicates' END AS halt,
           CASE WHEN fault IS NOT NULL THEN 'unreadable'
                WHEN status = 'FAIL' OR column_count <> 10 THEN 'schema_drift' END AS hold
    FROM outlines LEFT JOIN drift USING (path) LEFT JOIN file_counts USING (path))"""

MARCH_CALENDAR_CTES = """
march AS (SELECT DATE '2025-03-01' + i::INTEGER AS day FROM range(31) days(i)),
missing_days AS (
    SELECT day FROM march
    WHERE day::VARCHAR || '.csv' NOT IN (
        SELECT substr(filename, strpos(filename, '_') + 1) FROM files
        WHERE contains(filename, '_')))"""

PENDING_CTE = """
pending AS (
    SELECT min(path) AS path, filename, file_hash
    FROM files ANTI JOIN loaded_files USING (filename, file_hash) GROUP BY filename, file_hash)"""
