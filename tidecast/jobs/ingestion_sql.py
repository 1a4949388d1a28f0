"""DuckDB reference queries for the jobs in :mod:`tidecast.jobs.ingestion`."""

from tidecast.jobs.shared_sql import parse_timestamp_sql

_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",\r\n]*'
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_RECORDS_SQL = f"""(
    SELECT *, [CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN f END FOR f IN fields] AS cells
    FROM (
        SELECT *, CASE WHEN record_text <> '' AND regexp_full_match(record_text, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*')
            THEN [if(f LIKE '"%', replace(substr(f, 2, length(f) - 2), '""', '"'), f)
                  FOR f IN regexp_extract_all(record_text || ',', '({_FIELD_PATTERN}),', 1)] END AS fields
        FROM csv_records))"""

POWER_RECORDS_SQL = f"""(
    SELECT *, CASE
        WHEN fields IS NULL OR len(fields) > 6 THEN 'malformed'
        WHEN (cells[2] IS NOT NULL AND read_time IS NULL) OR (cells[3] IS NOT NULL AND load_kw IS NULL)
          OR (cells[4] IS NOT NULL AND amps IS NULL) OR (cells[5] IS NOT NULL AND on_peak IS NULL) THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM (
        SELECT *, cells[1] AS meter, {parse_timestamp_sql("cells[2]")} AS read_time,
            CASE WHEN regexp_full_match(cells[3], '{_DECIMAL_PATTERN}') THEN try_cast(cells[3] AS DOUBLE) END AS load_kw,
            CASE WHEN regexp_full_match(cells[4], '{_INTEGER_PATTERN}') THEN try_cast(cells[4] AS BIGINT) END AS amps,
            CASE lower(cells[5]) WHEN 'true' THEN true WHEN 'false' THEN false END AS on_peak, cells[6] AS remark
        FROM {_RECORDS_SQL} WHERE dataset_key = 'power'))"""

TYPED_POWER_ROWS_SQL = f"""
SELECT record_id, file_id, status,
    if(status = 'ok', meter, NULL) AS meter, if(status = 'ok', read_time, NULL) AS read_time,
    if(status = 'ok', load_kw, NULL) AS load_kw, if(status = 'ok', amps, NULL) AS amps,
    if(status = 'ok', on_peak, NULL) AS on_peak, if(status = 'ok', remark, NULL) AS remark
FROM {POWER_RECORDS_SQL}
QUALIFY record_id > min(record_id) OVER (PARTITION BY file_id) AND record_text <> ''
"""

_FILES_CTE = f"""
WITH records AS (SELECT *, record_id = min(record_id) OVER (PARTITION BY file_id) AS is_header FROM {_RECORDS_SQL}),
headers AS (SELECT file_id, fields AS names FROM records WHERE is_header AND fields IS NOT NULL),
header_fields AS (
    SELECT file_id, (generate_subscripts(names, 1) - 1)::INT AS column_no, unnest(names) AS column_name FROM headers),
body AS (
    SELECT file_id, cells, row_number() OVER (PARTITION BY file_id ORDER BY record_id) AS line
    FROM records JOIN headers USING (file_id) WHERE NOT is_header AND len(fields) <= len(names)),
cell_values AS (
    SELECT file_id, column_no, column_name, line, cells[column_no + 1] AS value
    FROM header_fields LEFT JOIN body USING (file_id))
"""

COLUMN_TYPES_SQL = f"""{_FILES_CTE}
SELECT file_id, column_no, column_name, count(value) AS n_filled, CASE
    WHEN count(value) = 0 THEN 'empty'
    WHEN bool_and(regexp_full_match(value, '{_INTEGER_PATTERN}')) THEN 'integer'
    WHEN bool_and(regexp_full_match(value, '{_DECIMAL_PATTERN}')) THEN 'float'
    WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
    ELSE 'text' END AS inferred_type
FROM cell_values GROUP BY file_id, column_no, column_name
"""

NORMALISED_NAMES_SQL = rf"""{_FILES_CTE}
SELECT *, count(*) OVER (PARTITION BY file_id, clean_name) > 1 AS collides
FROM (SELECT *, replace(regexp_replace(column_name, '[ \n'']', '_', 'g'), '__', '_') AS clean_name FROM header_fields)
"""

DATE_COLUMNS_SQL = rf"""{_FILES_CTE}
SELECT *, n_date_like > 0 AS is_date FROM (
    SELECT file_id, column_no, column_name, count(*) FILTER (regexp_matches(
        value, '^(\d{{4}}[-/:]\d\d?[-/:]\d\d?|\d\d?[-/:]\d\d?[-/:]\d{{4}})')) AS n_date_like
    FROM cell_values GROUP BY ALL)
"""

INDEX_COLUMNS_SQL = f"""{_FILES_CTE},
counters AS (
    SELECT file_id, column_no, column_name, count(line) AS n_rows, count(line) > 0 AND (
        bool_and(value IS NOT DISTINCT FROM line::VARCHAR)
        OR bool_and(value IS NOT DISTINCT FROM (line - 1)::VARCHAR)) AS counts
    FROM cell_values GROUP BY file_id, column_no, column_name),
found AS (
    SELECT file_id, max(n_rows) AS n_rows, arg_min(column_name, column_no) FILTER (counts) AS by_sequence,
        CASE WHEN bool_or(column_name = 'index') THEN 'index'
             WHEN bool_or(column_name = 'Unnamed: 0') THEN 'Unnamed: 0' END AS by_name
    FROM counters GROUP BY file_id)
SELECT file_id, n_rows, coalesce(by_name, by_sequence) AS index_column,
    CASE WHEN by_name IS NOT NULL THEN 'name' WHEN by_sequence IS NOT NULL THEN 'sequence' END AS reason
FROM found
"""
