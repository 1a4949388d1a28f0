"""DuckDB reference queries for the jobs in :mod:`tidecast.jobs.profiling`."""

from tidecast.jobs.datasets import RAW_TABLES
from tidecast.jobs.shared_sql import unpivot_sql

_CELL_STRUCT_SQL = (
    """{'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS "\\0" """
)
_UNPIVOTED_CELLS_SQL = " UNION ALL ".join(f"""SELECT '{table}' AS table_name, * FROM (
        UNPIVOT (SELECT {_CELL_STRUCT_SQL} FROM {table})
        ON COLUMNS(*) INTO NAME column_name VALUE cell)""" for table in RAW_TABLES)

MISSING_VALUES_SQL = f"""
SELECT table_name, column_name, n_rows, n_filled, 10 * n_filled >= 7 * n_rows AS keep_regression,
    type IN ('BIGINT', 'INTEGER', 'DOUBLE', 'BOOLEAN') AND n_filled = n_rows AS keep_classification
FROM (
    SELECT table_name, column_name, cell.type AS type, count(*) AS n_rows,
        count(cell.text) FILTER (cell.type <> 'DOUBLE' OR isfinite(try_cast(cell.text AS DOUBLE))) AS n_filled
    FROM ({_UNPIVOTED_CELLS_SQL}) GROUP BY 1, 2, 3)
"""

_NUMBERED_CELLS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, * FROM (
        UNPIVOT (SELECT row_number() OVER (ORDER BY #1) AS line, {_CELL_STRUCT_SQL} FROM {table})
        ON COLUMNS(* EXCLUDE line) INTO NAME column_name VALUE cell)"""
    for table in RAW_TABLES
)
_DATE_LIKE_PATTERN = (
    "^([0-9]{4}[-/:][0-9]{1,2}[-/:][0-9]{1,2}|[0-9]{1,2}[-/:][0-9]{1,2}[-/:][0-9]{4})"
)

UNUSABLE_COLUMNS_SQL = f"""
WITH cells AS (
    SELECT *, cell.type IN ('BIGINT', 'INTEGER', 'DOUBLE') AS is_numeric, try_cast(cell.text AS DOUBLE) AS number
    FROM ({_NUMBERED_CELLS_SQL}) WHERE column_name NOT IN ('row_id', 'reading_id'))
SELECT table_name, column_name,
    CASE WHEN is_numeric AND count(*) IN (count_if(number = line), count_if(number = line - 1)) THEN 'row_number'
         WHEN is_numeric AND count(DISTINCT number) FILTER (isfinite(number)) < 2 THEN 'constant'
         WHEN bool_or(cell.type IN ('DATE', 'TIMESTAMP') OR regexp_matches(cell.text, '{_DATE_LIKE_PATTERN}')) THEN 'date'
    END AS reason
FROM cells GROUP BY table_name, column_name, is_numeric HAVING reason IS NOT NULL
"""

_FEATURES = [
    "co",
    "nmhc",
    "no2",
    "ozone",
    "temperature",
    "humidity",
    "battery_mv",
    "inlet_m",
]

VARYING_COLUMNS_SQL = f"""
SELECT station_id, column_name, count(value) AS n_values, stddev_samp(value) AS deviation,
    count(DISTINCT value) > 1 AS varies
FROM {unpivot_sql("air_readings", "station_id", _FEATURES)} GROUP BY station_id, column_name
"""

TIME_ORDER_SQL = """
SELECT *, n_backward = 0 AND n_undated = 0 AS is_ordered FROM (
    SELECT station_id, count(*) AS n_rows, count(*) - count(measured_at) AS n_undated,
        count(*) FILTER (measured_at < previous) AS n_backward, count(*) FILTER (measured_at = previous) AS n_equal
    FROM (SELECT *, lag(measured_at IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY reading_id) AS previous
          FROM air_readings)
    GROUP BY station_id)
"""
