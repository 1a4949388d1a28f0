"""DuckDB reference queries for the jobs in :mod:`tidecast.jobs.cleaning`."""

from tidecast.jobs.shared_sql import (
    TIME_PATTERN,
    filter_outliers_sql,
    interpolate_sql,
    numbered,
    with_iqr_bounds_sql,
)

PARSED_SIGNUPS_SQL = f"""
WITH parts AS (
    SELECT row_id, signup_text, unnest(regexp_extract(
        signup_text, '^([0-9]{{1,4}})([-/:])([0-9]{{1,2}})([-/:])([0-9]{{1,4}})( {TIME_PATTERN})?$',
        ['a', 'joint', 'b', 'second_joint', 'c', 'clock']))
    FROM user_activity),
parsed AS (
    SELECT *, try_cast(CASE
        WHEN joint <> second_joint THEN NULL
        WHEN try_cast(a AS INT) >= 1000 AND length(c) <= 2 THEN concat_ws('-', a, b, c)
        WHEN try_cast(c AS INT) >= 1000 AND length(a) <= 2
            THEN if(try_cast(a AS INT) > 12, concat_ws('-', c, b, a), concat_ws('-', c, a, b))
        END || coalesce(clock, '') AS TIMESTAMP) AS signed_up_at
    FROM parts)
SELECT row_id, signed_up_at,
    CASE WHEN coalesce(signup_text, '') = '' THEN 'missing' WHEN signed_up_at IS NULL THEN 'bad' ELSE 'ok' END AS status
FROM parsed
"""

INTERPOLATED_READINGS_SQL = f"""
SELECT reading_id, pos, co, nmhc, nox, humidity
FROM {numbered(interpolate_sql("air_readings", ["co", "nmhc", "nox", "humidity"], "reading_id"), "reading_id")}
"""

_DATED_READINGS_SQL = "(SELECT * FROM air_readings WHERE measured_at IS NOT NULL)"

INTERPOLATED_STATIONS_SQL = f"""
SELECT reading_id, station_id, measured_at, co, nox, ozone, humidity
FROM {interpolate_sql(_DATED_READINGS_SQL, ["co", "nox", "ozone", "humidity"], "measured_at, reading_id", "station_id")}
"""

FILTERED_TARGETS_SQL = f"""
SELECT row_id, retail_sales_future, lower_bound, upper_bound FROM {filter_outliers_sql("retail_months", "retail_sales_future")}
"""

STATION_OUTLIER_BOUNDS_SQL = f"""
SELECT station_id, count(*) AS n_values, q1, q3, lower_bound, upper_bound,
    count(*) FILTER (nox < lower_bound) AS n_below, count(*) FILTER (nox > upper_bound) AS n_above
FROM {with_iqr_bounds_sql("(SELECT * FROM air_readings WHERE isfinite(nox))", "nox", "station_id")} GROUP BY ALL
"""
