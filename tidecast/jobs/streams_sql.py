"""DuckDB reference queries for the output of :mod:`tidecast.jobs.streams` once all input is processed."""

from tidecast.jobs.evaluation_sql import (
    VALID_CLASS_PREDICTIONS_SQL,
    VALID_REGRESSION_PREDICTIONS_SQL,
)
from tidecast.jobs.ingestion_sql import POWER_RECORDS_SQL
from tidecast.jobs.shared_sql import (
    train_value_sql,
    interpolate_sql,
    unpivot_sql,
    split,
    standardise_sql,
    with_iqr_bounds_sql,
)

RECORD_COUNTS_SQL = f"""
SELECT file_id, count(*) FILTER (is_skipped) AS n_skipped,
    count(*) FILTER (NOT is_skipped AND status <> 'ok') AS n_rejected,
    count(*) FILTER (NOT is_skipped AND status = 'ok') AS n_loaded,
    sum(load_kw) FILTER (NOT is_skipped AND status = 'ok') AS total_load_kw
FROM (SELECT *, record_text = '' OR starts_with(record_text, 'meter,') AS is_skipped FROM {POWER_RECORDS_SQL})
GROUP BY file_id
"""

LATEST_DEMAND_SQL = """
SELECT store_id, item_id, sale_date, row_id, units, price, promo, count(*) OVER w AS n_versions
FROM store_demand WHERE sale_date IS NOT NULL
WINDOW w AS (PARTITION BY store_id, item_id, sale_date) QUALIFY row_id = max(row_id) OVER w
"""

STATION_STATISTICS_SQL = f"""
SELECT station_id, column_name, count(*) AS n_rows, count(value) AS n_filled,
    10 * count(value) >= 7 * count(*) AS is_dense,
    avg(value) AS mean_value, stddev_pop(value) AS deviation, min(value) AS min_value, max(value) AS max_value
FROM {unpivot_sql("air_readings", "station_id", ["co", "nmhc", "no2", "nox", "ozone", "humidity"])}
GROUP BY station_id, column_name
"""

_FLAGGED_MISSING_SQL = (
    "(SELECT *, isfinite(nox) IS NOT TRUE AS was_missing FROM air_readings)"
)

INTERPOLATED_NOX_SQL = f"""
SELECT reading_id, station_id, nox, was_missing FROM {interpolate_sql(_FLAGGED_MISSING_SQL, ["nox"], "reading_id", "station_id")}
"""

ARRIVAL_WINDOWS_SQL = """
SELECT row_id, store_id, item_id, row_number() OVER w - 1 AS pos, list(units) OVER w AS history, units AS target
FROM store_demand WHERE units IS NOT NULL
WINDOW w AS (PARTITION BY store_id, item_id ORDER BY row_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) QUALIFY pos >= 7
"""

PREPARED_READINGS_SQL = f"""
SELECT reading_id,
    CASE WHEN z_co + z_no2 + z_nox IS NULL THEN 'incomplete'
         WHEN nox NOT BETWEEN lower_bound AND upper_bound THEN 'outlier' ELSE 'ok' END AS status,
    if(status = 'ok', z_co, NULL) AS co, if(status = 'ok', z_no2, NULL) AS no2, if(status = 'ok', z_nox, NULL) AS nox
FROM (
    SELECT *, {standardise_sql("co")} AS z_co, {standardise_sql("no2")} AS z_no2, {standardise_sql("nox")} AS z_nox
    FROM {with_iqr_bounds_sql(split("air_readings", "reading_id"), train_value_sql("nox"))})
"""

DAILY_ERRORS_SQL = f"""
SELECT model_id, scored_at::DATE AS scored_on, count(*) AS n_rows, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
    avg(abs(e)) AS mae, avg(abs(e) / greatest(abs(actual), 2.220446049250313e-16)) AS mape
FROM {VALID_REGRESSION_PREDICTIONS_SQL} WHERE scored_at IS NOT NULL GROUP BY 1, 2
"""

CONFUSION_COUNTS_SQL = f"""
SELECT model_id, split_name, actual_label, predicted_label, count(*) AS n_rows FROM {VALID_CLASS_PREDICTIONS_SQL} GROUP BY ALL
"""
