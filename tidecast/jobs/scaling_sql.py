"""DuckDB reference queries for the jobs in :mod:`tidecast.jobs.scaling`."""

from tidecast.jobs.shared_sql import (
    finite_or_null_sql,
    train_value_sql,
    unpivot_sql,
    split,
    standardise_sql,
    with_iqr_bounds_sql,
)

_MEASURES = [
    "co",
    "no2",
    "nox",
    "ozone",
    "temperature",
    "humidity",
    "battery_mv",
    "inlet_m",
]

SCALER_STATISTICS_SQL = f"""
WITH train AS (SELECT * FROM {split("air_readings", "reading_id")} WHERE split = 'train'),
cells AS {unpivot_sql("train", "reading_id", _MEASURES)}
SELECT * REPLACE (if(scale = 0, 1, scale) AS scale) FROM (
    SELECT 'standard' AS scaler, column_name, count(value) AS n_values, avg(value) AS centre, stddev_pop(value) AS scale
    FROM cells GROUP BY column_name
    UNION ALL
    SELECT 'minmax', column_name, count(value), min(value), max(value) - min(value) FROM cells GROUP BY column_name
    UNION ALL
    SELECT 'robust', column_name, count(value), median(value), quantile_cont(value, 0.75) - quantile_cont(value, 0.25)
    FROM cells GROUP BY column_name)
"""


def _scale_by_quantiles_sql(
    columns: list[str],
    centre_quantile: float,
    lower_quantile: float,
    upper_quantile: float,
) -> str:
    """Build a select list that scales each column as ``(x - centre) / (upper - lower)`` using training quantiles."""
    scaled_exprs = []
    for name in columns:
        centre, lower, upper = (
            f"quantile_cont({train_value_sql(name)}, {p}) OVER ()"
            for p in (centre_quantile, lower_quantile, upper_quantile)
        )
        scaled_exprs.append(
            f"({finite_or_null_sql(name)} - {centre}) / if({upper} = {lower}, 1, {upper} - {lower}) AS {name}"
        )
    return ", ".join(scaled_exprs)


MINMAX_SCALED_MEALS_SQL = f"""
SELECT row_id, split, {_scale_by_quantiles_sql(["week_no", "base_price", "checkout_price", "num_orders"], 0, 0, 1)}
FROM {split("meal_orders", "row_id")}
"""

ROBUST_SCALED_RETAIL_SQL = f"""
SELECT row_id, split,
    {_scale_by_quantiles_sql(["retail_sales", "retail_transfers", "warehouse_sales", "retail_sales_future"], 0.5, 0.25, 0.75)}
FROM {split("retail_months", "row_id")}
"""

STANDARDISED_STATIONS_SQL = f"""
SELECT reading_id, station_id, split, {standardise_sql("co", "station_id")} AS co,
    {standardise_sql("nox", "station_id")} AS nox, {standardise_sql("temperature", "station_id")} AS temperature
FROM {split("(SELECT * FROM air_readings WHERE measured_at IS NOT NULL)", "measured_at, reading_id", "station_id")}
"""

RESTORED_ORDERS_SQL = f"""
SELECT row_id, split, {standardise_sql("num_orders")} AS scaled, num_orders::DOUBLE AS restored
FROM {split("(SELECT * FROM meal_orders WHERE num_orders IS NOT NULL)", "row_id")}
"""

RETAIL_HOLDOUT_SQL = f"""
WITH months AS {with_iqr_bounds_sql(split("retail_months", "row_id"), train_value_sql("retail_sales_future"))},
flags AS (
    SELECT supplier, row_number() OVER (ORDER BY supplier) - 1 AS flag
    FROM months WHERE split = 'train' AND supplier IS NOT NULL GROUP BY supplier)
SELECT row_id, {finite_or_null_sql("retail_sales_future")} NOT BETWEEN lower_bound AND upper_bound AS is_outlier,
    {standardise_sql("retail_sales")} AS retail_sales, {standardise_sql("retail_transfers")} AS retail_transfers,
    coalesce(flag, -1)::INT AS supplier_flag
FROM months LEFT JOIN flags USING (supplier) QUALIFY split <> 'train'
"""
