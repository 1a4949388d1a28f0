"""DuckDB reference queries for the jobs in :mod:`tidecast.jobs.preparing`."""

from tidecast.jobs.shared_sql import (
    filter_outliers_sql,
    finite_or_null_sql,
    interpolate_sql,
    parse_date_sql,
    split,
    standardise_sql,
)


def build_preparation_cte(
    source: str,
    id_col: str,
    target_col: str,
    numeric_cols: list[str],
    categorical_cols: list[str],
    also: str = "true",
) -> str:
    """Build the CTEs ``kept`` (cleaned and split rows) and ``cells`` (one row per record and feature).

    Features are unpivoted to long format because the set of retained features depends on the data.
    """
    feature_exprs = {name: finite_or_null_sql(name) for name in numeric_cols} | {
        name: name for name in categorical_cols
    }
    fill_rate_checks = ", ".join(
        f"10 * count({expr}) OVER () >= 7 * count(*) OVER () AS has_{name}"
        for name, expr in feature_exprs.items()
    )
    is_complete = " AND ".join(
        f"(NOT has_{name} OR {name} IS NOT NULL)" for name in feature_exprs
    )
    cleaned_sql = filter_outliers_sql(
        interpolate_sql(
            f"(SELECT *, {fill_rate_checks} FROM {source})",
            [*numeric_cols, target_col],
            id_col,
        ),
        target_col,
    )
    feature_queries = [
        f"SELECT {id_col}, split, '{name}' AS name, {name} AS value FROM kept WHERE has_{name}"
        for name in numeric_cols
    ]
    feature_queries += [
        f"""SELECT {id_col}, split, '{name}_' || flag, ({name} = flag)::DOUBLE
            FROM (SELECT *, unnest((SELECT list(DISTINCT {name}) FROM kept)) AS flag FROM kept WHERE has_{name})"""
        for name in categorical_cols
    ]
    split_sql = split(
        f"(SELECT * FROM {cleaned_sql} WHERE {is_complete} AND {also})", id_col
    )
    return f"WITH kept AS MATERIALIZED {split_sql}, cells AS ({' UNION ALL '.join(feature_queries)})"


PREPARED_AIR_CTE = build_preparation_cte(
    "air_readings",
    "reading_id",
    "nox",
    ["co", "nmhc", "no2", "ozone", "temperature", "humidity", "battery_mv", "inlet_m"],
    ["wind", "note"],
    also="measured_at IS NOT NULL",
)

PREPARED_RETAIL_CTE = build_preparation_cte(
    f"(SELECT * FROM retail_months WHERE {parse_date_sql('month_text')} IS NOT NULL)",
    "row_id",
    "retail_sales_future",
    ["retail_sales", "retail_transfers", "warehouse_sales"],
    ["supplier", "item_type"],
)

PREPARED_MEALS_CTE = build_preparation_cte(
    "meal_orders",
    "row_id",
    "num_orders",
    [
        "week_no",
        "area_km2",
        "base_price",
        "checkout_price",
        "emailed",
        "featured",
        "rating",
    ],
    ["category", "cuisine"],
)

FORWARD_EXAMPLES_SQL = f"""
WITH examples AS (
    SELECT reading_id, co, no2, lag(co) OVER w AS co_lag1, lag(no2) OVER w AS no2_lag1, lead(nox, 3) OVER w AS later
    FROM {filter_outliers_sql(interpolate_sql("air_readings", ["co", "no2", "nox"], "reading_id"), "nox")}
    WHERE co IS NOT NULL AND no2 IS NOT NULL
    WINDOW w AS (ORDER BY reading_id) QUALIFY co_lag1 IS NOT NULL AND later IS NOT NULL)
SELECT reading_id, pos, split, [{", ".join(map(standardise_sql, ["co", "co_lag1", "no2", "no2_lag1"]))}] AS features,
    {standardise_sql("later")} AS target
FROM {split("examples", "reading_id")}
"""

SCALED_READINGS_SQL = f"""{PREPARED_AIR_CTE}
SELECT reading_id, pos, split, measured_at, features, {standardise_sql("nox")} AS target
FROM kept JOIN (
    SELECT reading_id, list(scaled ORDER BY name) AS features
    FROM (SELECT *, {standardise_sql("value", "name")} AS scaled FROM cells) GROUP BY reading_id) USING (reading_id)
"""

RETAIL_COLUMN_RANGES_SQL = f"""{PREPARED_RETAIL_CTE}
SELECT name AS column_name, centre, scale, (lowest - centre) / scale AS test_min, (highest - centre) / scale AS test_max
FROM (
    SELECT name, avg(value) FILTER (split = 'train') AS centre,
        coalesce(nullif(stddev_pop(value) FILTER (split = 'train'), 0), 1) AS scale,
        min(value) FILTER (split = 'test') AS lowest, max(value) FILTER (split = 'test') AS highest
    FROM (SELECT * FROM cells UNION ALL SELECT row_id, split, 'retail_sales_future', retail_sales_future FROM kept)
    GROUP BY name)
"""

_STORE_ITEM_KEYS_SQL = "store_id, item_id"
_DATED_DEMAND_SQL = "(SELECT * FROM store_demand WHERE sale_date IS NOT NULL)"

NEXT_STEP_SERIES_SQL = f"""
WITH shifted AS (
    SELECT *, lead(units) OVER (PARTITION BY {_STORE_ITEM_KEYS_SQL} ORDER BY sale_date, row_id) AS next_units
    FROM {filter_outliers_sql(interpolate_sql(_DATED_DEMAND_SQL, ["units", "price", "promo"], "sale_date, row_id", _STORE_ITEM_KEYS_SQL), "units", _STORE_ITEM_KEYS_SQL)}
    WHERE price IS NOT NULL AND promo IS NOT NULL QUALIFY next_units IS NOT NULL)
SELECT row_id, {_STORE_ITEM_KEYS_SQL}, sale_date, split, {standardise_sql("price", _STORE_ITEM_KEYS_SQL)} AS price,
    {standardise_sql("promo", _STORE_ITEM_KEYS_SQL)} AS promo, {standardise_sql("next_units", _STORE_ITEM_KEYS_SQL)} AS target
FROM {split("shifted", "sale_date, row_id", _STORE_ITEM_KEYS_SQL)} QUALIFY target IS NOT NULL
"""

SCALED_WINDOWS_SQL = f"""
WITH kept AS (
    SELECT * FROM {filter_outliers_sql(interpolate_sql("air_readings", ["co", "no2", "temperature", "nox"], "reading_id"), "nox")}
    WHERE co IS NOT NULL AND no2 IS NOT NULL AND temperature IS NOT NULL),
scaled AS (
    SELECT reading_id, pos, split, {standardise_sql("nox")} AS target,
        [{standardise_sql("co")}, {standardise_sql("no2")}, {standardise_sql("temperature")}] AS features
    FROM {split("kept", "reading_id")})
SELECT pos - 2 AS start_pos, first_value(split) OVER w AS split, reading_id, list(features) OVER w AS history, target
FROM scaled WINDOW w AS (ORDER BY pos ROWS 2 PRECEDING) QUALIFY pos >= 2
"""

_LABELLED_CYCLES_SQL = """(
    SELECT *, (dense_rank() OVER (ORDER BY state) - 1)::INT AS label FROM press_cycles
    WHERE state IS NOT NULL AND isfinite(pressure) AND isfinite(melt_temp) AND isfinite(vibration))"""

LABELLED_CYCLE_WINDOWS_SQL = f"""
WITH scaled AS (
    SELECT press_id, row_id, pos, split, label,
        [{standardise_sql("pressure")}, {standardise_sql("melt_temp")}, {standardise_sql("vibration")}] AS features
    FROM {split(_LABELLED_CYCLES_SQL, "row_id", "press_id")})
SELECT press_id, pos - 2 AS start_pos, first_value(split) OVER w AS split, row_id, list(features) OVER w AS history,
    label
FROM scaled WINDOW w AS (PARTITION BY press_id ORDER BY pos ROWS 2 PRECEDING) QUALIFY pos >= 2
"""
