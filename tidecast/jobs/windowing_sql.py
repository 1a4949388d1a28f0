"""DuckDB reference queries for :mod:`tidecast.jobs.windowing`."""

SHIFTED_TARGETS_SQL = """
SELECT reading_id, row_number() OVER w - 1 AS pos, co, no2,
    lead(nox, 3) OVER w AS target, lead(reading_id, 3) OVER w AS target_reading_id
FROM air_readings WHERE isfinite(co) AND isfinite(no2) AND isfinite(nox)
WINDOW w AS (ORDER BY reading_id) QUALIFY target IS NOT NULL
"""

MULTI_STEP_TARGETS_SQL = """
SELECT row_id, store_id, item_id, sale_date, list(units) OVER (
    PARTITION BY store_id, item_id ORDER BY sale_date, row_id ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS targets
FROM store_demand WHERE sale_date IS NOT NULL AND units IS NOT NULL QUALIFY len(targets) = 3
"""

FLAT_WINDOWS_SQL = """
SELECT store_id, item_id, row_number() OVER w - 1 AS start_pos, units::DOUBLE AS x0, price AS x1,
    lead(units::DOUBLE, 1) OVER w AS x2, lead(price, 1) OVER w AS x3,
    lead(units::DOUBLE, 2) OVER w AS x4, lead(price, 2) OVER w AS x5, lead(units::DOUBLE, 3) OVER w AS target
FROM store_demand WHERE sale_date IS NOT NULL AND units IS NOT NULL AND isfinite(price)
WINDOW w AS (PARTITION BY store_id, item_id ORDER BY sale_date, row_id) QUALIFY target IS NOT NULL
"""

STATION_WINDOWS_SQL = """
SELECT station_id, row_number() OVER w - 24 AS start_pos, reading_id, list([co, no2]) OVER w AS history
FROM air_readings WHERE measured_at IS NOT NULL AND isfinite(co) AND isfinite(no2)
WINDOW w AS (PARTITION BY station_id ORDER BY measured_at, reading_id ROWS 23 PRECEDING) QUALIFY start_pos >= 0
"""

WINDOWS_WITHIN_SPLITS_SQL = """
SELECT row_id, center_id, meal_id, split, list(num_orders) OVER (
        PARTITION BY center_id, meal_id, split ORDER BY pos ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS history,
    num_orders AS target
FROM (
    SELECT *, CASE WHEN pos < n * 8 // 10 THEN 'train' WHEN pos < n * 9 // 10 THEN 'val' ELSE 'test' END AS split
    FROM (SELECT *, row_number() OVER (PARTITION BY center_id, meal_id ORDER BY week_no, row_id) - 1 AS pos,
              count(*) OVER (PARTITION BY center_id, meal_id) AS n
          FROM meal_orders WHERE week_no IS NOT NULL AND num_orders IS NOT NULL))
QUALIFY len(history) = 4
"""
