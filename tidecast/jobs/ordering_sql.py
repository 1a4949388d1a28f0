"""DuckDB reference queries for the jobs in :mod:`tidecast.jobs.ordering`."""

from tidecast.jobs.shared_sql import (
    numbered,
    parse_date_sql,
    parse_timestamp_sql,
    split,
)

TIME_ORDERED_PLANS_SQL = f"""
SELECT row_id, planned_at, row_number() OVER (ORDER BY planned_at NULLS LAST, row_id) - 1 AS pos,
    row_number() OVER (ORDER BY row_id) - 1 AS arrival_pos
FROM (SELECT row_id, {parse_timestamp_sql("moment")} AS planned_at
      FROM (SELECT row_id, order_date || ' ' || coalesce(order_time, '00:00:00') AS moment FROM factory_orders))
"""

SYNTHETIC_DATES_SQL = f"""
SELECT row_id, center_id, meal_id, split,
    DATE '2018-01-01' + (pos + 1 - count(DISTINCT split) OVER (PARTITION BY center_id, meal_id ORDER BY pos))::INT
        AS stand_in_date
FROM {split("meal_orders", "week_no NULLS LAST, row_id", "center_id, meal_id")}
"""

POSITIONAL_JOIN_SQL = f"""
SELECT pos, nox, measured_at
FROM {numbered("(SELECT reading_id, nox FROM air_readings WHERE isfinite(nox))", "reading_id")}
FULL JOIN {numbered("(SELECT reading_id, measured_at FROM air_readings WHERE measured_at IS NOT NULL)", "reading_id")}
USING (pos)
"""

SPLIT_BOUNDARIES_SQL = f"""
SELECT split, count(*) AS n_rows, min(pos) AS first_pos, min(reading_id) AS first_reading_id,
    max(reading_id) AS last_reading_id, min(measured_at) AS earliest, max(measured_at) AS latest
FROM {split("air_readings", "reading_id", train=0.7, val=0.1)} GROUP BY split
"""

TRIAL_RUN_SPLIT_SQL = f"""
SELECT row_id, pos, split, num_orders
FROM {split("(SELECT * FROM meal_orders ORDER BY row_id LIMIT 10000)", "row_id", train=0.7, val=0.15)}
"""

SPLIT_PLANS_SQL = f"""
SELECT row_id, pos, split, {parse_date_sql("order_date")} AS plan_date,
    expected_qty, last_year_qty, next_day_qty, backlog_qty, planned_qty
FROM {split("factory_orders", "row_id", train=0.7, val=0.15, each=True)}
"""

COMBINED_TRAIN_VAL_SQL = f"""
WITH parts AS (SELECT split AS set_name, row_id, num_orders FROM {split("meal_orders", "row_id")})
SELECT set_name, row_number() OVER (PARTITION BY set_name ORDER BY row_id) - 1 AS pos, row_id, num_orders
FROM (SELECT * FROM parts UNION ALL SELECT 'val', row_id, num_orders FROM parts WHERE set_name = 'train')
"""
