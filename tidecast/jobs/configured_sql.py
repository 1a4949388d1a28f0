"""DuckDB reference query for :func:`tidecast.jobs.configured.check_run_configs`."""

from tidecast.jobs.datasets import RAW_TABLES

_SCHEMAS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS source_table, list(column_name) AS names FROM (DESCRIBE {table})"
    for table in RAW_TABLES
)

CONFIG_VALIDATION_SQL = f"""
SELECT run_id, problem IS NULL AS valid, problem FROM (
    SELECT run_id, coalesce(drop_cols, []) AS dropped, CASE
        WHEN (lower(task_type) IN ('regression', 'classification')) IS NOT TRUE THEN 'task'
        WHEN (model_kind = 'boosted' OR model_kind = 'additive' AND lower(task_type) = 'regression') IS NOT TRUE
            THEN 'model'
        WHEN names IS NULL THEN 'table'
        WHEN list_count(dropped) < len(dropped) OR NOT list_has_all(names, dropped) THEN 'drop'
        WHEN (list_contains(names, target_col) AND NOT list_contains(dropped, target_col)) IS NOT TRUE THEN 'target'
        WHEN NOT list_contains(names, date_col) OR list_contains(dropped, date_col) THEN 'date'
        WHEN (n_hist >= 1 AND fw_steps >= 0) IS NOT TRUE THEN 'window'
        WHEN (train_ratio > 0 AND val_ratio >= 0 AND train_ratio + val_ratio <= 1) IS NOT TRUE THEN 'ratio'
        END AS problem
    FROM run_configs LEFT JOIN ({_SCHEMAS_SQL}) USING (source_table))
"""
