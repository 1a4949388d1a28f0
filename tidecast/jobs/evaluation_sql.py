"""DuckDB reference queries for the jobs in :mod:`tidecast.jobs.evaluation`."""

VALID_REGRESSION_PREDICTIONS_SQL = """(
    SELECT DISTINCT *, actual - predicted AS e FROM scored_values WHERE isfinite(actual) AND isfinite(predicted))"""
VALID_CLASS_PREDICTIONS_SQL = """(
    SELECT DISTINCT * FROM scored_labels WHERE actual_label IS NOT NULL AND predicted_label IS NOT NULL)"""

REGRESSION_METRICS_SQL = f"""
SELECT model_id, split_name, count(*) AS n_rows, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
    CASE WHEN count(*) = 1 THEN NULL WHEN count(DISTINCT actual) = 1 THEN bool_and(e = 0)::DOUBLE
         ELSE 1 - avg(e * e) / var_pop(actual) END AS r2,
    avg(abs(e) / greatest(abs(actual), 2.220446049250313e-16)) AS mape
FROM {VALID_REGRESSION_PREDICTIONS_SQL} GROUP BY model_id, split_name
"""

_ROUNDED_COLUMNS_SQL = ", ".join(
    f"printf('%.3f', max(value) FILTER (split_name = '{split}'))::DOUBLE AS {split}_value"
    for split in ("train", "val", "test")
)

ROUNDED_METRICS_SQL = f"""
SELECT model_id, metric, {_ROUNDED_COLUMNS_SQL}
FROM (SELECT *, unnest(['mse', 'rmse', 'mae', 'r2', 'mape']) AS metric, unnest([mse, rmse, mae, r2, mape]) AS value
      FROM ({REGRESSION_METRICS_SQL}))
GROUP BY model_id, metric
"""

_CLASS_METRICS_CTE = f"""
WITH counts AS (
    SELECT model_id, split_name, label, count(*) FILTER (actual_label = label) AS support,
        count(*) FILTER (predicted_label = label) AS n_called,
        count(*) FILTER (actual_label = predicted_label) AS correct
    FROM (SELECT *, unnest(list_distinct([actual_label, predicted_label])) AS label FROM {VALID_CLASS_PREDICTIONS_SQL})
    GROUP BY model_id, split_name, label),
classes AS (
    SELECT *, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM (SELECT *, if(n_called = 0, 0, correct / n_called) AS p, if(support = 0, 0, correct / support) AS r
          FROM counts))
"""

CLASSIFICATION_METRICS_SQL = f"""{_CLASS_METRICS_CTE}
SELECT model_id, split_name, sum(support)::BIGINT AS n_rows, count(*)::INT AS n_labels,
    sum(correct) / sum(support) AS accuracy, avg(f) AS macro_f1, accuracy AS micro_precision, accuracy AS micro_recall
FROM classes GROUP BY model_id, split_name
"""

CLASS_REPORT_SQL = f"""{_CLASS_METRICS_CTE}
SELECT model_id, split_name, 'class' AS row_kind, label, p AS class_precision, r AS class_recall, f AS f1, support
FROM classes
UNION ALL
SELECT model_id, split_name, 'macro avg', '', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY 1, 2
UNION ALL
SELECT model_id, split_name, 'weighted avg', '', sum(p * support) / sum(support), sum(r * support) / sum(support),
    sum(f * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY 1, 2
UNION ALL
SELECT model_id, split_name, 'accuracy', '', NULL, NULL, sum(correct) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY 1, 2
"""

THRESHOLD_COUNTS_SQL = """
SELECT model_id, split_name, threshold_pct,
    count(*) FILTER (is_called AND is_positive) AS tp, count(*) FILTER (is_called AND NOT is_positive) AS fp,
    count(*) FILTER (NOT is_called AND is_positive) AS fn, count(*) FILTER (NOT is_called AND NOT is_positive) AS tn,
    avg((is_called = is_positive)::INT) AS accuracy
FROM (
    SELECT *, p_positive >= threshold_pct / 100 AS is_called, actual_label = '1' AS is_positive
    FROM (SELECT DISTINCT *, unnest(range(10, 100, 10))::INT AS threshold_pct
          FROM scored_labels WHERE isfinite(p_positive) AND actual_label IN ('0', '1')))
GROUP BY model_id, split_name, threshold_pct
"""

MODEL_RANKING_SQL = f"""
SELECT model_id, loss, row_number() OVER (ORDER BY loss, model_id) AS place, test_accuracy
FROM (
    SELECT model_id, 0 - avg((actual_label = predicted_label)::INT) FILTER (split_name = 'val') AS loss,
        avg((actual_label = predicted_label)::INT) FILTER (split_name = 'test') AS test_accuracy
    FROM {VALID_CLASS_PREDICTIONS_SQL} GROUP BY model_id)
WHERE loss IS NOT NULL
"""

PREDICTION_CHECKS_SQL = """
SELECT *, n_missing_actual = 0 AND n_missing_predicted = 0 AND n_repeated_steps = 0 AS passed FROM (
    SELECT model_id, split_name, count(DISTINCT score_id) AS n_rows, count(*) - n_rows AS n_redelivered,
        count(DISTINCT score_id) FILTER (isfinite(actual) IS NOT TRUE) AS n_missing_actual,
        count(DISTINCT score_id) FILTER (isfinite(predicted) IS NOT TRUE) AS n_missing_predicted,
        n_rows - count(DISTINCT step_no) AS n_repeated_steps
    FROM scored_values GROUP BY model_id, split_name)
"""

FIRST_TEST_ROWS_SQL = f"""
SELECT model_id, (row_number() OVER (PARTITION BY model_id ORDER BY step_no, score_id) - 1)::INT AS pos,
    score_id, actual, predicted, sqrt(avg(e * e) OVER (PARTITION BY model_id)) AS test_rmse
FROM {VALID_REGRESSION_PREDICTIONS_SQL} WHERE split_name = 'test' QUALIFY pos < 500
"""

VALIDATED_SERIES_SQL = f"""
SELECT *, min(pos) FILTER (split_name = 'val') OVER (PARTITION BY model_id) AS val_start,
    min(pos) FILTER (split_name = 'test') OVER (PARTITION BY model_id) AS test_start
FROM (
    SELECT score_id, model_id, row_number() OVER (
            PARTITION BY model_id ORDER BY list_position(['train', 'val', 'test'], split_name), step_no) - 1 AS pos,
        split_name, actual, predicted
    FROM (SELECT DISTINCT * FROM scored_values WHERE split_name IN ('train', 'val', 'test'))
    WHERE model_id NOT IN (
        SELECT model_id FROM ({PREDICTION_CHECKS_SQL}) WHERE NOT passed AND split_name IN ('train', 'val', 'test')))
"""
