"""Regression and classification metrics for any number of models and splits at once.

All functions read the columns ``actual`` and ``predicted`` and aggregate map-side, so one large group
costs no more than many small ones.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.operators.splits import SPLITS

REGRESSION_METRICS = ("mse", "rmse", "mae", "r2", "mape")
REPORT_DECIMALS = 3


def compute_regression_metrics(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, MSE, RMSE, MAE, R2 and MAPE per group. Supports streaming DataFrames.

    R2 is null for a single row. If all actuals are equal it is 1 for a perfect prediction, otherwise 0. MAPE is a
    fraction and divides by machine epsilon where the actual is zero.
    """
    actual = F.col("actual").cast("double")
    abs_error = F.abs(actual - F.col("predicted"))
    n_rows = F.count(F.lit(1))
    mse = F.avg(abs_error * abs_error)
    r2 = F.when(F.min(actual) < F.max(actual), 1 - F.try_divide(mse, F.var_pop(actual)))
    return df.groupBy(*group_cols).agg(
        n_rows.alias("n_rows"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(abs_error).alias("mae"),
        r2.when(n_rows > 1, (F.max(abs_error) == 0).cast("double")).alias("r2"),
        F.avg(
            abs_error / F.greatest(F.abs(actual), F.lit(sys.float_info.epsilon))
        ).alias("mape"),
    )


def pivot_metrics_by_split(
    metrics_df: DataFrame, group_cols: Sequence[str], split_col: str
) -> DataFrame:
    """Pivot :func:`compute_regression_metrics` output to a row per group and metric and a rounded column per split."""
    split_aggs = [
        F.bround(
            F.max(F.when(F.col(split_col) == name, F.col("value"))), REPORT_DECIMALS
        ).alias(f"{name}_value")
        for name in SPLITS
    ]
    long_df = metrics_df.unpivot(
        [*group_cols, split_col], list(REGRESSION_METRICS), "metric", "value"
    )
    return long_df.groupBy(*group_cols, "metric").agg(*split_aggs)


def confusion_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` per group and (actual, predicted) label pair. Supports streaming DataFrames."""
    return df.groupBy(*group_cols, "actual", "predicted").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def _compute_per_class_metrics(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall and F1 for every actual or predicted label in each group."""
    stack_sql = "stack(2, actual, n_rows, 0L, if(actual = predicted, n_rows, 0L), predicted, 0L, n_rows, 0L)"
    counts_df = (
        confusion_counts(df, group_cols)
        .selectExpr(*group_cols, f"{stack_sql} AS (label, support, called, correct)")
        .groupBy(*group_cols, "label")
        .agg(*(F.sum(name).alias(name) for name in ("support", "called", "correct")))
    )
    return counts_df.selectExpr(
        "*",
        "coalesce(try_divide(correct, called), 0D) AS class_precision",
        "coalesce(try_divide(correct, support), 0D) AS class_recall",
        "2 * correct / (support + called) AS f1",
    )


def compute_classification_metrics(
    df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute accuracy, macro F1, micro precision and micro recall per group."""
    return (
        _compute_per_class_metrics(df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("support").alias("n_rows"),
            F.count(F.lit(1)).cast("int").alias("n_labels"),
            F.expr("sum(correct) / sum(support)").alias("accuracy"),
            F.avg("f1").alias("macro_f1"),
            F.expr("sum(correct) / sum(called)").alias("micro_precision"),
            F.expr("sum(correct) / sum(support)").alias("micro_recall"),
        )
    )


def class_report(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy, macro and weighted averages, per group."""
    metrics = ("class_precision", "class_recall", "f1")
    rollup_df = (
        _compute_per_class_metrics(df, group_cols)
        .groupingSets([[*group_cols, "label"], [*group_cols]], *group_cols, "label")
        .agg(
            F.grouping("label").alias("is_summary"),
            F.sum("support").alias("total"),
            F.expr("try_divide(sum(correct), sum(support))").alias("accuracy"),
            *(F.avg(name).alias(f"mean_{name}") for name in metrics),
            *(
                F.expr(
                    f"try_divide(sum({name} * support), sum(support)) AS weighted_{name}"
                )
                for name in metrics
            ),
        )
    )

    def build_row(kind: str, values: Sequence[str]) -> str:
        fields = ", ".join(
            f"double({value}) AS {name}" for value, name in zip(values, metrics)
        )
        return f"struct('{kind}' AS row_kind, coalesce(string(label), '') AS label, {fields}, total AS support)"

    means, weighted = (
        [f"{prefix}_{name}" for name in metrics] for prefix in ("mean", "weighted")
    )
    summary = [
        build_row("accuracy", ["null", "null", "accuracy"]),
        build_row("macro avg", means),
        build_row("weighted avg", weighted),
    ]
    rows_sql = f"if(is_summary = 1, array({', '.join(summary)}), array({build_row('class', means)}))"
    return rollup_df.selectExpr(*group_cols, f"inline({rows_sql})")


def apply_threshold(probability: Column, threshold: float) -> Column:
    """Return the binary prediction: 1 if the probability of class 1 is at least the threshold, otherwise 0."""
    return (probability >= threshold).cast("int")


def outcome_counts(is_positive: Column, predicted_positive: Column) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn``, ``tn`` and ``accuracy`` aggregates for a binary prediction."""
    return [
        F.count_if(predicted_positive & is_positive).alias("tp"),
        F.count_if(predicted_positive & ~is_positive).alias("fp"),
        F.count_if(~predicted_positive & is_positive).alias("fn"),
        F.count_if(~predicted_positive & ~is_positive).alias("tn"),
        F.avg((predicted_positive == is_positive).cast("int")).alias("accuracy"),
    ]


def sweep_thresholds(
    df: DataFrame,
    group_cols: Sequence[str],
    is_positive: Column,
    probability: Column,
    threshold_pcts: Sequence[int],
) -> DataFrame:
    """Compute :func:`outcome_counts` per group and threshold, exploding thresholds into rows only after aggregating."""
    outcomes = [
        F.struct(
            F.lit(pct).alias("threshold_pct"),
            *outcome_counts(is_positive, apply_threshold(probability, pct / 100) == 1),
        )
        for pct in threshold_pcts
    ]
    return (
        df.groupBy(*group_cols)
        .agg(F.array(*outcomes).alias("outcomes"))
        .select(*group_cols, F.inline("outcomes"))
    )
