"""Evaluation jobs for predictions reported by external models. All jobs deduplicate redelivered rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.columns import is_finite
from tidecast.jobs.datasets import (
    MODEL_SPLIT_KEYS,
    get_valid_class_predictions,
    get_valid_regression_predictions,
)
from tidecast.operators.metrics import (
    class_report,
    compute_classification_metrics,
    compute_regression_metrics,
    pivot_metrics_by_split,
    sweep_thresholds,
)
from tidecast.operators.order import POS, add_row_positions
from tidecast.operators.results import (
    build_validated_series,
    top_n_per_group,
    prediction_quality_report,
)
from tidecast.operators.splits import TEST, VAL
from tidecast.runtime import run_concurrently
from tidecast.sources.storage import materialise, resolve_output_folder, store_table
from tidecast.sources.tables import read_table

TEST_PREVIEW_ROWS = 500


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE, R2 and MAPE for each regression model and split."""
    return compute_regression_metrics(
        get_valid_regression_predictions(
            read_table(spark, data_dir, "scored_values"), MODEL_SPLIT_KEYS
        ),
        MODEL_SPLIT_KEYS,
    )


def rounded_metric_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot metrics into train, validation and test columns, rounded to three decimals, to help spot overfitting."""
    return pivot_metrics_by_split(
        regression_metrics(spark, data_dir), ["model_id"], "split_name"
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro F1, micro precision and micro recall for each classifier and split."""
    return compute_classification_metrics(
        get_valid_class_predictions(read_table(spark, data_dir, "scored_labels")),
        MODEL_SPLIT_KEYS,
    )


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and averages, for each classifier and split."""
    return class_report(
        get_valid_class_predictions(read_table(spark, data_dir, "scored_labels")),
        MODEL_SPLIT_KEYS,
    )


def threshold_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each binary classifier's confusion counts at thresholds from 10% to 90%, for threshold tuning."""
    predictions = (
        read_table(spark, data_dir, "scored_labels")
        .where(is_finite("p_positive") & F.col("actual_label").isin("0", "1"))
        .select("score_id", *MODEL_SPLIT_KEYS, "actual_label", "p_positive")
        .distinct()
    )
    return sweep_thresholds(
        predictions,
        MODEL_SPLIT_KEYS,
        F.col("actual_label") == "1",
        F.col("p_positive"),
        range(10, 100, 10),
    )


def rank_models_by_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank classifiers by validation loss (negative accuracy). Test accuracy is included for comparison only."""

    def accuracy(split: str) -> Column:
        return F.avg(
            F.when(
                F.col("split_name") == split,
                (F.col("actual") == F.col("predicted")).cast("int"),
            )
        )

    predictions = get_valid_class_predictions(
        read_table(spark, data_dir, "scored_labels").where(
            F.col("split_name").isin(VAL, TEST)
        )
    )
    metrics = predictions.groupBy("model_id").agg(
        (0 - accuracy(VAL)).alias("loss"), accuracy(TEST).alias("test_accuracy")
    )
    ranked = add_row_positions(
        materialise(metrics.where("loss IS NOT NULL")), ["loss", "model_id"]
    )
    return ranked.select(
        "model_id", "loss", (F.col(POS) + 1).alias("place"), "test_accuracy"
    )


def check_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, duplicate steps and redelivered rows per model and split, as a check before reporting."""
    return prediction_quality_report(
        read_table(spark, data_dir, "scored_values"),
        "score_id",
        MODEL_SPLIT_KEYS,
        "step_no",
    )


def first_test_results(
    spark: SparkSession, data_dir: str, n_rows: int = TEST_PREVIEW_ROWS
) -> DataFrame:
    """Return each model's first ``n_rows`` test predictions, along with its RMSE over the full test split."""
    test_df = read_table(spark, data_dir, "scored_values").where(
        F.col("split_name") == TEST
    )
    predictions = get_valid_regression_predictions(test_df, ["model_id", "step_no"])
    rmse_df = compute_regression_metrics(predictions, ["model_id"]).selectExpr(
        "model_id", "rmse AS test_rmse"
    )
    preview_df = top_n_per_group(
        predictions, ["model_id"], ["step_no", "score_id"], n_rows
    )
    return preview_df.join(rmse_df, "model_id").select(
        "model_id", POS, "score_id", "actual", "predicted", "test_rmse"
    )


def result_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one series of actual and predicted values per model, with split boundaries, for plotting.

    Writes the ``series``, its rounded ``metrics``, and the ``rejected`` models with their rejection reasons.
    """
    folder = resolve_output_folder(spark, output_dir, "result-series")
    predictions = materialise(
        read_table(spark, data_dir, "scored_values").drop("scored_at").distinct()
    )
    series, rejected = build_validated_series(
        predictions, "score_id", "model_id", "split_name", "step_no"
    )
    output_df = series.select(
        "score_id",
        "model_id",
        POS,
        "split_name",
        "actual",
        "predicted",
        "val_start",
        "test_start",
    )
    stored_series, _ = run_concurrently(
        spark,
        [
            lambda: store_table(output_df, f"{folder}/series"),
            lambda: rejected.write.parquet(f"{folder}/rejected"),
        ],
    )
    metrics = pivot_metrics_by_split(
        compute_regression_metrics(stored_series, MODEL_SPLIT_KEYS),
        ["model_id"],
        "split_name",
    )
    metrics.write.parquet(f"{folder}/metrics")
    return stored_series
