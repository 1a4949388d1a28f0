"""End-to-end preparation jobs that turn raw data into scaled splits and exported tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.columns import all_finite, all_not_null, constant
from tidecast.jobs.datasets import (
    RETAIL_RECIPE,
    RETAIL_MEASURES,
    RETAIL_CATEGORICALS,
    STORE_ITEM_KEYS,
    USER_BINARY_LABELS,
    prepare_air,
    prepare_retail,
    prepare_users,
)
from tidecast.models.features import FeatureSet
from tidecast.models.selection import SelectionResult, select_features
from tidecast.operators.order import POS, SERIES_ROWS, add_row_positions
from tidecast.operators.splits import SPLIT
from tidecast.operators.windows import check_window
from tidecast.plans.export import export_table, range_report, save_fitted_state
from tidecast.plans.preparation import (
    PreparedDataset,
    PreparationConfig,
    encode_labels,
    find_complete_numeric_columns,
    prepare_regression,
)
from tidecast.plans.sequences import (
    prepare_class_sequences,
    prepare_each_series,
    build_scaled_windows,
)
from tidecast.runtime import create_small_dataframe
from tidecast.sources.csv_datasets import infer_table
from tidecast.sources.storage import resolve_output_folder, materialise_as_parquet
from tidecast.sources.tables import read_table


def prepare_regression_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, encode, split and standardise the air readings, and export them as CSV with their scalers.

    Returns one row per retained reading; ``features`` is sorted by feature name in code-point order.
    """
    prepared = prepare_air(spark, data_dir, number_rows=True)
    export_table(prepared, resolve_output_folder(spark, output_dir, "air-export"))
    return prepared.rows.select(
        "reading_id", POS, SPLIT, "measured_at", *_scaled_example_columns(prepared)
    )


def prepare_forward_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export readings for predicting NOx three retained rows ahead from the current and lag-1 CO and NO2 values.

    Returns one row per example; ``features`` holds the scaled ``co``, ``co_lag1``, ``no2`` and ``no2_lag1``.
    """
    readings_df = read_table(spark, data_dir, "air_readings").select(
        "reading_id", "co", "no2", "nox"
    )
    config = PreparationConfig(
        target="nox", id_column="reading_id", fw_steps=3, n_hist=2, drop_sparse=False
    )
    prepared = prepare_regression(readings_df, config)
    export_table(prepared, resolve_output_folder(spark, output_dir, "forward-export"))
    return prepared.rows.select(
        "reading_id", POS, SPLIT, *_scaled_example_columns(prepared)
    )


def prepare_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset_key: str = "air",
    target: str = "NOx(GT)",
) -> DataFrame:
    """Infer the schema of a dataset's raw CSV files, prepare the data for regression and export it.

    Date columns are not used as features, but rows missing a value in a non-sparse date column are dropped.
    Returns one row per retained record.
    """
    parsed_df, date_cols = infer_table(
        read_table(spark, data_dir, "csv_records").where(
            F.col("dataset_key") == dataset_key
        )
    )
    numbered_df = (
        add_row_positions(parsed_df, ["file_id", "record_id"])
        .drop(SERIES_ROWS)
        .withColumnRenamed(POS, "source_line")
    )
    config = PreparationConfig(
        target, id_column="source_line", carried=["record_id", "file_id", *date_cols]
    )
    prepared = prepare_regression(materialise_as_parquet(numbered_df), config)
    export_table(prepared, resolve_output_folder(spark, output_dir, "csv-export"))
    return prepared.rows.select(
        "record_id", "file_id", POS, SPLIT, *_scaled_example_columns(prepared)
    )


def _scaled_example_columns(prepared: PreparedDataset) -> list[Column]:
    features = prepared.features.scaled_array(prepared.scaler)
    return [
        features.alias("features"),
        prepared.scaler.scaled(prepared.recipe.target).alias("target"),
    ]


def prepare_classification_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Balance, shuffle, split and standardise user data for churn classification, and export it with the label encoding.

    Returns one row per retained user; ``features`` follows the table's column order.
    """
    prepared = prepare_users(read_table(spark, data_dir, "user_activity"), "is_churner")
    export_table(prepared, resolve_output_folder(spark, output_dir, "churn-export"))
    features = prepared.features.scaled_array(
        prepared.scaler, prepared.features.names
    ).alias("features")
    return prepared.rows.select(
        POS, SPLIT, "row_id", F.col("is_churner").alias("label"), features
    )


def prepare_wide_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export monthly retail data with hundreds of one-hot columns and return each column's scale and test range."""
    prepared = prepare_retail(spark, data_dir, number_rows=True)
    export_table(prepared, resolve_output_folder(spark, output_dir, "retail-export"))
    return range_report(prepared)


def prepare_selected_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    preset_features: Sequence[str] | None = None,
) -> DataFrame:
    """Export the numeric and one-hot retail features chosen by feature selection, or ``preset_features`` if given."""
    numeric_cols = [*RETAIL_MEASURES, RETAIL_RECIPE.target]
    retail_df = read_table(spark, data_dir, "retail_months").where(
        all_finite(numeric_cols) & all_not_null(RETAIL_CATEGORICALS)
    )
    config = replace(RETAIL_RECIPE, drop=(), date=None, remove_outliers=False)
    prepared = prepare_regression(
        retail_df.select("row_id", *numeric_cols, *RETAIL_CATEGORICALS), config
    ).with_selection(preset_features)
    export_table(prepared, resolve_output_folder(spark, output_dir, "selected-export"))
    feature_names = constant(sorted(prepared.features.names), "array<string>").alias(
        "feature_names"
    )
    return prepared.rows.select(
        "row_id", SPLIT, feature_names, *_scaled_example_columns(prepared)
    )


def prepare_series_forward(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare each store-item series independently to forecast units one step ahead. Writes ``rows`` and ``scalers``."""
    config = PreparationConfig(target="units", date="sale_date", fw_steps=1)
    output_folder = resolve_output_folder(spark, output_dir, "demand-series")
    prepared_df = prepare_each_series(
        read_table(spark, data_dir, "store_demand"),
        config,
        STORE_ITEM_KEYS,
        output_folder,
    )
    return prepared_df.select(
        "row_id",
        *STORE_ITEM_KEYS,
        "sale_date",
        SPLIT,
        "price",
        "promo",
        F.col("units").alias("target"),
    )


def prepare_window_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, length: int = 3
) -> DataFrame:
    """Build scaled sliding windows of ``[co, no2, temperature]`` for sequence models and save the scalers.

    The target is the NOx value of each window's last row.
    """
    check_window(length, 0)
    readings_df = read_table(spark, data_dir, "air_readings").select(
        "reading_id", "co", "no2", "temperature", "nox"
    )
    config = PreparationConfig(
        target="nox", id_column="reading_id", drop_sparse=False, number_rows=False
    )
    prepared = prepare_regression(readings_df, config)
    save_fitted_state(prepared, resolve_output_folder(spark, output_dir, "window-sets"))
    return build_scaled_windows(prepared, length).select(
        "start_pos", SPLIT, "reading_id", "history", "target"
    )


def prepare_class_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, length: int = 3
) -> DataFrame:
    """Build scaled sliding windows of ``[pressure, melt_temp, vibration]`` for each press.

    The label is the encoded state of each window's last cycle. All presses share one scaler, which is fitted on
    their training rows and saved with the label encoding.
    """
    check_window(length, 0)
    cycles_df = read_table(spark, data_dir, "press_cycles")
    cycles_df = cycles_df.select(
        "row_id", "press_id", "state", "pressure", "melt_temp", "vibration"
    )
    prepared = prepare_class_sequences(
        cycles_df, PreparationConfig(target="state"), ["press_id"]
    )
    save_fitted_state(
        prepared, resolve_output_folder(spark, output_dir, "class-windows")
    )
    windows_df = build_scaled_windows(prepared, length, ["press_id"])
    return windows_df.select(
        "press_id",
        "start_pos",
        SPLIT,
        "row_id",
        "history",
        F.col("target").alias("label"),
    )


def select_features_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select sensor features for predicting NOx by comparing them with shadow features on all complete readings."""
    candidate_cols = [
        "co",
        "no2",
        "ozone",
        "temperature",
        "humidity",
        "battery_mv",
        "inlet_m",
    ]
    readings_df = read_table(spark, data_dir, "air_readings").where(
        all_finite([*candidate_cols, "nox"])
    )
    return _selection_to_df(
        spark,
        select_features(readings_df, FeatureSet(candidate_cols), "nox", "reading_id"),
    )


def select_features_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select user features for predicting day-3 retention by comparing them with shadow features on all users."""
    users_df, classes = encode_labels(
        read_table(spark, data_dir, "user_activity"), "d3_come"
    )
    candidate_features = FeatureSet(
        find_complete_numeric_columns(
            users_df, without=["row_id", "user_id", *USER_BINARY_LABELS]
        )
    )
    return _selection_to_df(
        spark,
        select_features(
            users_df, candidate_features, "d3_come", "row_id", len(classes)
        ),
    )


def _selection_to_df(spark: SparkSession, selection: SelectionResult) -> DataFrame:
    records = [
        (
            feature,
            selection.n_rows,
            hits,
            feature in selection.confirmed,
            feature in selection.selected,
        )
        for feature, hits in selection.hits.items()
    ]
    return create_small_dataframe(
        spark,
        records,
        "feature string, n_rows bigint, hits int, confirmed boolean, selected boolean",
    )
