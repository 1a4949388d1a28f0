"""Shared definitions for the standard tables: series keys, CSV schemas and preparation configs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.columns import all_finite, all_not_null
from tidecast.operators.results import deduplicate_by_id
from tidecast.operators.splits import SplitRatios
from tidecast.operators.timeline import get_latest_versions
from tidecast.plans.preparation import (
    PreparedDataset,
    PreparationConfig,
    prepare_as_is,
    prepare_classification,
    prepare_regression,
)
from tidecast.sources.tables import read_table

RAW_TABLES = (
    "air_readings",
    "store_demand",
    "meal_orders",
    "retail_months",
    "user_activity",
    "factory_orders",
)

STATION_KEYS = ("station_id",)
STORE_ITEM_KEYS = ("store_id", "item_id")
CENTER_MEAL_KEYS = ("center_id", "meal_id")
MODEL_SPLIT_KEYS = ("model_id", "split_name")

USER_BINARY_LABELS = ("is_churner", "d3_come", "is_purchaser")
RETAIL_MEASURES = ("retail_sales", "retail_transfers", "warehouse_sales")
RETAIL_CATEGORICALS = ("supplier", "item_type")
ORDER_QUANTITIES = ("expected_qty", "last_year_qty", "next_day_qty", "backlog_qty")

CSV_SCHEMAS = {
    "power": {
        "meter": "string",
        "read_time": "timestamp_ntz",
        "load_kw": "double",
        "amps": "bigint",
        "on_peak": "boolean",
        "remark": "string",
    }
}

AIR_RECIPE = PreparationConfig(
    target="nox", id_column="reading_id", drop=STATION_KEYS, date="measured_at"
)
MEALS_RECIPE = PreparationConfig(target="num_orders", drop=CENTER_MEAL_KEYS)
RETAIL_RECIPE = PreparationConfig(
    target="retail_sales_future", drop=("item_code", "item_text"), date="month_text"
)
ORDERS_RECIPE = PreparationConfig(
    target="planned_qty",
    drop=(
        "product_number",
        "weekday_name",
        "temperature",
        "humidity",
        "order_date",
        "order_time",
    ),
    ratios=SplitRatios(0.7, 0.15, floor_each=True),
    scaler=None,
)


def prepare_air(
    spark: SparkSession, data_dir: str, number_rows: bool = False
) -> PreparedDataset:
    """Prepare all stations' readings as a single cleaned series for predicting NOx."""
    return prepare_regression(
        read_table(spark, data_dir, "air_readings"),
        replace(AIR_RECIPE, number_rows=number_rows),
    )


def prepare_meals(
    spark: SparkSession, data_dir: str, number_rows: bool = False
) -> PreparedDataset:
    """Prepare all meal orders as a single cleaned series for predicting the number of orders."""
    return prepare_regression(
        read_table(spark, data_dir, "meal_orders"),
        replace(MEALS_RECIPE, number_rows=number_rows),
    )


def prepare_retail(
    spark: SparkSession, data_dir: str, number_rows: bool = False
) -> PreparedDataset:
    """Prepare the monthly retail rows that have a valid date for predicting next month's sales."""
    return prepare_regression(
        read_table(spark, data_dir, "retail_months"),
        replace(RETAIL_RECIPE, number_rows=number_rows),
    )


def prepare_orders(
    spark: SparkSession, data_dir: str, number_rows: bool = False
) -> PreparedDataset:
    """Prepare the order plans, already cleaned upstream, for predicting the planned quantity."""
    return prepare_as_is(
        read_table(spark, data_dir, "factory_orders"),
        replace(ORDERS_RECIPE, number_rows=number_rows),
    )


def load_users_with_binary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user table with each binary label encoded as 1 or 0."""
    binary_labels = {
        name: (F.col(name) == 1).cast("int") for name in USER_BINARY_LABELS
    }
    return read_table(spark, data_dir, "user_activity").withColumns(binary_labels)


def prepare_users(
    users: DataFrame, target: str, ratios: SplitRatios = SplitRatios()
) -> PreparedDataset:
    """Balance and shuffle users for ``target``, dropping the other binary labels to prevent target leakage."""
    drop_cols = ["user_id", *(name for name in USER_BINARY_LABELS if name != target)]
    return prepare_classification(
        users, PreparationConfig(target=target, drop=drop_cols, ratios=ratios)
    )


def load_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest complete demand record for each store, item and date."""
    required_cols = ["sale_date", "units", "promo"]
    demand_df = (
        read_table(spark, data_dir, "store_demand")
        .where(all_not_null(required_cols))
        .select("row_id", *STORE_ITEM_KEYS, *required_cols)
    )
    return get_latest_versions(demand_df, [*STORE_ITEM_KEYS, "sale_date"], "row_id")


def get_valid_regression_predictions(
    predictions: DataFrame, extra_cols: Sequence[str]
) -> DataFrame:
    """Return rows with finite ``actual`` and ``predicted`` values, deduplicated by ``score_id``."""
    value_cols = ["actual", "predicted"]
    return deduplicate_by_id(
        predictions.where(all_finite(value_cols)).select(
            "score_id", *extra_cols, *value_cols
        ),
        "score_id",
    )


def get_valid_class_predictions(predictions: DataFrame) -> DataFrame:
    """Return rows with non-null labels, renamed to ``actual`` and ``predicted``, deduplicated by ``score_id``."""
    renamed = predictions.selectExpr(
        "score_id",
        *MODEL_SPLIT_KEYS,
        "actual_label AS actual",
        "predicted_label AS predicted",
    )
    return deduplicate_by_id(
        renamed.where(all_not_null(["actual", "predicted"])), "score_id"
    )
