"""Convert time series into supervised learning examples using shifted targets and history windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.columns import all_finite, all_not_null, is_finite
from tidecast.jobs.datasets import CENTER_MEAL_KEYS, STATION_KEYS, STORE_ITEM_KEYS
from tidecast.operators.order import POS, order_rows
from tidecast.operators.splits import SPLIT, SplitRatios, add_split_column
from tidecast.operators.windows import (
    Lag,
    flatten_history,
    build_history_windows,
    add_lead_columns,
)
from tidecast.sources.tables import read_table


def shift_target_forward(
    spark: SparkSession, data_dir: str, steps: int = 3
) -> DataFrame:
    """Pair each complete reading's CO and NO2 with the NOx value ``steps`` readings later, across all stations."""
    readings = read_table(spark, data_dir, "air_readings").where(
        all_finite(["co", "no2", "nox"])
    )

    def build_targets(lead: Lag) -> dict[str, Column]:
        return {
            "target": lead(F.col("nox"), steps),
            "target_reading_id": lead(F.col("reading_id"), steps),
        }

    labelled = add_lead_columns(
        order_rows(readings, ["reading_id"]), steps, build_targets
    )
    return labelled.select(
        "reading_id", POS, "co", "no2", "target", "target_reading_id"
    )


def multi_step_targets(spark: SparkSession, data_dir: str, steps: int = 3) -> DataFrame:
    """Build multi-horizon forecast targets from the units of the next ``steps`` rows per store and item."""
    demand = read_table(spark, data_dir, "store_demand").where(
        all_not_null(["sale_date", "units"])
    )

    def build_targets(lead: Lag) -> dict[str, Column]:
        return {
            "targets": F.array(*(lead(F.col("units"), k) for k in range(1, steps + 1)))
        }

    labelled = add_lead_columns(
        order_rows(demand, ["sale_date", "row_id"], STORE_ITEM_KEYS),
        steps,
        build_targets,
    )
    return labelled.select("row_id", *STORE_ITEM_KEYS, "sale_date", "targets")


def flatten_history_windows(
    spark: SparkSession, data_dir: str, length: int = 3
) -> DataFrame:
    """Flatten units and price over ``length`` consecutive rows into features, with the next row's units as target."""
    demand = read_table(spark, data_dir, "store_demand").where(
        all_not_null(["sale_date", "units"]) & is_finite("price")
    )
    units = F.col("units").cast("double")
    features = [units, F.col("price")]
    ordered = order_rows(demand, ["sale_date", "row_id"], STORE_ITEM_KEYS)
    windows = build_history_windows(ordered, F.array(*features), length, ahead=1)
    return windows.select(
        *STORE_ITEM_KEYS,
        "start_pos",
        *flatten_history(length, len(features)),
        units.alias("target"),
    )


def unlabelled_windows(
    spark: SparkSession, data_dir: str, length: int = 24
) -> DataFrame:
    """Build sliding windows of ``length`` readings per station as ``[co, no2]`` pairs for a sequence model."""
    is_valid = all_not_null(["measured_at"]) & all_finite(["co", "no2"])
    readings = read_table(spark, data_dir, "air_readings").where(is_valid)
    windows = build_history_windows(
        order_rows(readings, ["measured_at", "reading_id"], STATION_KEYS),
        F.array("co", "no2"),
        length,
    )
    return windows.select(*STATION_KEYS, "start_pos", "reading_id", "history")


def windows_within_splits(
    spark: SparkSession, data_dir: str, length: int = 4
) -> DataFrame:
    """Build labelled windows of weekly orders, dropping those that cross a split boundary to prevent leakage."""
    weekly_orders = read_table(spark, data_dir, "meal_orders").where(
        all_not_null(["week_no", "num_orders"])
    )
    orders = F.col("num_orders")
    ratios = SplitRatios()
    windows = build_history_windows(
        order_rows(weekly_orders, ["week_no", "row_id"], CENTER_MEAL_KEYS),
        orders,
        length,
        ahead=1,
    )
    valid_windows = add_split_column(windows, ratios).where(
        F.col(SPLIT) == ratios.split_at(F.col("start_pos"))
    )
    return valid_windows.select(
        "row_id", *CENTER_MEAL_KEYS, SPLIT, "history", orders.alias("target")
    )
