"""Jobs that number, align and split ordered tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.columns import is_finite
from tidecast.functions.dates import stand_in_date
from tidecast.jobs.datasets import CENTER_MEAL_KEYS, ORDER_QUANTITIES, ORDERS_RECIPE
from tidecast.operators.order import POS, order_rows, add_row_positions
from tidecast.operators.sampling import shuffle_train
from tidecast.operators.splits import (
    SPLIT,
    SplitRatios,
    filter_first_n_by_id,
    split_by_id,
    split_summary,
    synthetic_day_number,
    split_with_train_in_val,
    add_split_column,
)
from tidecast.operators.timeline import add_positions_by_date, zip_by_position
from tidecast.plans.export import quarantine
from tidecast.plans.preparation import prepare_as_is
from tidecast.sources.storage import materialise, resolve_output_folder
from tidecast.sources.tables import read_table

TRIAL_RUN_ROWS = 10_000


def sort_by_date(
    spark: SparkSession, data_dir: str, date: str | None = "order_date"
) -> DataFrame:
    """Return each order plan's chronological position and arrival position. Undated plans sort last."""
    plans_df = read_table(spark, data_dir, "factory_orders").select(
        "row_id", "order_date", "order_time"
    )
    arrival_order_df = materialise(
        add_row_positions(plans_df, ["row_id"]).withColumnRenamed(POS, "arrival_pos")
    )
    time_order_df = add_positions_by_date(
        arrival_order_df, date, "row_id", into="planned_at", time="order_time"
    )
    return time_order_df.select("row_id", "planned_at", POS, "arrival_pos")


def assign_stand_in_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign synthetic daily dates from 2018-01-01 to each undated meal series so it can be used for forecasting."""
    orders_df = add_split_column(
        add_row_positions(
            read_table(spark, data_dir, "meal_orders"),
            ["week_no", "row_id"],
            CENTER_MEAL_KEYS,
        )
    )
    return orders_df.select(
        "row_id",
        *CENTER_MEAL_KEYS,
        SPLIT,
        stand_in_date(synthetic_day_number()).alias("stand_in_date"),
    )


def attach_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join NOx values to reading timestamps by row position, since they share no join key."""
    readings_df = read_table(spark, data_dir, "air_readings")
    n_rows = readings_df.count()
    nox_df = readings_df.where(is_finite("nox")).select("reading_id", "nox")
    timestamps_df = readings_df.where("measured_at IS NOT NULL").select(
        "reading_id", "measured_at"
    )
    return zip_by_position(
        *(
            order_rows(df, ["reading_id"], n_rows=n_rows)
            for df in (nox_df, timestamps_df)
        )
    )


def split_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the boundaries of a 70/10/20 split of the readings. Overlapping date ranges indicate late-arriving rows."""
    readings_df = split_by_id(
        read_table(spark, data_dir, "air_readings"), "reading_id", SplitRatios(0.7, 0.1)
    )
    return split_summary(readings_df, "reading_id", "measured_at")


def first_rows_split(
    spark: SparkSession, data_dir: str, n_rows: int = TRIAL_RUN_ROWS
) -> DataFrame:
    """Split the first ``n_rows`` meal orders 70/15/15 for a quick trial run."""
    first_orders_df = filter_first_n_by_id(
        read_table(spark, data_dir, "meal_orders"), "row_id", n_rows
    )
    numbered_df = order_rows(first_orders_df, ["row_id"], n_rows=n_rows).numbered()
    return add_split_column(numbered_df, SplitRatios(0.7, 0.15)).select(
        "row_id", POS, SPLIT, "num_orders"
    )


def split_prepared_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the order plans without cleaning. Rows with unparseable dates are kept and also listed in ``bad_dates``."""
    config = replace(
        ORDERS_RECIPE,
        drop=[col_name for col_name in ORDERS_RECIPE.drop if col_name != "order_date"],
        date="order_date",
    )
    prepared = prepare_as_is(read_table(spark, data_dir, "factory_orders"), config)
    quarantine(prepared, resolve_output_folder(spark, output_dir, "split-orders"))
    plan_date = F.col("order_date").alias("plan_date")
    return prepared.rows.select(
        "row_id", POS, SPLIT, plan_date, *ORDER_QUANTITIES, ORDERS_RECIPE.target
    )


def shuffle_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training plans a reproducible random order. Validation and test positions are unchanged."""
    numbered_df = add_row_positions(
        read_table(spark, data_dir, "factory_orders"), ["row_id"]
    )
    plans_df = materialise(
        add_split_column(numbered_df, ORDERS_RECIPE.ratios).select("row_id", SPLIT, POS)
    )
    return shuffle_train(plans_df, "row_id", into="new_pos")


def combine_train_val(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split meal orders into train, validation and test sets, prepending all training rows to the validation set."""
    split_df = split_with_train_in_val(
        add_row_positions(read_table(spark, data_dir, "meal_orders"), ["row_id"])
    )
    return split_df.select(F.col(SPLIT).alias("set_name"), POS, "row_id", "num_orders")
