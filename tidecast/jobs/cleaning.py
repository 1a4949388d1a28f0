"""Data cleaning jobs: date parsing, missing value interpolation and outlier filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.jobs.datasets import STATION_KEYS
from tidecast.operators.gaps import interpolate
from tidecast.operators.order import POS, order_rows
from tidecast.operators.outliers import (
    estimate_outlier_bounds,
    fit_outlier_bounds,
    outlier_report,
)
from tidecast.operators.timeline import parse_dates
from tidecast.runtime import create_small_dataframe
from tidecast.sources.tables import read_table


def parse_mixed_dates(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse mixed-format sign-up dates into timestamps. Invalid values become null, or raise if ``strict``."""
    users = read_table(spark, data_dir, "user_activity").select("row_id", "signup_text")
    return parse_dates(users, "signup_text", "signed_up_at", strict).drop("signup_text")


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate four numeric columns by row position, treating all readings as one series in arrival order."""
    numeric_cols = ["co", "nmhc", "nox", "humidity"]
    readings = read_table(spark, data_dir, "air_readings").select(
        "reading_id", *numeric_cols
    )
    interpolated = interpolate(
        order_rows(readings, ["reading_id"]), numeric_cols, with_positions=True
    )
    return interpolated.rows.select("reading_id", POS, *numeric_cols)


def interpolate_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate four numeric columns within each station's time series, dropping readings without a timestamp."""
    numeric_cols = ["co", "nox", "ozone", "humidity"]
    output_cols = ["reading_id", *STATION_KEYS, "measured_at", *numeric_cols]
    readings = (
        read_table(spark, data_dir, "air_readings")
        .where("measured_at IS NOT NULL")
        .select(*output_cols)
    )
    return interpolate(
        order_rows(readings, ["measured_at", "reading_id"], STATION_KEYS), numeric_cols
    ).rows.select(*output_cols)


def filter_target_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retail rows whose target is within the exact IQR outlier bounds, along with those bounds."""
    target = "retail_sales_future"
    retail_df = read_table(spark, data_dir, "retail_months")
    bounds = fit_outlier_bounds(retail_df, target)
    bound_cols = [
        F.lit(getattr(bounds, name)).cast("double").alias(name)
        for name in ("lower_bound", "upper_bound")
    ]
    return retail_df.where(bounds.contain(target)).select("row_id", target, *bound_cols)


def outlier_bounds_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's exact NOx outlier bounds and count the readings below and above them."""
    return outlier_report(
        read_table(spark, data_dir, "air_readings"), "nox", STATION_KEYS
    )


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate NOx outlier bounds with a single-pass quantile sketch (0.1% rank error).

    Also returns the exact number of readings within those bounds.
    """
    readings = read_table(spark, data_dir, "air_readings")
    bounds = estimate_outlier_bounds(readings, "nox", rank_error=0.001)
    records = (
        [(*bounds, readings.where(bounds.contain("nox")).count())]
        if bounds.n_values
        else []
    )
    schema = "n_values bigint, q1 double, q3 double, lower_bound double, upper_bound double, n_kept bigint"
    return create_small_dataframe(spark, records, schema)
