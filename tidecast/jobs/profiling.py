"""Jobs that profile raw tables for missing values, constant columns, high cardinality and out-of-order rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.jobs.datasets import RAW_TABLES, STATION_KEYS
from tidecast.operators.profile import (
    one_hot_width_report,
    missing_value_report,
    unusable_columns,
    variation_report,
)
from tidecast.operators.timeline import time_order_report
from tidecast.runtime import run_concurrently, create_small_dataframe
from tidecast.sources.tables import read_table


def profile_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw column's non-missing count and whether it would be kept for regression and classification."""
    return _union_table_reports(spark, data_dir, RAW_TABLES, missing_value_report)


def approx_one_hot_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the one-hot encoded width of each string column in a single scan, without shuffling the values."""
    tables_with_strings = [
        table_name for table_name in RAW_TABLES if table_name != "store_demand"
    ]
    return _union_table_reports(
        spark, data_dir, tables_with_strings, one_hot_width_report
    )


def find_varying_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features vary at each station, so that sensors with no data or constant values can be excluded."""
    feature_cols = [
        "co",
        "nmhc",
        "no2",
        "ozone",
        "temperature",
        "humidity",
        "battery_mv",
        "inlet_m",
    ]
    return variation_report(
        read_table(spark, data_dir, "air_readings"), STATION_KEYS, feature_cols
    )


def find_unusable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw table columns that should be dropped, with the reason: date, constant or row number."""

    def profile_table(table_name: str) -> list[tuple[str, str, str]]:
        df = read_table(spark, data_dir, table_name)
        return [
            (table_name, *finding)
            for finding in unusable_columns(df, df.columns[0]).items()
        ]

    table_findings = run_concurrently(
        spark, [partial(profile_table, table_name) for table_name in RAW_TABLES]
    )
    return create_small_dataframe(
        spark,
        chain.from_iterable(table_findings),
        "table_name string, column_name string, reason string",
    )


def check_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each station's readings arrived in chronological order, which position-based steps assume."""
    return time_order_report(
        read_table(spark, data_dir, "air_readings"),
        "measured_at",
        "reading_id",
        STATION_KEYS,
    )


def _union_table_reports(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str],
    report_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    reports = (
        report_fn(read_table(spark, data_dir, table_name)).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name in table_names
    )
    return reduce(DataFrame.unionByName, reports)
