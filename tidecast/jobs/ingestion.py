"""Jobs for ingesting and profiling raw CSV records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.jobs.datasets import CSV_SCHEMAS
from tidecast.sources.csv_inspection import (
    date_report,
    header_report,
    index_report,
    type_report,
)
from tidecast.sources.csv_records import load_dataset
from tidecast.sources.storage import resolve_output_folder
from tidecast.sources.tables import read_table


def load_csv_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset_key: str = "power",
) -> DataFrame:
    """Parse a dataset's CSV records into typed rows with a status column, quarantining malformed records.

    The rows are cached as Parquet in ``output_dir``; later calls with the same folder read from that cache.
    """
    folder = resolve_output_folder(spark, output_dir, "datasets")
    parsed_df = load_dataset(
        read_table(spark, data_dir, "csv_records"), dataset_key, CSV_SCHEMAS, folder
    )
    return parsed_df.drop("record_text", "route")


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all of its values, falling back to text if any value fails to parse."""
    return type_report(read_table(spark, data_dir, "csv_records"))


def normalise_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise header names and flag those that collide within a file after normalisation."""
    return header_report(read_table(spark, data_dir, "csv_records"))


def detect_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's date-like string columns, which must be excluded from one-hot encoding."""
    return date_report(read_table(spark, data_dir, "csv_records"))


def detect_index_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's leftover index column, which would leak row order to a model if used as a feature."""
    return index_report(read_table(spark, data_dir, "csv_records"))
