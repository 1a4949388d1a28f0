"""Profile raw CSV files: column names, inferred types, date columns and exported index columns.

Files with an unparseable header produce no rows. Records with invalid quoting or too many fields are skipped.
All files are profiled together, and large files are distributed across tasks like any other data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.columns import clean_name_expr
from tidecast.functions.csv_fields import field_value, matches_type, split_fields
from tidecast.functions.dates import looks_like_date
from tidecast.operators.order import POS, add_row_positions
from tidecast.operators.profile import INDEX_NAMES
from tidecast.sources.csv_records import get_body_records, extract_file_headers
from tidecast.sources.storage import materialise

_PLAIN_INTEGER = r"\A(?:0|[1-9]\d{0,17})\z"


def header_report(records_df: DataFrame) -> DataFrame:
    """Report each header field's cleaned name and whether it collides with another in the same file."""
    fields_df = _explode_header_fields(extract_file_headers(records_df)).withColumn(
        "clean_name", clean_name_expr(F.col("column_name"))
    )
    return fields_df.withColumn(
        "collides",
        F.count(F.lit(1)).over(Window.partitionBy("file_id", "clean_name")) > 1,
    )


def infer_narrowest_type(value: Column) -> Column:
    """Aggregate strings to the first type that fits them all: integer, float, boolean or text (empty if all null)."""
    integer_bit = 1
    float_bit = 2
    boolean_bit = 4
    text_bit = 8
    type_mask = F.bit_or(
        F.when(matches_type(value, "bigint"), integer_bit)
        .when(matches_type(value, "double"), float_bit)
        .when(matches_type(value, "boolean"), boolean_bit)
        .when(value.isNotNull(), text_bit)
    )
    return (
        F.when(type_mask.isNull(), "empty")
        .when(type_mask == integer_bit, "integer")
        .when(type_mask <= integer_bit + float_bit, "float")
        .when(type_mask == boolean_bit, "boolean")
        .otherwise("text")
    )


def type_report(records_df: DataFrame) -> DataFrame:
    """Report the non-null count and inferred type per file and column."""
    value = F.col("value")
    stats_df = _aggregate_per_column(
        records_df,
        F.count(value).alias("n_filled"),
        infer_narrowest_type(value).alias("inferred_type"),
    )
    return stats_df.fillna({"n_filled": 0, "inferred_type": "empty"})


def date_report(records_df: DataFrame) -> DataFrame:
    """Count date-like values per file and column. Any column with at least one is flagged as a date column."""
    stats_df = _aggregate_per_column(
        records_df, F.count_if(looks_like_date(F.col("value"))).alias("n_date_like")
    )
    return stats_df.fillna({"n_date_like": 0}).withColumn(
        "is_date", F.col("n_date_like") > 0
    )


def index_report(records_df: DataFrame) -> DataFrame:
    """Detect each file's index column by name, falling back to the leftmost consecutive sequence from 0 or 1."""
    headers_df = extract_file_headers(records_df)
    int_values = F.transform(
        "fields",
        lambda field: F.when(field.rlike(_PLAIN_INTEGER), field.try_cast("bigint")),
    )
    df = materialise(
        get_data_rows(records_df, headers_df).select(
            "file_id", "record_id", int_values.alias("numbers")
        )
    )
    offset = F.col("number") - F.col(POS)
    column_stats_df = (
        add_row_positions(df, ["record_id"], ["file_id"])
        .select(
            "file_id",
            POS,
            "series_rows",
            F.posexplode("numbers").alias("column_no", "number"),
        )
        .groupBy("file_id", "series_rows", "column_no")
        .agg(
            F.count(offset).alias("n_numbers"),
            F.min(offset).alias("least"),
            F.max(offset).alias("most"),
        )
    )
    is_row_index = F.expr(
        "n_numbers = series_rows AND least = most AND least IN (0, 1)"
    )
    file_stats_df = column_stats_df.groupBy("file_id").agg(
        F.max("series_rows").alias("n_rows"),
        F.min(F.when(is_row_index, F.col("column_no"))).alias("counter"),
    )
    matched_name = F.coalesce(
        *(F.when(F.array_contains("names", name), name) for name in INDEX_NAMES)
    )
    return (
        headers_df.where("names IS NOT NULL")
        .join(file_stats_df, "file_id", "left")
        .select(
            "file_id",
            F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
            F.coalesce(matched_name, F.get("names", F.col("counter"))).alias(
                "index_column"
            ),
            F.when(matched_name.isNotNull(), "name")
            .when(F.col("counter").isNotNull(), "sequence")
            .alias("reason"),
        )
    )


def _explode_header_fields(headers_df: DataFrame) -> DataFrame:
    return headers_df.select(
        "file_id", F.posexplode("names").alias("column_no", "column_name")
    )


def get_data_rows(records_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return the well-formed, non-header records with their parsed ``fields``."""
    # The generator blocks predicate pushdown of the filter below, which would split every record twice.
    fields = F.explode(F.array(split_fields(F.col("record_text"))))
    return (
        get_body_records(records_df, headers_df)
        .withColumn("fields", fields)
        .where("array_size(fields) <= width")
    )


def _aggregate_per_column(records_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate ``value`` per file and column. Columns with no records get null aggregates."""
    headers_df = extract_file_headers(records_df)
    cells_df = get_data_rows(records_df, headers_df).select(
        "file_id", F.posexplode("fields").alias("column_no", "field")
    )
    stats_df = (
        cells_df.withColumn("value", field_value(F.col("field")))
        .groupBy("file_id", "column_no")
        .agg(*aggregates)
    )
    return _explode_header_fields(headers_df).join(
        stats_df, ["file_id", "column_no"], "left"
    )
