"""Parse CSV files from a landing table of raw records.

The table has the columns ``record_id`` (line order), ``file_id``, ``dataset_key`` and ``record_text``. A
file's first record is its header.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import column, columns, quoted
from tidecast.functions.csv_fields import field_value, split_fields, try_cast_value
from tidecast.operators.lookup import join_lookup
from tidecast.sources.storage import materialise, write_once

# A dataset's schema: field names mapped to data types, in file order.
Layout = Mapping[str, str]


def extract_file_headers(records_df: DataFrame) -> DataFrame:
    """Materialise one row per file with its ``header_id`` and field ``names`` (null if the header is unparseable)."""
    first_records_df = records_df.groupBy("file_id").agg(
        F.min("record_id").alias("header_id"),
        F.min_by("record_text", "record_id").alias("text"),
    )
    return materialise(
        first_records_df.select(
            "file_id", "header_id", split_fields(F.col("text")).alias("names")
        )
    )


def get_body_records(records_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return the non-empty, non-header records, with the header's field count as ``width``."""
    widths_df = headers_df.select(
        "file_id", "header_id", F.array_size("names").alias("width")
    )
    joined_df = join_lookup(
        records_df.where("record_text != ''"), widths_df, ["file_id"], "inner"
    )
    return joined_df.where("record_id != header_id").drop("header_id")


def parse_records(records_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse each record into typed columns and add a ``status`` of ok, malformed or bad_value.

    Short records are padded with nulls. Rejected records keep their raw ``record_text`` and have null in every
    typed column; valid records have a null ``record_text``.
    """
    split_df = records_df.withColumn("_fields", split_fields(F.col("record_text")))
    raw_values = [field_value(F.get("_fields", i)) for i in range(len(layout))]
    typed_df = split_df.withColumns(
        {
            name: try_cast_value(text, layout[name])
            for name, text in zip(layout, raw_values)
        }
    )
    cast_failures = F.array(
        *(
            text.isNotNull() & value.isNull()
            for text, value in zip(raw_values, columns(layout))
        )
    )
    status = (
        F.when(
            F.col("_fields").isNull() | (F.array_size("_fields") > len(layout)),
            "malformed",
        )
        .when(F.array_contains(cast_failures, True), "bad_value")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    output_exprs = {name: F.when(is_ok, column(name)) for name in layout}
    output_exprs["record_text"] = F.when(~is_ok, F.col("record_text"))
    return (
        typed_df.withColumn("status", status).withColumns(output_exprs).drop("_fields")
    )


def get_layout(dataset_key: str, layouts: Mapping[str, Layout]) -> Layout:
    """Return a dataset's declared layout, raising ``ValueError`` for an unknown key."""
    if dataset_key not in layouts:
        raise ValueError(
            f"unknown data set {dataset_key!r}; known are {sorted(layouts)}"
        )
    return layouts[dataset_key]


def load_dataset(
    records_df: DataFrame,
    dataset_key: str,
    layouts: Mapping[str, Layout],
    cache_dir: str,
) -> DataFrame:
    """Load a dataset's parsed records from its Parquet cache, creating the cache on first use.

    A single pass writes valid rows to the ``route=loaded`` partition and rejected rows, with their raw text, to
    ``route=quarantine``. Later loads reuse the cache without scanning the raw records.
    """
    layout = get_layout(dataset_key, layouts)

    def write_cache(output_dir: str) -> None:
        dataset_df = records_df.where(F.col("dataset_key") == dataset_key).select(
            "record_id", "file_id", "record_text"
        )
        parsed_df = parse_records(
            get_body_records(dataset_df, extract_file_headers(dataset_df)).drop(
                "width"
            ),
            layout,
        )
        routed_df = parsed_df.withColumn(
            "route", F.expr("if(status = 'ok', 'loaded', 'quarantine')")
        )
        routed_df.write.partitionBy("route").parquet(output_dir)

    fields_ddl = ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in layout.items()
    )
    schema = f"record_id bigint, file_id bigint, status string, {fields_ddl}, record_text string, route string"
    spark = records_df.sparkSession
    return spark.read.schema(schema).parquet(
        write_once(spark, f"{cache_dir}/{dataset_key}", write_cache)
    )
