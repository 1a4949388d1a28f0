"""Stateless streaming steps: typed CSV ingestion and data preparation with pre-fitted parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import all_of, column
from tidecast.plans.fitted import FittedPreparation
from tidecast.sources.csv_records import Layout, parse_records
from tidecast.streaming.sinks import append_to_table


def ingest_csv_records(
    records_df: DataFrame, layout: Layout, header_prefix: str, output_dir: str
) -> DataFrame:
    """Parse streaming CSV records, append them to a typed table and return the table.

    Output is partitioned by ``route``: ``loaded``, ``quarantine`` (with the raw text), or ``skipped`` for empty
    records and headers. Headers are detected by prefix because a stream cannot identify a file's first record.
    """
    is_skipped = (F.col("record_text") == "") | F.col("record_text").startswith(
        header_prefix
    )
    parsed_df = parse_records(records_df.withColumn("route", is_skipped), layout)
    route = (
        F.when(F.col("route"), "skipped")
        .when(F.col("status") == "ok", "loaded")
        .otherwise("quarantine")
    )
    return append_to_table(parsed_df.withColumn("route", route), output_dir, ["route"])


def prepare_stream(
    stream_df: DataFrame, fitted: FittedPreparation, output_dir: str
) -> DataFrame:
    """Append streaming rows to a table with a ``status`` of ok, outlier or incomplete, and return the table.

    Valid rows are scaled and written to the ``route=prepared`` partition; the rest are written unchanged to
    ``route=quarantine``.
    """
    scaled_exprs = {name: fitted.scaler.scaled(name) for name in fitted.scaler.scales}
    is_complete = (
        all_of(value.isNotNull() for value in scaled_exprs.values())
        & fitted.is_outlier.isNotNull()
    )
    status = (
        F.when(~is_complete, "incomplete")
        .when(fitted.is_outlier, "outlier")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    routed_df = stream_df.withColumn("status", status).withColumns(
        {
            **{
                name: F.when(is_ok, value).otherwise(column(name))
                for name, value in scaled_exprs.items()
            },
            "route": F.when(is_ok, "prepared").otherwise("quarantine"),
        }
    )
    return append_to_table(routed_df, output_dir, ["route"])
