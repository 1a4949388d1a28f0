"""Batch and streaming readers for named Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.runtime import get_size_setting


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, whole_backlog: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a file stream.

    ``spark.tidecast.bytesPerBatch`` splits a large backlog into micro-batches at file boundaries. Set
    ``whole_backlog`` to skip this limit when the caller does its own batching.
    """
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if not whole_backlog and (
        batch_bytes := get_size_setting(spark, "bytesPerBatch", 0)
    ):
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source treats a plain path as a directory; a single-name glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
