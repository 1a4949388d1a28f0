"""Preprocessing state that is fitted once on historical data, saved, and applied unchanged to new data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from tidecast.operators.encoding import build_value_codes
from tidecast.operators.outliers import OutlierBounds, fit_outlier_bounds
from tidecast.operators.scaling import Scaler, fit_scaler
from tidecast.runtime import run_concurrently
from tidecast.sources.storage import read_document, write_document


@dataclass(frozen=True)
class FittedPreparation:
    """Target outlier bounds, scalers and category codes, fitted only on historical data to prevent leakage."""

    target: str
    fences: OutlierBounds
    scaler: Scaler
    codes: DataFrame | None

    @property
    def is_outlier(self) -> Column:
        """Whether a row's finite target is outside the outlier bounds; null if the target or bounds are null."""
        return ~self.fences.contain(self.target)

    @classmethod
    def load(cls, spark: SparkSession, input_dir: str) -> FittedPreparation:
        """Load the state saved by :func:`fit_preparation`."""
        metadata = read_document(spark, f"{input_dir}/preparation.json")
        codes_df = (
            spark.read.parquet(f"{input_dir}/codes") if metadata["texts"] else None
        )
        return cls(
            metadata["target"],
            OutlierBounds(**metadata["fences"]),
            Scaler.load(spark, f"{input_dir}/scaler.json"),
            codes_df,
        )


def fit_preparation(
    history_df: DataFrame,
    target: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    output_dir: str,
) -> None:
    """Fit and save target outlier bounds, standard scalers for ``numeric_cols`` and codes for ``categorical_cols``."""
    spark = history_df.sparkSession
    tasks = [
        lambda: fit_outlier_bounds(history_df, target),
        lambda: fit_scaler(history_df, numeric_cols).save(
            spark, f"{output_dir}/scaler.json"
        ),
    ]
    if categorical_cols:
        tasks.append(
            lambda: build_value_codes(history_df, categorical_cols).write.parquet(
                f"{output_dir}/codes"
            )
        )
    bounds, *_ = run_concurrently(spark, tasks)
    metadata = {
        "target": target,
        "fences": bounds._asdict(),
        "texts": list(categorical_cols),
    }
    write_document(spark, f"{output_dir}/preparation.json", metadata)
