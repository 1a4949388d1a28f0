"""IQR outlier detection: values more than 1.5 IQR below Q1 or above Q3 are outliers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import column, columns, number
from tidecast.operators.lookup import join_lookup
from tidecast.operators.quantiles import (
    QUARTILES,
    compute_exact_quantiles,
    compute_grouped_quantiles,
    approx_quantiles,
    value_counts,
)
from tidecast.sources.storage import materialise

IQR_MULTIPLIER = 1.5

_Number = TypeVar("_Number", float, Column)


def _compute_iqr_bounds(q1: _Number, q3: _Number) -> tuple[_Number, _Number]:
    margin = (q3 - q1) * IQR_MULTIPLIER
    return q1 - margin, q3 + margin


class OutlierBounds(NamedTuple):
    """The quartiles and inclusive bounds of one column; all None if it had no values."""

    n_values: int = 0
    q1: float | None = None
    q3: float | None = None
    lower_bound: float | None = None
    upper_bound: float | None = None

    @classmethod
    def around(cls, n_values: int, quartiles: Sequence[float] | None) -> OutlierBounds:
        """Build the outlier bounds from the first and third quartiles."""
        return (
            cls(n_values, *quartiles, *_compute_iqr_bounds(*quartiles))
            if n_values
            else cls()
        )

    def contain(self, col_name: str) -> Column:
        """Check whether the column is within the bounds; the result is null if the value or the bounds are null."""
        return column(col_name).between(
            F.lit(self.lower_bound), F.lit(self.upper_bound)
        )


def fit_outlier_bounds(df: DataFrame, col_name: str) -> OutlierBounds:
    """Compute outlier bounds from the exact quartiles of the column's finite values."""
    return OutlierBounds.around(
        *compute_exact_quantiles(df, [col_name], list(QUARTILES.values()))[col_name]
    )


def estimate_outlier_bounds(
    df: DataFrame, col_name: str, rank_error: float = 0.001
) -> OutlierBounds:
    """Estimate outlier bounds from a quantile sketch in a single scan."""
    quartiles = approx_quantiles(number(col_name), list(QUARTILES.values()), rank_error)
    return OutlierBounds.around(
        *df.agg(F.count(number(col_name)), quartiles).collect()[0]
    )


def remove_outliers(
    df: DataFrame, col_name: str, series_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep rows within the global or per-series outlier bounds. Rows with a missing value are also dropped."""
    if not series_cols:
        return df.where(fit_outlier_bounds(df, col_name).contain(col_name))
    bound_cols = ["lower_bound", "upper_bound"]
    bounds_df = _compute_series_bounds(
        value_counts(df, series_cols, col_name), series_cols
    ).select(*columns(series_cols), *bound_cols)
    return (
        join_lookup(df, bounds_df, series_cols, "inner")
        .where(column(col_name).between(*columns(bound_cols)))
        .drop(*bound_cols)
    )


def outlier_report(
    df: DataFrame, col_name: str, series_cols: Sequence[str]
) -> DataFrame:
    """Return each series' outlier bounds and the counts of values strictly below and above them."""
    counts_df = value_counts(df, series_cols, col_name)
    return (
        join_lookup(
            counts_df,
            _compute_series_bounds(counts_df, series_cols),
            series_cols,
            "inner",
        )
        .groupBy(*columns(series_cols), *OutlierBounds._fields)
        .agg(
            F.expr("sum(if(value < lower_bound, n, 0))").alias("n_below"),
            F.expr("sum(if(value > upper_bound, n, 0))").alias("n_above"),
        )
    )


def _compute_series_bounds(
    counts_df: DataFrame, series_cols: Sequence[str]
) -> DataFrame:
    lower, upper = _compute_iqr_bounds(F.col("q1"), F.col("q3"))
    quartiles_df = compute_grouped_quantiles(counts_df, series_cols, QUARTILES)
    return materialise(
        quartiles_df.withColumns({"lower_bound": lower, "upper_bound": upper})
    )
