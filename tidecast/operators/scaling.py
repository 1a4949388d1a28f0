"""Invertible standard, min-max and robust scaling, fitted on training rows.

Spark ML's scalers use the sample standard deviation and approximate quantiles, and work on vectors. These use the
population standard deviation and exact quantiles, ignore missing values per column, and work on scalar columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.columns import column, columns, number, quoted
from tidecast.operators.lookup import join_lookup
from tidecast.operators.quantiles import compute_exact_quantiles, approx_quantiles
from tidecast.operators.schema import (
    cast_to_finite_doubles,
    unpivot_numeric_columns,
    summarise_columns,
)
from tidecast.runtime import create_small_dataframe
from tidecast.sources.storage import read_document, write_document

SCALER_KINDS = ("standard", "minmax", "robust")

_ROBUST_QUANTILES = (0.25, 0.5, 0.75)


class ScaleParams(NamedTuple):
    """Parameters for scaling a column as ``(value - centre) / scale``. Both are None if the column had no values."""

    n_values: int
    centre: float | None
    scale: float | None


@dataclass(frozen=True)
class Scaler:
    """A fitted scaler with per-column scaling parameters."""

    kind: str
    scales: Mapping[str, ScaleParams]

    @classmethod
    def identity(cls, names: Iterable[str]) -> Scaler:
        """Create a no-op scaler for runs with scaling disabled."""
        return cls("identity", dict.fromkeys(names, ScaleParams(0, 0.0, 1.0)))

    def scaled(self, name: str) -> Column:
        """Return an expression that scales the named column."""
        _, centre, scale = self.scales[name]
        return (number(name) - F.lit(centre)) / F.lit(scale)

    def restored(self, name: str, value: Column) -> Column:
        """Inverse-transform a scaled value or prediction to the named column's original units."""
        _, centre, scale = self.scales[name]
        return value * F.lit(scale) + F.lit(centre)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its scaled values."""
        return df.withColumns({name: self.scaled(name) for name in self.scales})

    def subset(self, names: Iterable[str]) -> Scaler:
        """Return a scaler restricted to the given columns."""
        return Scaler(self.kind, {name: self.scales[name] for name in names})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the scaling parameters as a DataFrame with one row per column."""
        records = [(self.kind, name, *params) for name, params in self.scales.items()]
        schema = "scaler string, column_name string, n_values bigint, centre double, scale double"
        return create_small_dataframe(spark, records, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaler as a JSON document."""
        scales = {name: params._asdict() for name, params in self.scales.items()}
        write_document(spark, path, {"kind": self.kind, "scales": scales})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        """Read a saved scaler."""
        document = read_document(spark, path)
        return cls(
            document["kind"],
            {
                name: ScaleParams(**params)
                for name, params in document["scales"].items()
            },
        )


def check_scaler_kind(kind: str) -> None:
    """Reject an unknown scaler name."""
    if kind not in SCALER_KINDS:
        raise ValueError(f"unknown scaler {kind!r}; choose from {SCALER_KINDS}")


def fit_scaler(
    train: DataFrame, names: Sequence[str], kind: str = "standard"
) -> Scaler:
    """Fit a standard (mean, stddev), min-max (min, range) or robust (median, IQR) scaler. A scale of 0 becomes 1."""
    check_scaler_kind(kind)
    if not names:
        return Scaler(kind, {})
    if kind == "robust":
        quantiles = compute_exact_quantiles(train, names, _ROBUST_QUANTILES)
        return Scaler(
            kind,
            {name: _compute_robust_scale(*stats) for name, stats in quantiles.items()},
        )
    fitted_params = summarise_columns(
        train, names, lambda name: _build_scale_aggregate(name, kind)
    )
    return Scaler(
        kind, {name: ScaleParams(*params) for name, params in fitted_params.items()}
    )


def _compute_robust_scale(n_values: int, quantiles: Sequence[float]) -> ScaleParams:
    if not n_values:
        return ScaleParams(0, None, None)
    q1, median, q3 = quantiles
    return ScaleParams(n_values, median, (q3 - q1) or 1.0)


def _build_scale_aggregate(name: str, kind: str) -> Column:
    """Build the :class:`ScaleParams` aggregate. Detects constant columns by min = max to avoid rounding error."""
    x = quoted(name)
    centre, scale = (
        (f"avg({x})", f"stddev_pop({x})")
        if kind == "standard"
        else (f"min({x})", f"max({x}) - min({x})")
    )
    return F.expr(
        f"struct(count({x}) AS n_values, if(min({x}) = max({x}), min({x}), {centre}) AS centre,"
        f" if(min({x}) = max({x}) OR {scale} = 0, 1D, {scale}) AS scale)"
    )


def compute_indicator_scale(n_ones: int, n_rows: int, kind: str) -> ScaleParams:
    """Compute the scaling parameters of a 0/1 indicator from its counts, without building the column."""
    if not n_rows:
        return ScaleParams(0, None, None)
    mean = n_ones / n_rows
    if kind == "standard":
        return ScaleParams(n_rows, mean, (mean * (1 - mean)) ** 0.5 or 1.0)
    if kind == "minmax":
        return ScaleParams(n_rows, float(n_ones == n_rows), 1.0)
    last_zero_rank = n_rows - n_ones - 1
    return _compute_robust_scale(
        n_rows,
        [
            min(max(p * (n_rows - 1) - last_zero_rank, 0.0), 1.0)
            for p in _ROBUST_QUANTILES
        ],
    )


def fit_series_scalers(
    train: DataFrame, series_cols: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Fit standard scalers, returning one row per series with an ``(n_values, centre, scale)`` struct per column."""
    scale_aggs = [
        _build_scale_aggregate(name, "standard").alias(name) for name in names
    ]
    return (
        cast_to_finite_doubles(train, names)
        .groupBy(*columns(series_cols))
        .agg(*scale_aggs)
    )


def scale_by_series(
    df: DataFrame, scalers_df: DataFrame, series_cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Apply scalers from :func:`fit_series_scalers`. Unmatched series get nulls, or are dropped by an inner join."""
    aliases = {
        name: f"_scale{i}"
        for i, name in enumerate(scalers_df.columns)
        if name not in series_cols
    }
    scaled = {
        name: (number(name) - column(alias)["centre"]) / column(alias)["scale"]
        for name, alias in aliases.items()
    }
    return (
        join_lookup(df, scalers_df.withColumnsRenamed(aliases), series_cols, how)
        .withColumns(scaled)
        .drop(*aliases.values())
    )


def estimate_robust_scalers(
    df: DataFrame,
    series_cols: Sequence[str],
    names: Sequence[str],
    rank_error: float = 0.01,
) -> DataFrame:
    """Estimate robust scaling parameters per series and column in a single scan, using mergeable sketches."""
    sketch = approx_quantiles(F.col("value"), _ROBUST_QUANTILES, rank_error)
    return (
        unpivot_numeric_columns(df, series_cols, names)
        .where("value IS NOT NULL")
        .groupBy(*columns(series_cols), "column_name")
        .agg(F.count("value").alias("n_values"), sketch.alias("q"))
        .selectExpr(
            "*",
            "q[0] AS q1",
            "q[1] AS centre",
            "q[2] AS q3",
            "if(q[2] = q[0], 1D, q[2] - q[0]) AS scale",
        )
        .drop("q")
    )
