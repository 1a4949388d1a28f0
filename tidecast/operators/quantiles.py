"""Distributed exact quantiles that never collect a column's values into a single task.

Spark's ``percentile`` keeps all distinct values of a group in one task. For whole tables this module
instead builds a log-scale histogram and refines the bins that contain the target ranks; the rows are
scanned a few times and never shuffled. Grouped quantiles are computed by ranking the sorted value counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tidecast.functions.columns import column, columns, number, quoted
from tidecast.operators.order import POS, SERIES_ROWS, order_rows
from tidecast.sources.storage import materialise

QUARTILES = {"q1": 0.25, "q3": 0.75}

BINS_PER_LOG_UNIT = 512
BINS_PER_REFINEMENT = 16_384
_LOG_OFFSET = 746
_LOG_MAGNITUDE_SQL = f"(ln(abs(double(value))) + {_LOG_OFFSET}) * {BINS_PER_LOG_UNIT}"
_LOG_BIN_SQL = f"if(value = 0, 0L, floor(signum(value) * {_LOG_MAGNITUDE_SQL}))"


@dataclass(frozen=True)
class Histogram:
    """Disjoint bins of a column's values in ascending order, each with its count and exact min and max."""

    counts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @property
    def n_values(self) -> int:
        """Total number of values across all bins."""
        return int(self.counts.sum())

    def cell_of(self, rank: int) -> int:
        """Return the index of the bin containing the given 0-based rank."""
        return int(np.searchsorted(np.cumsum(self.counts), rank, side="right"))

    def value_at(self, rank: int) -> float | None:
        """Return the value at the given 0-based rank, or None if its bin is too coarse to resolve it."""
        bin_idx = self.cell_of(rank)
        rank_in_bin = rank - int(self.counts[:bin_idx].sum())
        if rank_in_bin == 0 or self.lows[bin_idx] == self.highs[bin_idx]:
            return self.lows[bin_idx].item()
        return (
            self.highs[bin_idx].item()
            if rank_in_bin == self.counts[bin_idx] - 1
            else None
        )

    def refined(self, bins: Sequence[int], sub_bins: Histogram) -> Histogram:
        """Return a histogram with ``bins`` replaced by finer bins that cover the same values."""
        counts, lows, highs = (
            np.concatenate([np.delete(coarse, bins), fine])
            for coarse, fine in (
                (self.counts, sub_bins.counts),
                (self.lows, sub_bins.lows),
                (self.highs, sub_bins.highs),
            )
        )
        order = np.argsort(lows)
        return Histogram(counts[order], lows[order], highs[order])


def histograms(
    df: DataFrame,
    names: Sequence[str],
    bins_to_refine: Callable[[Histogram], Iterable[int]],
) -> dict[str, Histogram]:
    """Build a histogram of each column's finite values, refining until ``bins_to_refine`` returns no splittable bins.

    All columns share each scan. An initial bin spans 0.2% of its value and each refinement divides that by
    thousands, so a few scans separate any two doubles; most tables need one or two.
    """
    all_integral = all(
        isinstance(df.schema[name].dataType, IntegralType) for name in names
    )
    values_df = df.withColumns(
        {
            name: column(name).cast("bigint") if all_integral else number(name)
            for name in names
        }
    )
    stacked_df = values_df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, names))})) AS (source, value)"
    )
    hists = _compute_histograms(
        stacked_df.selectExpr("*", f"{_LOG_BIN_SQL} AS cell"), names
    )
    while True:
        coarse_bins = {
            name: sorted(
                {
                    int(i)
                    for i in bins_to_refine(histogram)
                    if histogram.lows[i] < histogram.highs[i]
                }
            )
            for name, histogram in hists.items()
        }
        bin_exprs = {
            name: _build_refined_bin_expr(name, hists[name], bins)
            for name, bins in coarse_bins.items()
            if bins
        }
        if not bin_exprs:
            return hists
        stack_args = ", ".join(
            f"{i}, {quoted(name)}, {expr}"
            for i, (name, expr) in enumerate(bin_exprs.items())
        )
        stacked_df = values_df.selectExpr(
            f"stack({len(bin_exprs)}, {stack_args}) AS (source, value, cell)"
        )
        for name, sub_bins in _compute_histograms(stacked_df, list(bin_exprs)).items():
            hists[name] = hists[name].refined(coarse_bins[name], sub_bins)


def _build_refined_bin_expr(
    name: str, histogram: Histogram, bins: Sequence[int]
) -> str:
    value = quoted(name)
    n_sub_bins = max(BINS_PER_REFINEMENT // len(bins), 2)
    suffix = "L" if histogram.lows.dtype.kind == "i" else "D"
    branches = []
    for i, bin_idx in enumerate(bins):
        low, high = (
            f"({bounds[bin_idx].item()!r}{suffix})"
            for bounds in (histogram.lows, histogram.highs)
        )
        sub_bin = f"floor(({value} - {low}) / ({high} - {low}) * {n_sub_bins})"
        branches.append(
            f"WHEN {value} >= {low} AND {value} <= {high} THEN {i * (n_sub_bins + 1)} + {sub_bin}"
        )
    return f"CASE {' '.join(branches)} END"


def _compute_histograms(
    stacked_df: DataFrame, names: Sequence[str]
) -> dict[str, Histogram]:
    """Aggregate rows of ``source`` (an index into ``names``), ``value`` and ``cell`` (the bin id) into histograms."""
    bin_stats = (
        stacked_df.where("cell IS NOT NULL")
        .groupBy("source", "cell")
        .agg(
            F.count("value").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .toArrow()
        .sort_by("low")
    )
    source, *stats = (
        bin_stats[name].to_numpy() for name in ("source", "n", "low", "high")
    )
    return {
        name: Histogram(*(stat[source == i] for stat in stats))
        for i, name in enumerate(names)
    }


def resolve_ranks(
    df: DataFrame, names: Sequence[str], get_ranks: Callable[[int], Iterable[int]]
) -> dict[str, Histogram]:
    """Build histograms fine enough for ``value_at`` to resolve every in-range rank in ``get_ranks(n_values)``."""

    def find_unresolved_bins(histogram: Histogram) -> list[int]:
        target_ranks = [
            rank
            for rank in get_ranks(histogram.n_values)
            if 0 <= rank < histogram.n_values
        ]
        return [
            histogram.cell_of(rank)
            for rank in target_ranks
            if histogram.value_at(rank) is None
        ]

    return histograms(df, names, find_unresolved_bins)


def compute_exact_quantiles(
    df: DataFrame, names: Sequence[str], probabilities: Sequence[float]
) -> dict[str, tuple[int, list[float]]]:
    """Return each column's finite value count and its quantiles, interpolated at rank ``p * (n - 1)``.

    A column with no finite values gets an empty list of quantiles.
    """

    def get_bounding_ranks(n_values: int) -> list[int]:
        return [
            round_fn(p * (n_values - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate_quantile(histogram: Histogram, p: float) -> float:
        rank = p * (histogram.n_values - 1)
        lower = histogram.value_at(math.floor(rank))
        upper = histogram.value_at(math.ceil(rank))
        return lower + (upper - lower) * float(rank - math.floor(rank))

    return {
        name: (
            hist.n_values,
            (
                [interpolate_quantile(hist, p) for p in probabilities]
                if hist.n_values
                else []
            ),
        )
        for name, hist in resolve_ranks(df, names, get_bounding_ranks).items()
    }


def value_counts(df: DataFrame, group_cols: Sequence[str], name: str) -> DataFrame:
    """Count the occurrences (``n``) of each finite ``value`` of a column per group, and materialise the result."""
    values_df = df.select(*columns(group_cols), number(name).alias("value")).where(
        "value IS NOT NULL"
    )
    return materialise(
        values_df.groupBy(*columns(group_cols), "value").agg(
            F.count(F.lit(1)).alias("n")
        )
    )


def compute_grouped_quantiles(
    counts_df: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_values`` and the named exact quantiles per group from the output of :func:`value_counts`."""
    ranked_df = order_rows(counts_df, ["value"], group_cols).numbered(weight="n")

    def value_at(rank: Column) -> Column:
        return F.max(F.when(F.col(POS) <= rank, F.col("value")))

    def interpolate_quantile(p: float) -> Column:
        rank = (F.col(SERIES_ROWS) - 1) * p
        lower = value_at(F.floor(rank))
        upper = value_at(F.ceil(rank))
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    return ranked_df.groupBy(*columns(group_cols)).agg(
        F.max(SERIES_ROWS).alias("n_values"),
        *(interpolate_quantile(p).alias(name) for name, p in probabilities.items()),
    )


def approx_quantiles(
    value: Column, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Build a single-pass aggregate for an array of quantiles with relative rank error at most ``rank_error``."""
    return F.percentile_approx(value, list(probabilities), math.ceil(4 / rank_error))
