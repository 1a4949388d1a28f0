"""Feature binning, which defines the candidate split points for trees."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tidecast.models.features import FeatureSet
from tidecast.operators.quantiles import Histogram, histograms

NO_SPLIT = -1


class Bins:
    """Assigns a global index to the bins of all feature columns.

    A split is identified by a bin index. A numeric split sends that bin and all lower ones left. A categorical split
    sends only that bin left, which is equivalent to testing one one-hot indicator. The first bin of each categorical
    column means "no indicator set". The lookup tables end with an entry for ``NO_SPLIT``, which sends every row left.
    """

    def __init__(
        self, thresholds: Sequence[Sequence[float]], n_codes: Sequence[int]
    ) -> None:
        self.thresholds = [np.asarray(edges, dtype=float) for edges in thresholds]
        self.n_codes = list(n_codes)
        bins_per_col = np.array(
            [len(edges) + 1 for edges in thresholds] + [n + 1 for n in n_codes],
            dtype=np.intp,
        )
        self.n_columns = len(bins_per_col)
        self.n_bins = int(bins_per_col.sum())
        self.n_features = len(thresholds) + sum(n_codes)
        self.starts = np.cumsum(bins_per_col) - bins_per_col
        self.dtype = np.min_scalar_type(self.n_bins)

        bin_indices = np.arange(self.n_bins)
        column_indices = np.repeat(np.arange(self.n_columns), bins_per_col)
        self.is_coded = column_indices >= len(thresholds)
        self.is_split = ~self.is_coded | (bin_indices > self.starts[column_indices])
        one_hot_indices = np.cumsum(self.is_coded & self.is_split) - 1
        self.feature = np.where(
            self.is_coded, len(thresholds) + one_hot_indices, column_indices
        )
        self.column = np.append(column_indices, 0)
        self.lowest_left = np.append(np.where(self.is_coded, bin_indices, 0), 0).astype(
            self.dtype
        )
        self.highest_left = np.append(bin_indices, self.n_bins).astype(self.dtype)

    @property
    def knows_gaps(self) -> list[bool]:
        """Whether each numeric column has a bin for missing values."""
        return [np.inf in edges for edges in self.thresholds]

    def apply(self, values: Sequence[np.ndarray]) -> np.ndarray:
        """Return the bin index of every value, with one row per feature column."""
        numeric = [
            np.searchsorted(edges, column)
            for edges, column in zip(self.thresholds, values)
        ]
        categorical = [column.astype(np.intp) + 1 for column in values[len(numeric) :]]
        return (np.stack(numeric + categorical) + self.starts[:, None]).astype(
            self.dtype
        )


def fit_bins(
    df: DataFrame, features: FeatureSet, target: str, n_bins: int
) -> tuple[Bins, Histogram]:
    """Fit up to ``n_bins`` quantile bins per numeric feature and compute the target histogram in the same scans."""

    def find_dense_cells(histogram: Histogram) -> np.ndarray:
        return np.flatnonzero(
            histogram.counts > max(4 * histogram.n_values / n_bins, 16)
        )

    hist_by_col = histograms(df, [*features.numeric, target], find_dense_cells)
    thresholds = [
        _compute_thresholds(hist_by_col[name], n_bins, hist_by_col[target].n_values)
        for name in features.numeric
    ]
    return (
        Bins(thresholds, [len(values) for values in features.coded.values()]),
        hist_by_col[target],
    )


def _compute_thresholds(histogram: Histogram, n_bins: int, n_rows: int) -> np.ndarray:
    """Return midpoints between histogram cells. Any missing values get their own bin via a final infinite threshold."""
    indices = np.arange(len(histogram.counts) - 1)
    if len(indices) >= n_bins:
        ranks = np.arange(1, n_bins) * (histogram.n_values / n_bins)
        indices = np.unique(
            np.minimum(np.searchsorted(np.cumsum(histogram.counts), ranks), indices[-1])
        )
    return np.append(
        histogram.highs[indices] / 2 + histogram.lows[indices + 1] / 2,
        [np.inf] * (histogram.n_values < n_rows),
    )
