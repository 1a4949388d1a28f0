"""Design terms and sufficient statistics for fitting additive forecasting models.

Between two changepoints the trend is a straight line ``a + b*u``. Given the row vector ``z = [1, target, seasonal
terms, regressors, one-hot flags]``, the sums of ``z z'``, ``u z z'`` and ``u^2 z z'`` per trend segment determine the
squared error of every additive *and* multiplicative model. A single table scan therefore supports an entire
hyperparameter search, and the size of these sums is independent of the row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8

_ENTRY_BYTES = 48


class Seasonality(NamedTuple):
    """A seasonal component, defined by its period in days and its Fourier order."""

    period: float
    order: int


YEARLY = Seasonality(365.25, 10)
WEEKLY = Seasonality(7.0, 3)
DAILY = Seasonality(1.0, 4)


class TrainingSummary(NamedTuple):
    """Summary statistics of the training data. Times are in days since the Unix epoch."""

    n_rows: int
    first_day: float
    last_day: float
    n_weekdays: int
    has_time_of_day: bool
    largest_target: float
    centres: Sequence[float]
    deviations: Sequence[float]


@dataclass(frozen=True)
class Design:
    """A model's changepoints, seasonalities and scaling parameters for time, target and regressors.

    ``starts`` holds the start time of each trend segment, scaled so that the training history runs from 0 to 1.
    """

    first_day: float
    span: float
    starts: Sequence[float]
    seasons: Sequence[Seasonality]
    target_unit: float
    centres: Sequence[float]
    scales: Sequence[float]
    n_codes: Sequence[int] = ()

    @classmethod
    def fit(
        cls,
        summary: TrainingSummary,
        n_codes: Sequence[int] = (),
        changepoints: int = CHANGEPOINTS,
    ) -> Design:
        """Build a design, including each seasonality that the history covers twice at a fine enough granularity."""
        span = summary.last_day - summary.first_day
        detectable = {
            YEARLY: True,
            WEEKLY: summary.n_weekdays > 1,
            DAILY: summary.has_time_of_day,
        }
        n_changepoints = (
            min(changepoints, math.floor(summary.n_rows * CHANGEPOINT_RANGE) - 1)
            if span
            else 0
        )
        return cls(
            first_day=summary.first_day,
            span=span or 1.0,
            starts=np.linspace(
                0, CHANGEPOINT_RANGE, max(n_changepoints, 0) + 1
            ).tolist(),
            seasons=[
                season
                for season, eligible in detectable.items()
                if eligible and span >= 2 * math.floor(season.period)
            ],
            target_unit=summary.largest_target or 1.0,
            centres=list(summary.centres),
            scales=[
                deviation if deviation > 1e-12 * abs(centre) else 1.0
                for centre, deviation in zip(summary.centres, summary.deviations)
            ],
            n_codes=list(n_codes),
        )

    def starting_on(self, days: Iterable[float]) -> Design:
        """Return a copy of the design whose segments start on the given days."""
        return replace(
            self, starts=[float(day - self.first_day) / self.span for day in days]
        )

    @property
    def frequencies(self) -> list[float]:
        """The frequency of each harmonic in radians per day. Seasonal terms list all sines, then all cosines."""
        return [
            2 * math.pi * k / period
            for period, order in self.seasons
            for k in range(1, order + 1)
        ]

    @property
    def n_dense(self) -> int:
        """The length of ``z`` excluding the one-hot flags."""
        return 2 + 2 * len(self.frequencies) + len(self.centres)

    @property
    def n_terms(self) -> int:
        """The length of ``z``."""
        return self.n_dense + sum(self.n_codes)

    @property
    def n_bytes(self) -> int:
        """The estimated peak memory of a fit: the moment entries plus a few square matrices over all terms."""
        n_flags = sum(self.n_codes)
        n_flag_pairs = n_flags + n_flags**2 - sum(n * n for n in self.n_codes)
        return (
            _ENTRY_BYTES
            * len(self.starts)
            * (self.n_dense * self.n_terms + n_flag_pairs)
            + 24 * self.n_terms**2
        )

    def locate(self, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's trend segment and its offset ``u`` from the segment's start."""
        time = (days - self.first_day) / self.span
        segment = np.searchsorted(self.starts[1:], time, "right")
        return segment, time - np.take(self.starts, segment)

    def dense_terms(
        self, days: np.ndarray, target: np.ndarray, regressors: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Build ``z`` excluding the one-hot flags, with one column per input row."""
        harmonics = []
        for period, order in self.seasons:
            harmonics += accumulate(
                [np.exp(2j * math.pi * (days % period) / period)] * order, np.multiply
            )
        scaled = [
            (values - centre) / scale
            for values, centre, scale in zip(regressors, self.centres, self.scales)
        ]
        leading_terms = [np.ones(len(days)), target / self.target_unit]
        return np.array(
            [
                *leading_terms,
                *map(np.imag, harmonics),
                *map(np.real, harmonics),
                *scaled,
            ]
        )

    def moment_entries(
        self, days: np.ndarray, target: np.ndarray, features: Sequence[np.ndarray]
    ) -> Iterator[MomentEntries]:
        """Yield the moment entries for a batch. Flags are aggregated sparsely, so wide tables stay cheap."""
        segment, u = self.locate(days)
        regressors = features[: len(self.centres)]
        codes = features[len(self.centres) :]
        term_offsets = self.n_dense + np.cumsum([0, *self.n_codes])
        for segment_id in np.flatnonzero(np.bincount(segment)):
            row_idx = np.flatnonzero(segment == segment_id)
            dense = self.dense_terms(
                days[row_idx],
                target[row_idx],
                [values[row_idx] for values in regressors],
            )
            powers = _powers(u[row_idx])
            yield MomentEntries.grid(
                segment_id, np.arange(self.n_dense), _dense_moments(dense, powers)
            )
            flags = [
                np.where(code[row_idx] < 0, -1, offset + code[row_idx])
                for code, offset in zip(codes, term_offsets)
            ]
            for flag in flags:
                yield MomentEntries.grid(segment_id, *_sum_by_key(flag, dense, powers))
                for other in flags:
                    pairs, sums = _sum_by_key(
                        np.where(other < 0, -1, flag * self.n_terms + other),
                        dense[:1],
                        powers,
                    )
                    yield MomentEntries(
                        np.full(len(pairs), segment_id),
                        *np.divmod(pairs, self.n_terms),
                        sums[:, 0],
                    )


def _powers(u: np.ndarray) -> np.ndarray:
    return np.array([np.ones(len(u)), u, u * u])


def _dense_moments(dense: np.ndarray, powers: np.ndarray) -> np.ndarray:
    return np.array([(dense * power) @ dense.T for power in powers])


def _sum_by_key(
    keys: np.ndarray, terms: np.ndarray, powers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct non-negative keys and the sums of ``term * power``, indexed by power, term and key."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    terms = terms.take(order, axis=1)
    sums = np.array(
        [np.add.reduceat(terms * power[order], starts, axis=1) for power in powers]
    )
    return unique_keys[unique_keys >= 0], sums[..., unique_keys >= 0]


class MomentEntries(NamedTuple):
    """Moments in coordinate (COO) format: ``sums[k]`` sums ``u^k * z[i] * z[j]`` over the rows of ``segment``."""

    segment: np.ndarray
    i: np.ndarray
    j: np.ndarray
    sums: np.ndarray

    @classmethod
    def grid(cls, segment: int, terms: np.ndarray, sums: np.ndarray) -> MomentEntries:
        """Pair every dense term with each of ``terms``, keeping only the upper triangle of the symmetric matrix."""
        i, term_idx = np.nonzero(np.arange(sums.shape[1])[:, None] <= terms)
        return cls(np.full(len(i), segment), i, terms[term_idx], sums[:, i, term_idx])


@dataclass(frozen=True)
class Moments:
    """Moment matrices for all segments and powers: full rows for dense terms, sparse entries for flag pairs."""

    dense: np.ndarray
    pairs: MomentEntries | None = None

    @classmethod
    def from_entries(cls, design: Design, entries: MomentEntries) -> Moments:
        """Build the moment matrices from entries aggregated by Spark."""
        dense = np.zeros((len(design.starts), 3, design.n_dense, design.n_terms))
        is_dense = entries.i < design.n_dense
        segment, i, j, sums = (array[..., is_dense] for array in entries)
        dense[segment, :, i, j] = sums.T
        both_dense = j < design.n_dense
        dense[segment[both_dense], :, j[both_dense], i[both_dense]] = sums.T[both_dense]
        return cls(
            dense,
            (
                MomentEntries(*(array[..., ~is_dense] for array in entries))
                if sum(design.n_codes)
                else None
            ),
        )

    @classmethod
    def from_rows(cls, design: Design, days: np.ndarray, terms: np.ndarray) -> Moments:
        """Compute the moments of one series from its dense terms. It must be sorted by date and have no flags."""
        segment, u = design.locate(days)
        powers = _powers(u)
        bounds = segment.searchsorted(np.arange(len(design.starts) + 1))
        return cls(
            np.array(
                [
                    _dense_moments(terms[:, a:b], powers[:, a:b])
                    for a, b in pairwise(bounds)
                ]
            )
        )

    @property
    def n_rows(self) -> float:
        """The number of rows aggregated."""
        return float(self.dense[:, 0, 0, 0].sum())

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply every moment matrix by a vector. The result is indexed by segment and power."""
        upper = self.dense @ vector
        if self.pairs is None:
            return upper
        n_segments, _, n_dense, n_terms = self.dense.shape
        product = np.concatenate(
            [upper, vector[:n_dense] @ self.dense[..., n_dense:]], axis=-1
        )
        segment, i, j, sums = self.pairs
        for power, terms in enumerate(sums * vector[j]):
            product[:, power] += np.bincount(
                segment * n_terms + i, terms, n_segments * n_terms
            ).reshape(-1, n_terms)
        return product

    def combined(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the moment matrices, given one weight per segment and power."""
        upper = np.tensordot(weights, self.dense)
        if self.pairs is None:
            return upper
        n_dense, n_terms = upper.shape
        segment, i, j, sums = self.pairs
        matrix = np.zeros((n_terms, n_terms))
        np.add.at(
            matrix.ravel(), i * n_terms + j, (weights.T[:, segment] * sums).sum(axis=0)
        )
        matrix[:n_dense], matrix[:, :n_dense] = upper, upper.T
        return matrix
