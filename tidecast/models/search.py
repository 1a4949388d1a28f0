"""Resumable hyperparameter search with tree-structured Parzen estimators (Bergstra et al., 2011).

Trials are proposed in batches (waves) so that Spark can fit a whole batch at once. A proposal depends only on
the seed, the trial number and the losses of earlier batches, so a resumed search runs exactly the same trials
as an uninterrupted one.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from tidecast.operators.sampling import DEFAULT_SEED
from tidecast.sources.storage import list_documents, read_document, write_document

DIMENSION_KINDS = ("randint", "uniform", "loguniform", "choice")
DEFAULT_TRIALS = 100
TRIALS_PER_WAVE = 20

_GOOD_TRIAL_FRACTION = 0.25
_DRAWS_PER_PROPOSAL = 24
# Distributed sums differ in their last digits between runs, so round losses to keep the trial ranking stable.
_LOSS_DIGITS = 10


@dataclass(frozen=True)
class Dimension:
    """One parameter's range. ``randint`` excludes ``high``; the bounds of ``loguniform`` are natural logarithms."""

    param: str
    kind: str
    low: float | None = None
    high: float | None = None
    choices: Sequence[Any] | None = None

    def __post_init__(self) -> None:
        if self.kind not in DIMENSION_KINDS:
            raise ValueError(
                f"unknown search kind {self.kind!r}; choose from {DIMENSION_KINDS}"
            )
        if self.kind == "choice":
            if not self.choices:
                raise ValueError(f"{self.param!r} has no choices")
        elif (
            self.low is None
            or self.high is None
            or not -math.inf < self.low < self.high < math.inf
        ):
            raise ValueError(f"{self.param!r} needs finite bounds with low < high")

    def value_at(self, position: float) -> Any:
        """Map a normalised position in [0, 1) to a parameter value."""
        if self.kind == "choice":
            return self.choices[
                min(int(position * len(self.choices)), len(self.choices) - 1)
            ]
        value = min(self.low + position * (self.high - self.low), self.high)
        if self.kind == "randint":
            return min(math.floor(value), math.ceil(self.high) - 1)
        return math.exp(value) if self.kind == "loguniform" else value


@dataclass(frozen=True)
class Trial:
    """A completed trial. ``attempt`` is the search's run number; ``places`` holds parameter positions in [0, 1)."""

    number: int
    attempt: int
    params: dict[str, Any]
    places: list[float]
    loss: float


def get_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest loss, breaking ties by earliest trial."""
    return min(trials, key=_trial_sort_key)


def _trial_sort_key(trial: Trial) -> tuple[float, int]:
    return trial.loss, trial.number


def search(
    spark: SparkSession,
    space: Sequence[Dimension],
    objective: Callable[[list[dict[str, Any]]], Sequence[float]],
    trials_dir: str,
    n_trials: int = DEFAULT_TRIALS,
    seed: int = DEFAULT_SEED,
    batch_size: int = TRIALS_PER_WAVE,
) -> list[Trial]:
    """Run trials until ``trials_dir`` contains ``n_trials`` of them, checkpointing after each batch.

    ``objective`` fits a list of parameter sets and returns their losses. Saved trials are never refitted.
    """
    search_id = json.dumps([seed, *map(asdict, space)])
    trials = _load_trials(spark, trials_dir, search_id)
    attempt = 1 + max((trial.attempt for trial in trials), default=0)
    while len(trials) < n_trials:
        batch_start = len(trials) // batch_size * batch_size
        ids = range(len(trials), min(batch_start + batch_size, n_trials))
        points = [
            _propose(
                space, trials[:batch_start], np.random.default_rng([seed, trial_id])
            )
            for trial_id in ids
        ]
        param_sets = [
            {dim.param: dim.value_at(position) for dim, position in zip(space, point)}
            for point in points
        ]
        batch = [
            Trial(trial_id, attempt, params, point, _normalise_loss(loss))
            for trial_id, params, point, loss in zip(
                ids, param_sets, points, objective(param_sets), strict=True
            )
        ]
        write_document(
            spark,
            f"{trials_dir}/{ids[0]:06}.json",
            {"search": search_id, "trials": [*map(asdict, batch)]},
        )
        trials += batch
    return trials


def _normalise_loss(loss: float) -> float:
    return math.inf if math.isnan(loss) else float(f"{loss:.{_LOSS_DIGITS}g}")


def _load_trials(spark: SparkSession, trials_dir: str, search_id: str) -> list[Trial]:
    batches = [read_document(spark, path) for path in list_documents(spark, trials_dir)]
    if any(batch["search"] != search_id for batch in batches):
        raise ValueError(
            f"{trials_dir} holds the trials of a search with another space or seed"
        )
    return [Trial(**trial) for batch in batches for trial in batch["trials"]]


def _propose(
    space: Sequence[Dimension],
    previous_trials: Sequence[Trial],
    rng: np.random.Generator,
) -> list[float]:
    """Sample uniformly in the first batch; afterwards, maximise each parameter's good-to-bad trial density ratio."""
    if not previous_trials:
        return rng.random(len(space)).tolist()
    ranked = np.array(
        [trial.places for trial in sorted(previous_trials, key=_trial_sort_key)]
    )
    n_good = math.ceil(_GOOD_TRIAL_FRACTION * len(ranked))
    proposal = []
    for dim, good, bad in zip(space, ranked[:n_good].T, ranked[n_good:].T):
        draws = _sample_kde(good, dim, rng)
        proposal.append(
            float(
                draws[
                    np.argmax(
                        _evaluate_kde(draws, good, dim) / _evaluate_kde(draws, bad, dim)
                    )
                ]
            )
        )
    return proposal


def _bandwidth(positions: np.ndarray) -> float:
    return max(
        1.06 * positions.std() * len(positions) ** -0.2, 1 / (len(positions) + 1)
    )


def _sample_kde(
    positions: np.ndarray, dim: Dimension, rng: np.random.Generator
) -> np.ndarray:
    draws = rng.choice(positions, _DRAWS_PER_PROPOSAL)
    if dim.kind != "choice":
        draws = draws + rng.normal(0, _bandwidth(positions), _DRAWS_PER_PROPOSAL)
    use_uniform = (
        (rng.random(_DRAWS_PER_PROPOSAL) < 1 / (len(positions) + 1))
        | (draws < 0)
        | (draws >= 1)
    )
    return np.where(use_uniform, rng.random(_DRAWS_PER_PROPOSAL), draws)


def _evaluate_kde(x: np.ndarray, positions: np.ndarray, dim: Dimension) -> np.ndarray:
    """Evaluate the kernel density estimate of ``positions``, mixed with one uniform component, at ``x``."""
    if dim.kind == "choice":
        n_choices = len(dim.choices)
        kernels = n_choices * (
            np.floor(x[:, None] * n_choices) == np.floor(positions * n_choices)
        )
    else:
        bandwidth = _bandwidth(positions)
        kernels = np.exp(-0.5 * np.square((x[:, None] - positions) / bandwidth)) / (
            bandwidth * math.sqrt(2 * math.pi)
        )
    return (kernels.sum(axis=1) + 1) / (len(positions) + 1)
