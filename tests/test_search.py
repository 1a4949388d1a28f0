"""Tests for hyperparameter search: parameter ranges, guided sampling and resuming a stopped search."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tidecast.models.search import Dimension, get_best_trial, search

SEARCH_SPACE = [
    Dimension("n", "randint", 2, 6),
    Dimension("x", "uniform", -1, 3),
    Dimension("rate", "loguniform", -7, -2),
    Dimension("mode", "choice", choices=["a", "b", "c"]),
]


def quadratic_loss(candidates):
    return [
        (p["n"] - 3) ** 2
        + (p["x"] - 2) ** 2
        + (math.log(p["rate"]) + 5) ** 2
        + (p["mode"] != "b")
        for p in candidates
    ]


def test_trials_stay_in_range_and_improve_on_random_sampling(spark, tmp_path):
    trials = search(spark, SEARCH_SPACE, quadratic_loss, str(tmp_path))
    assert [trial.number for trial in trials] == list(range(100))
    assert {trial.params["n"] for trial in trials} == {2, 3, 4, 5}
    assert all(
        -1 <= t.params["x"] <= 3 and math.exp(-7) <= t.params["rate"] <= math.exp(-2)
        for t in trials
    )
    assert (
        np.mean([t.loss for t in trials[80:]])
        < np.mean([t.loss for t in trials[:20]]) / 2
    )
    assert get_best_trial(trials).loss < get_best_trial(trials[:20]).loss


@pytest.mark.parametrize("stop", [7, 40, 53])
def test_resumed_search_matches_uninterrupted_search_without_repeating_trials(
    spark, tmp_path, stop
):
    evaluated = []

    def loss_spy(candidates):
        evaluated.extend(candidates)
        return quadratic_loss(candidates)

    search(spark, SEARCH_SPACE, loss_spy, f"{tmp_path}/stopped", n_trials=stop)
    resumed = search(spark, SEARCH_SPACE, loss_spy, f"{tmp_path}/stopped", n_trials=70)
    assert len(evaluated) == 70
    assert [trial.attempt for trial in resumed] == [1] * stop + [2] * (70 - stop)
    assert [replace(t, attempt=1) for t in resumed] == search(
        spark, SEARCH_SPACE, quadratic_loss, f"{tmp_path}/whole", n_trials=70
    )


def test_best_trial_ignores_failed_fits_and_prefers_earliest_on_ties(spark, tmp_path):
    trials = search(
        spark,
        SEARCH_SPACE,
        lambda candidates: [math.nan, 2.0, 1.0, 1.0],
        str(tmp_path),
        n_trials=4,
    )
    assert get_best_trial(trials).number == 2


def test_resuming_with_different_seed_raises(spark, tmp_path):
    search(spark, SEARCH_SPACE, quadratic_loss, str(tmp_path), n_trials=1)
    with pytest.raises(ValueError, match="another space or seed"):
        search(spark, SEARCH_SPACE, quadratic_loss, str(tmp_path), seed=1)


@pytest.mark.parametrize(
    "arguments",
    [("normal", 0, 1), ("uniform", 1, 1), ("randint", None, 3), ("choice",)],
)
def test_invalid_dimensions_are_rejected(arguments):
    with pytest.raises(ValueError):
        Dimension("x", *arguments)
