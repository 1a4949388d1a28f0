"""Test that large-block routing and histogram building do less work and exactly match the small-block path."""

import numpy as np
import pytest

from tidecast.models import treewise
from tidecast.models.binning import Bins
from tidecast.models.ensemble import (
    LARGE_BLOCK_ROWS,
    BoostingParams,
    replay_and_build_histogram,
    build_next_step,
    build_open_node_histogram,
    build_initial_step,
    replay,
)
from tidecast.models.objectives import Objective
from tidecast.models.trees import find_best_splits

BINS = Bins([np.linspace(-2, 2, 40), np.linspace(-2, 2, 255), [0.5], []], [5])


def _make_block(n_rows, n_classes):
    rng = np.random.default_rng(3)
    a, b, noise = rng.normal(size=(3, n_rows))
    flag = rng.integers(0, 2, n_rows)
    category = rng.integers(-1, 5, n_rows)
    y = np.abs(a) * 2 + b * flag + (category == 2) + noise / 2
    target = np.digitize(y, [1.5, 3][: n_classes - 1]) if n_classes else y
    objective = Objective(n_classes, [0.0] * (n_classes if n_classes > 2 else 1))
    return objective, BINS.apply([a, b, flag, np.ones(n_rows), category]), target


def _run_reference_passes(objective, binned, target, params):
    """Yield the accumulated steps, margins and histogram for each pass, processing all trees at once."""
    steps = [build_initial_step(objective.outputs)]
    while len(steps[-1].open_tree):
        node_assignments = replay(
            steps, BINS, binned, margins := objective.start(len(target))
        )
        histogram = build_open_node_histogram(
            steps[-1],
            BINS,
            binned,
            objective.statistics(margins, target),
            node_assignments,
        )
        yield list(steps), margins, histogram
        splits = find_best_splits(BINS, histogram, 1, params.smallest_leaf_weight)
        steps.append(
            build_next_step(steps[-1], len(steps), splits, params, objective.outputs)
        )


@pytest.mark.parametrize("n_classes", [0, 2, 3])
@pytest.mark.parametrize(
    "params",
    [
        BoostingParams(7, 5, 0.3),
        BoostingParams(3, 13, 0.3),
        BoostingParams(4, 6, 0.3, 1.0, 200.0, True),
    ],
)
def test_margins_and_histograms_exactly_match_small_block_path(params, n_classes):
    objective, binned, target = _make_block(LARGE_BLOCK_ROWS, n_classes)
    for steps, margins, histogram in _run_reference_passes(
        objective, binned, target, params
    ):
        routes = [
            step.routes_from(steps[-1].open_tree[0]) for step in steps[-params.depth :]
        ]
        for replay_steps, replay_margins in [
            (steps, objective.start(len(target))),
            (routes, margins.copy()),
        ]:
            actual = replay_and_build_histogram(
                replay_steps, BINS, objective, binned, target, replay_margins
            )
            assert np.array_equal(replay_margins, margins) and all(
                map(np.array_equal, actual, histogram)
            )


def test_five_open_trees_on_five_columns_need_at_most_a_quarter_of_the_additions(
    monkeypatch,
):
    objective, binned, target = _make_block(30_000, 0)
    steps = list(
        _run_reference_passes(objective, binned, target, BoostingParams(trees=5))
    )[4][0]
    original_count = treewise._BundledColumns.count
    additions = []

    def spy_count(columns, *args):
        additions.append(len(columns.cells))
        return original_count(columns, *args)

    monkeypatch.setattr(treewise._BundledColumns, "count", spy_count)
    monkeypatch.delattr(treewise, "count_histogram")
    replay_and_build_histogram(
        steps, BINS, objective, binned, target, objective.start(len(target))
    )
    assert 0 < sum(additions) <= 5 * BINS.n_columns / 4
