"""Deep-tree optimisations reduce row routing and histogram count on large blocks without changing the fitted trees."""

import numpy as np
import pytest

from tidecast.models import boosting, ensemble, trees, treewise
from tidecast.models.binning import Bins
from tidecast.models.blocks import unpack_blocks
from tidecast.models.boosting import BoostingProblem
from tidecast.models.ensemble import BoostingParams
from tidecast.models.features import FeatureSet


@pytest.fixture
def problem(spark, configure, monkeypatch):
    """Four tasks with one large training block each. Validation blocks are large only when packed into two tasks."""
    df = spark.range(40_000).selectExpr(
        "id", "hash(id, 0) / 2e9 AS a", "hash(id, 1) / 2e9 AS b"
    )
    df = df.selectExpr(
        "*",
        "if(id < 26000, 'train', 'val') AS split",
        "int(a * b + hash(id) / 2e9 > 0) AS y",
    )
    configure(cellsPerTask=13_000)
    monkeypatch.setattr(boosting, "PASSES_PER_LINEAGE_CUT", 6)
    return BoostingProblem(df, FeatureSet(["a", "b"]), "y", 2)


def test_deep_tree_search_uses_fewer_tasks_with_identical_losses(problem, monkeypatch):
    candidates = [
        BoostingParams(2, 10, 0.5),
        BoostingParams(1, 2),
        BoostingParams(3, 4, 0.3),
    ]
    task_counts = []

    def spy_find_splits(blocks, n_tasks, *args):
        task_counts.append(n_tasks)
        return trees.find_splits(blocks, n_tasks, *args)

    monkeypatch.setattr(boosting, "find_splits", spy_find_splits)
    monkeypatch.setattr(boosting, "_CELLS_WORTH_A_TASK", 200_000)
    losses = problem.losses(candidates)
    assert set(task_counts) == {2} and len(problem._in_teams(candidates)) == 2
    monkeypatch.setattr(boosting, "DEEP_TREE", 99)
    assert problem.losses(candidates) == losses and task_counts[-1] == 4


def test_rows_are_not_rerouted_from_root_on_every_pass(spark, problem, monkeypatch):
    params = BoostingParams(6, 10, 0.3)
    routing_calls = []

    def spy_tree_branches(*args):
        routing_calls[-1] += 1
        return treewise.tree_branches(*args)

    def spy_find_splits(blocks, n_tasks, bins, n_nodes, build_histograms, *args):
        routing_calls.append(0)
        list(build_histograms(*unpack_blocks([blocks.limit(1).toArrow()])))
        if len(routing_calls) == 10:
            spark.catalog.clearCache()
        return trees.find_splits(
            blocks, n_tasks, bins, n_nodes, build_histograms, *args
        )

    with monkeypatch.context() as patch:
        patch.setattr(ensemble, "tree_branches", spy_tree_branches)
        patch.setattr(boosting, "find_splits", spy_find_splits)
        model = problem.fit(params)
    assert 0 < max(routing_calls) <= 2 * params.trees
    monkeypatch.setattr(boosting, "DEEP_TREE", 99)
    assert [step.to_bytes() for step in problem.fit(params).steps] == [
        step.to_bytes() for step in model.steps
    ]


@pytest.mark.parametrize("rare_share", [0.0, 0.1, 1.0])
def test_histogram_sums_are_exact_for_skewed_bins(rare_share):
    rng = np.random.default_rng(2)
    n_rows = 20_000
    n_active_nodes = 500
    bins = Bins([np.arange(99), [0.5], []], [5])
    values = rng.integers([[0], [0], [0], [-1]], [[100], [2], [1], [5]], (4, n_rows))
    binned = bins.apply(values * (rng.random(values.shape) < rare_share))
    statistics = trees.quantise(rng.normal(size=(1, n_rows))) + 1j * trees.quantise(
        rng.uniform(0.1, 1, n_rows)
    )
    node_ids = rng.integers(0, n_active_nodes + 1, n_rows)
    row_idx = np.flatnonzero(node_ids < n_active_nodes)
    expected = trees.count_histogram(
        bins,
        binned,
        trees.NodeAssignments(row_idx, node_ids[row_idx]),
        statistics[:, row_idx],
    )
    actual = treewise.build_tree_histograms(
        bins,
        binned,
        statistics,
        [node_ids.astype(np.uint16)],
        np.zeros(n_active_nodes, int),
    )
    assert all(map(np.array_equal, actual, expected))


def test_merges_large_histograms_with_overlapping_keys():
    key_sets = [
        np.arange(50_000, 200_000, 3),
        np.arange(0, 900_000, 40),
        np.arange(70_000, 70_010),
    ]
    ((_, merged),) = trees.combined(
        [(0, trees.NodeHistogram(keys, keys[None] + 1j)) for keys in key_sets], 10**6
    )
    unique_keys, counts = np.unique(np.hstack(key_sets), return_counts=True)
    assert np.array_equal(merged.keys, unique_keys) and np.array_equal(
        merged.sums[0], counts * (unique_keys + 1j)
    )
