"""Tests that the histogram volume received by any one process does not grow with the number of tasks."""

import numpy as np
import pytest

from tidecast.models import boosting, selection, trees
from tidecast.models.binning import Bins
from tidecast.models.blocks import BLOCK_SCHEMA, packed
from tidecast.models.boosting import BoostingProblem
from tidecast.models.ensemble import BoostingParams
from tidecast.models.features import FeatureSet
from tidecast.plans.preparation import PreparedDataset, PreparationConfig
from tidecast.runtime import run_concurrently


@pytest.fixture
def shuffles(monkeypatch):
    """Record the size in bytes and the reducer count of each histogram shuffle."""
    reduce_ranges = trees._reduce_ranges
    shuffle_stats = []

    def reduce_ranges_spy(partials, n_reducers, finish):
        partials = partials.localCheckpoint()
        shuffle_stats.append(
            (partials.selectExpr("sum(length(arrays))").first()[0], n_reducers)
        )
        return reduce_ranges(partials, n_reducers, finish)

    monkeypatch.setattr(trees, "_reduce_ranges", reduce_ranges_spy)
    return shuffle_stats


def test_bytes_per_reducer_do_not_grow_with_task_count(
    spark, configure, monkeypatch, shuffles
):
    bins = Bins([np.arange(99)], [])
    bytes_per_reducer = []
    histogram = trees.NodeHistogram(np.arange(400), np.arange(400)[None] + 1j)
    configure(histogramEntries=1_000)
    monkeypatch.setattr(trees, "HISTOGRAMS_PER_REDUCER", 4)
    for n_tasks in (4, 16):
        blocks = spark.range(0, n_tasks, 1, n_tasks).mapInArrow(
            lambda batches: (packed([]) for _ in batches), BLOCK_SCHEMA
        )
        splits = trees.find_splits(
            blocks,
            n_tasks,
            bins,
            4,
            lambda _: [(0, histogram)],
            lambda _, sums: trees.find_best_splits(bins, sums, 1),
        )
        assert splits[0].sides.sum() == n_tasks * histogram.sums.sum()
        bytes_per_reducer.append(
            max(n_bytes / n_reducers for n_bytes, n_reducers in shuffles)
        )
    assert bytes_per_reducer[1] < 1.5 * bytes_per_reducer[0]


def test_feature_selection_uses_fewer_tasks_only_when_histograms_fit(
    spark, configure, monkeypatch
):
    df = spark.range(40_000).selectExpr(
        "id", "hash(id) / 2e9 AS x", "int(hash(id) > 0) AS y"
    )
    params = selection.SelectionParams(trees=10, depth=1)
    task_counts = []
    selections = []

    def find_splits_spy(blocks, n_tasks, *args):
        task_counts.append(n_tasks)
        return trees.find_splits(blocks, n_tasks, *args)

    monkeypatch.setattr(selection, "find_splits", find_splits_spy)
    for max_entries in (5_000, 10_000):
        configure(cellsPerTask=50_000, histogramEntries=max_entries)
        selections.append(
            selection.select_features(df, FeatureSet(["x"]), "y", "id", 2, params)
        )
    assert (
        selections[0] == selections[1] and task_counts[0] == 16 and task_counts[1] <= 8
    )


@pytest.fixture
def collected(monkeypatch):
    """Record the number of bytes collected to the driver in each pass."""
    collect_by_model = trees._collect_by_model
    bytes_per_pass = []

    def collect_by_model_spy(ranges):
        result = collect_by_model(ranges)
        bytes_per_pass.append(
            sum(
                array.nbytes
                for parts in result.values()
                for arrays in parts
                for array in arrays
            )
        )
        return result

    monkeypatch.setattr(trees, "_collect_by_model", collect_by_model_spy)
    return bytes_per_pass


def _fit_classifier(spark, n_classes):
    names = [f"x{n}" for n in range(6)]
    df = spark.range(40_000).selectExpr(
        "'train' AS split", *(f"hash(id, '{name}') AS {name}" for name in names)
    )
    df = df.selectExpr(
        "*", f"pmod(int(x0 > 0) + int(x1 > 0) + int(x2 > 1e9), {n_classes}) AS y"
    )
    return BoostingProblem(df, FeatureSet(names), "y", n_classes).fit(
        BoostingParams(trees=4, depth=5)
    )


def test_multiclass_fit_collects_bounded_bytes_per_pass(spark, configure, collected):
    configure(cellsPerTask=90_000)
    _fit_classifier(spark, 3)
    assert max(collected) < 1_300_000


def test_classification_feature_selection_distributes_histograms_across_reducers(
    spark, configure, monkeypatch, shuffles
):
    df = spark.range(40_000).selectExpr(
        "id", "hash(id) / 2e9 AS x", "1 AS constant", "int(hash(id) > 0) AS y"
    )
    prepared = PreparedDataset(
        df, PreparationConfig("y", "id"), FeatureSet(["x", "constant"]), labels=[0, 1]
    )
    configure(cellsPerTask=100_000, histogramEntries=200_000)
    monkeypatch.setattr(trees, "HISTOGRAMS_PER_REDUCER", 4)
    assert prepared.with_selection().features.names == ["x"]
    (first_bytes, first_reducers), (last_bytes, last_reducers) = shuffles[-2:]
    assert first_bytes / first_reducers < 1.5 * last_bytes / last_reducers


def test_concurrent_classifier_fits_collect_bounded_bytes_per_pass(
    spark, configure, collected
):
    configure(cellsPerTask=20_000)
    run_concurrently(spark, [lambda: _fit_classifier(spark, 2)] * 2)
    assert max(collected) < 1_300_000


@pytest.mark.parametrize("coded", [{}, {"kind": list("pqrstu"), "unset": []}])
def test_classification_feature_selection_shuffles_only_candidate_columns(
    spark, monkeypatch, shuffles, coded
):
    names = [f"x{n}" for n in range(8)]
    splits_by_level = []
    df = spark.range(5_000).selectExpr(
        "id", *(f"hash(id, '{name}') / 2e9 AS {name}" for name in names)
    )
    df = df.selectExpr(
        "*",
        "int(id % 7) - 1 AS kind",
        "-1 AS unset",
        "int(x0 + x1 > 0) + int(id % 7 = 2) AS y",
    )

    def find_splits_spy(*args):
        splits_by_level.append(trees.find_splits(*args))
        return splits_by_level[-1]

    def run_selection():
        return selection.select_features(
            df, FeatureSet(names, coded), "y", "id", 3, selection.SelectionParams(2, 40)
        )

    monkeypatch.setattr(selection, "find_splits", find_splits_spy)
    result = run_selection()
    monkeypatch.setattr(
        selection,
        "count_columns",
        lambda *args: trees.count_histogram(*args[:-1]),
        raising=False,
    )
    assert run_selection() == result
    for pruned_splits, full_splits in zip(
        splits_by_level[:2], splits_by_level[2:], strict=True
    ):
        assert all(
            all(map(np.array_equal, pruned_splits[repeat], full_splits[repeat]))
            for repeat in full_splits
        )
    assert shuffles[1][0] < shuffles[3][0] / 2.5


def test_feature_selection_balances_node_ranges_across_reducers(
    spark, configure, monkeypatch
):
    df = spark.range(20_000).selectExpr(
        "id", "hash(id) / 2e9 AS x", "int(hash(id, 1) > hash(id)) AS y"
    )
    collect_by_model = trees._collect_by_model
    reducer_loads = []

    def collect_by_model_spy(ranges):
        ranges = ranges.selectExpr(
            "*", "spark_partition_id() AS reducer"
        ).localCheckpoint()
        reducer_loads.append(np.bincount(ranges.toArrow()["reducer"]))
        return collect_by_model(ranges)

    monkeypatch.setattr(trees, "_collect_by_model", collect_by_model_spy)
    configure(histogramEntries=100_000)
    PreparedDataset(
        df, PreparationConfig("y", "id"), FeatureSet(["x"]), labels=[0, 1]
    ).with_selection()
    assert len(reducer_loads) == 2 and all(
        len(load) > 1 and np.ptp(load) <= 1 for load in reducer_loads
    )


def test_fit_on_large_table_collects_only_splits(spark, monkeypatch, collected):
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 8_000)
    model = _fit_classifier(spark, 2)
    assert sum(collected) <= 56 * sum(len(step.split) for step in model.steps)
