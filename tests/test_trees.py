"""Test tree building against brute-force search, and boosting and feature selection on synthetic data."""

import gc
import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import frame, rmse, collect_sorted
from tidecast.errors import InvalidInputError
from tidecast.models import boosting, trees
from tidecast.models.binning import Bins
from tidecast.models.blocks import BLOCK_SCHEMA, packed
from tidecast.models.boosting import BoostingProblem
from tidecast.models.ensemble import (
    BoostedTrees,
    BoostingParams,
    build_next_step,
    build_open_node_histogram,
    build_initial_step,
    replay,
)
from tidecast.models.features import FeatureSet
from tidecast.models.selection import SelectionParams, select_features
from tidecast.models.trees import find_best_splits, quantise
from tidecast.runtime import run_concurrently

FEATURES = FeatureSet(["a", "noise", "constant"], {"kind": ["p", "q", "r", "s"]})


@pytest.fixture(scope="module")
def planted(spark):
    """Return data where ``y`` depends on ``a`` and one category, with ``y`` binned into labels ``three`` and ``two``."""
    rng, n = np.random.default_rng(5), 4_200
    a = rng.normal(size=n)
    noise = rng.normal(size=n)
    kind = rng.integers(-1, 4, n)
    y = 3 * np.abs(a) + 4 * (kind == 2) + rng.normal(size=n) * 0.2
    split = np.repeat(["train", "val", "test"], [3_200, 500, 500])
    rows = zip(
        range(n),
        split,
        1e7 + a,
        noise,
        np.ones(n),
        kind,
        y,
        np.digitize(y, [1.5, 4]),
        (y > 2.5) * 1,
    )
    schema = "id long, split string, a double, noise double, constant double, kind int, y double, three int, two int"
    return frame(spark, rows, schema).checkpoint()


def _brute_force_split(columns, n_numeric, statistics, rows):
    """Try every threshold and category and return the best split's left and right row indices, or None."""

    def score(indices):
        return statistics[0, indices].sum() ** 2 / (statistics[1, indices].sum() + 1)

    best_score, best_split = score(rows) + 1e-6, None
    for i, values in enumerate(columns):
        for value in np.unique(values[rows]):
            left_mask = (
                values[rows] <= value
                if i < n_numeric
                else (values[rows] == value) & (value >= 0)
            )
            left, right = rows[left_mask], rows[~left_mask]
            if (
                min(statistics[1, left].sum(), statistics[1, right].sum()) >= 1
                and score(left) + score(right) > best_score
            ):
                best_score = score(left) + score(right)
                best_split = (left, right)
    return best_split


def _brute_force_leaves(columns, n_numeric, statistics, rows, depth):
    """Return each row's leaf value in a tree built by brute-force search."""
    children = (
        _brute_force_split(columns, n_numeric, statistics, rows) if depth else None
    )
    if children is None:
        return dict.fromkeys(
            rows, statistics[0, rows].sum() / (statistics[1, rows].sum() + 1)
        )
    left, right = (
        _brute_force_leaves(columns, n_numeric, statistics, child_rows, depth - 1)
        for child_rows in children
    )
    return left | right


def sequential_margins(problem, features, target, is_train, params):
    """Compute margins for all rows with sequential boosting, which finishes each tree before starting the next."""
    bins, objective = problem.bins, problem.objective
    binned = bins.apply([values.to_numpy() for _, values in features.items()])
    margins = objective.start(len(target))
    train_binned = np.ascontiguousarray(binned[:, is_train])
    tree_params = BoostingParams(1, params.depth, params.rate)
    for _ in range(params.trees):
        statistics = objective.statistics(margins[:, is_train], target[is_train])
        steps = [build_initial_step(objective.outputs)]
        while len(steps[-1].open_tree):
            histogram = build_open_node_histogram(
                steps[-1],
                bins,
                train_binned,
                statistics,
                replay(steps, bins, train_binned, None),
            )
            steps.append(
                build_next_step(
                    steps[-1],
                    len(steps),
                    find_best_splits(bins, histogram, 1),
                    tree_params,
                    objective.outputs,
                )
            )
        replay(steps, bins, binned, margins)
    return margins


def _same_steps(left_model, right_model):
    return all(
        all(map(np.array_equal, *pair))
        for pair in zip(left_model.steps, right_model.steps, strict=True)
    )


@pytest.mark.parametrize("depth", [1, 3, 12])
@pytest.mark.parametrize("seed", range(3))
def test_histogram_trees_match_exhaustive_search(seed, depth):
    rng, n = np.random.default_rng(seed), 150
    columns = [rng.integers(0, 200, n), rng.integers(0, 3, n), rng.integers(-1, 5, n)]
    bins = Bins([np.arange(199) + 0.5, [0.5, 1.5]], [5])
    statistics = quantise(np.array([rng.normal(size=n), rng.uniform(0.1, 1, n)]))
    binned = bins.apply(columns)
    params = BoostingParams(trees=1, depth=depth, rate=1.0)
    steps = [build_initial_step(1)]
    leaf_values = np.zeros((1, n))
    while len(steps[-1].open_tree):
        node_assignments = replay(steps, bins, binned, None)
        histogram = build_open_node_histogram(
            steps[-1],
            bins,
            binned,
            statistics[:1] + 1j * statistics[1:],
            node_assignments,
        )
        steps.append(
            build_next_step(
                steps[-1], len(steps), find_best_splits(bins, histogram, 1), params, 1
            )
        )
    replay(steps, bins, binned, leaf_values)
    expected = _brute_force_leaves(columns, 2, statistics, np.arange(n), depth)
    assert leaf_values[0] == pytest.approx([expected[row] for row in range(n)])


def test_staggered_boosting_matches_reference_implementation(spark):
    rng = np.random.default_rng(1)
    n = 200
    params = BoostingParams(trees=9, depth=3, rate=0.3)
    columns = [rng.integers(0, 30, n), rng.integers(0, 3, n), rng.integers(-1, 4, n)]
    target = (
        np.sin(columns[0] / 4) * columns[1] + (columns[2] == 1) + rng.normal(size=n) / 4
    )
    df = frame(
        spark,
        zip(range(n), *columns, target),
        "id long, a long, b long, kind int, y double",
    )
    features = FeatureSet(["a", "b"], FEATURES.coded)
    model = BoostingProblem(df.withColumn("split", F.lit("train")), features, "y").fit(
        params
    )

    expected = np.full(n, model.objective.base[0] * model.objective.unit)
    nodes = []
    for pass_index in range(params.trees + params.depth - 1):
        statistics = np.array([target - expected, np.ones(n)])
        open_nodes = nodes + [(np.arange(n), 1)] * (pass_index < params.trees)
        nodes = []
        for node_rows, level in open_nodes:
            children = _brute_force_split(columns, 2, statistics, node_rows)
            for rows in children or [node_rows]:
                if children and level < params.depth and len(rows) > 1:
                    nodes.append((rows, level + 1))
                else:
                    expected[rows] += (
                        params.rate * statistics[0, rows].sum() / (len(rows) + 1)
                    )
    predictions_df = df.withColumn(
        "predicted", model.predict(list(map(F.col, features.columns)))
    )
    assert [
        value for _, value in collect_sorted(predictions_df, "id", "predicted")
    ] == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize(("target", "n_classes"), [("y", 0), ("three", 3)])
def test_trees_and_losses_are_independent_of_partitioning(
    planted, configure, monkeypatch, target, n_classes
):
    candidates = [
        BoostingParams(trees=5, depth=3, rate=0.5),
        BoostingParams(1, 4, 0.3, 0.0, 30.0, True),
    ]
    coarse_problem = BoostingProblem(planted, FEATURES, target, n_classes)
    losses = coarse_problem.losses(candidates)
    model = coarse_problem.fit(candidates[0])

    configure(openNodes=10, histogramEntries=1_000, cellsPerTask=3_000)
    monkeypatch.setattr(trees, "HISTOGRAMS_PER_REDUCER", 4)
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 200)
    monkeypatch.setattr(boosting, "PASSES_PER_CACHE", 2)
    monkeypatch.setattr(boosting, "PASSES_PER_LINEAGE_CUT", 4)
    fine_problem = BoostingProblem(planted, FEATURES, target, n_classes)
    assert 1 < coarse_problem.n_tasks < fine_problem.n_tasks
    assert fine_problem.losses(candidates) == pytest.approx(losses, rel=1e-12)
    assert _same_steps(fine_problem.fit(candidates[0]), model)


def test_candidate_grouping_preserves_losses_and_input_order(planted, monkeypatch):
    candidates = [
        BoostingParams(n_trees, depth, 0.4)
        for n_trees, depth in [(5, 2), (1, 3), (3, 3), (1, 3), (2, 4)]
    ]
    problem = BoostingProblem(planted, FEATURES, "y")
    assert len(problem._in_teams(candidates)) == 1
    baseline_losses = problem.losses(candidates)

    monkeypatch.setattr(boosting, "_CELLS_WORTH_A_TASK", 1)
    assert len(problem._in_teams(candidates)) > 2
    assert problem.losses(candidates) == pytest.approx(baseline_losses, rel=1e-12)
    assert baseline_losses[1] == baseline_losses[3] and len(set(baseline_losses)) == 4


def test_concurrent_searches_split_into_groups_only_for_larger_workloads(
    spark, planted, monkeypatch
):
    problem = BoostingProblem(planted, FEATURES, "y")
    candidates = [BoostingParams(100 + n, 10) for n in range(50)]

    def count_groups():
        return len(problem._in_teams(candidates))

    assert run_concurrently(spark, [count_groups] * 4) == [1] * 4
    assert run_concurrently(spark, [count_groups]) == [count_groups()] != [1]
    monkeypatch.setattr(boosting, "_CELLS_WORTH_A_TASK", 1)
    assert run_concurrently(spark, [count_groups] * 4) == [boosting.GROUPS_PER_WAVE] * 4


@pytest.mark.parametrize(
    ("most_entries", "fits"), [(20, True), (10_000, True), (19, False), (1, False)]
)
def test_map_side_combine_emits_each_histogram_once_within_entry_limit(
    most_entries, fits
):
    histogram = trees.NodeHistogram(np.arange(10), np.full((1, 10), 2 + 1j))
    emitted = list(
        trees.combined([(n % 2, histogram) for n in range(200)], most_entries)
    )
    assert (len(emitted) == 2) == fits
    for model_id in range(2):
        assert (
            sum(partial.sums for key, partial in emitted if key == model_id)
            == 100 * histogram.sums
        ).all()


def test_workers_leave_few_objects_for_post_task_garbage_collection(spark):
    bins = Bins([[0.5]], [])
    n_frozen = gc.get_freeze_count()

    def simulate_new_worker(batches):
        gc.unfreeze()
        yield from (packed([]) for _ in batches)

    def count_gc_objects(_):
        yield 0, trees.NodeHistogram(
            np.arange(1), np.array([[len(gc.get_objects()) + 1j]])
        )

    blocks_df = (
        spark.range(0, 8, 1, 8)
        .mapInArrow(simulate_new_worker, BLOCK_SCHEMA)
        .checkpoint()
    )
    total = trees.find_splits(
        blocks_df,
        8,
        bins,
        1,
        count_gc_objects,
        lambda _, sums: find_best_splits(bins, sums, 1),
    )[0].sides.sum()
    assert total.imag == 8 and total.real / 8 < 35_000
    assert gc.get_freeze_count() == n_frozen


def test_staggered_boosting_loss_is_comparable_to_sequential(planted):
    params = BoostingParams(trees=40, depth=4)
    problem = BoostingProblem(planted, FEATURES, "y")
    pdf = planted.where("split != 'test'").toPandas()
    is_train = (pdf["split"] == "train").to_numpy()
    margins = sequential_margins(
        problem, pdf[FEATURES.columns], pdf["y"].to_numpy(), is_train, params
    )
    sequential_rmse = rmse(
        pdf["y"][~is_train], margins[0, ~is_train] * problem.objective.unit
    )
    assert problem.losses([params])[0] < 1.1 * sequential_rmse


def test_deep_trees_serialise_compactly_and_are_never_truncated(
    spark, configure, monkeypatch
):
    df = spark.range(20_000).selectExpr(
        "'train' AS split", *(f"hash(id, {n}) / 1e9 AS x{n}" for n in range(3))
    )
    problem = BoostingProblem(
        df.selectExpr("*", "x0 + x1 + x2 AS y"), FeatureSet(["x0", "x1", "x2"]), "y"
    )
    pass_metrics = []

    def find_splits_with_metrics(blocks, n_tasks, bins, n_nodes, histogram_fn, *args):
        splits = trees.find_splits(blocks, n_tasks, bins, n_nodes, histogram_fn, *args)
        pass_metrics.append(
            (
                n_nodes,
                len(pickle.dumps(histogram_fn.__self__.backlogs)),
                sum(array.nbytes for array in splits[0]),
            )
        )
        return splits

    monkeypatch.setattr(boosting, "find_splits", find_splits_with_metrics)
    model = problem.fit(BoostingParams(trees=12, depth=19, leaf_penalty=0.0))
    n_nodes, sent_bytes, collected_bytes = np.max(pass_metrics, axis=0)
    assert (
        n_nodes > 10_000
        and collected_bytes <= 56 * n_nodes
        and sent_bytes <= 14 * (boosting.PASSES_PER_CACHE + 4) * n_nodes
    )
    assert sum(len(step.value) for step in model.steps) > 12 * 15_000
    configure(openNodes=int(10 * n_nodes), modelBytes=300)
    assert max(map(len, problem._in_waves([BoostingParams(depth=19)] * 50))) <= 10
    with pytest.raises(InvalidInputError, match="shallower trees"):
        problem.fit(BoostingParams(depth=19))


def test_fit_recovers_from_eviction_of_cached_margins(spark, planted, monkeypatch):
    monkeypatch.setattr(boosting, "PASSES_PER_CACHE", 2)
    problem = BoostingProblem(planted, FEATURES, "y")
    params = BoostingParams(trees=6, depth=2)
    baseline_model = problem.fit(params)

    def clear_cache_and_find_splits(*args):
        spark.catalog.clearCache()
        return trees.find_splits(*args)

    monkeypatch.setattr(boosting, "find_splits", clear_cache_and_find_splits)
    assert _same_steps(problem.fit(params), baseline_model)


def test_regressor_fits_reports_correct_loss_and_round_trips(spark, planted, tmp_path):
    problem = BoostingProblem(planted, FEATURES, "y")
    model = problem.fit()
    model.save(spark, str(tmp_path))
    inputs = [F.col(name) for name in FEATURES.columns]
    outputs = {
        "before": model.predict(inputs),
        "after": BoostedTrees.load(spark, str(tmp_path)).predict(inputs),
    }
    pdf = planted.withColumns(outputs).toPandas()
    val_pdf = pdf[pdf["split"] == "val"]
    test_pdf = pdf[pdf["split"] == "test"]
    assert (pdf["before"] == pdf["after"]).all()
    assert rmse(test_pdf["y"], test_pdf["after"]) < 0.3
    assert problem.losses([BoostingParams()]) == [
        pytest.approx(rmse(val_pdf["y"], val_pdf["after"]))
    ]


@pytest.mark.parametrize(("target", "n_classes"), [("two", 2), ("three", 3)])
def test_class_probabilities_predict_held_out_labels(planted, target, n_classes):
    model = BoostingProblem(planted, FEATURES, target, n_classes).fit(
        BoostingParams(trees=30)
    )
    pdf = (
        planted.where("split = 'test'")
        .withColumn("p", model.predict(list(map(F.col, FEATURES.columns))))
        .toPandas()
    )
    probabilities = np.stack(pdf["p"])
    assert probabilities.shape[1] == n_classes and probabilities.sum(
        axis=1
    ) == pytest.approx(1)
    assert (probabilities.argmax(axis=1) == pdf[target]).mean() > 0.9


def test_held_out_rows_do_not_leak_into_training(planted):
    is_train = F.col("split") == "train"
    corrupted_df = planted.withColumns(
        {name: F.when(is_train, F.col(name)).otherwise(-1e6) for name in ("a", "y")}
    )
    expected, actual = (
        BoostingProblem(df, FEATURES, "y").fit(BoostingParams(trees=3))
        for df in (planted, corrupted_df)
    )
    assert _same_steps(expected, actual)


def test_boosting_requires_training_rows_and_valid_params(planted):
    with pytest.raises(ValueError, match="no training rows"):
        BoostingProblem(planted.where("split = 'test'"), FEATURES, "y")
    with pytest.raises(ValueError, match="positive"):
        BoostingParams(depth=0)


@pytest.mark.parametrize(("target", "n_classes"), [("y", 0), ("three", 3)])
def test_selection_confirms_informative_features_regardless_of_partitioning(
    planted, configure, target, n_classes
):
    params = SelectionParams(trees=30)
    selection = select_features(planted, FEATURES, target, "id", n_classes, params)
    assert selection.n_rows == 4_200
    assert {"a", "kind_r"} <= set(selection.confirmed) and selection.hits[
        "constant"
    ] == 0
    configure(histogramEntries=50_000)
    assert (
        select_features(
            planted.repartition(5), FEATURES, target, "id", n_classes, params
        )
        == selection
    )
    if not n_classes:
        assert selection.selected == ["a", "kind_r"]


def test_borderline_hits_are_independent_of_task_count(spark, configure):
    names = [f"x{n}" for n in range(6)]
    df = spark.range(24_000).selectExpr(
        "id", *(f"hash(id, '{name}') / 2e9 AS {name}" for name in names)
    )
    df = df.selectExpr("*", "int(x0 + x1 / 40 + hash(id) / 2e9 > 0) AS y")
    hit_counts = []
    for cells_per_task in (10**9, 3_000_000, 100_000):
        configure(cellsPerTask=cells_per_task)
        hit_counts.append(
            select_features(
                df.repartition(len(hit_counts) + 1),
                FeatureSet(names),
                "y",
                "id",
                n_classes=2,
            ).hits
        )
    assert hit_counts[0] == hit_counts[1] == hit_counts[2]
    assert hit_counts[0]["x0"] == 5 and any(
        0 < hits < 5 for hits in hit_counts[0].values()
    )


def test_selection_falls_back_to_all_features_when_none_are_confirmed(planted):
    selection = select_features(
        planted,
        FeatureSet(["a", "noise"]),
        "constant",
        "id",
        params=SelectionParams(trees=2),
    )
    assert selection.confirmed == [] and selection.selected == ["a", "noise"]
