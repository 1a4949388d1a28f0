"""Train and compare gradient-boosted trees on Spark, for regression and binary or multiclass classification.

Spark ML's boosting fits one model at a time, has no multiclass support and runs a job per tree level: about 290,000
scans for a search over 100 deep candidates. Here tree growth is pipelined (see :mod:`~tidecast.models.ensemble`),
and all classes and candidates in a group share their scans. Candidates are evaluated in batches (waves), each split
into a few groups that run concurrently, so a search takes about as long as 600 scans.

Rows are always partitioned across tasks. The fitted trees do not depend on how the work is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from functools import cached_property, partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.errors import InvalidInputError
from tidecast.functions.columns import column, columns
from tidecast.models.binning import Bins, fit_bins
from tidecast.models.blocks import BLOCK_SCHEMA, Arrays, packed, rebatch, unpack_blocks
from tidecast.models.ensemble import (
    LARGE_BLOCK_ROWS,
    BoostedTrees,
    BoostingParams,
    ReplayState,
    Step,
    add_leaf_values,
    replay_and_build_histogram,
    build_next_step,
    build_initial_step,
    replay_by_tree,
)
from tidecast.models.features import FeatureSet
from tidecast.models.objectives import Objective, fit_objective
from tidecast.models.trees import NodeHistogram, Splits, find_best_splits, find_splits
from tidecast.operators.schema import rename_columns_by_position
from tidecast.operators.splits import TRAIN, VAL, only
from tidecast.runtime import (
    require_model_fits,
    run_concurrently,
    get_size_setting,
    steps_abreast,
    compute_task_count,
)
from tidecast.sources.storage import materialise

BINS_PER_FEATURE = 256
ROWS_PER_BLOCK = 60_000
PASSES_PER_CACHE = 7
PASSES_PER_LINEAGE_CUT = 3 * PASSES_PER_CACHE

# At this depth or more, routing rows from the roots of all unfinished trees would take half of a pass. Large blocks
# then cache row-to-node assignments with the margins (one or two bytes per unfinished tree) and are cached more often.
DEEP_TREE = 10
PASSES_PER_NODE_CACHE = 3

# For deep trees, the histograms of a default-sized block are as large as its data. Searches over such trees therefore
# use larger blocks and get their parallelism from more candidate groups instead of more tasks.
ROWS_PER_DEEP_TREE_BLOCK = 180_000

# A wave needs as many scans as its longest-running candidate, so a search proposes many candidates at a time.
CANDIDATES_PER_WAVE = 50

# While one group selects its splits, the others keep the cores busy. A group's histograms are also more likely than a
# whole wave's to fit in a task, which can then emit them once for all its blocks.
GROUPS_PER_WAVE = 4

# Maximum number of nodes open at once across a wave's candidates. This bounds the data a pass collects (56 bytes per
# node) and the data it sends to tasks: the unfinished trees and at most ``PASSES_PER_CACHE`` steps.
MAX_OPEN_NODES = 2_000_000

_BLOCKS_TO_BALANCE = 8
_MANY_OUTPUTS = 8
_CELLS_WORTH_A_TASK = 1_000_000
_STATE_SCHEMA = f"is_train bigint, {BLOCK_SCHEMA}"
_ERROR_SCHEMA = "candidate bigint, error double"


class _BlockLayout(NamedTuple):
    """The number of tasks to partition the rows across, and the approximate maximum number of rows per block."""

    n_tasks: int
    block_rows: int


class BoostingProblem:
    """Training and validation data, binned once and reused to fit any number of models.

    ``rows`` must have a ``split`` column and a non-null target. For classification, the target is a class index.
    """

    def __init__(
        self, rows: DataFrame, features: FeatureSet, target: str, n_classes: int = 0
    ) -> None:
        if not features.columns:
            raise InvalidInputError("boosted trees need at least one feature")
        self.rows = rows
        self.inputs = [column(target).cast("double"), *columns(features.columns)]
        train_df = only(rows, TRAIN)
        jobs = [
            lambda: fit_bins(train_df, features, target, BINS_PER_FEATURE),
            train_df.agg(F.avg(self.inputs[0])).first,
        ]
        (self.bins, target_histogram), (mean,) = run_concurrently(
            rows.sparkSession, jobs
        )
        self.n_train = target_histogram.n_values
        if not self.n_train:
            raise InvalidInputError("there are no training rows")
        self.objective = fit_objective(target_histogram, n_classes, mean)
        self.n_tasks = compute_task_count(
            rows.sparkSession,
            self.n_train * self.bins.n_columns * self.objective.outputs,
        )
        # A block stores one margin per row and output, so use smaller blocks when there are many classes.
        block_rows = (
            ROWS_PER_BLOCK
            if self.objective.outputs < _MANY_OUTPUTS
            else ROWS_PER_BLOCK // 4
        )
        self.layout = _BlockLayout(self.n_tasks, block_rows)
        self.train_blocks = self._blocks(TRAIN, self.layout)
        self._search_blocks: dict[_BlockLayout, DataFrame] = {}

    def fit(self, params: BoostingParams = BoostingParams()) -> BoostedTrees:
        """Fit one model on the train rows. One that outgrows ``spark.tidecast.modelBytes`` is an error, never cut."""
        steps = [build_initial_step(self.objective.outputs)]
        n_bytes = 0
        with closing(
            _CandidateGroup(self, self.layout, self.train_blocks, [params])
        ) as group:
            for new_steps in iter(group.run_pass, {}):
                steps.append(new_steps[0])
                n_bytes += sum(array.nbytes for array in new_steps[0])
                require_model_fits(
                    self.rows.sparkSession,
                    n_bytes,
                    "use fewer or shallower trees or heavier leaves",
                )
        return BoostedTrees(self.bins, self.objective, steps)

    def losses(self, candidates: Sequence[BoostingParams]) -> list[float]:
        """Fit all candidates on the training rows and return their validation losses. Finished trees are discarded."""
        n_val, errors = self._n_val, {}

        def evaluate_group(
            layout: _BlockLayout, group_params: Sequence[BoostingParams]
        ) -> dict[BoostingParams, float]:
            with closing(
                _CandidateGroup(self, layout, self._search_blocks[layout], group_params)
            ) as group:
                return dict(zip(group_params, group.final_errors(), strict=True))

        for wave in self._in_waves(list(dict.fromkeys(candidates))):
            if (layout := self._layout_for(wave)) not in self._search_blocks:
                self._search_blocks[layout] = self._with_validation(layout)
            jobs = [
                partial(evaluate_group, layout, group_params)
                for group_params in self._in_teams(wave)
            ]
            for group_errors in run_concurrently(
                self.rows.sparkSession, jobs, len(jobs)
            ):
                errors |= group_errors
        return [self.objective.loss(errors[params], n_val) for params in candidates]

    def is_deep_work(self, candidates: Sequence[BoostingParams]) -> bool:
        """Return whether any candidate grows deep trees on large blocks, with few enough outputs to fit extra state."""
        can_cache_nodes = (
            self.n_train >= LARGE_BLOCK_ROWS * self.n_tasks
            and self.objective.outputs < _MANY_OUTPUTS
        )
        return can_cache_nodes and any(
            params.depth >= DEEP_TREE for params in candidates
        )

    def _in_waves(
        self, candidates: Sequence[BoostingParams]
    ) -> list[list[BoostingParams]]:
        """Runs of candidates within ``spark.tidecast.openNodes``. A classifier's row weighs at most 1/4 or 1/2."""
        waves, node_budget = [], 0
        total_weight = self.n_train * (
            min(self.objective.outputs, 2) / 4 if self.objective.n_classes else 1
        )
        for params in candidates:
            max_leaves = min(
                self.n_train,
                math.ceil(total_weight / (params.smallest_leaf_weight or 1e-9)),
            )
            n_nodes = self.objective.outputs * sum(
                min(1 << level, max_leaves) for level in range(params.depth)
            )
            if n_nodes > node_budget:
                waves.append([])
                node_budget = get_size_setting(
                    self.rows.sparkSession, "openNodes", MAX_OPEN_NODES
                )
            waves[-1].append(params)
            node_budget -= n_nodes
        return waves

    def _layout_for(self, wave: Sequence[BoostingParams]) -> _BlockLayout:
        """Choose a wave's block layout. Deep trees get larger blocks, still partitioned across at least two tasks."""
        if not self.is_deep_work(wave):
            return self.layout
        block_rows = ROWS_PER_DEEP_TREE_BLOCK // self.objective.outputs
        return _BlockLayout(
            min(max(math.ceil(self.n_train / block_rows), 2), self.n_tasks), block_rows
        )

    def _in_teams(self, wave: Sequence[BoostingParams]) -> list[list[BoostingParams]]:
        """Split a wave into groups of similar cost, whose members need a similar number of passes.

        Each group needs enough work to justify its task overhead. That threshold is higher when concurrent runs
        already keep the cores busy.
        """
        wave = sorted(wave, key=lambda params: params.trees + params.depth)
        n_cells = (
            self.n_train
            * self.bins.n_columns
            * self.objective.outputs
            * sum(params.depth for params in wave)
        )
        n_tasks = self._layout_for(wave).n_tasks
        max_groups = max(GROUPS_PER_WAVE, 2 * self.n_tasks // n_tasks)
        n_groups = min(
            max(n_cells // (n_tasks * _CELLS_WORTH_A_TASK * steps_abreast()), 1),
            max_groups,
        )
        if n_tasks < self.n_tasks:
            return _balance_candidate_groups(wave, n_groups)
        costs = np.array([params.trees * params.depth for params in wave])
        group_ids = (costs.cumsum() - costs / 2) * n_groups // costs.sum()
        return [
            list(compress(wave, group_ids == group_id))
            for group_id in np.unique(group_ids)
        ]

    @cached_property
    def _n_val(self) -> int:
        if not (n_val := only(self.rows, VAL).count()):
            raise InvalidInputError(
                "there are no validation rows to compare candidates on"
            )
        return n_val

    def _with_validation(self, layout: _BlockLayout) -> DataFrame:
        # Co-locate training and validation blocks so that training passes do not launch empty tasks.
        task_id = F.spark_partition_id()
        train_df = (
            self.train_blocks if layout == self.layout else self._blocks(TRAIN, layout)
        )
        blocks = train_df.withColumn("task", task_id).union(
            self._blocks(VAL, layout).withColumn("task", task_id)
        )
        return materialise(blocks.repartitionById(layout.n_tasks, "task").drop("task"))

    def _blocks(self, split: str, layout: _BlockLayout) -> DataFrame:
        """Bin a split's rows and pack them into ``(is_train, binned, target)`` blocks."""
        bins, (n_tasks, block_rows) = self.bins, layout

        def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for target, *values in rebatch(batches, block_rows):
                yield packed([split == TRAIN, bins.apply(values), target])

        df = rename_columns_by_position(only(self.rows, split).select(*self.inputs))
        if self.n_train < _BLOCKS_TO_BALANCE * block_rows * n_tasks:
            return materialise(
                df.repartition(n_tasks).mapInArrow(bin_rows, BLOCK_SCHEMA)
            )
        # With enough blocks per task, it is much cheaper to repartition the blocks than the rows.
        return materialise(df.mapInArrow(bin_rows, BLOCK_SCHEMA).repartition(n_tasks))


def _balance_candidate_groups(
    wave: Sequence[BoostingParams], n_groups: int
) -> list[list[BoostingParams]]:
    """Balance candidates across groups by cost. With few tasks per group, stragglers would leave cores idle."""

    def estimate_cost(params: BoostingParams) -> int:
        return params.trees * params.depth**2

    groups = [[] for _ in range(min(n_groups, len(wave)))]
    for params in sorted(wave, key=estimate_cost, reverse=True):
        min(groups, key=lambda group: sum(map(estimate_cost, group))).append(params)
    return groups


class _PassContext(NamedTuple):
    """The state sent to tasks for one pass. Each block is ``(is_train, binned, target, candidates, *states)``.

    A candidate's backlog holds ``n_routes`` steps that route rows through unfinished trees, followed by the steps not
    yet applied to the stored margins. A candidate with no backlog is finished. Each candidate's state holds its margins
    and, if cached, the node assignments produced by those routing steps.
    """

    bins: Bins
    objective: Objective
    backlogs: Mapping[int, Sequence[Sequence[bytes]]]
    n_routes: Mapping[int, int]
    keeps_nodes: bool = False

    def steps(self, candidate: int) -> list[Step]:
        return [
            Step.from_bytes(payload) for payload in self.backlogs.get(candidate, ())
        ]

    def progress(self, candidate: int, nodes: Arrays) -> ReplayState:
        return ReplayState(self.n_routes[candidate], nodes) if nodes else ReplayState()

    def histograms(self, block: Arrays) -> Iterator[tuple[int, NodeHistogram]]:
        _, binned, target, candidates, *states = block
        for candidate, (margins, nodes) in zip(candidates, states):
            steps = self.steps(candidate)
            progress = self.progress(candidate, nodes)
            histogram = replay_and_build_histogram(
                steps, self.bins, self.objective, binned, target, margins, progress
            )
            if len(histogram.keys):
                yield candidate, histogram

    def advanced(self, block: Arrays) -> Arrays:
        """Return the block with pending steps applied. Training blocks drop the state of finished candidates."""
        is_train, binned, target, candidates, *states = block
        retained_states = {
            i: state
            for i, state in zip(candidates, states)
            if i in self.backlogs or not is_train
        }
        for i, (margins, nodes) in retained_states.items():
            if binned.shape[1] < LARGE_BLOCK_ROWS:
                add_leaf_values(self.steps(i), self.bins, binned, margins)
            else:
                nodes = replay_by_tree(
                    self.steps(i), self.bins, binned, margins, self.progress(i, nodes)
                )
                retained_states[i] = margins, nodes if self.keeps_nodes else ()
        return [
            is_train,
            binned,
            target,
            list(retained_states),
            *retained_states.values(),
        ]

    def store(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in unpack_blocks(batches):
            yield packed(self.advanced(block), is_train=block[0])

    def measure(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, target, candidates, *states in map(
            self.advanced, unpack_blocks(batches)
        ):
            errors = [
                self.objective.error_sum(margins, target) for margins, _ in states
            ]
            yield pa.record_batch({"candidate": candidates, "error": errors})


class _CandidateGroup:
    """A group of candidates trained together on the same blocks.

    Margins are stored with their blocks. They are cached every few passes and checkpointed to shared storage every few
    cache refreshes, which bounds recomputation after an executor is lost. Node assignments for deep trees are also
    cached, but never checkpointed.
    """

    def __init__(
        self,
        problem: BoostingProblem,
        layout: _BlockLayout,
        blocks: DataFrame,
        candidates: Sequence[BoostingParams],
    ) -> None:
        self.problem = problem
        self.layout = layout
        self.candidates = candidates
        self.keeps_nodes = problem.is_deep_work(candidates)
        self.n_routes = {}
        self.latest = dict.fromkeys(
            range(len(candidates)), build_initial_step(problem.objective.outputs)
        )
        self.backlogs = {i: [step.to_bytes()] for i, step in self.latest.items()}
        self.cached = [materialise(self._with_margins(blocks)).persist()]
        self.n_passes = 0

    @property
    def work(self) -> _PassContext:
        """A snapshot of the steps so far, to send to tasks."""
        backlogs = {i: tuple(backlog) for i, backlog in self.backlogs.items()}
        return _PassContext(
            self.problem.bins, self.problem.objective, backlogs, self.n_routes
        )

    def run_pass(self) -> dict[int, Step]:
        """Run one pass and return the next step of each unfinished candidate, or an empty dict if all are finished."""
        if not (n_nodes := sum(len(step.open_tree) for step in self.latest.values())):
            return {}
        self.n_passes += 1
        if (
            self.n_passes
            % (PASSES_PER_NODE_CACHE if self.keeps_nodes else PASSES_PER_CACHE)
            == 0
        ):
            self._store_margins()
        problem, bins, (n_tasks, block_rows) = (
            self.problem,
            self.problem.bins,
            self.layout,
        )
        leaf_params = [
            (params.leaf_penalty, params.smallest_leaf_weight)
            for params in self.candidates
        ]

        def select_splits(candidate: int, histogram: NodeHistogram) -> Splits:
            return find_best_splits(bins, histogram, *leaf_params[candidate])

        train_df = self.cached[-1].where("is_train = 1")
        size_hints = (
            problem.n_train // n_tasks // block_rows + 1,
            self._most_occupied(),
            len(leaf_params),
        )
        best_splits = find_splits(
            train_df,
            n_tasks,
            bins,
            n_nodes,
            self.work.histograms,
            select_splits,
            *size_hints,
        )
        self.latest = {
            i: build_next_step(
                self.latest[i],
                self.n_passes,
                splits,
                self.candidates[i],
                problem.objective.outputs,
            )
            for i, splits in best_splits.items()
        }
        for i, step in self.latest.items():
            self.backlogs[i].append(step.to_bytes())
        return self.latest

    def final_errors(self) -> list[float]:
        """Train all candidates to completion and return their validation error sums."""
        while self.run_pass():
            pass
        errors_df = (
            self.cached[-1]
            .where("is_train = 0")
            .mapInArrow(self.work.measure, _ERROR_SCHEMA)
        )
        return [
            error
            for _, error in sorted(
                errors_df.groupBy("candidate").sum("error").collect()
            )
        ]

    def close(self) -> None:
        """Unpersist the cached margins."""
        while self.cached:
            self.cached.pop().unpersist()

    def _with_margins(self, blocks: DataFrame) -> DataFrame:
        objective = self.problem.objective
        candidate_ids = list(self.latest)

        def init_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in unpack_blocks(batches):
                states = [(objective.start(len(block[2])), ()) for _ in candidate_ids]
                yield packed([*block, candidate_ids, *states], is_train=block[0])

        return blocks.mapInArrow(init_margins, _STATE_SCHEMA)

    def _most_occupied(self) -> int:
        """Return an upper bound on histogram entries across all tasks. In each tree, a row fills one bin per column."""
        problem, bins = self.problem, self.problem.bins
        n_nodes = np.concatenate(
            [np.bincount(step.open_tree) for step in self.latest.values()]
        )
        return int(
            np.minimum(
                n_nodes * self.layout.n_tasks * bins.n_bins,
                problem.n_train * bins.n_columns,
            ).sum()
        )

    def _advanced(self, blocks: DataFrame, keeps_nodes: bool) -> DataFrame:
        return blocks.mapInArrow(
            self.work._replace(keeps_nodes=keeps_nodes).store, _STATE_SCHEMA
        )

    def _store_margins(self) -> None:
        # The new cache is computed from the latest one, so older caches can be unpersisted.
        while len(self.cached) > 1:
            self.cached.pop(0).unpersist()
        should_checkpoint = self.n_passes % PASSES_PER_LINEAGE_CUT == 0
        updated_df = self._advanced(
            self.cached[-1], self.keeps_nodes and not should_checkpoint
        )
        self._keep_only_routes()
        if should_checkpoint:
            checkpoint_df = materialise(updated_df)
            updated_df = (
                self._advanced(checkpoint_df, keeps_nodes=True)
                if self.keeps_nodes
                else checkpoint_df
            )
        self.cached.append(updated_df.persist())

    def _keep_only_routes(self) -> None:
        first_open_trees = {
            i: step.open_tree[0]
            for i, step in self.latest.items()
            if len(step.open_tree)
        }
        self.backlogs = {
            i: [
                Step.from_bytes(payload).routes_from(tree).to_bytes()
                for payload in self.backlogs[i][-self.candidates[i].depth :]
            ]
            for i, tree in first_open_trees.items()
        }
        self.n_routes = {i: len(routes) for i, routes in self.backlogs.items()}
