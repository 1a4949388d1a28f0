"""Gradient-boosted trees with pipelined training, which needs about one pass over the table per tree.

Every pass starts a new tree and adds a level to each unfinished one. A tree's upper splits are therefore chosen
from slightly stale gradients, but its leaves are exact Newton steps on the residuals of all finished trees. The
model is a list of :class:`Step` objects, one per pass; replaying them routes rows and sums their leaf values.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidecast.models.binning import NO_SPLIT, Bins
from tidecast.models.objectives import Objective
from tidecast.models.trees import (
    MIN_LEAF_WEIGHT,
    NodeAssignments,
    NodeHistogram,
    Splits,
    assign_branches,
    count_histogram,
)
from tidecast.models.treewise import tree_branches, build_tree_histograms
from tidecast.runtime import create_small_dataframe
from tidecast.sources.storage import read_document, write_document

# Blocks with at least this many rows are processed tree by tree, which takes more calls but far less time per row.
LARGE_BLOCK_ROWS = 6_000

_STEP_SCHEMA = (
    "number int, split array<int>, is_inner array<boolean>, value array<double>, trees array<int>,"
    " n_nodes array<int>, roots array<int>"
)
_STEP_TYPES = ("int32", "bool", "float64", "int32", "int32", "int32")


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters: trees per output, maximum depth and learning rate. Training uses no randomness.

    A leaf's value is ``rate * sum(gradient) / (weight + leaf_penalty)``; its weight (the row count for regression) is
    at least ``smallest_leaf_weight``. With ``leaves_in_order``, a branch that stops early is deferred to its tree's
    last pass, so that every leaf is fitted to the residuals of exactly the preceding trees. This slows down deep trees.
    """

    trees: int = 100
    depth: int = 5
    rate: float = 0.1
    leaf_penalty: float = 1.0
    smallest_leaf_weight: float = MIN_LEAF_WEIGHT
    leaves_in_order: bool = False

    def __post_init__(self) -> None:
        if not (self.trees >= 1 and self.depth >= 1 and self.rate > 0):
            raise ValueError(f"trees, depth and rate must be positive: {self}")
        if not (self.leaf_penalty >= 0 and self.smallest_leaf_weight >= 0):
            raise ValueError(
                f"the leaf penalty and the smallest leaf weight must not be negative: {self}"
            )


class Step(NamedTuple):
    """The result of one training pass over the open nodes, with ``n_nodes`` consecutive nodes for each of ``trees``.

    A node has a ``split`` and two branches. Inner branches become the next step's nodes in order, followed by the
    ``roots`` of new trees; the others are leaves, each with a ``value``. Tree ``t`` adds to output ``t % outputs``.
    """

    split: np.ndarray
    is_inner: np.ndarray
    value: np.ndarray
    trees: np.ndarray
    n_nodes: np.ndarray
    roots: np.ndarray

    @property
    def open_tree(self) -> np.ndarray:
        """The tree index of each node that is open after this step."""
        return np.concatenate(
            [self.trees.repeat(2 * self.n_nodes)[self.is_inner], self.roots]
        )

    @property
    def n_inner(self) -> np.ndarray:
        """The number of inner branches in each of ``trees``."""
        return np.add.reduceat(
            self.is_inner, 2 * (self.n_nodes.cumsum() - self.n_nodes), dtype=np.intp
        )

    def routes_from(self, first_tree: int) -> Step:
        """Return a routing-only step, dropping leaf values and all trees before ``first_tree``."""
        n_trees = self.trees.searchsorted(first_tree)
        n_nodes = self.n_nodes[:n_trees].sum()
        tree_fields = (
            self.trees[n_trees:],
            self.n_nodes[n_trees:],
            self.roots[self.roots >= first_tree],
        )
        return Step(
            self.split[n_nodes:],
            self.is_inner[2 * n_nodes :],
            self.value[:0],
            *tree_fields,
        )

    def to_bytes(self) -> tuple[bytes, ...]:
        """Serialise the step using compact dtypes: six bytes per node and eight per leaf."""
        return tuple(
            array.astype(dtype, copy=False).tobytes()
            for array, dtype in zip(self, _STEP_TYPES)
        )

    @classmethod
    def from_bytes(cls, buffers: Sequence[bytes]) -> Step:
        """Deserialise a step from the output of :meth:`to_bytes`."""
        return cls(*map(np.frombuffer, buffers, _STEP_TYPES))


class ReplayState(NamedTuple):
    """A large block's state after the first ``n_steps`` steps: each row's node in every unfinished tree."""

    n_steps: int = 0
    nodes: Sequence[np.ndarray] = ()


def build_initial_step(n_outputs: int) -> Step:
    """Build the initial step, which only creates one root per output."""
    return Step(
        *(np.zeros(0, dtype) for dtype in _STEP_TYPES[:-1]),
        np.arange(n_outputs, dtype=np.int32),
    )


def build_next_step(
    previous: Step,
    pass_number: int,
    splits: Splits,
    params: BoostingParams,
    n_outputs: int,
) -> Step:
    """Convert a pass's splits into child nodes and leaves, and start the next trees. ``pass_number`` is 1-based."""
    tree = previous.open_tree
    sums = splits.sides.ravel()
    below_max_depth = (pass_number - tree // n_outputs < params.depth).repeat(2)
    can_split = (splits.bin != NO_SPLIT).repeat(2) & (
        sums.imag >= 2 * params.smallest_leaf_weight
    )
    is_inner = below_max_depth & (
        sums.imag > 0 if params.leaves_in_order else can_split
    )
    leaf_sums = sums[~is_inner]
    leaf_values = (
        params.rate
        * leaf_sums.real
        / np.where(leaf_sums.imag > 0, leaf_sums.imag + params.leaf_penalty, 1)
    )
    roots = pass_number * n_outputs + np.arange(
        n_outputs if pass_number < params.trees else 0
    )
    arrays = (
        splits.bin,
        is_inner,
        leaf_values,
        *np.unique(tree, return_counts=True),
        roots,
    )
    return Step(*map(np.asarray, arrays, _STEP_TYPES))


def apply_step(
    step: Step, bins: Bins, binned: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Route a block's rows through one step, returning their new nodes and the branches taken.

    ``nodes[t, r]`` is the node of row ``r`` in the ``t``-th unfinished tree. Rows that have reached a leaf are assigned
    to a sentinel node after the open ones, which is cheaper than filtering them out in every step.
    """
    branch = assign_branches(
        bins,
        binned,
        NodeAssignments(np.arange(binned.shape[1]), nodes),
        np.append(step.split, NO_SPLIT),
    )
    inner = np.flatnonzero(step.is_inner)
    active_trees = np.flatnonzero(step.n_inner)
    branch_to_node = np.full(len(step.is_inner) + 1, len(inner) + len(step.roots))
    branch_to_node[inner] = np.arange(len(inner))
    next_nodes = np.empty(
        (len(active_trees) + len(step.roots), binned.shape[1]), np.intp
    )
    for tree_nodes, tree_idx in zip(next_nodes, active_trees):
        branch_to_node.take(branch[tree_idx], out=tree_nodes, mode="wrap")
    next_nodes[len(active_trees) :] = len(inner) + np.arange(len(step.roots))[:, None]
    return next_nodes, branch


def iter_leaf_values(
    step: Step, branch: np.ndarray, leaf_values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree with leaves in this step and each row's entry in ``leaf_values`` (0 if it reached no leaf)."""
    branch_values = np.zeros(len(step.is_inner) + 1, leaf_values.dtype)
    branch_values[:-1][~step.is_inner] = leaf_values
    for tree_idx in np.flatnonzero(step.n_inner < 2 * step.n_nodes):
        yield step.trees[tree_idx], branch_values.take(branch[tree_idx], mode="wrap")


def replay(
    steps: Sequence[Step], bins: Bins, binned: np.ndarray, margins: np.ndarray | None
) -> NodeAssignments:
    """Route a block's rows through the steps, adding their leaf values to ``margins`` in place if it is given."""
    nodes = np.zeros((0, binned.shape[1]), np.intp)
    for step in steps:
        nodes, branch = apply_step(step, bins, binned, nodes)
        if margins is not None and len(step.value):
            for tree, values in iter_leaf_values(step, branch, step.value):
                margins[tree % len(margins)] += values
    is_open = nodes.ravel() < (len(steps[-1].open_tree) if steps else 0)
    return NodeAssignments(
        np.tile(np.arange(binned.shape[1]), len(nodes))[is_open], nodes.ravel()[is_open]
    )


def build_open_node_histogram(
    step: Step,
    bins: Bins,
    binned: np.ndarray,
    statistics: np.ndarray,
    assignments: NodeAssignments,
) -> NodeHistogram:
    """Build the histogram of the nodes that are open after a step, given each row's statistics per output."""
    n_outputs, n_rows = statistics.shape
    flat_idx = (
        assignments.row
        if n_outputs == 1
        else (step.open_tree % n_outputs * n_rows).take(assignments.node)
        + assignments.row
    )
    return count_histogram(bins, binned, assignments, statistics.take(flat_idx)[None])


def replay_by_tree(
    steps: Sequence[Step],
    bins: Bins,
    binned: np.ndarray,
    margins: np.ndarray,
    progress: ReplayState = ReplayState(),
) -> Sequence[np.ndarray]:
    """Like :func:`replay`, for large blocks: resume from ``progress`` and return each row's node per unfinished tree."""
    nodes = progress.nodes
    root = np.zeros(binned.shape[1], np.uint8)
    for step in steps[progress.n_steps :]:
        next_nodes = []
        branch_values = np.zeros(len(step.is_inner))
        branch_values[~step.is_inner] = step.value if len(step.value) else 0
        ends = step.n_nodes.cumsum().tolist()
        for tree, node, start, end in zip(step.trees, nodes, [0, *ends], ends):
            branch = tree_branches(bins, binned, node, step.split[start:end])
            inner = np.flatnonzero(step.is_inner[2 * start : 2 * end])
            if len(inner) == 2 * (end - start):
                next_nodes.append(
                    branch.astype(np.min_scalar_type(len(inner)), copy=False)
                )
                continue
            if len(step.value):
                margins[tree % len(margins)] += np.append(
                    branch_values[2 * start : 2 * end], 0
                ).take(branch, mode="wrap")
            if len(inner):
                branch_to_node = np.full(
                    2 * (end - start) + 1, len(inner), np.min_scalar_type(len(inner))
                )
                branch_to_node[inner] = np.arange(len(inner))
                next_nodes.append(branch_to_node.take(branch, mode="wrap"))
        nodes = next_nodes + [root] * len(step.roots)
    return nodes


def add_leaf_values(
    steps: Sequence[Step], bins: Bins, binned: np.ndarray, margins: np.ndarray
) -> None:
    """Add each row's leaf values from the given steps to ``margins`` in place."""
    (replay if binned.shape[1] < LARGE_BLOCK_ROWS else replay_by_tree)(
        steps, bins, binned, margins
    )


def replay_and_build_histogram(
    steps: Sequence[Step],
    bins: Bins,
    objective: Objective,
    binned: np.ndarray,
    target: np.ndarray,
    margins: np.ndarray,
    progress: ReplayState = ReplayState(),
) -> NodeHistogram:
    """Update margins as in :func:`add_leaf_values`, then build the histogram of the last step's open nodes."""
    if binned.shape[1] >= LARGE_BLOCK_ROWS:
        if nodes := replay_by_tree(steps, bins, binned, margins, progress):
            return build_tree_histograms(
                bins,
                binned,
                objective.statistics(margins, target),
                nodes,
                steps[-1].open_tree,
            )
    elif len((assignments := replay(steps, bins, binned, margins)).row):
        return build_open_node_histogram(
            steps[-1], bins, binned, objective.statistics(margins, target), assignments
        )
    return NodeHistogram.empty()


class BoostedTrees(NamedTuple):
    """A fitted gradient-boosted tree ensemble."""

    bins: Bins
    objective: Objective
    steps: Sequence[Step]

    def margins(self, values: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the raw margins for one batch of feature columns, with one row per output."""
        margins = self.objective.start(len(values[0]))
        add_leaf_values(self.steps, self.bins, self.bins.apply(values), margins)
        return margins

    def predict(self, features: Sequence[Column]) -> Column:
        """Return the predicted value or, for a classifier, the array of class probabilities. Supports streaming."""
        objective = self.objective
        n_classes = self.objective.n_classes

        def predict(*values: pa.Array) -> pa.Array:
            margins = self.margins(
                [value.to_numpy(zero_copy_only=False) for value in values]
            )
            if not n_classes:
                return pa.array(margins[0] * objective.unit)
            flat_probs = objective.probabilities(margins)[:n_classes].T.ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(flat_probs) + 1, n_classes, dtype=np.int32), flat_probs
            )

        return F.arrow_udf(predict, "array<double>" if n_classes else "double")(
            *features
        )

    def leaves(self, features: Sequence[Column]) -> Column:
        """Return each row's ``leaf`` ID and its ``value`` in target units for every tree, in training order."""

        def find_leaves(*values: pa.Array) -> pa.Array:
            binned = self.bins.apply(
                [value.to_numpy(zero_copy_only=False) for value in values]
            )
            leaf_ids = np.zeros(
                (binned.shape[1], sum(len(step.roots) for step in self.steps)), np.int64
            )
            nodes = np.zeros((0, binned.shape[1]), np.intp)
            leaf_offset = 0
            for step in self.steps:
                nodes, branch = apply_step(step, self.bins, binned, nodes)
                for tree, leaf in iter_leaf_values(
                    step, branch, leaf_offset + np.arange(len(step.value))
                ):
                    leaf_ids[:, tree] += leaf
                leaf_offset += len(step.value)
            leaf_values = (
                np.concatenate([step.value for step in self.steps]).take(leaf_ids)
                * self.objective.unit
            )
            leaves = pa.StructArray.from_arrays(
                [leaf_ids.ravel(), leaf_values.ravel()], ["leaf", "value"]
            )
            return pa.ListArray.from_arrays(
                np.arange(0, leaf_ids.size + 1, leaf_ids.shape[1], dtype=np.int32),
                leaves,
            )

        return F.arrow_udf(find_leaves, "array<struct<leaf: bigint, value: double>>")(
            *features
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the steps as a Parquet table, and the bins and objective as JSON."""
        records = [(step_number, *step) for step_number, step in enumerate(self.steps)]
        create_small_dataframe(spark, records, _STEP_SCHEMA).write.parquet(
            f"{folder}/steps"
        )
        bins = {
            "thresholds": [edges.tolist() for edges in self.bins.thresholds],
            "n_codes": self.bins.n_codes,
        }
        write_document(
            spark,
            f"{folder}/boosting.json",
            {"bins": bins, "objective": self.objective._asdict()},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BoostedTrees:
        """Load a saved model."""
        metadata = read_document(spark, f"{folder}/boosting.json")
        steps_pdf = (
            spark.read.schema(_STEP_SCHEMA)
            .parquet(f"{folder}/steps")
            .toArrow()
            .sort_by("number")
            .to_pandas()
        )
        steps = [Step(*arrays) for _, *arrays in steps_pdf.itertuples(index=False)]
        return cls(Bins(**metadata["bins"]), Objective(**metadata["objective"]), steps)
