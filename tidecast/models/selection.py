"""Boruta-style all-relevant feature selection using shadow features (Kursa and Rudnicki, 2010).

Each repeat fits a shallow random forest on the candidates plus a freshly permuted copy (shadow feature) of each. A
candidate scores a hit when its importance exceeds the median shadow importance. All repeats are trained together, so
selection scans the table once per tree level, and a text column costs the same for any number of flags.

Every tree uses a full bootstrap sample regardless of table size: each row gets a Poisson weight of mean 1, hashed
from the seed, repeat, tree and row id. Shadow features are permuted within random blocks determined only by the ids
and the row count, so hits do not depend on the storage layout or the number of tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.columns import column, columns, number
from tidecast.models.binning import NO_SPLIT, Bins, fit_bins
from tidecast.models.blocks import BLOCK_SCHEMA, Arrays, packed
from tidecast.models.features import FeatureSet
from tidecast.models.objectives import fit_objective
from tidecast.models.trees import (
    HISTOGRAM_ENTRIES,
    HISTOGRAMS_PER_REDUCER,
    NodeAssignments,
    NodeHistogram,
    Splits,
    find_best_splits,
    assign_branches,
    count_columns,
    count_histogram,
    find_splits,
    quantise,
)
from tidecast.operators.sampling import DEFAULT_SEED
from tidecast.operators.schema import rename_columns_by_position
from tidecast.runtime import get_size_setting, compute_task_count
from tidecast.sources.storage import materialise

BINS_PER_FEATURE = 64
ROWS_PER_BLOCK = 2_500

_TASK_SIZE_FACTOR = 8
_WEIGHT_BITS = 12
_POISSON_WEIGHTS = np.cumsum(
    [math.exp(-1) / math.factorial(k) for k in range(12)]
).searchsorted((np.arange(1 << _WEIGHT_BITS) + 0.5) / (1 << _WEIGHT_BITS))


@dataclass(frozen=True)
class SelectionParams:
    """The number of repeats, the forest size and depth, and the shadow importance percentile used as the threshold."""

    repeats: int = 5
    trees: int = 100
    depth: int = 2
    percentile: float = 50.0
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class SelectionResult:
    """The number of repeats in which each candidate exceeded the shadow importance threshold."""

    n_rows: int
    hits: Mapping[str, int]
    repeats: int

    @property
    def confirmed(self) -> list[str]:
        """The candidates with a hit in every repeat."""
        return [name for name, hits in self.hits.items() if hits == self.repeats]

    @property
    def selected(self) -> list[str]:
        """The confirmed candidates, or all candidates if none is confirmed."""
        return self.confirmed or list(self.hits)


class _Forests(NamedTuple):
    """Forest training state. ``bins`` covers the numeric, shadow numeric, coded and shadow coded columns, in order.

    ``levels`` holds each repeat's splits level by level. Node ``n`` has the children ``2n`` and ``2n + 1``.
    """

    bins: Bins
    params: SelectionParams
    n_classes: int
    levels: tuple[Mapping[int, Splits], ...] = ()

    def histograms(self, block: Arrays) -> Iterator[tuple[int, NodeHistogram]]:
        """Permute the shadow features, apply bootstrap weights and yield each repeat's histogram for the next level."""
        block_id, id_hashes, original, target = block
        is_shadow = _shadow_feature_mask(
            len(self.bins.thresholds) // 2, len(self.bins.n_codes) // 2
        )
        row_stats = (
            target == np.arange(self.n_classes)[:, None]
            if self.n_classes
            else target[None]
        ) + 1j
        for repeat in range(self.params.repeats):
            rng = np.random.default_rng([self.params.seed, 0, repeat, int(block_id)])
            binned = original.copy()
            binned[is_shadow] = rng.permuted(original[is_shadow], axis=1)
            weights = self.bootstrap_weights(id_hashes, repeat)
            tree, row = weights.nonzero()
            if not len(row):
                continue
            assignments = NodeAssignments(row, tree)
            stats = row_stats.take(row, axis=1) * weights[tree, row]
            for depth, level in enumerate(self.levels):
                split_bins = np.full(self.params.trees << depth, NO_SPLIT)
                split_bins[level[repeat].node] = level[repeat].bin
                assignments = NodeAssignments(
                    row, assign_branches(self.bins, binned, assignments, split_bins)
                )
            if self.n_classes:
                yield repeat, count_columns(
                    self.bins, binned, assignments, stats, self.tried_columns(repeat)
                )
            else:
                yield repeat, count_histogram(self.bins, binned, assignments, stats)

    def bootstrap_weights(self, id_hashes: np.ndarray, repeat: int) -> np.ndarray:
        """Return each row's bootstrap count in each tree, using multiply-shift hashing with one multiplier per tree."""
        rng = np.random.default_rng([self.params.seed, 2, repeat])
        multipliers = (
            rng.integers(1 << 64, size=(self.params.trees, 1), dtype=np.uint64) | 1
        )
        return _POISSON_WEIGHTS[
            multipliers * id_hashes.view(np.uint64) >> (64 - _WEIGHT_BITS)
        ]

    def choose(self, repeat: int, histogram: NodeHistogram) -> Splits:
        """Choose splits from all features for regression, or a random sqrt(n_features) per node for classification."""
        if not self.n_classes:
            return find_best_splits(self.bins, histogram, ridge=0)
        is_sampled = self.tried_features(repeat)
        node, bin_idx = np.divmod(histogram.keys, self.bins.n_bins)
        return find_best_splits(
            self.bins,
            histogram,
            ridge=0,
            allowed=is_sampled[node, self.bins.feature[bin_idx]],
        )

    def tried_features(self, repeat: int) -> np.ndarray:
        """Return a mask of the features sampled for each node in a classification forest's next level."""
        depth = len(self.levels)
        n_features = self.bins.n_features
        is_sampled = np.tile(
            np.arange(n_features) < math.isqrt(n_features),
            (self.params.trees << depth, 1),
        )
        return np.random.default_rng([self.params.seed, 1, repeat, depth]).permuted(
            is_sampled, axis=1
        )

    def tried_columns(self, repeat: int) -> np.ndarray:
        """Return the column indices of each node's sampled features, padded to equal length with other columns."""
        feature_to_column = np.zeros(self.bins.n_features, np.intp)
        feature_to_column[self.bins.feature[self.bins.is_split]] = self.bins.column[
            :-1
        ][self.bins.is_split]
        node, feature = self.tried_features(repeat).nonzero()
        is_needed = np.zeros((node[-1] + 1, self.bins.n_columns), bool)
        is_needed[node, feature_to_column[feature]] = True
        return np.argsort(~is_needed, axis=1, kind="stable")[
            :, : is_needed.sum(axis=1).max()
        ]

    def importances(self, repeat: int) -> np.ndarray:
        """Return each feature's impurity decrease, normalised per tree and summed over the trees of one repeat."""
        if not (levels := [level[repeat] for level in self.levels if repeat in level]):
            return np.zeros(self.bins.n_features)
        parts = (
            (splits.node >> depth, splits.bin, splits.gain)
            for depth, splits in enumerate(levels)
        )
        tree, split_bins, gain = map(np.concatenate, zip(*parts))
        tree, split_bins, gain = (
            values[split_bins != NO_SPLIT] for values in (tree, split_bins, gain)
        )
        return np.bincount(
            self.bins.feature[split_bins],
            gain / np.bincount(tree, gain)[tree],
            self.bins.n_features,
        )


def _shadow_feature_mask(n_numeric: int, n_coded: int) -> np.ndarray:
    return np.repeat(
        [False, True, False, True], [n_numeric, n_numeric, n_coded, n_coded]
    )


def select_features(
    rows: DataFrame,
    features: FeatureSet,
    target: str,
    id_column: str,
    n_classes: int = 0,
    params: SelectionParams = SelectionParams(),
) -> SelectionResult:
    """Test each numeric feature and flag for relevance. Expects no missing values and label-encoded class targets."""
    feature_bins, target_summary = fit_bins(rows, features, target, BINS_PER_FEATURE)
    n_rows = target_summary.n_values
    if not n_rows or not features.names:
        return SelectionResult(n_rows, dict.fromkeys(features.names, 0), params.repeats)
    bins = Bins(2 * feature_bins.thresholds, 2 * feature_bins.n_codes)
    forests = _Forests(bins, params, n_classes)
    n_blocks = max(math.ceil(n_rows / ROWS_PER_BLOCK), 2)
    n_tasks = min(_choose_task_count(rows.sparkSession, n_rows, bins, params), n_blocks)

    target_col = number(target)
    if not n_classes:
        _, (centre,), scale = fit_objective(target_summary, 0)
        target_col = target_col / scale - centre
    id_hash = F.xxhash64(F.lit(params.seed), column(id_column))
    input_df = rows.select(
        id_hash, target_col, *map(number, features.numeric), *columns(features.coded)
    )
    blocks = materialise(_shuffle_into_blocks(input_df, bins, n_blocks, n_tasks))
    sizing_args = HISTOGRAMS_PER_REDUCER, math.inf, params.repeats
    for depth in range(params.depth):
        n_nodes = params.repeats * (params.trees << depth)
        level = find_splits(
            blocks,
            n_tasks,
            bins,
            n_nodes,
            forests.histograms,
            forests.choose,
            *sizing_args,
        )
        forests = forests._replace(levels=(*forests.levels, level))

    importances = np.array(
        [forests.importances(repeat) for repeat in range(params.repeats)]
    )
    is_shadow = _shadow_feature_mask(len(features.numeric), len(features.flags))
    threshold = np.percentile(
        importances[:, is_shadow], params.percentile, axis=1, keepdims=True
    )
    hits = (importances[:, ~is_shadow] > threshold).sum(axis=0)
    return SelectionResult(
        n_rows, dict(zip(features.names, hits.tolist())), params.repeats
    )


def _choose_task_count(
    spark: SparkSession, n_rows: int, bins: Bins, params: SelectionParams
) -> int:
    """Use fewer, larger tasks if all histograms fit in memory, as a task then emits them once for any row count."""
    n_entries = params.repeats * (params.trees << params.depth) // 2 * bins.n_bins
    fits_in_memory = n_entries <= get_size_setting(
        spark, "histogramEntries", HISTOGRAM_ENTRIES
    )
    return compute_task_count(
        spark,
        n_rows * params.trees * bins.n_columns,
        _TASK_SIZE_FACTOR if fits_in_memory else 1,
    )


def _shuffle_into_blocks(
    input_df: DataFrame, bins: Bins, n_blocks: int, n_tasks: int
) -> DataFrame:
    """Hash rows into random blocks, so permuting a column within blocks breaks its association with the target."""
    n_numeric = len(bins.thresholds) // 2

    def to_block(group: pa.Table) -> pa.Table:
        id_hashes, target, *values, block_ids = (
            array.to_numpy() for array in group.sort_by("c0").columns
        )
        binned = bins.apply(2 * values[:n_numeric] + 2 * values[n_numeric:])
        return pa.table(packed([block_ids[0], id_hashes, binned, quantise(target)]))

    block_id = F.pmod("c0", F.lit(n_blocks)).cast("int")
    keyed_df = rename_columns_by_position(input_df).withColumn("block", block_id)
    return (
        keyed_df.repartitionById(n_tasks, "block")
        .groupBy("block")
        .applyInArrow(to_block, BLOCK_SCHEMA)
    )
