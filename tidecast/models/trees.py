"""Histogram-based split finding for many tree nodes in one pass over a table.

Tasks build histograms for their blocks, Spark shuffles them by model and node range, and the reducers pick
the splits. All nodes of a forest, or of every candidate in a search batch, share the pass.

A row's statistic is the complex number ``target + 1j * weight``, so a single addition accumulates both.
"""

from __future__ import annotations

import gc
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.models.binning import NO_SPLIT, Bins
from tidecast.models.blocks import BLOCK_SCHEMA, Arrays, packed, unpack_blocks
from tidecast.runtime import get_size_setting

MIN_SPLIT_GAIN = 1e-6
MIN_LEAF_WEIGHT = 1.0

# Maximum number of entries (about 24 bytes each) that a process buffers before merging, and retains after merging.
HISTOGRAM_ENTRIES = 1_500_000
HISTOGRAMS_PER_REDUCER = 64

# Maximum entries per model that a pass collects to the driver instead of shuffling. A fit runs 100 or more passes.
COLLECTED_ENTRIES = 100_000

_QUANTISATION_SCALE = 2.0**20
_EPSILON = 1e-9
_GC_FREEZE_THRESHOLD = 30_000
_ENTRY_BATCH_SIZE = 12_000
_KEYED_SCHEMA = f"model bigint, nodes bigint, {BLOCK_SCHEMA}"


class NodeAssignments(NamedTuple):
    """Assignments of a block's rows to active nodes. A row appears once for each tree being grown."""

    row: np.ndarray
    node: np.ndarray


class NodeHistogram(NamedTuple):
    """Sparse histogram of summed statistics, sorted by key ``node * n_bins + bin``. ``sums`` has one row per target."""

    keys: np.ndarray
    sums: np.ndarray

    @classmethod
    def empty(cls) -> NodeHistogram:
        """Return an empty histogram for a single target."""
        return cls(np.zeros(0, np.intp), np.zeros((1, 0), complex))

    def cut_before(self, keys: np.ndarray) -> list[NodeHistogram]:
        """Split the histogram before each of the ascending ``keys``. Some chunks may be empty."""
        ends = [0, *self.keys.searchsorted(keys), len(self.keys)]
        return [
            NodeHistogram(self.keys[start:end], self.sums[:, start:end])
            for start, end in zip(ends, ends[1:])
        ]

    def narrowed(self) -> Arrays:
        """Downcast keys and quantised sums to int32 where they fit, halving the shuffle size of sparse histograms."""
        scaled = np.ascontiguousarray(self.sums).view(float) * _QUANTISATION_SCALE
        return [
            part.astype(np.int32) if max(part.max(), -part.min()) < 2**31 else part
            for part in (self.keys, scaled)
        ]

    @classmethod
    def widened(cls, arrays: Arrays) -> NodeHistogram:
        """Restore a histogram from the output of :meth:`narrowed`."""
        return cls(
            arrays[0].astype(np.intp), (arrays[1] / _QUANTISATION_SCALE).view(complex)
        )


class Splits(NamedTuple):
    """For each node: its best split or ``NO_SPLIT``, the gain, and the first target's left and right sums."""

    node: np.ndarray
    bin: np.ndarray
    gain: np.ndarray
    sides: np.ndarray


def quantise(values: np.ndarray) -> np.ndarray:
    """Round to binary fixed point. Sums of billions of values stay exact, so trees do not depend on partitioning."""
    return np.rint(values * _QUANTISATION_SCALE) / _QUANTISATION_SCALE


def assign_branches(
    bins: Bins, binned: np.ndarray, assignments: NodeAssignments, split_bins: np.ndarray
) -> np.ndarray:
    """Return each assigned row's child node: ``2 * node`` for the left branch and ``2 * node + 1`` for the right."""
    row, node = assignments
    # All indices are in range; "wrap" is used only because it is the fastest mode of ``take``.
    flat_indices = (bins.column[split_bins] * binned.shape[1]).take(node, mode="wrap")
    flat_indices += row
    row_bins = binned.take(flat_indices, mode="wrap")
    goes_right = row_bins > bins.highest_left[split_bins].take(node, mode="wrap")
    if bins.n_codes:
        goes_right |= row_bins < bins.lowest_left[split_bins].take(node, mode="wrap")
    child_node = np.add(node, node, out=flat_indices)
    child_node += goes_right
    return child_node


def count_histogram(
    bins: Bins, binned: np.ndarray, assignments: NodeAssignments, stats: np.ndarray
) -> NodeHistogram:
    """Sum the assigned rows' statistics by node and bin."""
    node_offsets = assignments.node * bins.n_bins
    keys = (node_offsets + column.take(assignments.row) for column in binned)
    return _sum_by_key(keys, bins.n_columns, node_offsets.max() + bins.n_bins, stats)


def count_columns(
    bins: Bins,
    binned: np.ndarray,
    assignments: NodeAssignments,
    stats: np.ndarray,
    node_columns: np.ndarray,
) -> NodeHistogram:
    """Like :func:`count_histogram`, for a column subset. ``node_columns`` has one row of distinct columns per node."""
    row, node = assignments
    node_offsets = node * bins.n_bins
    flat_indices = (
        offsets.take(node, mode="wrap") + row
        for offsets in node_columns.T * binned.shape[1]
    )
    keys = (
        node_offsets + binned.take(indices, mode="wrap") for indices in flat_indices
    )
    return _sum_by_key(
        keys, node_columns.shape[1], node_offsets.max() + bins.n_bins, stats
    )


def _sum_by_key(
    keys: Iterable[np.ndarray], n_key_arrays: int, n_slots: int, values: np.ndarray
) -> NodeHistogram:
    """Sum values by key across all key arrays, using a dense accumulator or, if keys are sparse, sorting."""
    n_values = values.shape[1]
    if n_slots <= 4 * n_key_arrays * n_values:
        sums = np.zeros((len(values), n_slots), complex)
        for key_array in keys:
            for target_sums, target_values in zip(sums, values):
                np.add.at(target_sums, key_array, target_values)
        occupied = np.flatnonzero(sums[0].imag > 0)
        return NodeHistogram(occupied, sums.take(occupied, axis=1))
    shift = n_values.bit_length()
    indexed_keys = np.sort(
        [key_array << shift | np.arange(n_values) for key_array in keys], axis=None
    )
    starts = _find_run_starts(indexed_keys >> shift)
    sums = np.add.reduceat(
        values.take(indexed_keys & ((1 << shift) - 1), axis=1), starts, axis=1
    )
    return NodeHistogram(indexed_keys[starts] >> shift, sums)


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def _merge_histograms(histograms: Iterable[NodeHistogram]) -> NodeHistogram:
    """Merge histograms one key range at a time, which rarely needs sorting and keeps the data in the CPU cache."""
    parts, merged_chunks = list(histograms), []
    boundaries = max((part.keys for part in parts), key=len)[
        _ENTRY_BATCH_SIZE::_ENTRY_BATCH_SIZE
    ]
    for chunks in zip(*(part.cut_before(boundaries) for part in parts)):
        keys, sums = map(np.hstack, zip(*chunks))
        min_key = keys.min()
        keys, sums = _sum_by_key([keys - min_key], 1, keys.max() - min_key + 1, sums)
        merged_chunks.append((keys + min_key, sums))
    return NodeHistogram(*map(np.hstack, zip(*merged_chunks)))


def _merge_compact_histograms(compact_histograms: Iterable[Arrays]) -> NodeHistogram:
    return _merge_histograms(map(NodeHistogram.widened, compact_histograms))


def find_best_splits(
    bins: Bins,
    histogram: NodeHistogram,
    ridge: float,
    min_leaf_weight: float = MIN_LEAF_WEIGHT,
    allowed: np.ndarray | bool = True,
) -> Splits:
    """Find each node's best split among the ``allowed`` entries, with at least ``min_leaf_weight`` in each child.

    A child's score is ``sum(target)^2 / (weight + ridge)``. This gives the second-order gain for boosting, the
    variance reduction for a numeric target, and the Gini impurity decrease for class indicators.
    """
    keys, sums = histogram
    node_starts = _find_run_starts(keys // bins.n_bins)
    node = keys[node_starts] // bins.n_bins
    entry_counts = np.diff(node_starts, append=len(keys))

    # Within a node, each aggregated column's bins form a contiguous run that sums to the node's total.
    run_starts = keys.searchsorted(node[:, None] * bins.n_bins + bins.starts).ravel()
    run_starts = run_starts[np.diff(run_starts, append=len(keys)) > 0]
    run_totals = np.add.reduceat(sums, run_starts, axis=1)
    node_totals = run_totals[:, run_starts.searchsorted(node_starts)]
    left = sums.copy()
    left[:, run_starts[1:]] -= run_totals[:, :-1]
    left = left.cumsum(axis=1)
    if bins.n_codes:
        bin_idx = keys - (node * bins.n_bins).repeat(entry_counts)
        np.copyto(left, sums, where=bins.is_coded.take(bin_idx))
        allowed = allowed & bins.is_split.take(bin_idx)
    right = node_totals.repeat(entry_counts, axis=1) - left

    def score(stats: np.ndarray) -> np.ndarray:
        return sum(map(np.square, stats.real[1:]), np.square(stats.real[0])) / (
            stats.imag[0] + max(ridge, _EPSILON)
        )

    scores = score(left) + score(right)
    scores *= allowed & (
        np.minimum(left.imag[0], right.imag[0]) >= max(min_leaf_weight, _EPSILON)
    )
    best_scores = np.maximum.reduceat(scores, node_starts)
    max_indices = np.flatnonzero(scores == best_scores.repeat(entry_counts))
    best_idx = max_indices[max_indices.searchsorted(node_starts)]
    gain = best_scores - score(node_totals)
    should_split = gain > MIN_SPLIT_GAIN + 1e-12 * best_scores

    # Move each numeric split to the midpoint of the empty bins that follow it.
    split_bins, next_bins = (
        keys.take([best_idx, best_idx + 1], mode="clip") % bins.n_bins
    )
    split_bins = np.where(
        bins.is_coded[split_bins], split_bins, (split_bins + next_bins - 1) // 2
    )
    left_sums = np.where(should_split, left[0, best_idx], node_totals[0])
    child_sums = np.column_stack([left_sums, node_totals[0] - left_sums])
    return Splits(
        node,
        np.where(should_split, split_bins, NO_SPLIT),
        gain * should_split,
        child_sums,
    )


def find_splits(
    blocks: DataFrame,
    n_tasks: int,
    bins: Bins,
    n_nodes: int,
    histogram_fn: Callable[[Arrays], Iterable[tuple[int, NodeHistogram]]],
    split_fn: Callable[[int, NodeHistogram], Splits],
    blocks_per_task: int = HISTOGRAMS_PER_REDUCER,
    max_occupied: float = math.inf,
    n_models: int = 1,
) -> dict[int, Splits]:
    """Find splits for ``n_nodes`` active nodes, keyed by model id, in one Spark query with ``n_tasks`` tasks per model.

    ``histogram_fn`` yields a block's histogram for each model, and ``split_fn`` returns the splits for a range of a
    model's nodes. The shuffle is skipped when it would dominate the runtime: each task has one block, and the model
    dimensions or the caller's ``max_occupied`` bound guarantee few histogram entries, across all tasks, for each of
    the ``n_models``. Otherwise only the chosen splits are collected to the driver.
    """
    max_entries = get_size_setting(
        blocks.sparkSession, "histogramEntries", HISTOGRAM_ENTRIES
    )
    max_collected = (
        min(max_entries, n_models * COLLECTED_ENTRIES) if blocks_per_task == 1 else 0
    )
    skip_shuffle = min(n_tasks * n_nodes * bins.n_bins, max_occupied) <= max_collected
    n_partials = min(n_tasks * blocks_per_task, HISTOGRAMS_PER_REDUCER)
    keys_per_range = bins.n_bins * (
        n_nodes if skip_shuffle else max(max_entries // n_partials // bins.n_bins, 1)
    )
    max_reducers = max(n_tasks, blocks.sparkSession.sparkContext.defaultParallelism)
    n_reducers = min(
        2 + n_partials * n_nodes * bins.n_bins // max_entries, max_reducers
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _freeze_gc()
        block_histograms = (
            partial
            for block in unpack_blocks(batches)
            for partial in histogram_fn(block)
        )
        return _partition_by_node_range(
            combined(block_histograms, max_entries), keys_per_range
        )

    partials = blocks.mapInArrow(aggregate_partition, _KEYED_SCHEMA)
    if skip_shuffle:
        return {
            model: split_fn(model, _merge_compact_histograms(parts))
            for model, parts in _collect_by_model(partials).items()
        }
    # Assign ranges round-robin: there are about as many ranges as reducers, so hash partitioning would cause skew.
    ranges_per_model = math.ceil(n_nodes * bins.n_bins / n_models / keys_per_range)
    range_id = F.expr(f"model * {ranges_per_model} + nodes")
    while n_tasks > HISTOGRAMS_PER_REDUCER:
        n_tasks = math.ceil(n_tasks / HISTOGRAMS_PER_REDUCER)
        salted = partials.withColumn(
            "turn",
            (range_id * n_tasks + F.pmod(F.xxhash64("arrays"), n_tasks)).cast("int"),
        )
        # Each salt value receives as many histograms as the final reduce stage, so it needs as many reducers.
        n_salted_reducers = min(n_reducers * n_tasks, max_reducers)
        partials = _reduce_ranges(
            salted, n_salted_reducers, lambda _, histogram: histogram.narrowed()
        )
    splits = _collect_by_model(
        _reduce_ranges(
            partials.withColumn("turn", range_id.cast("int")), n_reducers, split_fn
        )
    )
    return {
        model: Splits(*map(np.concatenate, zip(*parts)))
        for model, parts in splits.items()
    }


def _freeze_gc() -> None:
    """Exclude a worker's loaded libraries from the full garbage collection that runs after each task.

    Traversing their objects often takes longer than the task itself, and a search runs tens of thousands of tasks.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def combined(
    histograms: Iterable[tuple[int, NodeHistogram]], max_entries: int
) -> Iterator[tuple[int, NodeHistogram]]:
    """Merge histograms by model. A model is yielded more than once only if the merged size exceeds ``max_entries``."""
    buffer, n_new_entries = defaultdict(list), 0

    def merge_buffer() -> list[tuple[int, NodeHistogram]]:
        return [
            (model, parts[0] if len(parts) == 1 else _merge_histograms(parts))
            for model, parts in buffer.items()
        ]

    for model, histogram in histograms:
        buffer[model].append(histogram)
        n_new_entries += len(histogram.keys)
        if n_new_entries > max_entries:
            merged, buffer, n_new_entries = merge_buffer(), defaultdict(list), 0
            if sum(len(total.keys) for _, total in merged) > max_entries:
                yield from merged
            else:
                buffer.update((model_id, [total]) for model_id, total in merged)
    yield from merge_buffer()


def _partition_by_node_range(
    histograms: Iterable[tuple[int, NodeHistogram]], keys_per_range: int
) -> Iterator[pa.RecordBatch]:
    for model, (keys, sums) in histograms:
        starts = _find_run_starts(keys // keys_per_range)
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            part = NodeHistogram(keys[start:end], sums[:, start:end])
            yield packed(
                part.narrowed(), model=model, nodes=keys[start] // keys_per_range
            )


def _reduce_ranges(
    partials: DataFrame, n_reducers: int, finish: Callable[[int, NodeHistogram], Arrays]
) -> DataFrame:
    def reduce_range(group: pa.Table) -> pa.Table:
        _freeze_gc()
        model = group["model"][0].as_py()
        node_range = group["nodes"][0].as_py()
        return pa.table(
            packed(
                finish(model, _merge_compact_histograms(unpack_blocks([group]))),
                model=model,
                nodes=node_range,
            )
        )

    keys = [name for name in partials.columns if name != "arrays"]
    return (
        partials.repartitionById(n_reducers, "turn")
        .groupBy(*keys)
        .applyInArrow(reduce_range, _KEYED_SCHEMA)
    )


def _collect_by_model(ranges: DataFrame) -> dict[int, list[Arrays]]:
    table = ranges.toArrow().sort_by("nodes")
    arrays_by_model = defaultdict(list)
    for model, arrays in zip(table["model"].to_pylist(), unpack_blocks([table])):
        arrays_by_model[model].append(arrays)
    return arrays_by_model
