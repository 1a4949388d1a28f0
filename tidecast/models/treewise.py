"""Per-tree row routing and histogram building for blocks with many rows.

In a large block, per-row work dominates call overhead. Rows are therefore routed through a tree's upper levels with
vectorised column comparisons, and trees with few open nodes are aggregated together. Node indices are local to each
tree; rows that have reached a leaf are assigned to a sentinel node after the open ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np

from tidecast.models.binning import NO_SPLIT, Bins
from tidecast.models.trees import (
    NodeAssignments,
    NodeHistogram,
    assign_branches,
    count_histogram,
)

# Above this many nodes, looking up each row's split is cheaper than evaluating every split on all rows.
_MAX_COMPARED_NODES = 16
_ROWS_PER_JOINT_CELL = 3
_MAX_JOINT_BINS = 256
_MAX_SLOTS_PER_CELL = 4
# Sized so that a batch's keys and statistics stay in the CPU cache while all of its columns are accumulated.
_ROW_BATCH_SIZE = 8_192


def tree_branches(
    bins: Bins, binned: np.ndarray, node: np.ndarray, split_bins: np.ndarray
) -> np.ndarray:
    """Return each row's branch: ``2 * node`` if it goes left or is already in a leaf, otherwise ``2 * node + 1``."""
    if len(split_bins) > _MAX_COMPARED_NODES:
        assignments = NodeAssignments(
            np.arange(len(node)), node.astype(np.intp, copy=False)
        )
        return assign_branches(
            bins, binned, assignments, np.append(split_bins, NO_SPLIT)
        )
    node, goes_right = node.astype(np.uint8, copy=False), np.zeros(len(node), bool)
    for node_idx, split_bin in enumerate(split_bins.tolist()):
        if split_bin != NO_SPLIT:
            values = binned[bins.column[split_bin]]
            goes_right |= (
                values != split_bin if bins.is_coded[split_bin] else values > split_bin
            ) & (node == node_idx)
    return node + node + goes_right.view(np.uint8)


def build_tree_histograms(
    bins: Bins,
    binned: np.ndarray,
    stats: np.ndarray,
    nodes: Sequence[np.ndarray],
    open_node_trees: np.ndarray,
) -> NodeHistogram:
    """Build the histogram of all open nodes from each row's node in every open tree and its per-output statistics."""
    trees, offsets, n_open = np.unique(
        open_node_trees, return_index=True, return_counts=True
    )
    bundled = _BundledColumns(bins, binned)
    unbundled = _UnbundledColumns(bins, binned)
    max_nodes = (
        binned.shape[1] * len(bundled.cells) // (_ROWS_PER_JOINT_CELL * bundled.n_cells)
    )
    sizes = {
        i: int(node.max()) + 1 for i, node in enumerate(nodes) if node.min() < n_open[i]
    }
    histograms = {}
    for output in np.unique(trees % len(stats)):
        output_sizes = {
            i: sizes[i]
            for i in np.flatnonzero(trees % len(stats) == output)
            if i in sizes
        }
        for bundle in _build_bundles(output_sizes, max_nodes):
            if math.prod(bundle.values()) <= max_nodes:
                sums = bundled.count(
                    _encode_bundle(nodes, bundle),
                    math.prod(bundle.values()),
                    stats[output],
                )
                histograms |= {
                    i: bundled.histogram(part[: n_open[i]])
                    for i, part in _unbundle_sums(sums, bundle)
                }
            else:
                (i,) = bundle
                histograms[i] = unbundled.histogram(
                    nodes[i], int(n_open[i]), stats[output]
                )
    parts = [
        (keys + offsets[i] * bins.n_bins, sums)
        for i, (keys, sums) in sorted(histograms.items())
    ]
    return NodeHistogram(*map(np.hstack, zip(NodeHistogram.empty(), *parts)))


class _BundledColumns:
    """Histogram builder that bundles low-cardinality columns so that one addition per row covers several of them."""

    def __init__(self, bins: Bins, binned: np.ndarray) -> None:
        self.bins = bins
        self.bundles = _build_bundles(
            dict(enumerate(np.diff(bins.starts, append=bins.n_bins).tolist())),
            _MAX_JOINT_BINS,
        )
        self.bounds = np.cumsum(
            [0, *(math.prod(bundle.values()) for bundle in self.bundles)]
        )
        self.n_cells = int(self.bounds[-1])
        local_bins = binned - bins.starts.astype(binned.dtype)[:, None]
        self.cells = np.array(
            [_encode_bundle(local_bins, bundle) for bundle in self.bundles],
            np.min_scalar_type(self.n_cells),
        )
        self.cells += self.bounds[:-1, None].astype(self.cells.dtype)

    def count(self, node: np.ndarray, n_nodes: int, stats: np.ndarray) -> np.ndarray:
        """Sum the statistics into an array of shape ``(n_nodes, n_cells)``."""
        sums = np.zeros((n_nodes, self.n_cells), complex)
        _accumulate_statistics(sums, node, self.cells, stats)
        return sums

    def histogram(self, sums: np.ndarray) -> NodeHistogram:
        """Convert sums per node and cell into sums per node and bin."""
        bin_sums = np.empty((len(sums), self.bins.n_bins), complex)
        for bundle, start, end in zip(self.bundles, self.bounds, self.bounds[1:]):
            for col_idx, col_sums in _unbundle_sums(sums[:, start:end].T, bundle):
                bin_sums[:, self.bins.starts[col_idx] :][
                    :, : len(col_sums)
                ] = col_sums.T
        occupied = np.flatnonzero(bin_sums.imag > 0)
        return NodeHistogram(occupied, bin_sums.take(occupied)[None])


class _UnbundledColumns:
    """Histogram builder for trees with many open nodes.

    A dominant bin, which holds most of the rows as in flag or constant columns, is derived by subtracting the column's
    other bins from the node total. The statistics are quantised, so the subtraction is exact.
    """

    def __init__(self, bins: Bins, binned: np.ndarray) -> None:
        self.bins, self.binned = bins, binned

    @cached_property
    def lopsided(self) -> dict[int, tuple[int, np.ndarray]]:
        """Map each skewed column to its dominant bin and the indices of the rows outside that bin.

        At least one column is always excluded so that it can supply the node totals.
        """
        modes = [np.bincount(column).argmax() for column in self.binned]
        is_non_mode = self.binned != np.array(modes, self.binned.dtype)[:, None]
        skewed_cols = [
            i
            for i, mask in enumerate(is_non_mode)
            if 2 * np.count_nonzero(mask) < len(mask)
        ]
        return {
            i: (modes[i], np.flatnonzero(is_non_mode[i]))
            for i in skewed_cols[: self.bins.n_columns - 1]
        }

    def histogram(
        self, node: np.ndarray, n_open: int, stats: np.ndarray
    ) -> NodeHistogram:
        """Build the histogram of one tree's open nodes."""
        bins = self.bins
        binned = self.binned
        is_open = node < n_open
        n_active = np.count_nonzero(is_open)
        if (
            2 * n_active < len(node)
            or n_open * bins.n_bins > _MAX_SLOTS_PER_CELL * bins.n_columns * n_active
        ):
            row_idx = np.flatnonzero(is_open)
            assignments = NodeAssignments(
                row_idx, node.take(row_idx).astype(np.intp, copy=False)
            )
            return count_histogram(bins, binned, assignments, stats.take(row_idx)[None])
        sums = np.zeros((n_open + 1, bins.n_bins), complex)
        col_sums = np.hsplit(sums, bins.starts[1:])
        dense_cols = [i for i in range(bins.n_columns) if i not in self.lopsided]
        _accumulate_statistics(sums, node, binned[dense_cols], stats)
        totals = min((col_sums[i] for i in dense_cols), key=np.size).sum(axis=1)
        for i, (dominant_bin, row_idx) in self.lopsided.items():
            _accumulate_statistics(
                sums,
                node.take(row_idx),
                binned[i].take(row_idx)[None],
                stats.take(row_idx),
            )
            sums[:, dominant_bin] = totals - col_sums[i].sum(axis=1)
        occupied = np.flatnonzero(sums[:n_open].imag > 0)
        return NodeHistogram(occupied, sums.take(occupied)[None])


def _accumulate_statistics(
    sums: np.ndarray, node: np.ndarray, cells: np.ndarray, stats: np.ndarray
) -> None:
    """Add each row's statistic to ``sums[node, cell]`` in place, for all of its cells."""
    flat_sums = sums.ravel()
    key_dtype = np.min_scalar_type(sums.size)
    for start in range(0, len(node), _ROW_BATCH_SIZE):
        batch = slice(start, start + _ROW_BATCH_SIZE)
        node_offsets = node[batch].astype(key_dtype) * sums.shape[1]
        batch_stats = stats[batch]
        for keys in cells[:, batch] + node_offsets:
            np.add.at(flat_sums, keys.astype(np.intp), batch_stats)


def _build_bundles(sizes: Mapping[int, int], max_size: int) -> list[dict[int, int]]:
    """Pack entries into bundles whose sizes multiply to at most ``max_size``; larger entries get their own bundle."""
    bundles = []
    for i, size in sorted(sizes.items(), key=lambda entry: -entry[1]):
        if bundle := next(
            (
                group
                for group in bundles
                if math.prod(group.values()) * size <= max_size
            ),
            None,
        ):
            bundle[i] = size
        else:
            bundles.append({i: size})
    return bundles


def _encode_bundle(
    codes: Sequence[np.ndarray], bundle: Mapping[int, int]
) -> np.ndarray:
    """Combine the bundle's codes into one mixed-radix code per row."""
    first, *others = bundle
    joint_codes = codes[first]
    dtype = np.min_scalar_type(math.prod(bundle.values()))
    for i in others:
        joint_codes = joint_codes.astype(dtype, copy=False) * bundle[i] + codes[
            i
        ].astype(dtype, copy=False)
    return joint_codes


def _unbundle_sums(
    sums: np.ndarray, bundle: Mapping[int, int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each bundle entry with its marginal sums (one row per code), given one row of sums per joint code."""
    *others, last = bundle
    for i in others:
        sums = sums.reshape(bundle[i], -1, sums.shape[-1])
        yield i, sums.sum(axis=1)
        sums = sums.sum(axis=0)
    yield last, sums
