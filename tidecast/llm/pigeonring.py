"""Hamming similarity search over 64-bit fingerprints using the pigeonring principle (Qin and Xiao, 2018).

Arrange the ``m`` segments of a fingerprint in a ring. If two fingerprints differ in at most ``d`` bits, there is a
start segment from which every chain of ``l`` consecutive segments differs in at most ``l * d / m`` bits. Short chains
allow so few mismatch patterns that they can be enumerated as bucket keys. Longer chains prune the candidate pairs in
each bucket before the full Hamming distance check. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import constant
from tidecast.operators.lookup import join_lookup
from tidecast.runtime import get_size_setting
from tidecast.sources.storage import materialise_as_parquet

BITS = 64
BUCKET_FINGERPRINTS = 2048

_BUCKET_KEYS = ["start", "mask", "key"]


class Ring(NamedTuple):
    """Pigeonring segment and chain layout for a given maximum Hamming distance."""

    distance: int

    @property
    def n_segments(self) -> int:
        """Number of segments: twice as many as the basic pigeonhole principle requires."""
        return 2 * (self.distance + 1)

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.distance // self.n_segments

    def bits(self, start: int, offsets: range | set[int]) -> int:
        """Return the bitmask of the segments at the given offsets from ``start``."""
        m = self.n_segments
        return sum(
            1 << bit for bit in range(BITS) if (bit * m // BITS - start) % m in offsets
        )

    def key_masks(self) -> list[tuple[int, int]]:
        """Return the ``(start, mask)`` pairs used to build bucket keys.

        A chain that stays within budget matches on all bits of at least one mask for its start segment.
        Distance 3 gives 24 masks of 32 bits each.
        """
        length = self.n_segments // 2 + 1
        mismatch_patterns = [
            offsets
            for offsets in combinations(range(length), self.budget(length))
            if all(i < self.budget(offset + 1) for i, offset in enumerate(offsets))
        ]
        return [
            (start, self.bits(start, set(range(length)) - set(offsets)))
            for start in range(self.n_segments)
            for offsets in mismatch_patterns
        ]

    def chains(self) -> list[tuple[np.ndarray, int]]:
        """Return ``(masks by start segment, budget)`` for the longest chain per budget, excluding the full ring."""
        max_lengths = {
            self.budget(length): length for length in range(1, self.n_segments)
        }
        return [
            (
                np.array(
                    [
                        self.bits(start, range(length))
                        for start in range(self.n_segments)
                    ],
                    np.uint64,
                ),
                budget,
            )
            for budget, length in reversed(max_lengths.items())
        ]


def link_fingerprints(nodes: DataFrame, distance: int) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within Hamming ``distance``.

    ``nodes`` must be a materialised table of ``node`` and ``fingerprint``, unique by fingerprint. Each bucket emits a
    spanning forest instead of all matching pairs. Buckets larger than ``spark.tidecast.bucketFingerprints`` are split
    first: their unmasked bits are divided into ``distance + 1`` parts, and any matching pair agrees on at least one.
    """
    if not 0 <= distance <= 8:
        raise ValueError(f"the bit distance must lie between 0 and 8: {distance}")
    ring, small_bucket_dfs = Ring(distance), []
    max_size = max(
        get_size_setting(nodes.sparkSession, "bucketFingerprints", BUCKET_FINGERPRINTS),
        2**distance,
    )
    key = F.col("fingerprint").bitwiseAND(F.col("mask"))
    masks = [
        {"start": start, "mask": _to_signed(mask)} for start, mask in ring.key_masks()
    ]
    entries = nodes.select(
        "node",
        "fingerprint",
        F.inline(constant(masks, "array<struct<start: long, mask: long>>")),
    )
    while True:
        entries = entries.withColumn("key", key)
        oversized = materialise_as_parquet(
            entries.groupBy(*_BUCKET_KEYS).count().where(F.col("count") > max_size)
        )
        if oversized.isEmpty():
            break
        joined = join_lookup(
            entries, _with_finer_masks(oversized, distance + 1), _BUCKET_KEYS
        )
        small_bucket_dfs.append(joined.where(F.col("finer").isNull()).drop("finer"))
        split_entries = joined.select(
            "node", "fingerprint", "start", F.explode("finer").alias("mask")
        )
        entries = materialise_as_parquet(split_entries.distinct())
    for small_bucket_df in small_bucket_dfs:
        entries = entries.unionByName(small_bucket_df)

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chains = ring.chains()
        for buckets in _iter_complete_buckets(batches):
            yield _spanning_forest(buckets, chains, distance)

    bucketed = entries.select(*_BUCKET_KEYS, "node", "fingerprint").repartition(
        *_BUCKET_KEYS
    )
    return bucketed.sortWithinPartitions("key", "mask", "start", "node").mapInArrow(
        link_partition, "node long, root long"
    )


def _to_signed(mask: int) -> int:
    return mask - (mask >> (BITS - 1) << BITS)


def _with_finer_masks(buckets: DataFrame, n_parts: int) -> DataFrame:
    single_bits = constant([_to_signed(1 << bit) for bit in range(BITS)], "array<long>")
    unmasked_bits = F.filter(
        single_bits, lambda bit: bit.bitwiseAND(F.col("mask")) == 0
    )

    def refine_mask(part: Column) -> Column:
        part_bits = F.filter(unmasked_bits, lambda _, i: i % n_parts == part)
        return F.aggregate(
            part_bits, F.col("mask"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return buckets.select(
        *_BUCKET_KEYS,
        F.transform(F.sequence(F.lit(0), F.lit(n_parts - 1)), refine_mask).alias(
            "finer"
        ),
    )


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rechunk sorted batches at bucket boundaries, yielding matrices with one row per input column."""
    buffer = np.zeros((len(_BUCKET_KEYS) + 2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = (
            (buffer[: len(_BUCKET_KEYS)] == buffer[: len(_BUCKET_KEYS), -1:])
            .all(axis=0)
            .argmax()
        )
        yield buffer[:, :last_bucket_start]
        buffer = buffer[:, last_bucket_start:]
    yield buffer


def _spanning_forest(
    buckets: np.ndarray, chains: list[tuple[np.ndarray, int]], distance: int
) -> pa.RecordBatch:
    """Compare each bucket's entries at increasing offsets and link each node to the smallest in its component."""
    start, _, _, node, fingerprint = buckets
    fingerprint = fingerprint.astype(np.uint64)
    root = np.arange(len(node))
    has_next = np.append(
        (buckets[: len(_BUCKET_KEYS), 1:] == buckets[: len(_BUCKET_KEYS), :-1]).all(
            axis=0
        ),
        False,
    )
    active, offset = np.flatnonzero(has_next), 1
    while len(active):
        candidates = active[root[active] != root[active + offset]]
        diff_bits = fingerprint[candidates] ^ fingerprint[candidates + offset]
        for masks, budget in chains:
            is_within_budget = (
                np.bitwise_count(diff_bits & masks[start[candidates]]) <= budget
            )
            candidates = candidates[is_within_budget]
            diff_bits = diff_bits[is_within_budget]
        candidates = candidates[np.bitwise_count(diff_bits) <= distance]
        root = _union_components(root, candidates, candidates + offset)
        active = active[has_next[active + offset]]
        offset = offset + 1
    is_linked = node[root] != node
    return pa.record_batch({"node": node[is_linked], "root": node[root][is_linked]})


def _union_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root
