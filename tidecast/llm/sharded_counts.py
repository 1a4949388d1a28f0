"""Count aggregation and joins for hashed keys whose cardinality is too high for one Spark row per key.

A *block* is a row holding the sorted keys and counts for one source and one hash shard. Spark shuffles and cogroups
blocks, and tasks aggregate and join their keys as arrays. Keys are unique within a source, which prevents shard skew.

With millions of shards, blocks would shrink to a single key each. Keys are therefore shuffled in multiple hops, each
partitioning on at most ``spark.tidecast.shardBitsPerHop`` bits: a group of sources (``team``) is aggregated per coarse
shard and becomes one source for the next hop. Lookup results are routed back through the same hops as counts only, in
the order of the requested keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tidecast.llm import varints
from tidecast.runtime import get_size_setting

KEY_BITS = 40
SHARD_BITS_PER_HOP = 13
TABLE_SCHEMA = "shard int, keys binary, counts binary"

_BLOCK_SCHEMA = f"source int, {TABLE_SCHEMA}"
_LOOKUP_RESULT_SCHEMA = "source int, shard int, counts binary"
_GROUPS_PER_TASK = 4


def repartition_and_group(df: DataFrame, n_groups: int, *keys: str) -> GroupedData:
    """Repartition and group by ``keys``. Tables are co-partitioned, so cogrouping them needs no extra shuffle."""
    min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(n_groups // _GROUPS_PER_TASK, min_partitions), *keys
    ).groupBy(*keys)


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of equal rows in the sorted columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


class ShardedKeys:
    """Keys from multiple sources, partitioned by shard. A key's bits above ``KEY_BITS`` are its shard id.

    ``sources`` must be grouped by a ``source`` id less than ``n_sources``. ``count_fn`` returns a group's sorted
    distinct keys (at least one) and their counts.
    """

    def __init__(
        self,
        sources: GroupedData,
        n_sources: int,
        count_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        shard_bits: int,
    ) -> None:
        n_hops = math.ceil(
            shard_bits
            / get_size_setting(sources.session, "shardBitsPerHop", SHARD_BITS_PER_HOP)
        )
        self.hop_bits = [
            end - start
            for start, end in pairwise(
                shard_bits * i // n_hops for i in range(n_hops + 1)
            )
        ]
        self.n_sources, self.hops = n_sources, []
        shift = KEY_BITS + shard_bits
        for bits in self.hop_bits:
            shift -= bits
            hop_input = (
                (self.hops[-1], "team", _sum_counts)
                if self.hops
                else (sources, "source", count_fn)
            )
            blocks = _split_into_blocks(*hop_input, shift).withColumn(
                "team", F.shiftright("source", bits)
            )
            self.hops.append(repartition_and_group(blocks, n_sources, "team", "shard"))

    def summed(self, least_count: int = 1) -> DataFrame:
        """Return the aggregated count table, with one row per shard. There must be no more sources than shards."""
        return _split_into_blocks(
            self.hops[-1],
            "team",
            partial(_sum_counts, least_count=least_count),
            KEY_BITS,
        ).drop("source")

    def joined_to(self, table: DataFrame) -> GroupedData:
        """Look up each source's keys in a count table, returning 0 for missing keys.

        Results are grouped by source. Decode each group with :func:`unpack_lookup_results`.
        """
        max_group_id = (self.n_sources - 1) >> sum(self.hop_bits)
        replicated = table.withColumn(
            "team", F.explode(F.sequence(F.lit(0), F.lit(max_group_id)))
        )
        cogrouped = self.hops[-1].cogroup(
            repartition_and_group(replicated, self.n_sources, "team", "shard")
        )
        results = cogrouped.applyInArrow(_look_up_counts, _LOOKUP_RESULT_SCHEMA)
        for blocks, next_hop_bits in reversed(list(zip(self.hops, self.hop_bits[1:]))):
            hop_results = results.withColumn(
                "coarse_shard", F.shiftright("shard", next_hop_bits)
            )
            cogrouped = blocks.cogroup(
                repartition_and_group(
                    hop_results, self.n_sources, "source", "coarse_shard"
                )
            )
            results = cogrouped.applyInArrow(
                _route_lookup_results, _LOOKUP_RESULT_SCHEMA
            )
        return repartition_and_group(results, self.n_sources, "source")


def unpack_lookup_results(answers: pa.Table) -> np.ndarray:
    """Decode one source's lookup results into an array of counts in key order."""
    return varints.unpack(answers.sort_by("shard")["counts"])[0]


def _split_into_blocks(
    groups: GroupedData,
    source_col: str,
    count_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    shift: int,
) -> DataFrame:
    def split_group(group: pa.Table) -> pa.Table:
        keys, counts = count_fn(group)
        shard_bounds = find_run_bounds(keys >> shift)
        return pa.table(
            {
                "source": pa.repeat(group[source_col][0], len(shard_bounds) - 1),
                "shard": (keys[shard_bounds[:-1]] >> shift).astype(np.int32),
                "keys": varints.pack_ascending(keys, shard_bounds),
                "counts": varints.pack(counts, shard_bounds),
            }
        )

    return groups.applyInArrow(split_group, _BLOCK_SCHEMA)


def _sum_counts(
    blocks: pa.Table, least_count: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    keys = varints.unpack_ascending(blocks["keys"])[0]
    counts = varints.unpack(blocks["counts"])[0]
    sort_order = keys.argsort()
    starts = find_run_bounds(keys := keys[sort_order])[:-1]
    totals = np.add.reduceat(counts[sort_order], starts)
    return keys[starts][totals >= least_count], totals[totals >= least_count]


def _look_up_counts(blocks: pa.Table, table: pa.Table) -> pa.Table:
    return _join_counts(
        blocks,
        varints.unpack_ascending(table["keys"])[0],
        varints.unpack(table["counts"])[0],
    )


def _route_lookup_results(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    return _join_counts(blocks, _sum_counts(blocks)[0], unpack_lookup_results(answers))


def _join_counts(
    blocks: pa.Table, lookup_keys: np.ndarray, lookup_counts: np.ndarray
) -> pa.Table:
    probe_keys, bounds = varints.unpack_ascending(blocks["keys"])
    indices = lookup_keys.searchsorted(probe_keys)
    counts = np.where(
        np.append(lookup_keys, -1)[indices] == probe_keys,
        np.append(lookup_counts, 0)[indices],
        0,
    )
    return pa.table(
        {
            "source": blocks["source"],
            "shard": blocks["shard"],
            "counts": varints.pack(counts, bounds),
        }
    )
