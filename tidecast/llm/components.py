"""Distributed connected components for graphs too large for a single process."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.operators.lookup import join_lookup
from tidecast.runtime import compute_task_count
from tidecast.sources.storage import materialise_as_parquet

_CELLS_PER_EDGE = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component`` (smallest node ID), given edges as two integer columns.

    In each iteration a node's smallest lower neighbour becomes its parent. The parent edge is shortcut to the
    grandparent, and every other edge is rewired to the parents of its endpoints (based on Liu and Tarjan, 2019), so
    long paths shrink geometrically until only star graphs remain. Neighbours are aggregated, never collected into
    lists, and high-degree nodes are salted in the joins. Each iteration is materialised in the shared folder.
    """
    high = F.col("high")
    low = F.col("low")
    parent = F.col("parent")
    edges = materialise_as_parquet(
        _to_undirected_edges(edges.toDF("high", "low"), high, low)
    )
    prev_stats = None
    # Edges are only removed or rewired to smaller node IDs, so an unchanged count and sum imply convergence.
    while (
        stats := edges.agg(
            F.count("*"), F.sum(high.cast("decimal(38, 0)") + low)
        ).first()
    ) != prev_stats:
        prev_stats = stats
        n_tasks = compute_task_count(edges.sparkSession, stats[0] * _CELLS_PER_EDGE)
        parents = materialise_as_parquet(
            edges.groupBy("high").agg(F.min(low).alias("parent")).coalesce(n_tasks)
        )
        with_parents = join_lookup(
            join_lookup(edges, parents, ["high"]),
            parents.toDF("low", "low_parent"),
            ["low"],
        )
        rewired = _to_undirected_edges(
            with_parents,
            F.when(low == parent, high).otherwise(parent),
            F.coalesce("low_parent", low),
        )
        edges = materialise_as_parquet(rewired.coalesce(n_tasks))
    return edges.toDF("node", "component")


def _to_undirected_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return df.where(src != dst).select(*endpoints).distinct()
