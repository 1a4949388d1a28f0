"""Splitting long series into chunks that each fit in one task.

Chunk boundaries are sort keys drawn from a bounded sample. Once chosen they are constants, so a row's chunk depends
only on its values: a retried task produces the same chunks, and the sample affects load balancing but never
the results. Unlike a range partition, the chunk id is an ordinary column that windows can partition by.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import column, quoted
from tidecast.sources.storage import materialise

CHUNK = "_piece"
IN_TAIL = "_in_tail"

SAMPLES_PER_CHUNK = 32

# Per-type expressions that fit a double exactly and preserve the sort order when compared lexicographically.
_SINCE_EPOCH_SQL = "({0} - timestamp_ntz'1970-01-01')"
_EXACT_SORT_KEY_SQL = {
    **dict.fromkeys(["boolean", "tinyint", "smallint", "int"], ("{0}",)),
    "bigint": (
        f"if({{0}} BETWEEN {-(2**53)} AND {2**53}, {{0}}, {{0}} & -2048)",
        "{0} & 2047",
    ),
    "date": ("unix_date({0})",),
    "timestamp": ("unix_seconds({0})", "pmod(unix_micros({0}), 1000000)"),
    "timestamp_ntz": (
        f"bigint({_SINCE_EPOCH_SQL})",
        f"extract(SECOND FROM {_SINCE_EPOCH_SQL})",
    ),
}
_CLAMPED_FLOAT_SQL = "if({0} IS NULL, null, least(greatest({0} + 0D, -1e300), 1e300))"
_NULLS_LAST_SENTINEL = "1e301"


class ChunkedRows(NamedTuple):
    """Rows tagged with a chunk id (null for unchunked series), plus the series index of every chunk.

    Chunk ids increase along a series. A second column flags each chunk's tail, the last few percent of its rows.
    """

    rows: DataFrame
    series_of_piece: Sequence[int] = ()


def wrap_unchunked(df: DataFrame) -> ChunkedRows:
    """Wrap a DataFrame in which no series needs chunking."""
    return ChunkedRows(
        df.selectExpr("*", f"int(null) AS {CHUNK}", f"false AS {IN_TAIL}")
    )


def split_into_chunks(
    df: DataFrame,
    order_cols: Sequence[str],
    series_cols: Sequence[str],
    chunk_size: int,
) -> ChunkedRows:
    """Split every series longer than roughly ``chunk_size`` rows into chunks, in ascending order with nulls last."""
    key_exprs = _build_sort_key_exprs(df, order_cols)
    stride = min(SAMPLES_PER_CHUNK, chunk_size)
    long_series, keys = _sample_long_series(
        df.sample(stride / chunk_size, seed=0), series_cols, key_exprs, stride
    )
    if not len(keys):
        return wrap_unchunked(df)
    is_tied = np.logical_and.accumulate(keys[stride:] == keys[:-stride], axis=1).any(
        axis=0
    )
    if is_tied.all() and any(
        _get_type_name(df, name) not in _EXACT_SORT_KEY_SQL for name in order_cols
    ):
        return _chunk_by_sorting(df, order_cols, series_cols, chunk_size)

    # Compare later key components only if the earlier ones are tied across a whole chunk.
    keys = keys[:, : 1 + is_tied.sum()]
    pos_in_series = np.arange(len(keys)) - np.searchsorted(keys[:, 0], keys[:, 0])
    boundary_idx = np.flatnonzero((pos_in_series > 0) & (pos_in_series % stride == 0))
    split_keys = keys[np.column_stack([boundary_idx - 1, boundary_idx]).ravel()]
    indexed_df = (
        _add_series_index(df, series_cols, long_series)
        if series_cols
        else df.selectExpr("*", "0 AS _series")
    )
    bucketed_df = _bucketize_by_keys(
        indexed_df, ["_series", *key_exprs], split_keys, first=0 if series_cols else 1
    )
    chunk_cols = {
        CHUNK: F.expr("shiftright(_passed, 1) + _series"),
        IN_TAIL: F.expr("_passed % 2 = 1"),
    }
    chunk_counts = np.bincount(keys[boundary_idx, 0].astype(int)) + 1
    chunk_to_series = np.repeat(np.arange(len(chunk_counts)), chunk_counts).tolist()
    return ChunkedRows(
        bucketed_df.withColumns(chunk_cols).drop("_series", "_passed"), chunk_to_series
    )


def _chunk_by_sorting(
    df: DataFrame,
    order_cols: Sequence[str],
    series_cols: Sequence[str],
    chunk_size: int,
) -> ChunkedRows:
    """Chunk by an increasing surrogate key taken from a materialised distributed sort.

    This is the fallback for sort keys with no exact numeric representation, such as strings.
    """
    sorted_df = df.sort(
        *(column(name).asc_nulls_last() for name in (*series_cols, *order_cols))
    )
    ranked_df = materialise(
        sorted_df.withColumn("_rank", F.monotonically_increasing_id())
    )
    chunked = split_into_chunks(ranked_df, ["_rank"], series_cols, chunk_size)
    return chunked._replace(rows=chunked.rows.drop("_rank"))


def _get_type_name(df: DataFrame, col_name: str) -> str:
    return df.schema[col_name].dataType.simpleString()


def _build_sort_key_exprs(df: DataFrame, order_cols: Sequence[str]) -> list[str]:
    """Build SQL encoding ``order_cols`` as order-preserving doubles, stopping at a type with no exact encoding."""
    exprs = []
    for name in order_cols:
        dtype = _get_type_name(df, name)
        templates = _EXACT_SORT_KEY_SQL.get(
            dtype, [_CLAMPED_FLOAT_SQL] if dtype in ("float", "double") else []
        )
        exprs += [
            f"coalesce(double({sql.format(quoted(name))}), {_NULLS_LAST_SENTINEL})"
            for sql in templates
        ]
        if dtype not in _EXACT_SORT_KEY_SQL:
            break
    return exprs


def _sample_long_series(
    sample_df: DataFrame,
    series_cols: Sequence[str],
    key_exprs: Sequence[str],
    stride: int,
) -> tuple[pa.Table, np.ndarray]:
    """Return the series with more than ``stride`` sampled rows, and their sorted ``(series index, *sort key)`` rows."""
    hash_args = ", ".join(
        ["0", *(f"{name} IS NULL, {name}" for name in map(quoted, series_cols))]
    )
    sort_exprs = {
        f"_order{i}": sql
        for i, sql in enumerate([f"xxhash64({hash_args})", *key_exprs])
    }
    series_exprs = {f"_name{i}": quoted(name) for i, name in enumerate(series_cols)}
    sample = sample_df.selectExpr(
        *(f"{sql} AS {alias}" for alias, sql in (sort_exprs | series_exprs).items())
    ).toArrow()
    sample = sample.sort_by([(alias, "ascending") for alias in sort_exprs])
    hashes, *values = (sample[alias].to_numpy() for alias in sort_exprs)
    _, starts, sizes = np.unique(hashes, return_index=True, return_counts=True)
    is_long = sizes > stride
    keys = np.column_stack([np.repeat(is_long.cumsum() - 1.0, sizes), *values])
    return (
        sample.take(starts[is_long]).select(list(series_exprs)),
        keys[np.repeat(is_long, sizes)],
    )


def _add_series_index(
    df: DataFrame, series_cols: Sequence[str], long_series: pa.Table
) -> DataFrame:
    """Add the ``_series`` index to the rows of long series.

    There are fewer long series than chunk boundaries, so the lookup is small enough to broadcast.
    """
    index_table = long_series.append_column(
        "_series", pa.array(range(len(long_series)), pa.int32())
    )
    join_sql = " AND ".join(
        f"{quoted(name)} <=> {alias}"
        for name, alias in zip(series_cols, long_series.column_names)
    )
    lookup_df = F.broadcast(df.sparkSession.createDataFrame(index_table))
    return df.join(lookup_df, F.expr(join_sql), "left").drop(*long_series.column_names)


def _bucketize_by_keys(
    df: DataFrame, key_exprs: Sequence[str], keys: np.ndarray, first: int
) -> DataFrame:
    """Add ``_passed``, the approximate number of sorted ``keys`` before the row's key; non-decreasing in row order.

    A composite key is reduced to one number a component at a time, by ranking both the prefix and the next
    component against the corresponding values in ``keys``.
    """
    prefix_sql, prefixes = key_exprs[first], keys[:, first]
    for key_expr, key_values in zip(key_exprs[first + 1 :], keys.T[first + 1 :]):
        major, minor = (
            np.union1d(values, np.nextafter(values, np.inf))
            for values in (prefixes, key_values)
        )
        df = _bucketize_by_bounds(
            _bucketize_by_bounds(df, prefix_sql, major, "_major"),
            key_expr,
            minor,
            "_minor",
        )
        radix = len(minor) + 1
        prefix_sql = f"_major * {radix}L + _minor"
        prefixes = major.searchsorted(prefixes, "right") * float(
            radix
        ) + minor.searchsorted(key_values, "right")
    increasing_bounds = accumulate(
        prefixes, lambda prev, curr: max(curr, math.nextafter(prev, math.inf))
    )
    return _bucketize_by_bounds(
        df, prefix_sql, list(increasing_bounds), "_passed"
    ).drop("_major", "_minor")


def _bucketize_by_bounds(
    df: DataFrame, value_sql: str, bounds: Sequence[float], output_col: str
) -> DataFrame:
    bucketizer = Bucketizer(
        splits=[-math.inf, *map(float, bounds), math.inf],
        inputCol="_sought",
        outputCol="_bucket",
    )
    bucketed_df = bucketizer.transform(
        df.selectExpr("*", f"double({value_sql}) AS _sought")
    )
    return bucketed_df.withColumn(output_col, F.expr("int(_bucket)")).drop(
        "_sought", "_bucket"
    )
