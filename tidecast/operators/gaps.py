"""Linear interpolation by row position, for gaps of any length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.columns import number, quoted
from tidecast.operators.lookup import BROADCAST_BYTES
from tidecast.operators.order import (
    POS,
    OrderedRows,
    SeriesChunk,
    lookup_chunk_offset,
    get_chunk_start_positions,
)
from tidecast.operators.pieces import CHUNK
from tidecast.runtime import get_size_setting, create_small_dataframe
from tidecast.sources.storage import materialise, materialise_as_parquet

_BYTES_PER_GAP_PAIR = 128
_LINE_SCHEMA = "struct<p: bigint, a: double, q: bigint, b: double>"
_BOUNDARY_GAPS_SCHEMA = (
    f"struct<first_known: bigint, head: {_LINE_SCHEMA}, tail: {_LINE_SCHEMA}>"
)


class _KnownPoint(NamedTuple):
    pos: int
    value: float


def interpolate(
    ordered: OrderedRows, col_names: Sequence[str], with_positions: bool = False
) -> OrderedRows:
    """Fill missing values in each column by linear interpolation between the nearest known values in the series.

    A gap at position ``i`` between ``a`` at ``p`` and ``b`` at ``q`` becomes ``a + (b-a)(i-p)/(q-p)``. Leading and
    trailing gaps take the nearest value, and an all-null series stays null. The columns are cast to double and the
    result is materialised, so it is cheap to reuse. ``with_positions`` adds ``pos`` at no extra cost.

    One shuffle fills the gaps within each chunk. Gaps that touch a chunk boundary are then filled separately, from
    the first and last known value of every chunk: at most two rows per boundary. Columns are processed in batches
    if that lookup (chunks times columns) would exceed ``spark.tidecast.gapLookupBytes``.
    """
    if not col_names and not with_positions:
        return ordered
    filled_df = materialise_as_parquet(_interpolate_within_chunks(ordered, col_names))
    boundary_df = filled_df.where("_at_edge")
    series_chunks = []
    max_bytes = get_size_setting(
        filled_df.sparkSession, "gapLookupBytes", BROADCAST_BYTES
    )
    batch_size = max(
        max_bytes // (_BYTES_PER_GAP_PAIR * max(len(ordered.series_of_piece), 1)), 1
    )
    for start in range(0, max(len(col_names), 1), batch_size):
        aliases = {
            name: f"_gaps{i}"
            for i, name in enumerate(col_names[start : start + batch_size])
        }
        endpoint_aggs = [
            _first_and_last_non_null(name).alias(alias)
            for name, alias in aliases.items()
        ]
        if series_chunks := ordered.with_rows(boundary_df).pieces(
            *endpoint_aggs, size="max(_i) + 1"
        ):
            boundary_df = materialise(
                _interpolate_across_chunks(boundary_df, series_chunks, aliases)
            )
    if series_chunks:
        filled_df = filled_df.where("NOT _at_edge").unionByName(boundary_df)
    if with_positions:
        filled_df = filled_df.withColumn(
            POS,
            F.col("_i") + lookup_chunk_offset(get_chunk_start_positions(series_chunks)),
        )
    return ordered.with_rows(filled_df.drop("_i", "_at_edge"))


def _interpolation_sql(p: str, a: str, q: str, b: str) -> str:
    return f"{a} + ({b} - {a}) * (_i - {p}) / ({q} - {p})"


def _non_null_index_sql(col_name: str) -> str:
    return f"if({quoted(col_name)} IS NULL, null, _i)"


def _interpolate_within_chunks(
    ordered: OrderedRows, col_names: Sequence[str]
) -> DataFrame:
    """Fill the gaps within each chunk.

    Also adds ``_i``, the row's index in its chunk, and ``_at_edge``, which is true where any column has no known
    value on one side of the row.
    """
    window = ordered.window
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    df = ordered.rows.withColumns({name: number(name) for name in col_names})
    df = df.withColumn("_i", F.row_number().over(window) - 1)
    neighbours, filled_cols = {}, {}
    for i, name in enumerate(col_names):
        p, a, q, b = (f"_{field}{i}" for field in "paqb")
        # An unbounded following frame would be re-evaluated for every row; lead runs in linear time.
        for prev_col, next_col, sql in (
            (p, q, _non_null_index_sql(name)),
            (a, b, quoted(name)),
        ):
            neighbours[prev_col] = F.expr(f"last({sql}) IGNORE NULLS").over(
                preceding_window
            )
            neighbours[next_col] = F.expr(f"lead({sql}) IGNORE NULLS").over(window)
        nearest_sql = f"if({CHUNK} IS NULL, coalesce({a}, {b}), null)"
        filled_cols[name] = F.expr(
            f"coalesce({quoted(name)}, {_interpolation_sql(p, a, q, b)}, {nearest_sql})"
        )
    at_edge_sql = (
        " OR ".join(f"_p{i} IS NULL OR _q{i} IS NULL" for i in range(len(col_names)))
        or "true"
    )
    return (
        df.withColumns(neighbours)
        .withColumns({**filled_cols, "_at_edge": F.expr(at_edge_sql)})
        .drop(*neighbours)
    )


def _interpolate_across_chunks(
    df: DataFrame,
    series_chunks: Sequence[Sequence[SeriesChunk]],
    aliases: Mapping[str, str],
) -> DataFrame:
    records = [
        record
        for chunks in series_chunks
        for record in zip(
            (chunk.id for chunk in chunks),
            *(_iter_boundary_gaps(chunks, alias) for alias in aliases.values()),
        )
    ]
    schema = ", ".join(
        [
            f"{CHUNK} int",
            *(f"{alias} {_BOUNDARY_GAPS_SCHEMA}" for alias in aliases.values()),
        ]
    )
    df = df.join(
        F.broadcast(create_small_dataframe(df.sparkSession, records, schema)),
        CHUNK,
        "left",
    )
    segments, filled_cols = {}, {}
    for name, alias in aliases.items():
        p, a, q, b = (f"{alias}.{field}" for field in "paqb")
        segments[alias] = F.expr(
            f"if(_i < {alias}.first_known, {alias}.head, {alias}.tail)"
        )
        filled_cols[name] = F.expr(
            f"coalesce({quoted(name)}, {_interpolation_sql(p, a, q, b)}, {a}, {b})"
        )
    return df.withColumns(segments).withColumns(filled_cols).drop(*segments)


def _first_and_last_non_null(col_name: str) -> Column:
    index_sql = _non_null_index_sql(col_name)
    value_sql = quoted(col_name)
    return F.expr(
        f"struct(min({index_sql}) AS first_i, min_by({value_sql}, {index_sql}) AS first_value,"
        f" max({index_sql}) AS last_i, max_by({value_sql}, {index_sql}) AS last_value)"
    )


def _iter_boundary_gaps(chunks: Sequence[SeriesChunk], alias: str) -> Iterator[tuple]:
    """For one column, yield each chunk's first known index and the line segments for its leading and trailing gaps."""
    first_points, last_points = [], []
    for chunk in chunks:
        endpoints = chunk.measures[alias]
        is_empty = endpoints.first_i is None
        first_points.append(
            None
            if is_empty
            else _KnownPoint(chunk.start + endpoints.first_i, endpoints.first_value)
        )
        last_points.append(
            None
            if is_empty
            else _KnownPoint(chunk.start + endpoints.last_i, endpoints.last_value)
        )
    prev_points = _find_previous_known(last_points)
    next_points = _find_previous_known(reversed(first_points))[::-1]
    for chunk, before, first, last, after in zip(
        chunks, prev_points, first_points, last_points, next_points
    ):
        first_known = (first.pos if first else chunk.end) - chunk.start
        yield first_known, _line(chunk, before, first or after), _line(
            chunk, last, after
        )


def _find_previous_known(
    points: Iterable[_KnownPoint | None],
) -> list[_KnownPoint | None]:
    prev_points: list[_KnownPoint | None] = [None]
    for point in points:
        prev_points.append(point or prev_points[-1])
    return prev_points[:-1]


def _line(
    chunk: SeriesChunk, left: _KnownPoint | None, right: _KnownPoint | None
) -> tuple:
    p, a = (left.pos - chunk.start, left.value) if left else (None, None)
    q, b = (right.pos - chunk.start, right.value) if right else (None, None)
    return p, a, q, b
