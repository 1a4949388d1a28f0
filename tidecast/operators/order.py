"""Distributed row ordering and numbering.

Interpolation, shifts, windows and splits all need a row's position in its series. A plain window would
send a whole series, or the whole table, to one task. Instead, every long series is first split into chunks (see
:mod:`~tidecast.operators.pieces`). Windows run within chunks, and per-chunk row counts convert local row
numbers into exact positions. Short series stay unchunked and need only one ordinary window.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tidecast.functions.columns import column, columns, constant, quoted
from tidecast.operators.pieces import IN_TAIL, CHUNK, split_into_chunks, wrap_unchunked
from tidecast.runtime import get_size_setting

POS = "pos"
SERIES_ROWS = "series_rows"

CHUNKS_PER_CORE = 32
MIN_CHUNK_ROWS = 4_000
MAX_CHUNK_ROWS = 2_000_000
MIN_ROWS_TO_CHUNK = 25_000
MAX_CHUNK_BOUNDARIES = 32_768


class SeriesChunk(NamedTuple):
    """A contiguous range of one series, from position ``start`` (inclusive) to ``end`` (exclusive)."""

    id: int
    start: int
    end: int
    measures: Row


@dataclass(frozen=True)
class OrderedRows:
    """Explicitly ordered rows, chunked so that each window partition fits in a task. Build with :func:`order_rows`."""

    rows: DataFrame
    by: tuple[str, ...]
    series: tuple[str, ...]
    series_of_piece: Sequence[int]

    @property
    def columns(self) -> list[str]:
        """The column names, excluding the internal chunking columns."""
        return [name for name in self.rows.columns if name not in (CHUNK, IN_TAIL)]

    @property
    def window(self) -> WindowSpec:
        """The ordered window over each chunk, or over the whole series if it is unchunked."""
        sort_exprs = [column(name).asc_nulls_last() for name in self.by]
        return Window.partitionBy(*columns(self.series), CHUNK).orderBy(*sort_exprs)

    def with_rows(self, df: DataFrame) -> OrderedRows:
        """Reuse the chunk boundaries for a DataFrame derived from these rows without changing their keys."""
        return replace(self, rows=df)

    def where(self, condition: Column) -> OrderedRows:
        """Filter the rows; positions are computed over those that remain."""
        return self.with_rows(self.rows.where(condition))

    def pieces(self, *aggs: Column, size: str = "count(1)") -> list[list[SeriesChunk]]:
        """Collect each chunked series' non-empty chunks in order, with any extra aggregates.

        There are at most two chunks per boundary.
        """
        if not self.series_of_piece:
            return []
        chunk_stats = (
            self.rows.groupBy(CHUNK).agg(F.expr(size).alias("_size"), *aggs).collect()
        )
        series_chunks: dict[int, list[SeriesChunk]] = defaultdict(list)
        for row in sorted(row for row in chunk_stats if row[CHUNK] is not None):
            chunks = series_chunks[self.series_of_piece[row[CHUNK]]]
            start = chunks[-1].end if chunks else 0
            chunks.append(SeriesChunk(row[CHUNK], start, start + row["_size"], row))
        return list(series_chunks.values())

    def numbered(self, weight: str | None = None) -> DataFrame:
        """Add ``pos``, the zero-based position within each series, and the series length ``series_rows``.

        With a ``weight`` column, each row represents that many rows and ``pos`` is the first of their positions.
        """
        series_chunks = self.pieces(size=_size(weight))
        if weight is None:
            local_pos = F.row_number().over(self.window) - 1
        else:
            running_window = self.window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            local_pos = F.sum(column(weight)).over(running_window) - column(weight)
        new_cols = {
            POS: local_pos
            + lookup_chunk_offset(get_chunk_start_positions(series_chunks)),
            SERIES_ROWS: self.series_rows(series_chunks, weight),
        }
        return self.rows.withColumns(new_cols).drop(CHUNK, IN_TAIL)

    def series_rows(
        self, series_chunks: Sequence[Sequence[SeriesChunk]], weight: str | None = None
    ) -> Column:
        """Return the length of each row's series, given the result of :meth:`pieces`."""
        if series_chunks and not self.series:
            return F.lit(series_chunks[0][-1].end).cast("bigint")
        lengths = {
            chunk.id: chunks[-1].end for chunks in series_chunks for chunk in chunks
        }
        full_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.coalesce(
            lookup_by_index(lengths, "bigint", F.col(CHUNK)),
            F.expr(_size(weight)).over(full_window),
        )


def order_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    series_cols: Sequence[str] = (),
    n_rows: int | None = None,
) -> OrderedRows:
    """Order each series, or the whole table, by ``order_cols``, ascending with nulls last.

    ``order_cols`` must uniquely identify the rows of a series, so end it with a unique id as a tiebreaker. ``df`` is
    scanned more than once, reading only the key columns; materialise it first if it is expensive to compute.
    Passing an approximate ``n_rows`` saves one scan.
    """
    if not order_cols:
        raise ValueError("name at least one column to order by")
    n_rows = df.count() if n_rows is None else n_rows
    chunk_size = _choose_rows_per_chunk(
        df.sparkSession, n_rows, has_series=bool(series_cols)
    )
    chunked = (
        split_into_chunks(df, order_cols, series_cols, chunk_size)
        if n_rows > chunk_size
        else wrap_unchunked(df)
    )
    return OrderedRows(
        chunked.rows, tuple(order_cols), tuple(series_cols), chunked.series_of_piece
    )


def add_row_positions(
    df: DataFrame, order_cols: Sequence[str], series_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``pos`` and ``series_rows`` in the given order, with one shuffle."""
    return order_rows(df, order_cols, series_cols).numbered()


def lookup_by_index(values: Mapping[int, Any], data_type: str, index: Column) -> Column:
    """Look up a value by a small non-negative index, such as the chunk id; return null if there is no entry."""
    if not values:
        return F.lit(None).cast(data_type)
    return F.get(
        constant(
            [values.get(i) for i in range(max(values) + 1)], f"array<{data_type}>"
        ),
        index,
    )


def get_chunk_start_positions(
    series_chunks: Sequence[Sequence[SeriesChunk]],
) -> dict[int, int]:
    """Map each chunk id to the position of the chunk's first row."""
    return {chunk.id: chunk.start for chunks in series_chunks for chunk in chunks}


def lookup_chunk_offset(offsets: Mapping[int, int]) -> Column:
    """Look up the position offset of each row's chunk; return 0 for unchunked series."""
    return F.coalesce(lookup_by_index(offsets, "bigint", F.col(CHUNK)), F.lit(0))


def _size(weight: str | None) -> str:
    return "count(1)" if weight is None else f"sum({quoted(weight)})"


def _choose_rows_per_chunk(spark: SparkSession, n_rows: int, has_series: bool) -> int:
    """Choose the target chunk size.

    Many chunks per core balance the load across tasks. A series is only worth chunking if it could cause a straggler.
    """
    rows_per_core = math.ceil(n_rows / spark.sparkContext.defaultParallelism)
    min_rows = MIN_ROWS_TO_CHUNK if has_series else min(MIN_CHUNK_ROWS, rows_per_core)
    target_rows = max(min(rows_per_core // CHUNKS_PER_CORE, MAX_CHUNK_ROWS), min_rows)
    return max(
        get_size_setting(spark, "rowsPerPiece", target_rows),
        math.ceil(n_rows / MAX_CHUNK_BOUNDARIES),
        1,
    )
