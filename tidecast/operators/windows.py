"""Shifted targets and sliding history windows over ordered rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import column, columns
from tidecast.operators.order import (
    POS,
    SERIES_ROWS,
    OrderedRows,
    SeriesChunk,
    lookup_by_index,
    lookup_chunk_offset,
)
from tidecast.operators.pieces import IN_TAIL, CHUNK

Lag = Callable[[Column, int], Column]


def add_lag_columns(
    ordered: OrderedRows,
    steps: int,
    build_columns: Callable[[Lag], Mapping[str, Column]],
) -> DataFrame:
    """Add ``pos``, ``series_rows`` and columns derived from up to ``steps`` preceding rows of the series.

    ``build_columns`` receives ``lag(value, k)`` and returns the new columns. Each chunk's tail is replicated to
    the next chunk, so lags across chunk boundaries need only one scan and one shuffle.
    """
    if steps < 0:
        raise ValueError(f"cannot look back {steps} rows")
    series_chunks = ordered.pieces(F.count_if(IN_TAIL).alias("n_tail"))
    destinations, offsets = _plan_chunk_overlaps(series_chunks, steps)
    df = ordered.rows.withColumn("_copy", F.lit(0))
    window = ordered.window
    if series_chunks:
        destination_ids = lookup_by_index(
            destinations, "array<int>", F.expr(f"2 * {CHUNK} + int({IN_TAIL})")
        )
        df = ordered.rows.select(
            *columns(ordered.columns),
            F.posexplode_outer(destination_ids).alias("_copy", CHUNK),
        )
    new_columns = {
        **build_columns(lambda value, k: F.lag(value, k).over(window) if k else value),
        POS: F.row_number().over(window) - 1 + lookup_chunk_offset(offsets),
        SERIES_ROWS: ordered.series_rows(series_chunks),
    }
    return (
        df.withColumns(new_columns)
        .where("coalesce(_copy, 0) = 0")
        .drop("_copy", CHUNK, IN_TAIL)
    )


def _plan_chunk_overlaps(
    series_chunks: Sequence[Sequence[SeriesChunk]], steps: int
) -> tuple[dict[int, list[int]], dict[int, int]]:
    """Return the destination chunks of each segment, and each chunk's start offset including its overlap.

    A segment is a chunk's body (``2 * chunk.id``) or tail (``2 * chunk.id + 1``). Whole segments are replicated to
    a chunk until it has ``steps`` preceding rows; one tail is usually enough.
    """
    destinations, offsets = {}, {}
    for chunks in series_chunks:
        previous_segments: list[tuple[int, int]] = []
        for chunk in chunks:
            offsets[chunk.id] = chunk.start
            for segment_id, start in reversed(previous_segments):
                if chunk.start - offsets[chunk.id] >= steps:
                    break
                destinations[segment_id].append(chunk.id)
                offsets[chunk.id] = start
            previous_segments += [
                (2 * chunk.id, chunk.start),
                (2 * chunk.id + 1, chunk.end - chunk.measures.n_tail),
            ]
            destinations |= {
                segment_id: [chunk.id] for segment_id, _ in previous_segments[-2:]
            }
    return destinations, offsets


def build_history_windows(
    ordered: OrderedRows, value: Column, length: int, ahead: int = 0
) -> DataFrame:
    """Return one row per complete window, with its ``length`` values in the ``history`` column, oldest first.

    All other columns come from the target row, ``ahead`` rows after the end of the window. ``start_pos`` is the
    position of the window's first row. A series of n rows yields ``n - length - ahead + 1`` windows.
    """
    check_window(length, ahead)
    max_lag = length + ahead - 1

    def build_history(lag: Lag) -> dict[str, Column]:
        return {
            "history": F.array(
                *(lag(F.col("history"), max_lag - step) for step in range(length))
            )
        }

    df = add_lag_columns(
        ordered.with_rows(ordered.rows.withColumn("history", value)),
        max_lag,
        build_history,
    )
    return df.where(F.col(POS) >= max_lag).withColumn("start_pos", F.col(POS) - max_lag)


def check_window(length: int, ahead: int) -> None:
    """Validate that the window length is positive and the forecast horizon is non-negative."""
    if length < 1:
        raise ValueError(f"a window needs at least one row, not {length}")
    if ahead < 0:
        raise ValueError(f"cannot predict {ahead} rows ahead")


def flatten_history(length: int, width: int) -> list[Column]:
    """Flatten a ``history`` of ``length`` arrays of ``width`` features into the columns x0, x1, ..."""
    history = F.col("history")
    return [
        history[i // width][i % width].alias(f"x{i}") for i in range(length * width)
    ]


def add_lead_columns(
    ordered: OrderedRows,
    steps: int,
    build_columns: Callable[[Lag], Mapping[str, Column]],
    behind: int = 0,
) -> DataFrame:
    """Add columns derived from ``steps`` following and ``behind`` preceding rows, dropping incomplete windows.

    ``build_columns`` receives ``lead(value, k)`` for ``-behind <= k <= steps``; it may replace existing columns.
    ``pos`` and ``series_rows`` count only the remaining rows.
    """
    if steps < 0 or behind < 0:
        raise ValueError("steps and behind must not be negative")
    non_series_cols = [name for name in ordered.columns if name not in ordered.series]

    def build_leads_from_lags(lag: Lag) -> dict[str, Column]:
        shifted_columns = {name: lag(column(name), steps) for name in non_series_cols}
        return shifted_columns | dict(
            build_columns(lambda value, k: lag(value, steps - k))
        )

    max_lag = steps + behind
    df = add_lag_columns(ordered, max_lag, build_leads_from_lags).where(
        F.col(POS) >= max_lag
    )
    return df.withColumns(
        {POS: F.col(POS) - max_lag, SERIES_ROWS: F.col(SERIES_ROWS) - max_lag}
    )


def shift_target(ordered: OrderedRows, target: str, steps: int) -> DataFrame:
    """Replace the target with its value ``steps`` rows ahead, dropping the last ``steps`` rows of each series."""
    return add_lead_columns(
        ordered, steps, lambda lead: {target: lead(column(target), steps)}
    )
