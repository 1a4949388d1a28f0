"""Time ordering: date parsing, sorting, out-of-order detection, latest-version selection and positional joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import column, columns, is_text
from tidecast.functions.dates import combine_date_and_time, parse_mixed_timestamp
from tidecast.operators.order import (
    POS,
    SERIES_ROWS,
    OrderedRows,
    order_rows,
    add_row_positions,
)
from tidecast.operators.schema import require_columns
from tidecast.operators.windows import add_lag_columns


def parse_dates(
    rows: DataFrame, name: str, into: str, strict: bool = False
) -> DataFrame:
    """Parse a string column of mixed-format dates, and add a ``status`` of ``ok``, ``missing`` or ``bad``.

    With ``strict``, raise ``ValueError`` if any date cannot be parsed.
    """
    status = (
        F.when(column(into).isNotNull(), "ok")
        .when(F.col("status"), "bad")
        .otherwise("missing")
    )
    parsed_df = rows.withColumns(
        {into: parse_mixed_timestamp(column(name)), "status": column(name) != ""}
    )
    parsed_df = parsed_df.withColumn("status", status)
    if strict and (invalid_rows := parsed_df.where("status = 'bad'").take(1)):
        raise ValueError(
            f"column {name!r} holds unreadable dates, for example in {invalid_rows[0]}"
        )
    return parsed_df


def add_positions_by_date(
    rows: DataFrame,
    date: str | None,
    id_column: str,
    into: str,
    time: str | None = None,
) -> DataFrame:
    """Add the timestamp column ``into`` and a chronological ``pos``, with nulls last and ties broken by id.

    String dates must be ``yyyy-MM-dd``; ``time`` optionally names an ``HH:mm:ss`` column to combine with them.
    """
    if not date:
        raise ValueError("name the date column to sort by")
    require_columns(
        rows, [date, id_column, *([time] if time else [])], "columns to sort by"
    )
    timestamp = column(date)
    if is_text(rows.schema[date].dataType):
        timestamp = combine_date_and_time(
            timestamp, column(time) if time else F.lit(None)
        )
    return add_row_positions(rows.withColumn(into, timestamp), [into, id_column]).drop(
        SERIES_ROWS
    )


def time_order_report(
    rows: DataFrame, time: str, arrival_col: str, series_cols: Sequence[str] = ()
) -> DataFrame:
    """Per series, count timestamps that are null, or earlier than or equal to the previous one in arrival order."""
    flagged_df = rows.select(
        *columns([*series_cols, arrival_col, time]),
        column(time).isNull().alias("_undated"),
    )
    ordered = order_rows(flagged_df, [arrival_col], [*series_cols, "_undated"])
    lagged_df = add_lag_columns(
        ordered, 1, lambda lag: {"_previous": lag(column(time), 1)}
    )
    counts_df = lagged_df.groupBy(*columns(series_cols)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("_undated").alias("n_undated"),
        F.count_if(column(time) < F.col("_previous")).alias("n_backward"),
        F.count_if(column(time) == F.col("_previous")).alias("n_equal"),
    )
    return counts_df.withColumn(
        "is_ordered", F.expr("n_backward = 0 AND n_undated = 0")
    )


def get_latest_versions(
    rows: DataFrame, keys: Sequence[str], version: str, summed: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the highest ``version`` per key, totalling the ``summed`` columns across all versions."""

    def build_aggregate(name: str) -> Column:
        return (
            F.sum(column(name))
            if name in summed
            else F.max_by(column(name), column(version))
        ).alias(name)

    return rows.groupBy(*columns(keys)).agg(
        *(build_aggregate(name) for name in rows.columns if name not in keys)
    )


def zip_by_position(left: OrderedRows, right: OrderedRows) -> DataFrame:
    """Full outer join two ordered tables on ``pos``, padding the shorter one with nulls.

    The sort columns are dropped because ``pos`` replaces them.
    """
    if left.series or right.series:
        raise ValueError("only whole tables can be aligned by position")
    left_df, right_df = (
        side.numbered().drop(SERIES_ROWS, *side.by) for side in (left, right)
    )
    return left_df.join(right_df, POS, "full")
