"""Interpolation and history windows for streams whose micro-batches arrive in id order.

``applyInPandasWithState`` would send all of a skewed series' rows in a batch through one task and store an
unbounded open gap in a single state row. Instead, state is kept in a Parquet table, and each batch runs the
skew-safe batch operators. Output and state are committed atomically, so a restart neither loses nor
duplicates rows.

Rows that have arrived since the last call may be stored in any order. They are processed in id ranges of about
``spark.tidecast.rowsPerBatch`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import column, columns, number
from tidecast.operators.gaps import interpolate
from tidecast.operators.lookup import join_lookup
from tidecast.operators.order import POS, SERIES_ROWS, order_rows
from tidecast.operators.windows import Lag, check_window, add_lag_columns
from tidecast.runtime import get_size_setting
from tidecast.sources.storage import materialise
from tidecast.streaming.sinks import PART, BatchTable, process_available_data

ROWS_PER_BATCH = 1_000_000_000

_EMITTED = "emitted"
_WAITING = "waiting"
_CARRIED = "carried"

# Takes the table, its next batch id, the new rows and their approximate count; returns rows tagged with PART.
_Step = Callable[[BatchTable, int, DataFrame, int], DataFrame]


def interpolate_stream(
    stream_df: DataFrame,
    id_column: str,
    series_keys: Sequence[str],
    value_column: str,
    output_dir: str,
) -> DataFrame:
    """Interpolate missing values by row position within each series, emitting rows as soon as their gap closes.

    Returns all rows so far with a ``was_missing`` flag. Rows in an open gap are provisionally forward-filled.
    These pending rows are written once and reprocessed only by the batch with the next non-null value for their
    series. State is one row per series: its last non-null value (the anchor) and the earliest batch with pending rows.
    """
    df = stream_df.select(
        *columns([id_column, *series_keys]), number(value_column).alias(value_column)
    )
    df = df.withColumns(
        {
            "was_missing": column(value_column).isNull(),
            "_since": F.lit(None).cast("bigint"),
        }
    )
    row_id = column(id_column)
    was_missing = F.col("was_missing")
    observed_id = F.when(~was_missing, row_id)
    anchor_id = F.col("_anchor")
    prev_anchor_id = F.col("_old_anchor")
    has_new_anchor = ~anchor_id.eqNullSafe(prev_anchor_id)
    in_open_gap = anchor_id.isNull() | (row_id > anchor_id)

    def read_pending_rows(table: BatchTable, state_df: DataFrame) -> DataFrame:
        pending_since = state_df.agg(F.min("_since")).first()[0]
        return (
            table.read([])
            if pending_since is None
            else table.accumulated(_WAITING, pending_since)
        )

    def interpolate_batch(
        table: BatchTable, batch_id: int, batch_df: DataFrame, n_new_rows: int
    ) -> DataFrame:
        prev_state_df = table.current([_CARRIED])
        state_df = prev_state_df.withColumn("_is_old", F.lit(True)).unionByName(
            batch_df, allowMissingColumns=True
        )
        state_df = materialise(
            state_df.groupBy(*columns(series_keys)).agg(
                F.max(observed_id).alias("_anchor"),
                F.max_by(column(value_column), observed_id).alias(value_column),
                F.max(F.when(F.col("_is_old"), row_id)).alias("_old_anchor"),
                F.max(row_id).alias("_last"),
                F.max("_since").alias("_since"),
            )
        )
        anchors_df = state_df.select(*columns(series_keys), anchor_id, prev_anchor_id)
        ready_df = prev_state_df.unionByName(
            read_pending_rows(table, state_df.where(has_new_anchor))
        ).unionByName(batch_df)
        ready_df = join_lookup(
            ready_df, anchors_df.where(has_new_anchor), series_keys, "inner"
        )
        ready_df = ready_df.where(
            row_id.between(F.coalesce(prev_anchor_id, row_id), anchor_id)
        )
        interpolated_df = interpolate(
            order_rows(
                ready_df, [id_column], series_keys, None if batch_id else n_new_rows
            ),
            [value_column],
        ).rows

        gap_batch_id = F.when(~anchor_id.eqNullSafe(F.col("_last")), batch_id)
        pending_since = F.coalesce(
            F.when(~has_new_anchor, F.col("_since")), gap_batch_id
        )
        parts = {
            _EMITTED: interpolated_df.where(~row_id.eqNullSafe(prev_anchor_id)),
            _WAITING: join_lookup(
                batch_df.where(was_missing), anchors_df, series_keys
            ).where(in_open_gap),
            _CARRIED: state_df.withColumns(
                {
                    id_column: anchor_id,
                    "was_missing": F.lit(False),
                    "_since": pending_since,
                }
            ),
        }
        routed_dfs = (
            part_df.select(*columns(df.columns), F.lit(part).alias(PART))
            for part, part_df in parts.items()
        )
        return reduce(DataFrame.union, routed_dfs)

    table = _run_ordered_batches(df, id_column, interpolate_batch, output_dir)
    final_state_df = table.current([_CARRIED])
    last_values_df = final_state_df.select(
        *columns([*series_keys, value_column]), row_id.alias("_anchor")
    )
    pending_df = join_lookup(
        read_pending_rows(table, final_state_df).drop(value_column),
        last_values_df,
        series_keys,
    ).where(in_open_gap)
    return (
        table.accumulated(_EMITTED)
        .unionByName(pending_df.drop("_anchor"))
        .drop("_since")
    )


def window_stream(
    stream_df: DataFrame,
    id_column: str,
    series_keys: Sequence[str],
    value_column: str,
    window_size: int,
    output_dir: str,
) -> DataFrame:
    """Emit each row that has ``window_size`` preceding rows in its series, with ``pos`` and a ``history`` array.

    Returns all windows emitted so far. Only the last ``window_size`` rows of each series are kept as state.
    """
    check_window(window_size, 0)
    df = stream_df.select(*columns([id_column, *series_keys, value_column]))
    history_type = f"array<{df.schema[value_column].dataType.simpleString()}>"
    df = df.withColumns(
        {POS: F.lit(None).cast("bigint"), "history": F.lit(None).cast(history_type)}
    )

    def build_history(lag: Lag) -> dict:
        return {
            "history": F.array(
                *(
                    lag(column(value_column), offset)
                    for offset in range(window_size, 0, -1)
                )
            )
        }

    def build_batch_windows(
        table: BatchTable, batch_id: int, batch_df: DataFrame, n_new_rows: int
    ) -> DataFrame:
        state_df = table.current([_CARRIED])
        combined_df = (
            state_df.unionByName(batch_df)
            .withColumn("_is_new", F.col(POS).isNull())
            .drop(POS, "history")
        )
        n_rows = n_new_rows + (state_df.count() if batch_id else 0)
        windows_df = add_lag_columns(
            order_rows(combined_df, [id_column], series_keys, n_rows),
            window_size,
            build_history,
        )
        offsets_df = state_df.groupBy(*columns(series_keys)).agg(
            F.min(POS).alias("_start")
        )
        parts = F.array(
            F.when(F.col("_is_new") & (F.col(POS) >= window_size), _EMITTED),
            F.when(F.col(POS) >= F.col(SERIES_ROWS) - window_size, _CARRIED),
        )
        routed_df = join_lookup(windows_df, offsets_df, series_keys).withColumn(
            PART, F.explode(F.array_compact(parts))
        )
        return routed_df.withColumn(
            POS, F.col(POS) + F.coalesce("_start", F.lit(0))
        ).select(*columns(df.columns), PART)

    return _run_ordered_batches(
        df, id_column, build_batch_windows, output_dir
    ).accumulated(_EMITTED)


def _run_ordered_batches(
    stream_df: DataFrame, id_column: str, step_fn: _Step, output_dir: str
) -> BatchTable:
    """Apply ``step_fn`` to each id range in order. Out-of-order micro-batches fail rather than give wrong results."""
    table = BatchTable(
        stream_df.sparkSession,
        output_dir,
        stream_df.schema,
        appended=(_EMITTED, _WAITING),
    )
    row_id = column(id_column)
    rows_per_batch = get_size_setting(
        stream_df.sparkSession, "rowsPerBatch", ROWS_PER_BATCH
    )

    def process_micro_batch(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        first_batch_id = table.n_batches()
        last_micro_batch_id, high_water_mark = table.before(first_batch_id)["note"] or (
            None,
            None,
        )
        if last_micro_batch_id == micro_batch_id:
            micro_batch_df = micro_batch_df.where(row_id > high_water_mark)
        n_rows, min_id, max_id = micro_batch_df.agg(
            F.count(row_id), F.min(row_id), F.max(row_id)
        ).first()
        if not n_rows:
            return
        if high_water_mark is not None and min_id <= high_water_mark:
            raise ValueError(
                f"{id_column} {min_id} arrived after {high_water_mark}; deliveries must be in id order"
            )
        n_ranges = math.ceil(n_rows / rows_per_batch)
        quantiles = [i / n_ranges for i in range(1, n_ranges)]
        boundaries = (
            micro_batch_df.agg(F.percentile_approx(row_id, quantiles)).first()[0]
            if quantiles
            else []
        )
        for batch_id, end_id in enumerate(
            sorted({*boundaries, max_id}), first_batch_id
        ):
            batch_df = micro_batch_df.where(
                row_id <= end_id
                if high_water_mark is None
                else (row_id > high_water_mark) & (row_id <= end_id)
            )
            routed_df = step_fn(table, batch_id, batch_df, n_rows // n_ranges)
            table.commit(
                batch_id,
                routed_df,
                [_EMITTED, _WAITING, _CARRIED],
                note=(micro_batch_id, end_id),
            )
            high_water_mark = end_id

    process_available_data(
        stream_df.writeStream.foreachBatch(process_micro_batch), output_dir
    )
    return table
