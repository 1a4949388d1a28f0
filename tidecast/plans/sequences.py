"""Prepare sequence data: sliding history windows over a long table, and independent per-series preprocessing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import (
    all_finite,
    all_not_null,
    column,
    columns,
    is_numeric,
)
from tidecast.models.features import FeatureSet
from tidecast.operators.gaps import interpolate
from tidecast.operators.order import POS, SERIES_ROWS, order_rows
from tidecast.operators.outliers import remove_outliers
from tidecast.operators.scaling import fit_series_scalers, scale_by_series
from tidecast.operators.schema import get_columns_of_type, drop_columns, require_columns
from tidecast.operators.splits import SPLIT, TRAIN, only, add_split_column
from tidecast.operators.windows import build_history_windows, shift_target
from tidecast.plans.preparation import PreparedDataset, PreparationConfig, encode_labels
from tidecast.sources.storage import materialise, store_table, materialise_as_parquet


def build_scaled_windows(
    prepared: PreparedDataset, length: int, series_cols: Sequence[str] = ()
) -> DataFrame:
    """Build sliding windows of ``length`` rows per series, with a scaled ``history`` and the last row's ``target``.

    Numeric targets are scaled and class targets stay label-encoded. A window belongs to the split of its first row.
    """
    scaler, config = prepared.scaler, prepared.recipe
    ordered = order_rows(prepared.rows, [config.id_column], series_cols)
    windows_df = build_history_windows(
        ordered, prepared.features.scaled_array(scaler, prepared.features.names), length
    )
    target = (
        scaler.scaled(config.target)
        if prepared.labels is None
        else column(config.target)
    )
    return windows_df.withColumns(
        {SPLIT: config.ratios.split_at(F.col("start_pos")), "target": target}
    )


def prepare_class_sequences(
    raw_df: DataFrame, config: PreparationConfig, series_cols: Sequence[str] = ()
) -> PreparedDataset:
    """Label-encode the target and split each series in id order, without balancing or shuffling.

    The features are the remaining numeric columns. Rows with a missing label or feature are dropped.
    """
    df = drop_columns(raw_df, config.drop)
    require_columns(
        df,
        required_cols := [*config.roles, *series_cols],
        "id, target, date or series column",
    )
    numeric_cols = get_columns_of_type(df, is_numeric, without=required_cols)
    df = df.where(all_finite(numeric_cols)).select(
        *columns([*required_cols, *numeric_cols])
    )
    df, class_sizes = encode_labels(df, config.target)
    numbered_df = order_rows(
        df.where(all_not_null([config.target])), [config.id_column], series_cols
    ).numbered()
    split_df = materialise_as_parquet(
        add_split_column(numbered_df, config.ratios).drop(POS, SERIES_ROWS)
    )
    return PreparedDataset(
        split_df, config, FeatureSet(numeric_cols), list(class_sizes)
    )


def prepare_each_series(
    raw_df: DataFrame,
    config: PreparationConfig,
    series_cols: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Interpolate, remove outliers, shift, split and standardise the numeric data of each series independently.

    Series are ordered by date. Rows with null dates and series with no train rows are dropped. Writes the
    prepared ``rows`` and per-series ``scalers`` to ``output_dir``, and returns the rows.
    """
    df = drop_columns(raw_df, config.drop)
    require_columns(
        df, [*config.roles, *series_cols], "id, target, date or series column"
    )
    order_cols = [*([config.date] if config.date else []), config.id_column]
    numeric_cols = get_columns_of_type(
        df, is_numeric, without=[*order_cols, *series_cols]
    )
    valid_df = df.where(all_not_null(order_cols)).select(
        *columns([*order_cols, *series_cols, *numeric_cols])
    )

    interpolated = interpolate(
        order_rows(valid_df, order_cols, series_cols), numeric_cols
    )
    filtered = interpolated.with_rows(
        remove_outliers(interpolated.rows, config.target, series_cols)
    ).where(all_not_null(numeric_cols))
    shifted_df = shift_target(filtered, config.target, config.fw_steps)
    split_df = materialise(
        add_split_column(shifted_df, config.ratios).drop(POS, SERIES_ROWS)
    )
    scalers_df = store_table(
        fit_series_scalers(only(split_df, TRAIN), series_cols, numeric_cols),
        f"{output_dir}/scalers",
    )
    return store_table(
        scale_by_series(split_df, scalers_df, series_cols, how="inner"),
        f"{output_dir}/rows",
    )
