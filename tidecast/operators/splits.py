"""Ordered train, validation and test splits."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import column, columns
from tidecast.operators.order import POS, SERIES_ROWS
from tidecast.operators.quantiles import Histogram, resolve_ranks

SPLIT = "split"
TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")

_Count = TypeVar("_Count", int, Column)


@dataclass(frozen=True)
class SplitRatios:
    """Fractions of rows assigned to train and validation; the remainder is test.

    By default, validation ends at ``floor(n * (train + val))``. With ``floor_each``, used for externally
    prepared tables, it contains ``floor(n * val)`` rows instead. Products are computed as IEEE doubles.
    """

    train: float = 0.8
    val: float = 0.1
    floor_each: bool = False

    def __post_init__(self) -> None:
        if not (self.train > 0 and self.val >= 0 and self.train + self.val <= 1):
            raise ValueError(
                f"impossible split ratios: train {self.train}, val {self.val}"
            )

    def ends(
        self, n_rows: _Count, floor: Callable[..., _Count] = math.floor
    ) -> tuple[_Count, _Count]:
        """Return the exclusive end positions of the train and validation splits."""
        train_end = floor(n_rows * self.train)
        if self.floor_each:
            return train_end, train_end + floor(n_rows * self.val)
        return train_end, floor(n_rows * (self.train + self.val))

    def series_ends(self) -> tuple[Column, Column]:
        """Return :meth:`ends` as column expressions for each numbered row's series."""
        return self.ends(F.col(SERIES_ROWS), F.floor)

    def split_at(self, position: Column) -> Column:
        """Return the split name for a position within the row's series."""
        train_end, val_end = self.series_ends()
        return _split_name(position < train_end, position < val_end)


ALL_TRAIN = SplitRatios(train=1.0, val=0.0)


def _split_name(in_train: Column, before_test: Column) -> Column:
    return F.when(in_train, TRAIN).when(before_test, VAL).otherwise(TEST)


def only(df: DataFrame, split: str) -> DataFrame:
    """Filter to the rows of the given split."""
    if split not in SPLITS:
        raise ValueError(f"unknown split {split!r}; choose from {SPLITS}")
    return df.where(F.col(SPLIT) == split)


def add_split_column(
    numbered_df: DataFrame, ratios: SplitRatios = SplitRatios()
) -> DataFrame:
    """Add a ``split`` column to numbered rows, splitting each series independently."""
    return numbered_df.withColumn(SPLIT, ratios.split_at(F.col(POS)))


def split_by_id(
    df: DataFrame, id_column: str, ratios: SplitRatios = SplitRatios()
) -> DataFrame:
    """Assign ``split`` in the order of a unique numeric id, without sorting or shuffling the rows.

    Only the two boundary ids are looked up; each row's id is then compared against them.
    """
    id_histogram = resolve_ranks(df, [id_column], ratios.ends)[id_column]
    conditions = [
        _is_in_first_n(id_column, id_histogram, end)
        for end in ratios.ends(id_histogram.n_values)
    ]
    return df.withColumn(SPLIT, _split_name(*conditions))


def split_history_and_new(
    df: DataFrame, id_column: str, history_ratio: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return the first ``floor(n * history_ratio)`` rows by unique numeric id, and the remaining rows."""
    split_df = split_by_id(df, id_column, SplitRatios(history_ratio, 0.0))
    return only(split_df, TRAIN).drop(SPLIT), only(split_df, TEST).drop(SPLIT)


def filter_first_n_by_id(df: DataFrame, id_column: str, n_rows: int) -> DataFrame:
    """Keep the rows with the ``n_rows`` lowest unique numeric ids, using a filter that allows predicate pushdown."""
    if n_rows < 0:
        raise ValueError(f"cannot keep {n_rows} rows")
    id_histogram = resolve_ranks(df, [id_column], lambda _: [n_rows])[id_column]
    return df.where(_is_in_first_n(id_column, id_histogram, n_rows))


def _is_in_first_n(id_column: str, id_histogram: Histogram, n_rows: int) -> Column:
    return (
        column(id_column) < id_histogram.value_at(n_rows)
        if n_rows < id_histogram.n_values
        else F.lit(True)
    )


def split_summary(df: DataFrame, id_column: str, time_col: str) -> DataFrame:
    """Return one row per non-empty split with its row count, start position, id range and time range."""
    stats_df = df.groupBy(SPLIT).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(column(id_column)).alias(f"first_{id_column}"),
        F.max(column(id_column)).alias(f"last_{id_column}"),
        F.min(column(time_col)).alias("earliest"),
        F.max(column(time_col)).alias("latest"),
    )
    sizes = [
        F.sum(F.when(F.col(SPLIT) == name, F.col("n_rows")).otherwise(0)).alias(name)
        for name in (TRAIN, VAL)
    ]
    summary_df = stats_df.agg(
        F.collect_list(F.struct("*")).alias("splits"), *sizes
    ).select(TRAIN, VAL, F.inline("splits"))
    first_pos = F.expr(
        f"CASE {SPLIT} WHEN '{TRAIN}' THEN 0 WHEN '{VAL}' THEN {TRAIN} ELSE {TRAIN} + {VAL} END"
    )
    return summary_df.select(
        SPLIT, "n_rows", first_pos.alias("first_pos"), *columns(stats_df.columns[2:])
    )


def split_with_train_in_val(
    numbered_df: DataFrame, ratios: SplitRatios = SplitRatios()
) -> DataFrame:
    """Split numbered rows so that ``val`` contains the train rows followed by the validation rows.

    Train rows appear twice, and ``pos`` restarts at 0 in ``test``.
    """
    base_split = ratios.split_at(F.col(POS))
    splits = F.when(base_split == TRAIN, F.array(F.lit(TRAIN), F.lit(VAL))).otherwise(
        F.array(base_split)
    )
    offset = F.when(F.col(SPLIT) == TEST, ratios.series_ends()[1]).otherwise(0)
    return numbered_df.withColumn(SPLIT, F.explode(splits)).withColumn(
        POS, F.col(POS) - offset
    )


def synthetic_day_number(ratios: SplitRatios = SplitRatios()) -> Column:
    """Assign one synthetic day per undated numbered row; each split starts on the previous split's last day."""
    train_end, val_end = ratios.series_ends()
    past_train = (train_end > 0) & (F.col(POS) >= train_end)
    past_val = (val_end > train_end) & (F.col(POS) >= val_end)
    return F.col(POS) - past_train.cast("int") - past_val.cast("int")
