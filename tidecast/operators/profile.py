"""Column profiling: missing values, date detection, variation and cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tidecast.functions.columns import (
    column,
    columns,
    is_measure,
    is_numeric,
    is_temporal,
    is_text,
    number,
)
from tidecast.functions.dates import looks_like_date
from tidecast.operators.order import POS, add_row_positions
from tidecast.operators.schema import get_columns_of_type, unpivot_numeric_columns

# Minimum fraction of non-missing values a column needs to be kept for regression.
MIN_FILL_RATIO = 0.7

# Column names that identify a row-number column, in order of preference.
INDEX_NAMES = ("index", "Unnamed: 0")

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


@dataclass(frozen=True)
class TableProfile:
    """Table statistics collected in a single scan, used to select the columns for a run."""

    n_rows: int
    n_filled: dict[str, int]
    date_columns: list[str]
    extras: list

    def is_dense(self, name: str) -> bool:
        """Return whether the column meets the minimum fill ratio for regression."""
        return self.n_filled[name] >= MIN_FILL_RATIO * self.n_rows

    def is_complete(self, name: str) -> bool:
        """Return whether the column has no missing values."""
        return self.n_filled[name] == self.n_rows


def profile_table(
    rows: DataFrame, detect_dates: bool = False, extras: Sequence[Column] = ()
) -> TableProfile:
    """Profile all columns in a single scan, along with any ``extras`` (aggregates that must share a type).

    With ``detect_dates``, a string column containing any date-like value is treated as a date column.
    """
    string_cols = get_columns_of_type(rows, is_text) if detect_dates else []
    n_rows, n_filled, date_like, extra_values = rows.agg(
        F.count(F.lit(1)),
        F.array(*map(_count_non_missing, rows.schema)),
        F.array(*(F.bool_or(looks_like_date(column(name))) for name in string_cols)),
        F.array(*extras),
    ).collect()[0]
    date_cols = [
        *get_columns_of_type(rows, is_temporal),
        *compress(string_cols, date_like),
    ]
    return TableProfile(
        n_rows, dict(zip(rows.columns, n_filled)), date_cols, extra_values
    )


def _count_non_missing(field: StructField) -> Column:
    return F.count(
        number(field.name) if is_numeric(field.dataType) else column(field.name)
    )


def unusable_columns(rows: DataFrame, id_column: str) -> dict[str, str]:
    """Map each column that cannot be used as a feature to its reason: ``date``, ``constant`` or ``row_number``.

    A numeric column is constant if it has fewer than two distinct finite values. At most one column is flagged as
    the row number: the first match in ``INDEX_NAMES``, else the leftmost that numbers the rows from 0 or 1 in id order.
    """
    numeric_cols = get_columns_of_type(rows, is_numeric, without=[id_column])
    min_max_aggs = [
        F.array(F.min(number(name)), F.max(number(name))) for name in numeric_cols
    ]
    profile = profile_table(rows, detect_dates=True, extras=min_max_aggs)
    ranges = dict(zip(numeric_cols, profile.extras))
    reasons = {name: "constant" for name, (low, high) in ranges.items() if low == high}
    reasons |= dict.fromkeys(profile.date_columns, "date")
    candidates = {
        name: low
        for name, (low, high) in ranges.items()
        if profile.is_complete(name)
        and low in (0, 1)
        and high - low == profile.n_rows - 1
    }
    index_cols = [
        name for name in INDEX_NAMES if name in rows.columns
    ] or _find_row_number_columns(rows, id_column, candidates)
    return reasons | dict.fromkeys(index_cols[:1], "row_number")


def _find_row_number_columns(
    rows: DataFrame, id_column: str, offsets: Mapping[str, float]
) -> list[str]:
    """Return the columns equal to the row position plus their offset. Skips the shuffle if there are no candidates."""
    if not offsets:
        return []
    numbered_df = add_row_positions(
        rows.select(column(id_column), F.array(*columns(offsets)).alias("_values")),
        [id_column],
    )
    checks = [
        F.bool_and(F.col("_values")[i] == F.col(POS) + offset)
        for i, offset in enumerate(offsets.values())
    ]
    return list(compress(offsets, numbered_df.agg(*checks).first()))


def missing_value_report(rows: DataFrame) -> DataFrame:
    """Report each column's non-missing count and whether regression and classification would keep it."""
    n_rows = F.count(F.lit(1))
    entries = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            _count_non_missing(field).alias("n_filled"),
            F.lit(is_measure(field.dataType)).alias("is_measure"),
        )
        for field in rows.schema
    ]
    counts_df = rows.agg(n_rows.alias("n_rows"), F.array(*entries).alias("entries"))
    return counts_df.select("n_rows", F.inline("entries")).select(
        "column_name",
        "n_rows",
        "n_filled",
        _meets_min_fill_ratio().alias("keep_regression"),
        F.expr("is_measure AND n_filled = n_rows").alias("keep_classification"),
    )


def _meets_min_fill_ratio() -> Column:
    return F.col("n_filled") >= F.col("n_rows") * MIN_FILL_RATIO


def compute_column_statistics(
    rows: DataFrame, series_cols: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Compute non-missing counts and scaler statistics per series and column. Supports streaming DataFrames."""
    stats_df = (
        unpivot_numeric_columns(rows, series_cols, names)
        .groupBy(*columns(series_cols), "column_name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("value").alias("n_filled"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("deviation"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return stats_df.select(
        *columns([*series_cols, "column_name", "n_rows", "n_filled"]),
        _meets_min_fill_ratio().alias("is_dense"),
        F.expr("if(min_value = max_value, min_value, mean_value)").alias("mean_value"),
        F.expr("if(min_value = max_value, 0D, deviation)").alias("deviation"),
        "min_value",
        "max_value",
    )


def variation_report(
    rows: DataFrame, series_cols: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Report the value count, sample standard deviation and whether the values vary, per series and column."""
    varies = F.coalesce(F.min("value") < F.max("value"), F.lit(False))
    stddev = F.when(varies, F.stddev_samp("value")).when(F.count("value") > 1, 0.0)
    return (
        unpivot_numeric_columns(rows, series_cols, names)
        .groupBy(*columns(series_cols), "column_name")
        .agg(
            F.count("value").alias("n_values"),
            stddev.alias("deviation"),
            varies.alias("varies"),
        )
    )


def one_hot_width_report(rows: DataFrame) -> DataFrame:
    """Report each string column's exact non-null count and a HyperLogLog estimate of its one-hot width."""
    entries = []
    for name in get_columns_of_type(rows, is_text):
        # Hash the values first: the sketch ignores empty strings, which are a valid category here.
        hashed = F.when(column(name).isNotNull(), F.xxhash64(column(name)))
        cardinality = F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS))
        entries.append(F.struct(F.lit(name), F.count(column(name)), cardinality))
    typed_entries = F.array(*entries).cast(
        "array<struct<column_name: string, n_filled: bigint, n_flags: bigint>>"
    )
    return rows.agg(typed_entries.alias("entries")).select(F.inline("entries"))
