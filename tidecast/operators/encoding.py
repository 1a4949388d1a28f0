"""Ordinal and one-hot encoding of categorical columns.

Strings are compared exactly and sorted by code point; case, whitespace and Unicode normalisation form all matter.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import column, is_numeric
from tidecast.operators.lookup import join_lookup
from tidecast.operators.order import POS, SERIES_ROWS, add_row_positions
from tidecast.sources.storage import materialise

NO_CODE = -1


def build_value_codes(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Build the value-to-code mapping for columns of any cardinality.

    Returns one row per ``column_name`` and non-null ``value`` (as a string). ``code`` is the zero-based rank, with
    numeric columns sorted numerically; ``n_rows`` is the value's frequency and ``n_values`` the column's cardinality.
    """
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            (column(name) if is_numeric(df.schema[name].dataType) else F.lit(0))
            .cast("double")
            .alias("size"),
            column(name).cast("string").alias("value"),
        )
        for name in col_names
    ]
    values_df = df.select(F.inline(F.array(*entries))).where("value IS NOT NULL")
    counts_df = materialise(
        values_df.groupBy("column_name", "size", "value").agg(
            F.count(F.lit(1)).alias("n_rows")
        )
    )
    return add_row_positions(counts_df, ["size", "value"], ["column_name"]).select(
        "column_name",
        "value",
        F.col(POS).alias("code"),
        "n_rows",
        F.col(SERIES_ROWS).alias("n_values"),
    )


def encode(df: DataFrame, codes_df: DataFrame, col_name: str, into: str) -> DataFrame:
    """Add a column's ordinal code from stored :func:`build_value_codes` output; nulls and unseen values get -1."""
    mapping_df = codes_df.where(F.col("column_name") == col_name).selectExpr(
        "value AS _value", "code AS _code"
    )
    joined_df = join_lookup(
        df.withColumn("_value", column(col_name).cast("string")), mapping_df, ["_value"]
    )
    return joined_df.withColumn(into, F.coalesce("_code", F.lit(NO_CODE))).drop(
        "_value", "_code"
    )


def decode(
    df: DataFrame, codes_df: DataFrame, col_name: str, code_col: str
) -> DataFrame:
    """Invert :func:`encode`, restoring the named column as strings from its codes."""
    mapping_df = codes_df.where(F.col("column_name") == col_name).selectExpr(
        "code AS _code", "value AS _value"
    )
    joined_df = join_lookup(
        df.withColumn("_code", column(code_col).cast("bigint")), mapping_df, ["_code"]
    )
    return joined_df.withColumn(col_name, F.col("_value")).drop("_value", "_code")


def build_flag_index(
    codes_df: DataFrame, col_names: Sequence[str]
) -> tuple[DataFrame, int]:
    """Index the one-hot flags consecutively across the columns, from stored :func:`build_value_codes` output.

    Returns the index table and the number of flags. In the table, ``code`` is the flag's index and ``flag_name``
    is ``<column>_<value>``.
    """
    cardinalities = dict(
        codes_df.where("code = 0").select("column_name", "n_values").collect()
    )
    *offsets, n_flags = accumulate(
        (cardinalities.get(name, 0) for name in col_names), initial=0
    )
    offset = F.map_from_arrays(F.lit(list(col_names)), F.lit(offsets))[
        F.col("column_name")
    ]
    index_df = codes_df.withColumns(
        {
            "code": F.col("code") + offset,
            "flag_name": _flag_name("column_name", "value"),
        }
    )
    return index_df.select("code", "flag_name", "column_name", "value"), n_flags


def add_sparse_flags(
    df: DataFrame, flags_df: DataFrame, col_names: Sequence[str]
) -> DataFrame:
    """Add ``set_flags`` and ``set_names``, the indices and names of each row's active one-hot flags.

    The cost per row depends on the number of categorical columns, not on the number of flags.
    """
    flag_cols = [f"_flag{i}" for i in range(len(col_names))]
    for name, flag_col in zip(col_names, flag_cols):
        df = encode(df, flags_df, name, flag_col)
    indices, labels = [], []
    for name, flag_col in zip(col_names, flag_cols):
        is_set = F.col(flag_col) != NO_CODE
        indices.append(F.when(is_set, F.col(flag_col).cast("int")))
        labels.append(F.when(is_set, _flag_name(F.lit(name), column(name))))
    new_cols = {
        "set_flags": F.array_compact(F.array(*indices)),
        "set_names": F.array_compact(F.array(*labels)),
    }
    return df.withColumns(new_cols).drop(*flag_cols)


def _flag_name(col_name: Column | str, value: Column | str) -> Column:
    return F.concat(col_name, F.lit("_"), value)
