"""Projections that depend on column names and types only."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType

from tidecast.errors import InvalidInputError
from tidecast.functions.columns import clean_name, columns, number

MAX_WIDE_AGG_COLUMNS = 24


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    """Raise ``InvalidInputError`` if any of the columns is missing. Matching is case-sensitive."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise InvalidInputError(
            f"{description} not found: {missing}; the table has {df.columns}"
        )


def require_distinct(names: Iterable[str], description: str) -> None:
    """Raise ``InvalidInputError`` if ``names`` contains duplicates."""
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise InvalidInputError(f"{description} collide: {duplicates}")


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, this raises if a column does not exist."""
    require_columns(df, names, "columns to drop")
    return df.select(*columns(name for name in df.columns if name not in names))


def normalise_column_names(df: DataFrame) -> DataFrame:
    """Normalise all column names, raising if the resulting names collide."""
    names = [clean_name(name) for name in df.columns]
    require_distinct(names, "cleaned column names")
    return df.toDF(*names)


def rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename the columns to c0, c1, ... because Spark's Arrow functions reject names with dots or backticks."""
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def get_columns_of_type(
    df: DataFrame, predicate: Callable[[DataType], bool], without: Iterable[str] = ()
) -> list[str]:
    """Return the names of the columns whose type satisfies ``predicate``, in schema order."""
    excluded = set(without)
    return [
        field.name
        for field in df.schema
        if predicate(field.dataType) and field.name not in excluded
    ]


def cast_to_finite_doubles(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Cast columns to double, replacing NaN and infinity with null."""
    return df.withColumns({name: number(name) for name in names})


def unpivot_numeric_columns(
    df: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Unpivot the named columns to long format: the keys, ``column_name`` and ``value`` (null if not finite)."""
    return cast_to_finite_doubles(df, names).unpivot(
        columns(keys), columns(names), "column_name", "value"
    )


def summarise_columns(
    df: DataFrame, names: Sequence[str], agg_fn: Callable[[str], Column]
) -> dict[str, Any]:
    """Apply the same aggregate to the finite values of each column in a single scan.

    Hundreds of aggregate expressions exceed Spark's codegen limits, so wide inputs are unpivoted first.
    """
    if len(names) > MAX_WIDE_AGG_COLUMNS:
        results = dict(
            unpivot_numeric_columns(df, [], names)
            .groupBy("column_name")
            .agg(agg_fn("value"))
            .collect()
        )
        if results:
            return {name: results[name] for name in names}
    return (
        dict(
            zip(
                names,
                cast_to_finite_doubles(df, names).agg(*map(agg_fn, names)).collect()[0],
            )
        )
        if names
        else {}
    )
