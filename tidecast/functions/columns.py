"""Helpers for safe column access, type checks, and treating NaN and infinity as missing values."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Characters replaced with underscores in column names.
NAME_SEPARATORS = " \n'"


def quoted(name: str) -> str:
    """Quote a column name for SQL so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this exact name."""
    return F.col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return the top-level columns with these exact names."""
    return [column(name) for name in names]


def constant(value: Any, data_type: str) -> Column:
    """Build a nested literal, such as a lookup array, that is sent to the JVM in one call and constant-folded."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def is_finite(name: str) -> Column:
    """Check whether a numeric column is finite. Supports Parquet predicate pushdown."""
    return column(name).between(-sys.float_info.max, sys.float_info.max)


def all_finite(names: Iterable[str]) -> Column:
    """Check whether all the given numeric columns are finite."""
    return all_of(is_finite(name) for name in names)


def all_not_null(names: Iterable[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return all_of(column(name).isNotNull() for name in names)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(and_, conditions, F.lit(True))


def number(name: str) -> Column:
    """Cast a numeric or boolean column to double, replacing NaN and infinity with null."""
    cast_sql = f"double({quoted(name)})"
    return F.expr(f"if(abs({cast_sql}) < double('Infinity'), {cast_sql}, null)")


def is_numeric(data_type: DataType) -> bool:
    """Return whether the type is an integer, decimal or floating-point type."""
    return isinstance(data_type, NumericType)


def is_measure(data_type: DataType) -> bool:
    """Return whether the type is numeric or boolean, so a model can use it without encoding."""
    return isinstance(data_type, (NumericType, BooleanType))


def is_text(data_type: DataType) -> bool:
    """Return whether the type is a string type."""
    return isinstance(data_type, StringType)


def is_temporal(data_type: DataType) -> bool:
    """Return whether the type is a date or a timestamp."""
    return isinstance(data_type, (DateType, TimestampType, TimestampNTZType))


def clean_name(name: str) -> str:
    """Replace spaces, newlines and apostrophes with underscores, then replace each ``__`` with ``_``."""
    return name.translate(dict.fromkeys(map(ord, NAME_SEPARATORS), "_")).replace(
        "__", "_"
    )


def clean_name_expr(name: Column) -> Column:
    """Apply the :func:`clean_name` rules to a column of names, such as the header fields of many files."""
    translated = F.translate(name, NAME_SEPARATORS, "_" * len(NAME_SEPARATORS))
    return F.replace(translated, F.lit("__"), F.lit("_"))
