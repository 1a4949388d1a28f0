"""Feature column definitions and categorical encoding for a prepared table.

A categorical column represents a set of one-hot flags, but is stored as a single integer code. Models and scalers
work on the codes directly; they are only expanded into hundreds of flag columns when a table is exported.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.errors import InvalidInputError
from tidecast.functions.columns import column, columns, constant, quoted
from tidecast.operators.encoding import NO_CODE
from tidecast.operators.scaling import Scaler
from tidecast.operators.schema import require_distinct
from tidecast.runtime import collect_at_most, create_small_dataframe

MAX_FLAGS = 10_000

_MAX_LINEAR_SCAN_LENGTH = 32


class Flag(NamedTuple):
    """A one-hot feature that is 1 where ``column`` equals ``code``."""

    name: str
    column: str
    code: int


@dataclass(frozen=True)
class FeatureSet:
    """Numeric columns, and encoded categorical columns with their categories ordered by code."""

    numeric: Sequence[str] = ()
    coded: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        require_distinct(self.names, "feature names")

    @classmethod
    def fit(
        cls, df: DataFrame, numeric: Sequence[str], categorical: Sequence[str] = ()
    ) -> FeatureSet:
        """Create a one-hot flag for every category, however rare. Raise if there are more than ``MAX_FLAGS``."""
        if not categorical:
            return cls(tuple(numeric))
        categories_df = (
            df.unpivot([], columns(categorical), "name", "value")
            .where("value IS NOT NULL")
            .distinct()
        )
        rows = collect_at_most(
            categories_df,
            MAX_FLAGS,
            f"flags for {list(categorical)}; drop columns or use ordinal codes",
        )
        return cls(
            tuple(numeric),
            {
                name: sorted(row.value for row in rows if row.name == name)
                for name in categorical
            },
        )

    @property
    def columns(self) -> list[str]:
        """The names of the DataFrame columns that hold the features."""
        return [*self.numeric, *self.coded]

    @property
    def flags(self) -> list[Flag]:
        """All one-hot flags, named ``column_value``."""
        return [
            Flag(f"{name}_{value}", name, code)
            for name, values in self.coded.items()
            for code, value in enumerate(values)
        ]

    @property
    def names(self) -> list[str]:
        """The numeric feature names followed by the flag names."""
        return [*self.numeric, *(flag.name for flag in self.flags)]

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace categorical values with their codes. Null and unseen values map to ``NO_CODE`` and set no flag."""
        for name, values in self.coded.items():
            if len(values) <= _MAX_LINEAR_SCAN_LENGTH:
                code = (
                    F.array_position(constant(values, "array<string>"), column(name))
                    - 1
                )
            else:
                lookup_df = create_small_dataframe(
                    df.sparkSession, enumerate(values), "_code int, _value string"
                )
                df = df.join(
                    F.broadcast(lookup_df), column(name) == F.col("_value"), "left"
                )
                code = F.col("_code")
            df = df.withColumn(name, F.coalesce(code, F.lit(NO_CODE)).cast("int")).drop(
                "_code", "_value"
            )
        return df

    def narrowed(
        self, df: DataFrame, names: Iterable[str]
    ) -> tuple[FeatureSet, DataFrame]:
        """Select the named features, returning the subset and the encoded DataFrame remapped to match it."""
        requested = set(names)
        if unknown := requested - set(self.names):
            raise InvalidInputError(f"unknown features: {sorted(unknown)}")
        coded, recode_exprs = {}, {}
        for name, values in self.coded.items():
            if selected_values := [
                value for value in values if f"{name}_{value}" in requested
            ]:
                value_to_code = {
                    value: code for code, value in enumerate(selected_values)
                }
                code_lookup = constant(
                    [value_to_code.get(value) for value in values], "array<int>"
                )
                coded[name], recode_exprs[name] = selected_values, F.coalesce(
                    F.get(code_lookup, column(name)), F.lit(NO_CODE)
                )
        subset = FeatureSet(
            tuple(name for name in self.numeric if name in requested), coded
        )
        return subset, df.withColumns(recode_exprs).drop(
            *(set(self.columns) - set(subset.columns))
        )

    def scaled_sql(self, scaler: Scaler, flag_type: str = "double") -> dict[str, str]:
        """Return SQL for each scaled feature, sorted by name (code-point order). A flag is one of two constants."""
        expressions = {}
        for name in self.numeric:
            _, centre, scale = scaler.scales[name]
            expressions[name] = (
                f"({quoted(name)} - {_sql_literal(centre)}) / {_sql_literal(scale)}"
            )
        for flag in self.flags:
            _, centre, scale = scaler.scales[flag.name]
            on_value, off_value = (
                _sql_literal(scale and (value - centre) / scale, flag_type)
                for value in (1, 0)
            )
            expressions[flag.name] = (
                f"if({quoted(flag.column)} = {flag.code}, {on_value}, {off_value})"
            )
        return dict(sorted(expressions.items()))

    def scaled_array(
        self, scaler: Scaler, names: Sequence[str] | None = None
    ) -> Column:
        """Assemble the scaled features into an array column, by default sorted by name (code-point order)."""
        expressions = self.scaled_sql(scaler)
        return F.expr(
            f"array({', '.join(expressions[name] for name in names or expressions)})"
        ).cast("array<double>")


def _sql_literal(value: Any, data_type: str = "double") -> str:
    return f"{data_type}(null)" if value is None else f"{data_type}('{float(value)!r}')"
