"""Helpers shared by the tests."""

import math
from pathlib import Path

import duckdb
import numpy as np

from tidecast.runtime import create_small_dataframe


def frame(spark, rows, schema, partitions=3):
    """Create a reversed, repartitioned DataFrame so tests cannot rely on the order of ``rows``."""
    return create_small_dataframe(spark, list(rows)[::-1], schema).repartition(
        partitions
    )


def collect_sorted(df, *columns):
    """Collect the given columns (all by default) of a small DataFrame as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame has the same columns and rows as the DuckDB query, ignoring row order."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert_same_rows(
        *(
            zip(*(column.to_pylist() for column in table.columns))
            for table in (actual, expected)
        )
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_exact_values_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for found, wanted in zip(actual, expected):
        assert _values_match(found, wanted), f"{found} != {wanted}"


def rmse(actual, predicted):
    """Return the root mean squared error."""
    return float(np.sqrt(np.mean(np.square(actual - predicted))))


def _sort_key(row):
    return [(value is None, 0 if value is None else value) for value in row]


def _exact_values_sort_key(row):
    return [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, (float, list))
    ], repr(row)


def _values_match(found, wanted):
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return type(found) is type(wanted) and found == wanted
