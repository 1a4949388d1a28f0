"""SQL fragments shared by the DuckDB reference queries. They favour readability over performance."""

from __future__ import annotations

from collections.abc import Iterable


def finite_or_null_sql(name: str) -> str:
    """Build an expression that casts a column to double, replacing NaN and infinity with null."""
    return f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"


def finite_columns_sql(columns: Iterable[str]) -> str:
    """Build a select list that applies :func:`finite_or_null_sql` to each column, preserving its name."""
    return ", ".join(f"{finite_or_null_sql(name)} AS {name}" for name in columns)


def over(series: str = "", order_by: str = "", frame: str = "") -> str:
    """Build an ``OVER`` clause, partitioned by ``series`` if given."""
    return f"OVER ({series and 'PARTITION BY ' + series} {order_by and 'ORDER BY ' + order_by} {frame})"


def numbered(source: str, order_by: str, series: str = "") -> str:
    """Build a subquery that adds the zero-based row position ``pos`` and the row count ``n`` per series."""
    return f"(SELECT *, row_number() {over(series, order_by)} - 1 AS pos, count(*) {over(series)} AS n FROM {source})"


def split(
    source: str,
    order_by: str,
    series: str = "",
    train: float = 0.8,
    val: float = 0.1,
    each: bool = False,
) -> str:
    """Build a subquery that numbers the rows and adds a train/val/test ``split`` column.

    If ``each`` is true, the train and validation sizes are floored separately rather than cumulatively.
    """
    train_end = f"floor(n * {train}::DOUBLE)"
    val_end = (
        f"{train_end} + floor(n * {val}::DOUBLE)"
        if each
        else f"floor(n * ({train}::DOUBLE + {val}::DOUBLE))"
    )
    split_expr = f"CASE WHEN pos < {train_end} THEN 'train' WHEN pos < {val_end} THEN 'val' ELSE 'test' END"
    return (
        f"(SELECT *, {split_expr} AS split FROM {numbered(source, order_by, series)})"
    )


def interpolate_sql(
    source: str, columns: list[str], order_by: str, series: str = ""
) -> str:
    """Build a subquery that linearly interpolates missing values in ``columns`` by row position."""
    preceding_window = over(series, "pos", "ROWS UNBOUNDED PRECEDING")
    following_window = over(series, "pos DESC", "ROWS UNBOUNDED PRECEDING")
    fill_exprs = []
    for name in columns:
        prev_pos, next_pos = (
            f"last_value(if({name} IS NULL, NULL, pos) IGNORE NULLS) {window}"
            for window in (preceding_window, following_window)
        )
        prev_value, next_value = (
            f"last_value({name} IGNORE NULLS) {window}"
            for window in (preceding_window, following_window)
        )
        fill_exprs.append(
            f"coalesce({name}, {prev_value} + ({next_value} - {prev_value}) * (pos - {prev_pos}) / ({next_pos} - {prev_pos}), {prev_value}, {next_value}) AS {name}"
        )
    cleaned_sql = f"(SELECT * REPLACE ({finite_columns_sql(columns)}) FROM {source})"
    return f"(SELECT * EXCLUDE (pos, n) REPLACE ({', '.join(fill_exprs)}) FROM {numbered(cleaned_sql, order_by, series)})"


def with_iqr_bounds_sql(source: str, value_expr: str, series: str = "") -> str:
    """Build a subquery that adds the quartiles and IQR outlier bounds of ``value_expr``."""
    return f"""(
        SELECT *, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
        FROM (SELECT *, quantile_cont({value_expr}, 0.25) {over(series)} AS q1,
                        quantile_cont({value_expr}, 0.75) {over(series)} AS q3 FROM {source}))"""


def filter_outliers_sql(source: str, name: str, series: str = "") -> str:
    """Build a subquery that keeps rows where column ``name`` is within its IQR bounds."""
    bounds_sql = with_iqr_bounds_sql(source, finite_or_null_sql(name), series)
    return (
        f"(SELECT * FROM {bounds_sql} WHERE {name} BETWEEN lower_bound AND upper_bound)"
    )


def train_value_sql(name: str) -> str:
    """Build an expression that returns a column's finite value for training rows and null otherwise."""
    return f"CASE WHEN split = 'train' THEN {finite_or_null_sql(name)} END"


def standardise_sql(name: str, series: str = "") -> str:
    """Build an expression that standardises a column using its training mean and standard deviation."""
    train_value = train_value_sql(name)
    window = over(series)
    scale = f"if(min({train_value}) {window} = max({train_value}) {window}, 1, stddev_pop({train_value}) {window})"
    return f"({finite_or_null_sql(name)} - avg({train_value}) {window}) / {scale}"


def unpivot_sql(source: str, keys: str, columns: Iterable[str]) -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and ``value``. Non-finite values become null."""
    queries = (
        f"SELECT {keys}, '{name}' AS column_name, {finite_or_null_sql(name)} AS value FROM {source}"
        for name in columns
    )
    return f"({' UNION ALL '.join(queries)})"


def parse_date_sql(text_expr: str) -> str:
    """Build an expression that strictly parses a ``yyyy-MM-dd`` date, returning null for invalid input."""
    is_valid_format = f"regexp_full_match({text_expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text_expr} >= '0001'"
    return f"CASE WHEN {is_valid_format} THEN try_cast({text_expr} AS DATE) END"


TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_timestamp_sql(text_expr: str) -> str:
    """Build an expression that strictly parses a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for invalid input."""
    is_valid_format = f"regexp_full_match({text_expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {TIME_PATTERN}') AND {text_expr} >= '0001'"
    return f"CASE WHEN {is_valid_format} THEN try_cast({text_expr} AS TIMESTAMP) END"
