"""Schema inference and merging for raw CSV records from files whose columns may differ."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import clean_name, clean_name_expr, constant
from tidecast.functions.csv_fields import field_value
from tidecast.functions.dates import looks_like_date
from tidecast.operators.lookup import join_lookup
from tidecast.operators.profile import INDEX_NAMES
from tidecast.operators.schema import require_distinct
from tidecast.runtime import collect_at_most
from tidecast.sources.csv_inspection import get_data_rows, infer_narrowest_type
from tidecast.sources.csv_records import extract_file_headers
from tidecast.sources.storage import materialise_as_parquet

MAX_COLUMNS = 10_000

_KEYS = ("record_id", "file_id")


class InferredTable(NamedTuple):
    """A DataFrame of ``record_id``, ``file_id`` and double or string columns, plus the names of its date columns."""

    rows: DataFrame
    date_columns: list[str]


def infer_table(records_df: DataFrame) -> InferredTable:
    """Align columns across files by cleaned name and infer each column's type from all of its values.

    Columns missing from a file are null; for duplicate names, the leftmost is used. Columns with a known index name
    are dropped. Numeric columns are cast to double; all others, including dates, remain strings. Unparseable records
    and files are skipped. Names that differ only in case raise an error, as they would be ambiguous in Spark.
    """
    headers_df = extract_file_headers(records_df)
    clean_headers_df = headers_df.select(
        "file_id", F.transform("names", clean_name_expr).alias("names")
    )
    name_rows = collect_at_most(
        clean_headers_df.select(F.explode("names")).distinct(),
        MAX_COLUMNS,
        "column names",
    )
    names = sorted({name for (name,) in name_rows} - set(map(clean_name, INDEX_NAMES)))
    require_distinct(map(str.lower, [*_KEYS, *names]), "column names")

    field_indices = F.transform(
        constant(names, "array<string>"),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    df = join_lookup(
        get_data_rows(records_df, headers_df),
        clean_headers_df.select("file_id", field_indices.alias("places")),
        ["file_id"],
    )
    values = F.transform("places", lambda index: field_value(F.get("fields", index)))
    aligned_df = materialise_as_parquet(df.select(*_KEYS, values.alias("cells")))

    value = F.col("value")
    column_types = aligned_df.select(
        F.posexplode("cells").alias("place", "value")
    ).groupBy("place")
    column_types = column_types.agg(
        infer_narrowest_type(value).alias("kind"),
        F.bool_or(looks_like_date(value)).alias("is_date"),
    ).collect()
    numeric_indices = {
        row.place for row in column_types if row.kind in ("integer", "float")
    }
    select_exprs = (
        f"double(cells[{i}])" if i in numeric_indices else f"cells[{i}]"
        for i in range(len(names))
    )
    date_cols = sorted(names[row.place] for row in column_types if row.is_date)
    return InferredTable(
        aligned_df.selectExpr(*_KEYS, *select_exprs).toDF(*_KEYS, *names), date_cols
    )
