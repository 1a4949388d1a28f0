"""The table exported from raw CSV records matches a pandas reference implementation."""

import csv
import re

import numpy as np
import pandas as pd
import pytest

from tests.support import frame, collect_sorted
from tidecast.errors import InvalidInputError
from tidecast.functions.columns import clean_name
from tidecast.functions.csv_fields import NULL_TOKENS
from tidecast.functions.dates import DATE_LIKE_PATTERN
from tidecast.jobs.preparing import prepare_csv_export
from tidecast.sources.csv_datasets import infer_table

FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
NUMBER_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
TARGET = "NOx(GT)"


def _fields(text):
    return (
        next(csv.reader([text]))
        if text and re.fullmatch(f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*", text)
        else None
    )


def _read_air_table(input_dir):
    records = (
        pd.read_parquet(f"{input_dir}/csv_records.parquet")
        .query("dataset_key == 'air'")
        .sort_values("record_id")
    )
    rows = {}
    for _, file_records in records.groupby("file_id"):
        header, *lines = map(_fields, file_records["record_text"])
        for record_id, line in zip(file_records["record_id"][1:], lines):
            if header and line and len(line) <= len(header):
                rows[record_id] = dict(
                    reversed(list(zip(map(clean_name, header), line)))
                )
    table = pd.DataFrame(rows.values(), rows).drop(
        columns=["index", "Unnamed:_0"], errors="ignore"
    )
    return table.mask(table.isin(NULL_TOKENS))


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_export_matches_pandas_reference(spark, request, tmp_path, tables):
    table = _read_air_table(input_dir := request.getfixturevalue(tables))
    table = table.loc[
        :, (table.count() >= 0.7 * len(table)) | (table.columns == TARGET)
    ].copy()
    date_cols = [
        name
        for name, values in table.items()
        if values.dropna().str.match(DATE_LIKE_PATTERN).any()
    ]
    numeric_cols = [
        name
        for name, values in table.items()
        if values.dropna().str.fullmatch(NUMBER_PATTERN).all()
    ]
    table[numeric_cols] = (
        table[numeric_cols].astype(float).interpolate(limit_direction="both")
    )
    q1, q3 = table[TARGET].quantile([0.25, 0.75])
    table = table[
        table[TARGET].between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    ].dropna()
    table = pd.get_dummies(table.drop(columns=date_cols), dtype=float).sort_index(
        axis=1
    )
    train = table[: len(table) * 8 // 10]
    table = (table - train.mean()) / train.std(ddof=0).where(train.nunique() > 1, 1)

    actual = (
        prepare_csv_export(spark, input_dir, str(tmp_path))
        .toPandas()
        .sort_values("pos")
    )
    assert actual["record_id"].tolist() == table.index.tolist()
    assert np.allclose(np.stack(actual["features"]), table.drop(columns=TARGET))
    assert np.allclose(actual["target"], table[TARGET])
    assert set(table.columns) <= set(
        pd.read_csv(next((tmp_path / "table").glob("*.csv"))).columns
    )


def test_merges_columns_by_clean_name_and_infers_types_across_files(spark, tmp_path):
    files = {
        2: ["index,a b,when,a_b,n", "0,1,2021-1-1,9,5", "1,2", "1,2,3,4,5,6"],
        1: ["n,a'b", 'x,"3.5"'],
    }
    rows = [
        (10 * file + n, file, "air", text)
        for file, lines in files.items()
        for n, text in enumerate(lines)
    ]
    records = frame(
        spark,
        rows,
        "record_id long, file_id long, dataset_key string, record_text string",
    )
    table, date_cols = infer_table(records)
    assert table.columns == [
        "record_id",
        "file_id",
        "a_b",
        "n",
        "when",
    ] and date_cols == ["when"]
    assert collect_sorted(table) == [
        (11, 1, 3.5, "x", None),
        (21, 2, 1.0, "5", "2021-1-1"),
        (22, 2, 2.0, None, None),
    ]
    records.write.parquet(f"{tmp_path}/csv_records.parquet")
    with pytest.raises(InvalidInputError, match="not numeric"):
        prepare_csv_export(spark, str(tmp_path), target="n")
