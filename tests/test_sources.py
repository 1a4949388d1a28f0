"""Tests for CSV ingestion, Parquet copies and shared storage."""

from types import SimpleNamespace

import pytest

from tests.support import frame, collect_sorted
from tidecast.runtime import collect_at_most
from tidecast.sources.csv_records import load_dataset
from tidecast.sources.storage import (
    read_document,
    get_shared_folder,
    write_document,
    write_once,
)

SCHEMAS = {"scales": {"name": "string", "grams": "bigint"}}


def _make_records_df(spark, record_texts):
    rows = [
        (record_id, 1, "scales", text) for record_id, text in enumerate(record_texts)
    ]
    return frame(
        spark,
        rows,
        "record_id long, file_id long, dataset_key string, record_text string",
    )


def test_load_dataset_quarantines_bad_records_and_parses_only_once(spark, tmp_path):
    # The invalid records are synthetic test data.
    loaded_df = load_dataset(
        _make_records_df(spark, ["name,grams", "a,1", "", "b,x", '"c']),
        "scales",
        SCHEMAS,
        str(tmp_path),
    )
    assert collect_sorted(
        loaded_df, "record_id", "status", "grams", "record_text", "route"
    ) == [
        (1, "ok", 1, None, "loaded"),
        (3, "bad_value", None, "b,x", "quarantine"),
        (4, "malformed", None, '"c', "quarantine"),
    ]
    assert collect_sorted(
        load_dataset(_make_records_df(spark, []), "scales", SCHEMAS, str(tmp_path))
    ) == collect_sorted(loaded_df)
    with pytest.raises(ValueError, match="unknown data set"):
        load_dataset(_make_records_df(spark, []), "Scales", SCHEMAS, str(tmp_path))


def test_write_once_ignores_incomplete_writes(spark, tmp_path):
    def failing_write(path):
        write_document(spark, f"{path}/part.json", "half")
        raise OSError("executor lost")

    with pytest.raises(OSError):
        write_once(spark, f"{tmp_path}/copy", failing_write)
    output_dir = write_once(
        spark,
        f"{tmp_path}/copy",
        lambda path: write_document(spark, f"{path}/part.json", "whole"),
    )
    assert read_document(spark, f"{output_dir}/part.json") == "whole"
    assert write_once(spark, f"{tmp_path}/copy", failing_write) == output_dir


def test_documents_are_never_overwritten(spark, tmp_path):
    write_document(spark, f"{tmp_path}/a.json", {"수량": 1})
    with pytest.raises(FileExistsError):
        write_document(spark, f"{tmp_path}/a.json", {})
    assert read_document(spark, f"{tmp_path}/a.json") == {"수량": 1}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")
