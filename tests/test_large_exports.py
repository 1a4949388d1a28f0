"""Tests that large exports compress well and decompress to the same CSV text as uncompressed exports."""

import gzip

import pytest

from tests.support import collect_sorted
from tidecast.jobs.preparing import prepare_wide_export
from tidecast.models.features import FeatureSet
from tidecast.plans.export import export_table
from tidecast.plans.preparation import PreparedDataset, PreparationConfig
from tidecast.sources.tables import read_table


def _parts(export_dir, pattern):
    return [part.read_bytes() for part in sorted((export_dir / "table").glob(pattern))]


def _compression_ratio(tmp_path):
    """Assert that the ``packed`` export decompresses to the ``plain`` export and return the compression ratio."""
    plain_parts = _parts(tmp_path / "plain", "*.csv")
    gzip_parts = _parts(tmp_path / "packed", "*.csv.gz")
    assert list(map(gzip.decompress, gzip_parts)) == plain_parts
    return sum(map(len, plain_parts)) / sum(map(len, gzip_parts))


def test_wide_one_hot_export_has_high_compression_ratio(
    spark, data_dir, tmp_path, configure
):
    prepare_wide_export(spark, data_dir, f"{tmp_path}/plain")
    configure(plainExportCells=500_000)
    prepare_wide_export(spark, data_dir, f"{tmp_path}/packed")
    assert _compression_ratio(tmp_path) > 30


def _export_plain_and_packed(spark, tmp_path, configure, split_expr):
    # Synthetic names and values containing characters that require CSV quoting.
    shops = ['a,"b"', "c\nd", " é ", "it's\\", *(f"s{n}" for n in range(700))]
    df = spark.range(600).selectExpr(
        "format_string('#%03d,', id) AS row_id",
        "id AS pos",
        f"{split_expr} AS split",
        "if(id % 7 = 0, null, id / 3) AS shop_s5x",
        "if(id = 5, null, int(pow(pmod(hash(id), 1000) / 1000, 2) * 705) - 1) AS shop",
        "int(id % 3) - 1 AS kind",
        "if(id = 9, null, timestamp_ntz'2021-03-04 05:06:07.5') AS seen",
        "id / 7 AS y",
    )
    prepared = PreparedDataset(
        df,
        PreparationConfig("y", date="seen"),
        FeatureSet(["shop_s5x"], {"shop": shops, "kind": ["", "k"]}),
    )
    export_table(prepared, f"{tmp_path}/plain")
    configure(plainExportCells=1_000)
    export_table(prepared, f"{tmp_path}/packed")


@pytest.mark.parametrize("split", ["if(id < 500, 'train', 'test')", "'test'"])
def test_compressed_export_preserves_special_characters_nulls_and_unset_flags(
    spark, tmp_path, configure, split
):
    _export_plain_and_packed(spark, tmp_path, configure, split)
    assert _compression_ratio(tmp_path) > 5


def test_wide_one_hot_export_compresses_better_than_default_gzip_level(
    spark, data_dir, tmp_path, configure
):
    configure(plainExportCells=500_000)
    prepare_wide_export(spark, data_dir, str(tmp_path))
    gzip_parts = _parts(tmp_path, "*.csv.gz")
    assert sum(map(len, gzip_parts)) < 0.96 * sum(
        len(gzip.compress(gzip.decompress(part), 6)) for part in gzip_parts
    )
