"""Test that each pipeline stage feeds the next and that clean documents reach the final output."""

import zlib

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.llm.test_packing import sequence_lengths
from tests.support import frame, collect_sorted

CLEAN = [(n, generate_text(n, 150, vocabulary=50_000)) for n in range(40)]
PASSAGE = " ".join(f"q{n}" for n in range(30))


@pytest.fixture
def tables(spark, tmp_path):
    # The low-quality texts and the password are synthetic test data.
    low_quality = [
        (n, generate_text(n, 80).replace(" ", "$$$ ")) for n in range(100, 120)
    ]
    injected = [
        (200, CLEAN[0][1]),
        (201, CLEAN[1][1].replace("a", "A")),
        (202, f"{generate_text(202, 60)} {PASSAGE}"),
    ]
    injected += [
        (203, f"{generate_text(203, 60)} password=made-up-9"),
        (204, None),
        (205, "again " * 40),
        CLEAN[2],
    ]
    docs = documents(spark, CLEAN + low_quality + injected).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(n, 1) for n in range(20)] + [(n, 0) for n in range(100, 110)]
    frame(spark, labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    frame(spark, [(1, PASSAGE)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_injected_cases_are_handled_by_expected_stage(spark, tables):
    packed = corpus_pipeline.run(spark, tables, f"{tables}/out").collect()
    stage_dfs = [
        spark.read.parquet(f"{tables}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{tables}/documents.parquet").dtypes
        for df in stage_dfs
    )
    clean_ids = list(range(40))
    assert [
        [doc_id for (doc_id,) in collect_sorted(df, "doc_id")] for df in stage_dfs
    ] == [
        sorted([*clean_ids, 2, 200, 201, 202, 203]),
        [*clean_ids, 202, 203],
        [*clean_ids, 203],
        [*clean_ids, 203],
    ]
    expected = [*CLEAN, (203, f"{generate_text(203, 60)} password=[REDACTED]")]
    assert collect_sorted(stage_dfs[-1], "doc_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in expected
    ]
    assert (
        sorted(row.doc_id for row in packed) == [*clean_ids, 203]
        and max(sequence_lengths(packed)) <= 2048
    )
    assert all(
        (len(row.ids), zlib.crc32(row.ids)) == (4 * row.length, row.ids_crc32)
        for row in packed
    )


@pytest.mark.parametrize(
    ("stage", "n_odd_rows"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [4, 9, 12, 12, 12])),
)
def test_stage_handles_edge_cases_and_empty_input(spark, tables, stage, n_odd_rows):
    result_df = stage(spark, documents(spark, EDGE_CASE_DOCUMENTS), tables)
    assert (
        result_df.where("start = 0") if "ids_crc32" in result_df.columns else result_df
    ).count() == n_odd_rows
    empty_df = stage(spark, documents(spark, []), tables)
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
