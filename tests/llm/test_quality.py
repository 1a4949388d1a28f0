"""Test text statistics against a reference implementation and evaluate the quality model on held-out documents."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    split_on_whitespace,
    documents,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, frame
from tidecast.llm import jobs
from tidecast.llm.logistic import SparseRows, fit_calibration, fit_logistic, sigmoid
from tidecast.llm.quality import QualityModel, fit_quality_model, classify_quality
from tidecast.llm.quality_rules import compute_text_statistics
from tidecast.llm.texts import split_words
from tidecast.sources.tables import read_table

LABELS_SCHEMA = "doc_id long, quality int"
FRAGMENTS = ["a ", "a ", "b ", "\n", "é#", "\r", "\u00a0"]


def expected_statistics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def score_documents(docs, model):
    return docs.select(
        "doc_id", classify_quality("text", model).alias("verdict")
    ).select("doc_id", "verdict.*")


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=50).map("".join), min_size=1)
)
def test_text_statistics_match_reference(texts):
    actual = compute_text_statistics(array := pa.array(texts), split_words(array))
    assert list(zip(*(values.tolist() for values in actual.values()))) == [
        expected_statistics(text) for text in texts
    ]


def test_job_classifies_document_quality(spark, tiny_dir):
    actual = jobs.classify_document_quality(spark, tiny_dir).collect()
    expected = [
        (doc_id, *expected_statistics(text))
        for doc_id, text in read_table_rows(tiny_dir, "documents", "doc_id, text")
    ]
    assert_same_rows([row[:7] for row in actual], expected)
    assert all(
        row.kept == (not row.base_failed and row.probability >= 0.5) for row in actual
    )
    assert np.mean([row.kept for row in actual]) > 0.75


def test_saved_model_predicts_held_out_labels(spark, data_dir, tmp_path):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    fit_quality_model(docs, labels.where("doc_id % 2 = 0")).save(
        spark, path := str(tmp_path / "quality.json")
    )
    held_out_df = score_documents(docs, QualityModel.load(spark, path)).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    scored = held_out_df.where("NOT base_failed").toPandas()
    assert (
        scored.kept[scored.quality == 1].mean() > 0.99
        and scored.kept[scored.quality == 0].mean() < 0.1
    )
    assert np.mean((scored.probability - scored.quality) ** 2) < 0.02


def test_training_sample_is_bounded_and_independent_of_partitioning_and_duplicates(
    spark,
):
    # Every third text is deliberately corrupted.
    rows = [
        (n, generate_text(n, 40).replace(" ", " " if n % 3 else " ## "))
        for n in range(200)
    ]
    labels = frame(
        spark,
        [(n, int(n % 3 > 0)) for n in range(300)] * 2 + [(None, 0), (1, None)],
        LABELS_SCHEMA,
    )
    model_a, model_b = (
        fit_quality_model(documents(spark, rows * n, n), labels, sample_rows=60)
        for n in (1, 4)
    )
    assert model_a.weights.any() and np.array_equal(model_a.weights, model_b.weights)
    assert not fit_quality_model(
        documents(spark, rows), labels, sample_entries=500
    ).weights.any()


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_falls_back_to_rules_without_labels(spark, rows):
    docs = documents(spark, rows)
    actual = score_documents(
        docs, fit_quality_model(docs, frame(spark, [], LABELS_SCHEMA))
    ).collect()
    statistics = [(doc_id, *expected_statistics(text)) for doc_id, text in rows]
    assert_same_rows(actual, [(*row, not row[-1], 0.5) for row in statistics])


def test_logistic_regression_converges_and_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(20_000, 3))
    log_odds = matrix @ [1.0, -2.0, 0.0] + 0.5
    is_positive = rng.random(len(matrix)) < sigmoid(log_odds)
    rows = SparseRows(
        np.tile(np.arange(3), len(matrix)),
        matrix.ravel(),
        3 * np.arange(len(matrix) + 1),
        is_positive,
    )
    weights, intercept = fit_logistic([rows], 3, ridge=1.0)
    assert [*weights, intercept] == pytest.approx([1, -2, 0, 0.5], abs=0.08)
    assert fit_calibration(4 * log_odds + 2, is_positive) == pytest.approx(
        (0.25, -0.5), abs=0.05
    )
