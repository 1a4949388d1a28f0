"""Test Stupid Backoff scores against a dictionary-based n-gram reference implementation."""

import math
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
from tests.support import assert_same_rows, collect_sorted
from tidecast.llm import jobs, varints
from tidecast.llm.language_model import (
    NgramCounts,
    count_ngrams,
    score_leave_one_out,
    score_documents,
)
from tidecast.llm.texts import sizes_to_bounds


def padded_words(text, order):
    return [None] * order + split_on_whitespace(
        "".join(char.lower()[0] for char in text or "")
    )


def ngrams(text, order):
    words = padded_words(text, order)
    counts = Counter(
        tuple(words[end - n : end])
        for end in range(order + 1, len(words) + 1)
        for n in range(order + 1)
    )
    return counts + Counter((None,) * n for n in range(1, order) if counts)


def expected_score(doc_id, text, order, counts, excluded_counts):
    def get_count(ngram):
        return counts[ngram] - excluded_counts[ngram]

    def score_ngram(ngram):
        if not ngram:
            return 1 / (get_count(()) + 1)
        return (
            get_count(ngram) / get_count(ngram[:-1])
            if get_count(ngram)
            else 0.4 * score_ngram(ngram[1:])
        )

    words = padded_words(text, order)
    doc_ngrams = [
        tuple(words[end - order : end]) for end in range(order + 1, len(words) + 1)
    ]
    log_score = float(sum(math.log10(score_ngram(ngram)) for ngram in doc_ngrams))
    n_unseen = [
        sum(not get_count(ngram[-n:]) for ngram in doc_ngrams) for n in (1, order)
    ]
    return (
        doc_id,
        len(doc_ngrams),
        *n_unseen,
        log_score,
        10 ** (-log_score / len(doc_ngrams)) if doc_ngrams else None,
    )


def count_corpus_ngrams(rows, order):
    counts = Counter()
    for _, text in rows:
        counts.update(ngrams(text, order))
    return counts


def expected_leave_one_out_scores(rows, order):
    counts = count_corpus_ngrams(rows, order)
    return [
        expected_score(doc_id, text, order, counts, ngrams(text, order))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(("order", "bits_per_hop"), [(1, 13), (3, 3), (5, 13)])
def test_leave_one_out_scores_match_reference(spark, configure, order, bits_per_hop):
    configure(ngramChunkBytes=3000, shardBitsPerHop=bits_per_hop)
    rows = EDGE_CASE_DOCUMENTS + [
        (n, generate_text(n % 50, 60, vocabulary=30)) for n in range(70)
    ]
    assert_same_rows(
        score_leave_one_out(documents(spark, rows), order).collect(),
        expected_leave_one_out_scores(rows, order),
    )


def test_job_matches_reference_and_uses_four_shuffles(spark, tiny_dir):
    expected = expected_leave_one_out_scores(
        read_table_rows(tiny_dir, "documents", "doc_id, text"), 3
    )
    scores = jobs.score_fluency(spark, tiny_dir)
    assert_same_rows(scores.collect(), expected)
    # Texts, n-grams, counts and lookup results are each shuffled once.
    assert (
        scores._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
        .count("- Exchange")
        == 4
    )


def test_saved_model_scores_larger_corpus(spark, configure, tmp_path):
    configure(shardBitsPerHop=3)
    corpus = [(n, generate_text(n, 200)) for n in range(20)]
    count_ngrams(documents(spark, corpus)).save(str(tmp_path / "model"))
    configure(ngramChunkBytes=2000)
    scores = score_documents(
        documents(spark, EDGE_CASE_DOCUMENTS + corpus),
        NgramCounts.load(spark, str(tmp_path / "model")),
    )
    counts = count_corpus_ngrams(corpus, 3)
    assert_same_rows(
        scores.collect(),
        [
            expected_score(*row, 3, counts, Counter())
            for row in EDGE_CASE_DOCUMENTS + corpus
        ],
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert score_leave_one_out(empty_df).collect() == []
    scores = score_documents(
        documents(spark, [(1, "two words")]), count_ngrams(empty_df)
    )
    assert collect_sorted(scores, "n_words", "n_unknown") == [(2, 2)]


@given(
    st.lists(st.lists(st.integers(0, 2**63 - 1), max_size=6).map(sorted), max_size=5)
)
def test_varint_encoding_round_trips(runs):
    values = np.array([value for run in runs for value in run], np.int64)
    bounds = sizes_to_bounds([len(run) for run in runs])
    for pack, unpack in [
        (varints.pack, varints.unpack),
        (varints.pack_ascending, varints.unpack_ascending),
    ]:
        decoded_values, decoded_bounds = unpack(
            pa.chunked_array([pack(values, bounds)])
        )
        assert (decoded_values.tolist(), decoded_bounds.tolist()) == (
            values.tolist(),
            bounds.tolist(),
        )
