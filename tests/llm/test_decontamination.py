"""Test benchmark decontamination against a brute-force n-gram search."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    normalised_words,
    generate_text,
    has_python_operator,
)
from tests.support import assert_matches_sql, assert_same_rows, frame, collect_sorted
from tidecast.llm import jobs
from tidecast.llm.decontamination import (
    cut_passages,
    drop_contaminated,
    find_contamination,
)
from tidecast.llm.jobs_sql import BENCHMARK_OVERLAP

PASSAGE = [f"q{n}" for n in range(20)]
ITEMS = [
    (2, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE[5:])),
    (3, "Two, words"),
    (3, "two words"),
    (4, "?!"),
    (5, None),
]
ITEMS += [(None, "again " * 14), (6, "ÄÖÜ")]
ROWS = EDGE_CASE_DOCUMENTS + [
    (1, "Intro: " + ", ".join(PASSAGE).upper() + "! The end."),
    (2, " ".join(PASSAGE[:12])),
    (3, " ".join([generate_text(3, 247), *PASSAGE[:13]])),
    (4, " ".join([generate_text(4, 248), *PASSAGE[:13]])),
    (5, "two words two words, äöü, two"),
    (5, "another text under the same id"),
    (None, "two words"),
]


def benchmark(spark, items):
    return frame(spark, items, "item_id long, text string")


def expected_report(doc_id, text, items):
    words = normalised_words(text)
    hits = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, normalised_words(text)) for item_id, text in items
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if item_words
        }
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + ngram_size]) in ngrams
        ):
            hits.update(range(start, start + ngram_size))
            matched_ids.add(item_id)
    spans = list(
        zip(
            sorted(i for i in hits if i - 1 not in hits),
            sorted(i + 1 for i in hits if i + 1 not in hits),
        )
    )
    return (
        doc_id,
        len(words),
        len(hits),
        spans,
        sorted(matched_ids - {None}),
        bool(hits) and 20 * len(hits) >= len(words),
    )


@pytest.mark.parametrize(
    ("items", "broadcast_bytes"),
    [(ITEMS, 1 << 20), (ITEMS, 64), (ITEMS[:2], 1 << 20), ([], 1 << 20)],
)
def test_find_contamination_matches_brute_force(
    spark, configure, items, broadcast_bytes
):
    configure(windowBroadcastBytes=broadcast_bytes)
    report_df = find_contamination(
        documents(spark, ROWS), benchmark(spark, items)
    ).drop("text_hash")
    assert_same_rows(
        report_df.collect(), [expected_report(*row, items) for row in set(ROWS)]
    )


def test_job_matches_reference_sql_without_python_operators(spark, data_dir):
    report_df = jobs.report_contamination(spark, data_dir)
    assert not has_python_operator(report_df)
    assert_matches_sql(report_df, data_dir, BENCHMARK_OVERLAP)


def test_drops_contaminated_documents(spark):
    docs = documents(spark, ROWS)
    clean_df = drop_contaminated(docs, benchmark(spark, ITEMS))
    expected = [row for row in ROWS if not expected_report(*row, ITEMS)[-1]]
    assert clean_df.columns == docs.columns and {3, 4} & {
        doc_id for doc_id, _ in expected
    } == {4}
    assert_same_rows(collect_sorted(clean_df, "doc_id", "text"), expected)


def test_cut_passages_removes_only_contaminated_spans(spark):
    rows = [(1, ROWS[len(EDGE_CASE_DOCUMENTS)][1]), (2, " two words; kept  TWO words")]
    rows += [(3, None), (4, " clean. "), (4, " clean. ")]
    docs = documents(spark, rows)
    clean_df = cut_passages(docs, benchmark(spark, ITEMS))
    assert clean_df.columns == docs.columns
    assert collect_sorted(clean_df, "doc_id", "text") == [
        (1, "Intro: The end."),
        (2, " kept  "),
        *rows[2:],
    ]


def test_handles_empty_input(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, ITEMS)).collect()
        == []
    )
