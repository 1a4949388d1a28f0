"""Test exact key phrase matching and fuzzy matching of licence notices along nearby alignment diagonals."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    normalised_words,
    generate_text,
    has_python_operator,
    read_table_rows,
)
from tests.support import assert_same_rows
from tidecast.llm import jobs
from tidecast.llm.licence_texts import LICENCE_NOTICES, Template
from tidecast.llm.licences import scan_licences

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def expected_base(doc_id, text):
    words = normalised_words(text)
    candidates = [
        (i, PHRASES.get(" ".join(words[i : i + n])))
        for n in (2, 3)
        for i in range(len(words) - n + 1)
    ]
    starts = [start for start, label in candidates if label]
    labels = ",".join(sorted({label for _, label in candidates if label}))
    return (
        doc_id,
        len(words),
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_job_matches_reference_without_python_operators(spark, data_dir):
    report_df = jobs.report_licences(spark, data_dir)
    assert not has_python_operator(report_df)
    text_by_id = dict(read_table_rows(data_dir, "documents", "doc_id, text"))
    actual = report_df.collect()
    assert_same_rows(
        [row[:6] for row in actual], [expected_base(*row) for row in text_by_id.items()]
    )
    for row in actual:
        labels = set(filter(None, row.labels.split(",")))
        assert labels >= set(filter(None, row.base_labels.split(","))) and (
            0 < row.score <= 1
        ) == bool(labels)
        assert ("mit" in labels) == ("MIT License" in text_by_id[row.doc_id])


@pytest.mark.parametrize("is_empty", [False, True])
def test_finds_all_phrase_occurrences_in_edge_case_documents(spark, tmp_path, is_empty):
    texts = [
        "CC_BY",
        "cc cc by by " + "cc-by " * 3000,
        "All\nRIGHTS reserved" * 2,
        "general public",
        "écc by",
        "x cc",
    ]
    rows = (
        []
        if is_empty
        else [
            *EDGE_CASE_DOCUMENTS,
            *enumerate(texts),
            (0, texts[0]),
            (None, "so General Public License"),
        ]
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = jobs.report_licences(spark, str(tmp_path)).select(BASE_COLUMNS).collect()
    assert_same_rows(actual, [expected_base(*row) for row in set(rows)])


def test_matches_edited_notices_but_not_scrambled_notices(spark):
    words = [f"w{n}" for n in range(40)]
    variants = {
        0: words,
        1: [*words[:10], "new", "new", *words[10:25], "new", *words[25:]],
        2: words[:12] + words[16:],
        3: [*words[:20], "other", *words[21:]],
        4: words * 2,
        5: words[:20],
        6: [word for start in range(36, -1, -4) for word in words[start : start + 4]],
        7: [*words[:20], *["far"] * 30, *words[20:]],
    }
    rows = [
        (n, " ".join([generate_text(n, 7), *variant, generate_text(n, 5)]))
        for n, variant in variants.items()
    ]
    actual = scan_licences(
        documents(spark, rows), [Template("own", " ".join(words))]
    ).collect()
    assert {
        row.doc_id: [(match.start, match.end, match.score) for match in row.matches]
        for row in actual
    } == {
        0: [(7, 47, 1.0)],
        1: [(7, 50, 40 / 43)],
        2: [(7, 43, 36 / 40)],
        3: [(7, 47, 39 / 40)],
        4: [(7, 47, 1.0), (47, 87, 1.0)],
        **dict.fromkeys((5, 6, 7), []),
    }


def test_detects_standard_notices_in_code_comments(spark):
    rows = [
        (n, "/* " + notice.text.upper().replace(", ", ",\n * "))
        for n, notice in enumerate(LICENCE_NOTICES)
    ]
    for row in scan_licences(documents(spark, rows), LICENCE_NOTICES).collect():
        assert [(match.label, match.score) for match in row.matches] == [
            (LICENCE_NOTICES[row.doc_id].label, 1.0)
        ]
