"""Test the secret scanner's combined automaton against individual regexes. All credentials here are fake."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, read_table_rows
from tests.support import assert_same_rows, collect_sorted
from tidecast.llm import jobs
from tidecast.llm.automaton import compile_patterns
from tidecast.llm.secret_scan import compile_rules

SCANNER = compile_rules()
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
GENERIC_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

# Synthetic fragments that combine into near misses, overlapping matches and very long matches.
FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "apikey",
    "\u017fecret",
    "=",
    ":",
    " ",
    '"',
    "'",
    "AKIA",
    "é",
    "😀",
    "\n",
]
FRAGMENTS += ["0123456789", "abcdef", "ABCDEFGH", "xyz", " " * 200, "7" * 300]


def generic_spans(text):
    matches = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(GENERIC_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in matches]


def expected_report(doc_id, text):
    spans = generic_spans(text)
    serialised_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    counts = [sum(span[0] == kind for span in spans) for kind, *_ in GENERIC_RULES]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialised_spans.encode()).hexdigest(),
        serialised_spans,
    )


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS + ["token="]), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_spans_match_individual_regexes(texts):
    actual = SCANNER.scan(pa.array(texts))
    assert [[span[:3] for span in spans] for spans in actual] == [
        generic_spans(text) for text in texts
    ]


@given(st.text("abcAB\n", min_size=1, max_size=40), st.integers(1, 8))
def test_automaton_accepts_at_every_match_end(text, n_repeats):
    patterns = [rb"a*b", rb"(?i:ab|ba){2,3}", rb"c[^c]*c", rb"a.?c+?"]
    content = (text * n_repeats).encode()[:160]
    automaton = compile_patterns(patterns)
    accept_masks = automaton.accepts[automaton.run(np.frombuffer(content, np.uint8))]
    for i, pattern in enumerate(patterns):
        expected = [
            bool(re.search(pattern + rb"\Z", content[:end]))
            for end in range(1, len(content) + 1)
        ]
        assert (accept_masks >> i & 1).astype(bool).tolist() == expected


def test_equivalent_states_are_merged():
    assert len(compile_patterns([rb"axyz|bxyz|cxyz"]).accepts) == 5


@pytest.mark.parametrize("pattern", [rb"^a", rb"a(?=b)", rb"(a)\1", rb"a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_detects_known_credential_formats():
    # Fake credentials for testing.
    samples = {
        "github": "ghp_" + "Z" * 36,
        "slack": "xoxb-" + "Z" * 20,
        "stripe": "sk_live_" + "Z" * 24,
        "jwt": ".".join(["eyJ" + "Z" * 12] * 3),
        "private_key": "-----BEGIN PRIVATE KEY-----\n" + "Z" * 64,
        "url_password": "db://admin:ZZZZZZZZ@host",
    }
    actual = SCANNER.scan(pa.array(samples.values()))
    assert [[span.kind for span in spans] for spans in actual] == [
        [kind] for kind in samples
    ]


def test_job_matches_reference(spark, data_dir):
    expected = [
        expected_report(*row)
        for row in read_table_rows(data_dir, "documents", "doc_id, text")
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.report_secrets(spark, data_dir).collect(), expected)


def test_reports_and_redacts_secrets_in_edge_case_documents(spark, tmp_path):
    # Fake credentials. In the second row, a match below the minimum length consumes the next assignment's key.
    leaks = [
        (1, f'é token = "{"ab" * 20}" and AKIA{"Z" * 16}.'),
        (2, "token=token: abcdefgh"),
    ]
    leaks.append((3, "secret:" + "z" * 90_000))
    docs = documents(spark, EDGE_CASE_DOCUMENTS + leaks)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [expected_report(*row) for row in EDGE_CASE_DOCUMENTS + leaks]
    assert_same_rows(jobs.report_secrets(spark, str(tmp_path)).collect(), expected)
    redacted = [
        (1, 'é token = "[REDACTED]" and [REDACTED].'),
        leaks[1],
        (3, "secret:[REDACTED]"),
    ]
    assert_same_rows(
        collect_sorted(docs.select("doc_id", SCANNER.redact("text"))),
        EDGE_CASE_DOCUMENTS + redacted,
    )
    assert documents(spark, []).select(SCANNER.find("text")).collect() == []
