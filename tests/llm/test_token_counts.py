"""Token counts from the automaton match greedy longest-match tokenization."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    split_on_whitespace,
    documents,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows
from tidecast.llm import jobs
from tidecast.llm.token_counts import PieceAutomaton, count_tokens, read_pieces


def greedy_count(word, pieces, max_piece_bytes=130):
    word, offset, n_pieces = b" " + word, 0, 0
    while offset < len(word):
        ends = range(min(offset + max_piece_bytes, len(word)), offset, -1)
        if (
            offset := next((end for end in ends if word[offset:end] in pieces), None)
        ) is None:
            return 0
        n_pieces += 1
    return n_pieces


def expected_counts(rows, pieces):
    for doc_id, text in rows:
        counts = [
            greedy_count(word.encode(), pieces) for word in split_on_whitespace(text)
        ]
        yield doc_id, len(counts), sum(max(count, 1) for count in counts), counts.count(
            0
        )


@given(
    st.sets(st.from_regex(r" ?[ab]{1,4}", fullmatch=True).map(str.encode), min_size=4),
    st.text("ab", min_size=1),
)
def test_automaton_matches_greedy_count_for_any_vocabulary(pieces, word):
    assert PieceAutomaton.build(pieces).count(word.encode()) == greedy_count(
        word.encode(), pieces
    )


def test_counts_match_wordpiece_tokenizer(tmp_path):
    pieces = [
        "[UNK]",
        "ta",
        "ne",
        "neta",
        "netamori",
        "mo",
        "r",
        "sé",
        "##ta",
        "##ne",
        "##i",
        "##mo",
        "##mor",
        "##sé",
    ]
    tokenizer = Tokenizer(
        models.WordPiece(
            {piece: n for n, piece in enumerate(pieces)}, unk_token="[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(path := str(tmp_path / "pieces.json"))
    automaton = PieceAutomaton.build(read_pieces(path))
    for word in set(generate_text(1, 5000, vocabulary=30_000).split()):
        tokens = tokenizer.encode(word).tokens
        assert automaton.count(word.encode()) == (
            0 if tokens == ["[UNK]"] else len(tokens)
        )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_unknown_words(spark, rows):
    pieces = {b" x", b"x", b"xxx", b" ta", b" ne", b"ta", b"ne", b"mo", b" again"}
    automaton = PieceAutomaton.build(pieces)
    counts_df = documents(spark, rows).select(
        "doc_id", count_tokens("text", automaton).alias("counts")
    )
    assert_same_rows(
        counts_df.select("doc_id", "counts.*").collect(), expected_counts(rows, pieces)
    )


def test_job_counts_tokens_in_stored_documents(spark, tiny_dir, tokenizer_dir):
    pieces = set(read_pieces(f"{tokenizer_dir}/{jobs.COUNTING_VOCABULARY}"))
    assert {b" the", "é".encode(), *(bytes([byte]) for byte in range(256))} <= pieces
    expected = expected_counts(
        read_table_rows(tiny_dir, "documents", "doc_id, text"), pieces
    )
    assert_same_rows(jobs.count_document_tokens(spark, tiny_dir).collect(), expected)


def test_rejects_vocabulary_with_end_of_word_markers(tokenizer_dir):
    with pytest.raises(ValueError, match="marks neither"):
        read_pieces(f"{tokenizer_dir}/word_bpe_49k.json")
