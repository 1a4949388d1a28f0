"""Test that every token is packed exactly once and that sequences are as full as the chunk lengths allow."""

import json
import string
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, frame, collect_sorted
from tidecast.llm import jobs
from tidecast.llm.packing import (
    assemble_sequences,
    tokenize_into_chunks,
    solve_subset_sum,
    assign_chunks_to_sequences,
    plan_sequences,
)
from tidecast.llm.token_ids import TextEncoder

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\u00a0",
    "\u0301",
    "It's",
    "'S",
    "ΣΑΣ",
    "İ",
    "e",
    "E",
    "12",
    ".",
    ",",
    "!?",
    "😀",
    "\x1c",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "J\u030c",
    "'",
    "=\u0338",
    "Ü",
    "ß",
    "ẞ",
    "ÿ",
    "×",
    "</w>",
    "s",
]


def expected_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids[start:][:capacity]), ids[start:][
                :capacity
            ].tobytes(), len(ids)


def sequence_lengths(packed_rows):
    """Assert that sequence IDs and offsets are contiguous, and return the length of each sequence."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    for rows in sequences.values():
        assert [row.offset for row in rows] == [
            0,
            *accumulate(row.length for row in rows[:-1]),
        ]
    return [rows[-1].offset + rows[-1].length for rows in sequences.values()]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request, tokenizer_dir):
    encoder = TextEncoder(
        Path(tokenizer_dir, request.param).read_text(encoding="utf-8")
    )
    assert encoder.by_word == encoder.by_letter_run == request.param.startswith("word")
    return encoder


def assert_matches_full_text_encoding(encoder, texts):
    ids, bounds = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == expected


@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts):
    assert_matches_full_text_encoding(encoder, texts)


def test_latin_characters_before_punctuation_match_full_text_encoding(encoder):
    suffixes = ["", "'s", "...", *string.punctuation]
    texts = [
        " ".join(f"{chr(code)}a{chr(code)}{suffix}" for suffix in suffixes)
        for code in range(0x250)
    ]
    assert_matches_full_text_encoding(encoder, texts)


@pytest.mark.parametrize("change", ["cased", "decomposed", "added word"])
def test_letter_run_caching_is_disabled_for_incompatible_tokenizers(
    tokenizer_dir, change
):
    config = json.loads(
        Path(tokenizer_dir, "word_bpe_49k.json").read_text(encoding="utf-8")
    )
    config |= {
        "cased": {"normalizer": {"type": "NFC"}},
        "decomposed": {
            "normalizer": {
                "type": "Sequence",
                "normalizers": [{"type": "NFD"}, {"type": "Lowercase"}],
            }
        },
        "added word": {
            "added_tokens": [config["added_tokens"][0] | {"content": "ber!"}]
        },
    }[change]
    encoder = TextEncoder(json.dumps(config))
    assert encoder.by_word and not encoder.by_letter_run
    assert_matches_full_text_encoding(encoder, ["Über! über, ÜBER! Word word."])


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), max_size=4),
    st.integers(0, 90),
)
def test_subset_sum_minimises_unused_capacity(counts, capacity):
    sums = [
        np.dot(list(counts), quantities)
        for quantities in product(*(range(n + 1) for n in counts.values()))
    ]
    subset = solve_subset_sum(counts, capacity)
    assert subset <= Counter(counts) and sum(subset.elements()) == max(
        total for total in sums if total <= capacity
    )


def test_packing_plan_stays_small_for_billions_of_chunks():
    counts = {length: int(1e9 / (length + 100)) for length in range(1, 2049)}
    plan = plan_sequences(counts)
    packed_counts = Counter()
    for pattern, n_sequences in plan:
        assert sum(length * n for length, n in pattern.items()) <= 2048
        packed_counts.update({length: n * n_sequences for length, n in pattern.items()})
    assert packed_counts == counts and len(plan) < 5000
    assert sum(n for _, n in plan) * 2048 < 1.0001 * sum(
        length * n for length, n in counts.items()
    )


def test_job_packs_documents_with_high_utilisation(spark, data_dir, tokenizer_dir):
    packed = jobs.pack_documents(spark, data_dir).collect()
    chunks = expected_pieces(
        read_table_rows(data_dir, "documents", "doc_id, text"),
        f"{tokenizer_dir}/word_bpe_49k.json",
        2048,
    )
    assert_same_rows(
        [row[:5] for row in packed],
        [(*chunk[:3], zlib.crc32(chunk[3]), chunk[4]) for chunk in chunks],
    )
    lengths = sequence_lengths(packed)
    assert max(lengths) <= 2048 and sum(lengths) > 0.995 * 2048 * len(lengths)


def test_edge_case_documents_round_trip_through_packing(
    spark, configure, tokenizer_dir
):
    configure(broadcastBytes=0, hotKeyRows=3)
    rows = EDGE_CASE_DOCUMENTS + [(n, generate_text(0, 20)) for n in range(100)]
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    packed_df = assign_chunks_to_sequences(
        tokenize_into_chunks(documents(spark, rows), path, end_id=1, capacity=512),
        capacity=512,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=7, capacity=512).collect()
    }
    packed = packed_df.collect()
    token_slices = [
        sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length]
        for row in packed
    ]
    unpacked = [
        (*row[:3], ids, row.doc_tokens) for row, ids in zip(packed, token_slices)
    ]
    assert_same_rows(unpacked, expected_pieces(rows, path, 512))
    assert sorted(sequence_lengths(packed)) == sorted(
        row.n_tokens for row in sequences.values()
    )
    for row in sequences.values():
        n_padding = 0 if row.n_tokens.bit_count() == 1 else 512 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * n_padding


def test_invalid_utf8_is_tokenized_as_replacement_character(spark, tokenizer_dir):
    # The synthetic text deliberately contains invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, string(x'61ff62') AS text")
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    assert collect_sorted(tokenize_into_chunks(docs, path, end_id=1)) == list(
        expected_pieces([(1, "a\ufffdb")], path, 2048)
    )


def test_packing_is_independent_of_partitioning_and_extra_columns(spark):
    chunks = [(n, 0, n * n % 97 + 1, "kept", "kept", "old") for n in range(400)]
    schema = (
        "doc_id long, start long, length long, salt string, rank string, offset string"
    )
    rows_a, rows_b = (
        collect_sorted(
            assign_chunks_to_sequences(frame(spark, chunks, schema, n), capacity=128)
        )
        for n in (1, 7)
    )
    assert rows_a == rows_b and [row[:5] for row in rows_a] == [
        chunk[:5] for chunk in chunks
    ]
    assert assign_chunks_to_sequences(frame(spark, [], schema)).collect() == []
    with pytest.raises(ValueError, match="between 1 and 64"):
        plan_sequences({65: 1}, capacity=64)
