"""Tests for behaviour shared by all text column operators: batching, invalid UTF-8 and streaming."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import SCHEMA, split_on_whitespace, generate_text
from tests.support import frame, collect_sorted
from tidecast.llm.quality import BUCKET_BITS, QualityModel, classify_quality
from tidecast.llm.secret_scan import compile_rules
from tidecast.llm.simhash import simhash
from tidecast.llm.texts import split_words, iter_text_slices
from tidecast.llm.token_counts import PieceAutomaton, count_tokens
from tidecast.streaming.sinks import append_to_table


def apply_all_checks(docs):
    model = QualityModel(
        np.random.default_rng(0).normal(size=1 << BUCKET_BITS).astype(np.float32), 0.0
    )
    check_columns = {
        "quality": classify_quality("text", model),
        "secrets": compile_rules().find("text"),
        "fingerprint": simhash("text"),
        "tokens": count_tokens("text", PieceAutomaton.build([b" ta", b"ne"])),
    }
    return docs.withColumns(check_columns).drop("text")


@given(st.lists(st.none() | st.text("a é\n", max_size=12)), st.integers(1, 30))
def test_slices_contain_every_word_exactly_once(texts, n_bytes):
    actual = []
    for first_row, text_slice in iter_text_slices(
        pa.array(texts, pa.string()), n_bytes
    ):
        vocabulary, codes, offsets = split_words(text_slice)
        assert first_row == len(actual)
        actual += [
            vocabulary.take(row_codes).to_pylist()
            for row_codes in np.split(codes, offsets[1:-1])
        ]
    assert actual == [split_on_whitespace(text) for text in texts]


def test_invalid_utf8_is_treated_as_replacement_character(spark):
    # The first text is deliberately invalid UTF-8.
    docs = spark.sql(
        "SELECT * FROM VALUES (1, string(x'61ff62')), (2, string(x'61efbfbd62')) AS docs(doc_id, text)"
    )
    invalid_row, replacement_row = collect_sorted(apply_all_checks(docs))
    assert invalid_row[1:] == replacement_row[1:]


def test_streaming_results_match_batch(spark, tmp_path):
    docs = frame(spark, [(n, generate_text(n, n)) for n in range(40)], SCHEMA)
    docs.write.parquet(f"{tmp_path}/in")
    stream_df = spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/in")
    output_df = append_to_table(apply_all_checks(stream_df), f"{tmp_path}/out")
    assert collect_sorted(output_df) == collect_sorted(
        apply_all_checks(docs.coalesce(1))
    )
