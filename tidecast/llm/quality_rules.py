"""Exact text statistics and the heuristic rules that reject a text regardless of its model score."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidecast.llm.texts import (
    Words,
    flatten_bytes,
    bounds_to_text_indices,
    sum_per_text,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


def compute_text_statistics(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the fields of ``STATISTICS_SCHEMA``; see :func:`tidecast.llm.quality.classify_quality`."""
    content, byte_bounds = flatten_bytes(texts)
    symbol_offsets = np.flatnonzero(
        np.isin(np.arange(256), list(SYMBOLS)).take(content)
    )
    n_words = np.diff(words.bounds)
    n_repeat_words = _count_repeated_words(words)
    return {
        "n_words": n_words,
        "word_chars": sum_per_text(
            pc.utf8_length(words.distinct).to_numpy()[words.codes], words.bounds
        ),
        "n_symbols": np.diff(symbol_offsets.searchsorted(byte_bounds)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeat_words,
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    keys = (
        bounds_to_text_indices(lines.offsets.to_numpy()) << 32
        | lines.values.dictionary_encode().indices.to_numpy()
    )
    keys = np.sort(keys[has_word])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram.

    N-grams are compared exactly, by text index and word codes, so hash collisions cannot affect the result.
    """
    text_idx = bounds_to_text_indices(words.bounds).astype(np.int32)
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(text_idx[last_offset:] == text_idx[:-last_offset])
    ngrams = np.column_stack(
        [
            text_idx[starts],
            *(words.codes[starts + offset] for offset in range(REPEAT_WINDOW)),
        ]
    )
    key_type = pa.binary(ngrams.itemsize * ngrams.shape[1])
    ngram_keys = pa.Array.from_buffers(
        key_type, len(ngrams), [None, pa.py_buffer(ngrams)]
    )
    ngram_codes = ngram_keys.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    is_covered = np.zeros(len(text_idx), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return sum_per_text(is_covered, words.bounds)
