"""Tokenize text with a ``tokenizers`` file, encoding each distinct word only once when that yields the same ids."""

from __future__ import annotations

import json
import os
import re
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from tidecast.llm.texts import (
    to_binary_array,
    sizes_to_bounds,
    flatten_bytes,
    split_words,
    iter_text_slices,
)

CACHE_BYTES = 48 << 20

_ENCODE_BATCH_SIZE = 1 << 14

# Normalisers that process each whitespace-separated word independently.
_LOCAL_NORMALISERS = ("NFC", "NFD", "Lowercase", "StripAccents")
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

# Initial pre-tokenizers that drop whitespace and never merge across it.
_WORD_SPLITTERS = ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")
_WORD_PATTERN = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_PLAIN_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}

# Latin-1 letters, which are unchanged by NFC and each lowercase to a single character.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_LOWERCASE_LETTER = "[a-zß-öø-ÿ]"
_PUNCTUATION = f"[{re.escape(string.punctuation)}]"


class TextEncoder:
    """Encodes whole texts without special tokens, truncation or padding.

    If the tokenizer definition guarantees that no token spans whitespace, texts are encoded word by word. Only unseen
    words are then tokenized, and up to ``CACHE_BYTES`` of results are cached. If the tokenizer is also case-insensitive
    and ends a token after each run of letters, "Word", "word," and "word." share the cache entry for that run.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.by_word = _is_separable(config := json.loads(definition))
        self.by_letter_run = self.by_word and _marks_letter_runs(config)
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The lazily loaded tokenizer. Parallelism is off by default because Spark gives each task one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _run_tokenizer(self) -> Tokenizer:
        """A tokenizer with the same model that skips the steps that are no-ops for lowercase letter runs."""
        tokenizer = Tokenizer(self.tokenizer.model)
        tokenizer.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        return tokenizer

    @cached_property
    def _ends_run(self) -> np.ndarray:
        vocabulary = self.tokenizer.get_vocab()
        suffix = self.tokenizer.model.end_of_word_suffix
        end_of_word_ids = [
            token_id for token, token_id in vocabulary.items() if token.endswith(suffix)
        ]
        return np.isin(np.arange(max(vocabulary.values()) + 1), end_of_word_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets. ``texts`` must not contain nulls."""
        if not self.by_word:
            ids = self._encoded(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        distinct_words, word_indices, bounds = split_words(texts)
        encode_words = self._recalled_in_parts if self.by_letter_run else self._recalled
        ids = encode_words(distinct_words.cast(pa.string())).take(word_indices)
        pa.default_memory_pool().release_unused()
        return (
            ids.values.to_numpy(),
            sizes_to_bounds(ids.value_lengths().to_numpy())[bounds],
        )

    def _recalled_in_parts(self, words: pa.Array) -> pa.Array:
        """Look up letters and trailing punctuation separately. Other words stay whole, with an empty second part."""
        is_plain = pc.match_substring_regex(words, f"^{_LETTER}+{_PUNCTUATION}*$")
        stripped_words = pc.if_else(
            is_plain, pc.ascii_rtrim(words, string.punctuation), words
        )
        content, bounds = flatten_bytes(
            pc.if_else(is_plain, pc.utf8_lower(words), words)
        )
        part_bounds = bounds.repeat(2)[:-1]
        part_bounds[1::2] += pc.binary_length(stripped_words).to_numpy()
        parts = (
            to_binary_array(content, part_bounds).view(pa.string()).dictionary_encode()
        )
        ids = self._recalled(parts.dictionary).take(parts.indices)
        return pa.ListArray.from_arrays(ids.offsets[::2], ids.values)

    def _recalled(self, words: pa.Array) -> pa.Array:
        # Probe with the cached words so that the hash table is built on the smaller side.
        positions = pc.index_in(self.words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[positions] = np.arange(len(positions))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        is_run = self.by_letter_run & np.asarray(
            pc.match_substring_regex(words.take(misses), f"^{_LOWERCASE_LETTER}+$")
        )
        run_misses = misses[is_run]
        other_misses = misses[~is_run]
        misses = np.append(run_misses, other_misses)
        cache_indices[misses] = len(positions) + np.arange(len(misses))
        new_ids = self._encoded_runs(words.take(run_misses)), self._encoded(
            words.take(other_misses)
        )
        word_ids = pa.concat_arrays([self.word_ids, *new_ids])
        if self.words.nbytes + word_ids.nbytes <= CACHE_BYTES:
            self.words, self.word_ids = (
                pa.concat_arrays([self.words, words.take(misses)]),
                word_ids,
            )
        return word_ids.take(cache_indices[:-1])

    def _encoded(self, texts: pa.Array) -> pa.Array:
        chunks = []
        for _, batch in iter_text_slices(texts, _ENCODE_BATCH_SIZE):
            encodings = self.tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], self.word_ids.type)
            )
        return pa.chunked_array(chunks, self.word_ids.type).combine_chunks()

    def _encoded_runs(self, runs: pa.Array) -> pa.Array:
        """Encode each batch of lowercase letter runs as one text, then split the ids after each end-of-word token."""
        chunks = []
        for _, batch in iter_text_slices(runs, _ENCODE_BATCH_SIZE):
            (encoding,) = self._run_tokenizer.encode_batch_fast(
                [" ".join(batch.to_pylist())], add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.uint32)
            bounds = np.append(0, np.flatnonzero(self._ends_run[ids]) + 1)
            chunks.append(pa.ListArray.from_arrays(bounds.astype(np.int32), ids))
        return pa.chunked_array(chunks, self.word_ids.type).combine_chunks()


def _is_separable(config: dict) -> bool:
    normaliser = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    first_step = (pre_tokenizer.get("pretokenizers") or [pre_tokenizer])[0]
    return (
        all(
            step["type"] in _LOCAL_NORMALISERS or step == _COLLAPSE_WHITESPACE
            for step in normaliser.get("normalizers", [normaliser])
        )
        and (first_step.get("type") in _WORD_SPLITTERS or first_step == _WORD_PATTERN)
        and all(
            step["type"] != "Metaspace"
            for step in pre_tokenizer.get("pretokenizers", [])
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _marks_letter_runs(config: dict) -> bool:
    """Return whether Latin-1 letter runs are lowercased, encoded separately and always end in an end-of-word token."""
    normaliser = config["normalizer"] or {"normalizers": []}
    model = config["model"]
    step_types = {
        step["type"]
        for step in normaliser.get("normalizers", [normaliser])
        if step != _COLLAPSE_WHITESPACE
    }
    return (
        step_types - {"NFC"} == {"Lowercase"}
        and config["pre_tokenizer"].get("pretokenizers")
        == [_WORD_PATTERN, _PLAIN_BYTE_LEVEL]
        and bool(suffix := model.get("end_of_word_suffix"))
        and all(byte + suffix in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            re.fullmatch(f"{_LETTER}*{_PUNCTUATION}*", token["content"])
            for token in config["added_tokens"]
        )
    )
