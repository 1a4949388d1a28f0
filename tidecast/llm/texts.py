"""Utilities for processing Arrow text batches as flat NumPy arrays, sliced to limit per-task memory.

Values from multiple texts are stored in one array. ``bounds`` holds each text's start offset, followed by the total
number of values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. ``codes`` are indices into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    encoded = parts.values.filter(is_word).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_bounds(is_word)[parts.offsets.to_numpy()],
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and bounds of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and bounds; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets starting at 0."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def bounds_to_text_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the text that each value belongs to."""
    return np.arange(len(bounds) - 1).repeat(np.diff(bounds))


def sum_per_text(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each text's values independently of the other texts. A text with no values sums to 0."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    is_non_empty = np.diff(bounds) > 0
    sums[is_non_empty] = np.add.reduceat(values, bounds[:-1][is_non_empty], dtype=dtype)
    return sums


def ngram_hashes(
    tokens: np.ndarray, bounds: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """For n from 1 to ``order``, yield the hashes of the n-grams ending at each token.

    Each text is left-padded with start markers.
    """
    hashes = np.zeros(len(tokens), np.uint64)
    text_starts = bounds[:-1][np.diff(bounds) > 0]
    for n in range(order):
        hashes = np.roll(hashes, 1)
        hashes[text_starts] = n << 32
        hashes += tokens
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> 29
        yield hashes


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start row, slice)`` pairs of at most ``slice_bytes`` plus one text. Nulls become empty strings."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(ends // slice_bytes)) + 1, len(texts)]
    ):
        if stop > start:
            yield start, texts[start:stop].fill_null("")


def map_text_slices(
    func: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
    text: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF and return the results as a struct column."""
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def compute_batch(texts: pa.Array) -> pa.Array:
        parts = [
            pa.record_batch(dict(func(part)), arrow_schema)
            for _, part in iter_text_slices(texts, slice_bytes)
        ]
        return pa.chunked_array(
            [part.to_struct_array() for part in parts], pa.struct(arrow_schema)
        ).combine_chunks()

    return F.arrow_udf(compute_batch, struct_type)(F.make_valid_utf8(text))
