"""Varint-encode sequences of non-negative integers (seven bits per byte) so that small values are cheap to shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidecast.llm.texts import to_binary_array, sizes_to_bounds, flatten_bytes


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each sequence as one binary cell. The high (continuation) bit is set on all but a value's last byte."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    encoded = np.empty((len(values), width), np.uint8)
    is_used = np.ones((len(values), width), bool)
    sizes = np.ones(len(values), np.uint8)
    for byte_index in range(width):
        has_more = values > 127
        encoded[:, byte_index] = values.astype(np.uint8) | (
            has_more.view(np.uint8) << 7
        )
        if byte_index + 1 < width:
            is_used[:, byte_index + 1], values = has_more, values >> 7
            sizes += has_more
    return to_binary_array(encoded[is_used], sizes_to_bounds(sizes)[bounds])


def unpack(cells: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary cells into a flat array of values and each cell's offsets."""
    encoded, byte_bounds = flatten_bytes(cells.combine_chunks())
    end_positions = np.flatnonzero(encoded < 128)
    values = encoded[end_positions].astype(np.int64)
    pending = np.flatnonzero(encoded[end_positions - 1] > 127)
    positions = end_positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | encoded[positions] & 127
        has_more = encoded[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
    return values, end_positions.searchsorted(byte_bounds)


def pack_ascending(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode ascending sequences, then :func:`pack` them."""
    deltas = np.diff(values, prepend=0)
    starts = bounds[:-1][np.diff(bounds) > 0]
    deltas[starts] = values[starts]
    return pack(deltas, bounds)


def unpack_ascending(cells: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_ascending`."""
    deltas, bounds = unpack(cells)
    prefix_sums = sizes_to_bounds(deltas)
    return prefix_sums[1:] - prefix_sums[bounds[:-1]].repeat(np.diff(bounds)), bounds
