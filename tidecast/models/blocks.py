"""Serialise NumPy arrays into blocks: DataFrame rows that each hold several arrays.

Tree models scan their input a hundred times or more. Storing it as blocks of bin indices takes one or two bytes per
value and avoids row-by-row conversion to Python on every pass.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

BLOCK_SCHEMA = "arrays binary"

Arrays = Sequence[np.ndarray]


def packed(arrays: Iterable[np.ndarray], **keys: int) -> pa.RecordBatch:
    """Serialise the arrays into a single-row record batch, with any integer key columns first."""
    payload = pa.array(
        [pickle.dumps(list(arrays), pickle.HIGHEST_PROTOCOL)], pa.binary()
    )
    return pa.record_batch(
        {
            **{name: pa.array([int(key)], pa.int64()) for name, key in keys.items()},
            "arrays": payload,
        }
    )


def unpack_blocks(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[Arrays]:
    """Deserialise and yield each block's arrays. Blocks are only ever read by the application that wrote them."""
    for batch in batches:
        for block in batch["arrays"]:
            yield pickle.loads(block.as_buffer())


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[Arrays]:
    """Regroup a partition's Arrow batches into chunks of about ``batch_size`` rows, each as a list of columns."""
    buffer, n_buffered = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            buffer.append(batch.slice(start, batch_size))
            n_buffered += buffer[-1].num_rows
            if n_buffered >= batch_size:
                yield _as_columns(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield _as_columns(buffer)


def _as_columns(batches: Sequence[pa.RecordBatch]) -> Arrays:
    return [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
