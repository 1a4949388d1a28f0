"""Packing documents into fixed-length training sequences by minimum bin slack (Gupta and Ho, 1999).

Documents are split only when they exceed the sequence length. The plan is built from a histogram of chunk lengths,
which has at most ``capacity`` entries for any corpus. Each chunk is then assigned a position based on its rank among
chunks of the same length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.columns import constant, quoted
from tidecast.llm.texts import (
    to_binary_array,
    sizes_to_bounds,
    bounds_to_text_indices,
    iter_text_slices,
)
from tidecast.llm.token_ids import TextEncoder
from tidecast.operators.lookup import join_lookup
from tidecast.runtime import collect_at_most, create_small_dataframe
from tidecast.sources.storage import materialise_as_parquet

CAPACITY = 2048
ID_BYTES = 4

_SLICE_BYTES = 3 << 20
_TARGET_GROUPS = 2_000
_MAX_GROUP_SIZE = 20_000
_PLACEMENT_COLUMNS = ("sequence_id", "offset")


class PackingPattern(NamedTuple):
    """The chunk counts by length for one sequence, and the number of sequences that use this pattern."""

    pieces: Mapping[int, int]
    n_sequences: int


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    Each chunk has ``doc_id``, its ``start`` and ``length`` in tokens, the document's token count ``doc_tokens``, and
    its ``ids`` as little-endian uint32 values. An empty text yields only ``end_id``. Duplicate rows and rows with a
    null id are chunked like any other. Invalid UTF-8 bytes are treated as the replacement character.
    """
    encoder = TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    worker_state = docs.sparkSession.sparkContext.broadcast({})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_encoder = worker_state.value.setdefault("encoder", encoder)
        for batch in batches:
            for first_row, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                ids, bounds = worker_encoder.encode(texts)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
                n_tokens = np.diff(bounds) + 1
                chunk_bounds = sizes_to_bounds(-(-n_tokens // capacity))
                doc_indices = bounds_to_text_indices(chunk_bounds)
                start = (
                    np.arange(len(doc_indices)) - chunk_bounds[doc_indices]
                ) * capacity
                length = np.minimum(n_tokens[doc_indices] - start, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(first_row + doc_indices),
                        "start": start,
                        "length": length,
                        "ids": to_binary_array(ids, sizes_to_bounds(length) * ID_BYTES),
                        "doc_tokens": n_tokens[doc_indices],
                    }
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, ids binary, doc_tokens long",
    )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int = CAPACITY
) -> list[PackingPattern]:
    """Build a packing plan from a histogram of chunk lengths.

    Each pattern takes the longest remaining chunk and fills the remaining capacity as tightly as possible. It is
    repeated while enough chunks remain. That at least halves the count of one length and leaves it under ``capacity``,
    so there are at most about ``capacity * log2(capacity)`` patterns regardless of the number of chunks.
    """
    if not all(
        length is not None and 1 <= length <= capacity for length in length_counts
    ):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    remaining = {
        length: n for length, n in sorted(length_counts.items(), reverse=True) if n
    }
    plan = []
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, capacity - longest) + Counter([longest])
        remaining[longest] += 1
        plan.append(
            PackingPattern(
                pattern, min(remaining[length] // n for length, n in pattern.items())
            )
        )
        for length, n in pattern.items():
            remaining[length] -= n * plan[-1].n_sequences
            if not remaining[length]:
                del remaining[length]
    return plan


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of lengths with the largest sum within ``capacity``, preferring lengths listed first.

    Uses bitset dynamic programming: bit ``s`` of ``sums`` is set if the bundles processed so far can sum to ``s``.
    Chunks of equal length are added in bundles of 1, 2, 4, ... (binary splitting).
    """
    sums, mask, history = 1, (2 << capacity) - 1, []
    for length, n_left in length_counts.items():
        if length > capacity:
            continue
        n_left = min(n_left, capacity // length)
        bundle_size = 1
        while bundle_size := min(bundle_size, n_left):
            history.append((sums, length, bundle_size))
            sums = (sums | sums << length * bundle_size) & mask
            n_left = n_left - bundle_size
            bundle_size = 2 * bundle_size
        if sums >> capacity:
            break
    total, selected = sums.bit_length() - 1, Counter()
    for prev_sums, length, bundle_size in reversed(history):
        if not prev_sums >> total & 1:
            selected[length] += bundle_size
            total -= length * bundle_size
    return selected


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Add a zero-based ``sequence_id`` and the ``offset`` within that sequence to each chunk.

    Requires ``doc_id``, ``start`` and ``length``. Existing ``sequence_id`` and ``offset`` columns are replaced, and all
    others are passed through. Chunks of equal length are ordered by a salt hashed from their id and start, which makes
    the result independent of partitioning and avoids skew on frequent lengths.
    """
    passthrough_cols = [
        name for name in chunks.columns if name.lower() not in _PLACEMENT_COLUMNS
    ]
    materialised = materialise_as_parquet(chunks)
    counts = dict(
        collect_at_most(
            materialised.groupBy("length").count(), capacity, "piece lengths"
        )
    )
    slots = create_small_dataframe(
        chunks.sparkSession,
        _iter_slots(plan_sequences(counts, capacity)),
        "slot_length long, first_rank long, last_rank long, per_sequence long, first_sequence long, first_offset long",
    )

    group_size = min(sum(counts.values()) // _TARGET_GROUPS + 1, _MAX_GROUP_SIZE)
    n_salts = constant(
        [
            math.ceil(counts.get(length, 1) / group_size)
            for length in range(capacity + 1)
        ],
        "array<long>",
    )
    salt = F.pmod(F.xxhash64("doc_id", "start"), n_salts[F.col("length")])
    salted = materialised.select(
        F.struct("*").alias("piece"), F.col("length").cast("long"), salt.alias("salt")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    groups = materialise_as_parquet(
        salted.groupBy("length", "salt").count().withColumn("n_earlier", rank_offset)
    )

    rank_in_group = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("piece.doc_id", "piece.start")
    )
    ranked = join_lookup(salted, groups.drop("count"), ["length", "salt"])
    ranked = ranked.withColumn("rank", F.col("n_earlier") + rank_in_group - 1)
    join_cond = (F.col("length") == F.col("slot_length")) & F.col("rank").between(
        F.col("first_rank"), F.col("last_rank")
    )
    return ranked.join(F.broadcast(slots), join_cond).select(
        *(F.col(f"piece.{quoted(name)}") for name in passthrough_cols),
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def assemble_sequences(
    assigned_chunks: DataFrame, pad_id: int = 0, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, chunk start ``offsets`` and token ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two, which forms its own batch shape.
    """
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded = F.rpad(
        ids, capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    ids = F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )


def _iter_slots(plan: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a slot for each length in each pattern: its rank range, chunks per sequence, first sequence and offset."""
    n_assigned, first_sequence = Counter(), 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            yield length, n_assigned[length], n_assigned[
                length
            ] + n * n_sequences - 1, n, first_sequence, offset
            n_assigned[length] += n * n_sequences
            offset += n * length
        first_sequence += n_sequences
