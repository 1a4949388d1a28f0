"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Texts are read once and never shuffled. Documents with the same fingerprint are collapsed into one node before the
similarity search, so a group of exact duplicates costs no more than a single document.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.components import connected_components
from tidecast.llm.joins import broadcast_if_small
from tidecast.llm.pigeonring import link_fingerprints
from tidecast.llm.texts import map_text_slices
from tidecast.operators.lookup import join_lookup
from tidecast.sources.storage import materialise_as_parquet

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash fingerprint as a long. A bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and ASCII letters are lowercased. Words in a shingle are joined with spaces,
    and duplicate shingles count each time. A text with fewer than ``shingle_words`` words forms a single shingle.
    Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> dict[str, list[int]]:
        lowercased = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
        return {
            "fingerprint": [
                _fingerprint(b" ".join(text.split()), shingle_words)
                for text in lowercased
            ]
        }

    return map_text_slices(compute_fingerprints, "fingerprint long", text)[
        "fingerprint"
    ]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row, including duplicates.

    Fingerprints are linked if they differ in at most ``distance`` bits, and ``component_id`` is the smallest id in the
    connected component. Blank texts are linked like any others. Rows with a null id create no links and have a null
    ``component_id``.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialise_as_parquet(
        docs.select(F.col("doc_id").cast("long"), fingerprint)
    )
    nodes = fingerprints_df.where(F.col("doc_id").isNotNull()).groupBy("fingerprint")
    nodes = materialise_as_parquet(
        nodes.agg(F.min("doc_id").alias("node"), F.count("*").alias("n_rows"))
    )
    components = connected_components(link_fingerprints(nodes, distance))

    lookup = nodes.join(broadcast_if_small(components), "node", "left").where(
        "n_rows > 1 OR component IS NOT NULL"
    )
    lookup = materialise_as_parquet(
        lookup.select("fingerprint", F.coalesce("component", "node").alias("component"))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return join_lookup(fingerprints_df, lookup, ["fingerprint"]).select(
        "doc_id", "fingerprint", component.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group and all rows with a null id.

    Rows with the same id are treated as duplicates of one document, and at most one of them is kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, distance).where(
        F.col("doc_id").isNotNull()
    )
    keep_flags = groups.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
        F.count("*").alias("n_rows"),
    )
    affected_ids = materialise_as_parquet(
        keep_flags.where("NOT stays OR n_rows > 1").drop("n_rows")
    )
    unaffected_docs = docs.join(
        broadcast_if_small(affected_ids),
        docs["doc_id"] == affected_ids["doc_id"],
        "left_anti",
    )
    if (duplicate_ids := affected_ids.where("stays")).isEmpty():
        return unaffected_docs
    duplicate_docs = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_semi")
    deduplicated_docs = duplicate_docs.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), F.xxhash64("text")).alias("row")
    )
    return unaffected_docs.unionByName(deduplicated_docs.select("row.*"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit fingerprint of a text whose words are separated by single spaces."""
    if not text:
        return 0
    space_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
    ends = np.append(space_offsets[shingle_words - 1 :], len(text))
    starts = np.append(0, space_offsets + 1)
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(ends), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = [
            text[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8
        )
        bit_counts += (
            np.unpackbits(digests).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(ends)).tobytes(), signed=True
    )
