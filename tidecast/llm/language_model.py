"""Stupid-backoff scoring (Brants et al., 2007) using a hash-partitioned n-gram count table.

The logical plan is::

    ngrams  = the documents' n-grams, exploded and counted per chunk of documents
    counts  = ngrams grouped by hash shard and n-gram, summed
    joined  = ngrams left-joined to counts within each shard
    scores  = joined regrouped by chunk, backed off per word and summed per document

N-grams are shuffled in the block format of :mod:`tidecast.llm.sharded_counts`. Nothing is broadcast or collected. An
n-gram is keyed by its shard and 40 more hash bits, which limits collisions to about one lookup in a million at any
corpus size.

Text is split on ASCII whitespace and lowercased, and start markers precede each document. A word's score is its n-gram
count divided by its context count. If the n-gram is unseen, the score is ``backoff`` times the score with the context
shortened by one word. An out-of-vocabulary word has a unigram score of ``backoff / (total words + 1)``.
"""

from __future__ import annotations

import math
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.sharded_counts import (
    KEY_BITS,
    TABLE_SCHEMA,
    ShardedKeys,
    unpack_lookup_results,
    repartition_and_group,
    find_run_bounds,
)
from tidecast.llm.texts import (
    ngram_hashes,
    bounds_to_text_indices,
    map_text_slices,
    split_words,
    sum_per_text,
)
from tidecast.runtime import get_size_setting
from tidecast.sources.storage import read_document, write_document

ORDER = 3
BACKOFF = 0.4
CHUNK_BYTES = 6 << 20

_FEWEST_SHARD_BITS, _MOST_SHARD_BITS = 6, 23
_BYTES_PER_ROW = 32

# Reserved keys for the total word count and the non-empty document count, which are aggregated like n-gram counts.
_ALL_WORDS, _ALL_STARTS = 0, 1

_SCORE_SCHEMA = (
    "doc_id long, n_words long, n_unknown long, n_backed_off long, log10_score double"
)


class NgramCounts(NamedTuple):
    """Counts of all n-grams up to ``order``, stored as a table with one row for each of ``2 ** shard_bits`` shards."""

    table: DataFrame
    order: int
    shard_bits: int

    def save(self, path: str) -> None:
        """Write the counts and their metadata to a new directory."""
        self.table.write.parquet(f"{path}/counts")
        metadata = {"order": self.order, "shard_bits": self.shard_bits}
        write_document(self.table.sparkSession, f"{path}/ngrams.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NgramCounts:
        """Load counts written by :meth:`save`."""
        table = spark.read.schema(TABLE_SCHEMA).parquet(f"{path}/counts")
        return cls(table, **read_document(spark, f"{path}/ngrams.json"))


def count_ngrams(corpus: DataFrame, order: int = ORDER) -> NgramCounts:
    """Count the n-grams in all documents, including duplicate rows."""
    ngrams = _shard_ngrams(corpus, order)
    return NgramCounts(ngrams.keys.summed(), order, ngrams.shard_bits)


def score_documents(
    docs: DataFrame, counts: NgramCounts, backoff: float = BACKOFF
) -> DataFrame:
    """Score every row, including duplicates and rows with a null id, against the counts of another corpus.

    Returns ``doc_id``, ``n_words``, ``n_unknown`` (out-of-vocabulary words), ``n_backed_off`` (words whose
    highest-order n-gram is unseen), the summed ``log10_score``, and ``perplexity``. A text with no words scores 0 and
    has a null perplexity.
    """
    return _score_ngrams(
        _shard_ngrams(docs, counts.order, counts.shard_bits),
        counts.table,
        backoff,
        without_own=False,
    )


def score_leave_one_out(
    corpus: DataFrame, order: int = ORDER, backoff: float = BACKOFF
) -> DataFrame:
    """Score each row as in :func:`score_documents`, using the counts of all other rows in the same corpus.

    A document's own counts are subtracted, as otherwise none of its n-grams would be unseen. Duplicates of the
    document are separate rows and still contribute to the counts.
    """
    ngrams = _shard_ngrams(corpus, order)
    # Prune singleton n-grams: their leave-one-out count is zero for the only document that looks them up.
    return _score_ngrams(
        ngrams, ngrams.keys.summed(least_count=2), backoff, without_own=True
    )


class _ShardedNgrams(NamedTuple):
    chunks: GroupedData
    keys: ShardedKeys
    order: int
    shard_bits: int


def _shard_ngrams(
    docs: DataFrame, order: int, shard_bits: int | None = None
) -> _ShardedNgrams:
    """Group documents into chunks and shard their n-grams, by default into at least as many shards as chunks."""
    if order < 1:
        raise ValueError(f"the order must be positive: {order}")
    chunks, n_chunks = _chunk_documents(docs)
    shard_bits = shard_bits or max(math.ceil(math.log2(n_chunks)), _FEWEST_SHARD_BITS)

    def count_keys(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, bounds = _ngram_keys(chunk, order, shard_bits)
        keys, counts = _count_distinct_keys(keys)
        counts[[_ALL_WORDS, _ALL_STARTS]] = bounds[-1], np.count_nonzero(
            np.diff(bounds)
        )
        return keys, counts

    return _ShardedNgrams(
        chunks, ShardedKeys(chunks, n_chunks, count_keys, shard_bits), order, shard_bits
    )


def _chunk_documents(docs: DataFrame) -> tuple[GroupedData, int]:
    """Deal the documents into chunks of about ``spark.tidecast.ngramChunkBytes``, the same way after any retry.

    Texts travel deflated, as the shuffle's own codec finds little to save in prose.
    """

    def compress(texts: pa.Array) -> dict[str, list[bytes]]:
        return {
            "text": [
                zlib.compress(text, 4)
                for text in pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
            ]
        }

    spark = docs.sparkSession
    n_bytes = (
        docs.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _BYTES_PER_ROW)
        ).first()[0]
        or 0
    )
    n_chunks = math.ceil(
        n_bytes / get_size_setting(spark, "ngramChunkBytes", CHUNK_BYTES)
    )
    n_chunks = min(
        max(n_chunks, spark.sparkContext.defaultParallelism), 1 << _MOST_SHARD_BITS
    )
    chunk_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_chunks)).cast("int")
    compressed = map_text_slices(compress, "text binary", "text")["text"]
    texts = docs.select(
        F.col("doc_id").cast("long"),
        chunk_id.alias("source"),
        compressed.alias("deflated"),
    )
    return repartition_and_group(texts, n_chunks, "source"), n_chunks


def _ngram_keys(
    chunk: pa.Table, order: int, shard_bits: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the shard-prefixed keys of the n-grams ending at each word (one array per order) and document bounds."""
    words = split_words(
        pa.array(map(zlib.decompress, chunk["deflated"].to_pylist()), pa.large_string())
    )
    unused_bits = 64 - shard_bits - KEY_BITS
    hashes = ngram_hashes(words.hashes(), words.bounds, order)
    return [
        np.maximum((h >> unused_bits).view(np.int64), _ALL_STARTS + 1) for h in hashes
    ], words.bounds


def _count_distinct_keys(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's sorted distinct keys, reserved keys first, and their counts."""
    return np.unique(
        np.concatenate([[_ALL_WORDS, _ALL_STARTS], *keys]), return_counts=True
    )


def _score_ngrams(
    ngrams: _ShardedNgrams, count_table: DataFrame, backoff: float, without_own: bool
) -> DataFrame:
    chunks, sharded_keys, order, shard_bits = ngrams

    def score_chunk(chunk: pa.Table, lookup_results: pa.Table) -> pa.Table:
        keys, bounds = _ngram_keys(chunk, order, shard_bits)
        distinct_keys = _count_distinct_keys(keys)[0]
        totals = unpack_lookup_results(lookup_results)
        n_words = np.diff(bounds)
        doc_indices = bounds_to_text_indices(bounds)
        context_counts = np.maximum(totals[_ALL_WORDS] - without_own * n_words, 0)[
            doc_indices
        ]
        score = 1 / (context_counts + 1)
        unseen_counts = []
        for order_keys in keys:
            sort_indices = order_keys.argsort(kind="stable")
            sorted_keys = order_keys[sort_indices]
            counts = np.empty(len(sort_indices), np.int64)
            run_lengths = np.diff(
                find_run_bounds(sorted_keys, doc_indices[sort_indices])
            )
            held_out_counts = run_lengths.repeat(run_lengths) if without_own else 0
            counts[sort_indices] = np.maximum(
                totals[distinct_keys.searchsorted(sorted_keys)] - held_out_counts, 0
            )
            score = np.where(
                counts > 0,
                counts / np.maximum(context_counts, counts).clip(1),
                backoff * score,
            )
            unseen_counts.append(sum_per_text(counts == 0, bounds))
            context_counts = np.roll(counts, 1)
            context_counts[bounds[:-1][n_words > 0]] = totals[_ALL_STARTS] - without_own
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "n_words": n_words,
                "n_unknown": unseen_counts[0],
                "n_backed_off": unseen_counts[-1],
                "log10_score": sum_per_text(np.log10(score), bounds, float),
            }
        )

    scores = chunks.cogroup(sharded_keys.joined_to(count_table)).applyInArrow(
        score_chunk, _SCORE_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, F.try_divide(-F.col("log10_score"), "n_words"))
    )
