"""Text quality filter: heuristic rules, then calibrated logistic regression over hashed word and character n-grams.

Features are the relative frequencies of word unigrams and bigrams and of character bigrams and trigrams, hashed into
buckets. Scoring therefore averages looked-up weights and does not need to build a feature vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.logistic import SparseRows, fit_calibration, fit_logistic, sigmoid
from tidecast.llm.quality_rules import STATISTICS_SCHEMA, compute_text_statistics
from tidecast.llm.texts import (
    Words,
    sizes_to_bounds,
    flatten_bytes,
    ngram_hashes,
    bounds_to_text_indices,
    map_text_slices,
    split_words,
    sum_per_text,
)
from tidecast.sources.storage import (
    read_document,
    materialise_as_parquet,
    write_document,
)

BUCKET_BITS = 18
KEEP_THRESHOLD = 0.5
SAMPLE_ROWS = 4_000
SAMPLE_ENTRIES = 8_000_000
FOLDS = 3
RIDGE = 1e-3

_REPEATED_WORD_BUCKET = 0


class QualityModel(NamedTuple):
    """Per-bucket weights and an intercept that give the calibrated log-odds that a text is good quality."""

    weights: np.ndarray
    intercept: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new document."""
        write_document(
            spark, path, {"weights": self.weights.tolist(), "intercept": self.intercept}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Read a saved model."""
        saved = read_document(spark, path)
        return cls(np.array(saved["weights"], np.float32), saved["intercept"])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_entries: int = SAMPLE_ENTRIES,
) -> QualityModel:
    """Train a quality model from ``labels``, which has columns ``doc_id`` and ``quality`` (1 is good, 0 is bad).

    Training data is sampled by id hash: at most ``sample_rows`` documents and ``sample_entries`` non-zero features in
    total. Documents that fail the heuristic rules are excluded, since they are rejected regardless of their score.
    One model is fitted per fold. Their weights are averaged and calibrated on the out-of-fold margins.

    Null ids and labels are ignored. Duplicate ids count once, with their lowest label. If any fold is missing a class,
    the result is an intercept-only model that predicts the smoothed fraction of good examples.
    """
    folds = _stratified_folds(
        _collect_labelled_sample(docs, labels, sample_rows, sample_entries)
    )
    is_good = np.concatenate([fold.targets for fold in folds])
    weights = np.zeros(1 << BUCKET_BITS)
    n_good = int(is_good.sum())
    n_bad = int((~is_good).sum())
    if min(n_good, n_bad) < FOLDS:
        return QualityModel(
            weights.astype(np.float32), math.log((n_good + 1) / (n_bad + 1))
        )

    margins, intercept = [], 0.0
    for i, held_out in enumerate(folds):
        fold_weights, fold_intercept = fit_logistic(
            folds[:i] + folds[i + 1 :], len(weights), RIDGE
        )
        margins.append(held_out.times(fold_weights) + fold_intercept)
        weights = weights + fold_weights / FOLDS
        intercept = intercept + fold_intercept / FOLDS
    slope, shift = fit_calibration(np.concatenate(margins), is_good)
    return QualityModel((slope * weights).astype(np.float32), slope * intercept + shift)


def classify_quality(
    text: Column | str, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> Column:
    """Return a struct column of text statistics and quality classification results.

    Words are split on ASCII whitespace, and null text has no words. The fields are:

    - ``n_words``, ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once;
    - ``base_failed``: there are fewer than ten words, or more than 20% of them are in repeated 5-grams;
    - ``probability``: the predicted probability that the text is good quality;
    - ``kept``: ``base_failed`` is false and ``probability`` is at least ``threshold``.
    """

    def classify_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        words = split_words(texts)
        margins = np.full(len(texts), model.intercept)
        for buckets, bounds in _ngram_buckets(texts, words):
            margins += sum_per_text(
                model.weights.take(buckets), bounds, float
            ) / np.diff(bounds).clip(1)
        stats = compute_text_statistics(texts, words)
        probability = sigmoid(margins)
        return {
            **stats,
            "probability": probability,
            "kept": ~stats["base_failed"] & (probability >= threshold),
        }

    return map_text_slices(
        classify_batch, f"{STATISTICS_SCHEMA}, kept boolean, probability double", text
    )


def _ngram_buckets(
    texts: pa.Array, words: Words
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the hash bucket of every occurrence and the per-text bounds."""

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - BUCKET_BITS)).view(np.int64)

    unigrams, bigrams = map(to_buckets, ngram_hashes(words.hashes(), words.bounds, 2))
    # Map all repeated-word bigrams to one bucket so that repetition is also detected for unseen words.
    text_idx = bounds_to_text_indices(words.bounds)
    bigrams[1:][
        (words.codes[1:] == words.codes[:-1]) & (text_idx[1:] == text_idx[:-1])
    ] = _REPEATED_WORD_BUCKET
    yield from ((unigrams, words.bounds), (bigrams, words.bounds))

    content, byte_bounds = flatten_bytes(texts)
    code_points = np.frombuffer(
        content.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    bounds = byte_bounds - np.flatnonzero(content >> 6 == 2).searchsorted(byte_bounds)
    for hashes in islice(ngram_hashes(code_points, bounds, 3), 1, None):
        yield to_buckets(hashes), bounds


def _extract_features(texts: pa.Array) -> dict[str, object]:
    words = split_words(texts)
    keys = []
    frequencies = []
    for buckets, bounds in _ngram_buckets(texts, words):
        text_idx = bounds_to_text_indices(bounds)
        keys.append(text_idx << BUCKET_BITS | buckets)
        frequencies.append(1 / np.diff(bounds)[text_idx])
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    bounds = unique_keys.searchsorted(np.arange(len(texts) + 1) << BUCKET_BITS).astype(
        np.int32
    )
    return {
        "base_failed": compute_text_statistics(texts, words)["base_failed"],
        "buckets": pa.ListArray.from_arrays(
            bounds, (unique_keys % (1 << BUCKET_BITS)).astype(np.int32)
        ),
        "shares": pa.ListArray.from_arrays(
            bounds, np.bincount(inverse, np.concatenate(frequencies)).astype(np.float32)
        ),
    }


def _collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_entries: int
) -> pa.Table:
    """Collect the training sample's labels and features. The ``draw`` order is independent of the storage layout."""
    labelled = (
        labels.where(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("is_good"))
    )
    labelled = labelled.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn(
        "draw", F.xxhash64("doc_id")
    )
    sample = docs.select("doc_id", "text").join(
        F.broadcast(labelled.orderBy("draw").limit(max_rows)), "doc_id"
    )
    sample = sample.groupBy("draw", "is_good").agg(F.max("text").alias("text"))
    features = map_text_slices(
        _extract_features,
        "base_failed boolean, buckets array<int>, shares array<float>",
        "text",
    )
    features_df = materialise_as_parquet(
        sample.select("draw", "is_good", features.alias("found")).select(
            "draw", "is_good", "found.*"
        )
    )
    features_df = features_df.where("NOT base_failed")
    sizes = (
        features_df.select("draw", F.size("buckets").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    if len(
        over_limit := sizes["draw"].to_numpy()[
            sizes["size"].to_numpy().cumsum() > max_entries
        ]
    ):
        features_df = features_df.where(F.col("draw") < int(over_limit[0]))
    return features_df.toArrow()


def _stratified_folds(sample: pa.Table) -> list[SparseRows]:
    is_good = sample["is_good"].to_numpy()
    order = np.lexsort([sample["draw"].to_numpy(), is_good])

    def build_fold(indices: np.ndarray) -> SparseRows:
        buckets, frequencies = (
            [sample[name][i].values.to_numpy() for i in indices]
            for name in ("buckets", "shares")
        )
        entries = np.concatenate([np.zeros(0, np.int32), *buckets]), np.concatenate(
            [np.zeros(0, np.float32), *frequencies]
        )
        return SparseRows(
            *entries,
            sizes_to_bounds([len(row_buckets) for row_buckets in buckets]),
            is_good[indices],
        )

    return [build_fold(order[i::FOLDS]) for i in range(FOLDS)]
