"""Detect and remove benchmark contamination using only built-in Spark functions.

A benchmark has ``item_id`` and ``text`` columns. Each item is split into n-grams of ``width`` normalised words; a
shorter, non-empty item forms a single n-gram. A document word *matches* if it lies within an occurrence of one of them.
Duplicate items count once. Items with a null ID still produce matches, but are omitted from ``item_ids``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import quoted
from tidecast.llm.joins import broadcast_if_small
from tidecast.llm.word_windows import (
    DOCUMENT_COLUMNS,
    find_windows,
    normalised_words,
    sliding_windows,
)
from tidecast.operators.lookup import join_lookup
from tidecast.sources.storage import materialise_as_parquet

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

# Matches the start of each word in text that has not been lowercased.
_WORD_START_PATTERN = r"(?<=[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])(?=[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    percent: float = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Report benchmark overlap per document in a single scan, deduplicating rows by ID and text.

    ``spans`` holds the maximal ranges of matched words (zero-based, end-exclusive), and ``n_hit`` is their total
    length. ``item_ids`` lists the matched items. ``contaminated`` is true if ``n_hit`` is positive and at least
    ``percent`` percent of ``n_words``. ``text_hash`` distinguishes rows with duplicate or null IDs.
    """
    windows = sliding_windows(
        benchmark.select("item_id", normalised_words("text").alias("words")), width
    )
    matches = find_windows(
        docs, windows.groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))
    )
    match_span = F.when(
        F.col("width").isNotNull(),
        F.struct("start", (F.col("start") + F.col("width")).alias("end")),
    )
    doc_matches = matches.groupBy(*DOCUMENT_COLUMNS).agg(
        F.collect_set(match_span).alias("extents"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    matched_positions = F.flatten(
        F.transform("extents", lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    doc_matches = doc_matches.withColumn(
        "hit", F.sort_array(F.array_distinct(matched_positions))
    )
    n_hit = F.size("hit").cast("long")
    return doc_matches.select(
        *DOCUMENT_COLUMNS,
        n_hit.alias("n_hit"),
        _consecutive_spans(F.col("hit")).alias("spans"),
        "item_ids",
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    percent: float = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return uncontaminated rows unchanged. Duplicate rows are either all kept or all dropped."""
    report = find_contamination(docs, benchmark, width, percent)
    flagged = broadcast_if_small(
        materialise_as_parquet(
            report.where("contaminated").select("text_hash", "doc_id")
        )
    )
    join_condition = docs["doc_id"].eqNullSafe(flagged["doc_id"]) & (
        F.xxhash64(docs["text"]) == flagged["text_hash"]
    )
    return docs.join(flagged, join_condition, "left_anti")


def cut_passages(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, preserving all rows and unmatched text."""
    report = find_contamination(docs, benchmark, width)
    passages = materialise_as_parquet(
        report.where("n_hit > 0").select("doc_id", "text_hash", "spans")
    )
    keyed_docs = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    joined = join_lookup(keyed_docs, passages, ["doc_id", "text_hash"])

    # Prepend a space so that part 0 is the text before the first word and part n + 1 starts with word n.
    parts = F.when(
        F.col("spans").isNotNull(),
        F.split(F.concat(F.lit(" "), "row.text"), _WORD_START_PATTERN),
    )
    starts = F.concat(F.array(F.lit(-1)), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.size("parts") - 1))
    clean_segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.array_join(F.slice("parts", start + 2, end - start), ""),
    )
    clean_text = F.coalesce(
        F.substr(F.array_join(clean_segments, ""), F.lit(2)), "row.text"
    )
    return joined.withColumn("parts", parts).select(
        *(
            (clean_text if name == "text" else F.col(f"row.{quoted(name)}")).alias(name)
            for name in docs.columns
        )
    )


def _consecutive_spans(positions: Column) -> Column:
    """Merge consecutive positions in a sorted array into half-open ``[start, end)`` spans."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )
