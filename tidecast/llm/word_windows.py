"""Match a table of word windows (n-grams) against documents, using only built-in Spark functions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.runtime import get_size_setting

# All ASCII characters except digits and lowercase letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")

WINDOW_BROADCAST_BYTES = 256 << 20

_MAX_PREFIX_WORDS = 4
_BYTES_PER_SLOT = 32


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalised_words(text: Column | str) -> Column:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters. Null yields an empty array."""
    return F.array_remove(
        F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), ""
    )


def sliding_windows(df: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into ``window`` and ``offset`` rows. A non-empty array shorter than ``width`` is one window."""
    offsets = F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    exploded = df.where(F.size("words") > 0).withColumn("offset", F.explode(offsets))
    return exploded.withColumn(
        "window", F.slice("words", F.col("offset") + 1, width)
    ).drop("words")


def find_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Find every occurrence of each ``window`` in the documents. ``windows`` must be deduplicated by ``window``.

    The output has ``DOCUMENT_COLUMNS``, ``start``, ``width`` and the window's other columns. Every document gets a
    row with ``start`` 0, in which ``width`` and the window's columns are null unless a window matches there.

    A rolling hash of the prefix at each position selects the candidate widths. The hash of each candidate is then
    looked up, and matches are verified word by word. Both lookup tables are broadcast if they fit the size limit,
    so only matches leave the scan stage. If the windows exceed ``spark.tidecast.windowBroadcastBytes``, they are
    shuffle-joined with the positions that passed the prefix filter.
    """
    n_bytes, min_width = windows.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*")))), F.min(F.size("window"))
    ).first()
    max_bytes = get_size_setting(
        docs.sparkSession, "windowBroadcastBytes", WINDOW_BROADCAST_BYTES
    )
    candidates = _find_candidate_positions(
        docs, windows, min(min_width or 1, _MAX_PREFIX_WORDS), max_bytes
    )
    hashed = windows.withColumn("window_hash", F.xxhash64("window"))
    is_match = (F.xxhash64("found") == F.col("window_hash")) & F.forall(
        F.zip_with("found", "window", Column.eqNullSafe), lambda is_equal: is_equal
    )
    matches = candidates.join(
        F.broadcast(hashed) if (n_bytes or 0) <= max_bytes else hashed, is_match, "left"
    )
    matches = matches.where(F.col("window").isNotNull() | (F.col("start") == 0))
    return matches.withColumn("width", F.array_size("window")).drop(
        "found", "window", "window_hash"
    )


def _find_candidate_positions(
    docs: DataFrame, windows: DataFrame, prefix_length: int, max_bytes: int
) -> DataFrame:
    """Return the candidate words (``found``) wherever a window might start, and at the start of every document.

    Prefixes are hashed into a fixed number of slots, which bounds the broadcast size for any number of windows.
    """

    def hash_prefix(words_col: str, start: Column) -> Column:
        prefix = (F.get(words_col, start + i) for i in range(prefix_length))
        return F.pmod(F.xxhash64(*prefix), F.lit(max(max_bytes // _BYTES_PER_SLOT, 1)))

    prefixes = windows.groupBy(hash_prefix("window", F.lit(0)).alias("slot")).agg(
        F.collect_set(F.size("window")).alias("widths")
    )
    words_df = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        normalised_words("text").alias("words"),
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - prefix_length, F.lit(0)))
    positions = words_df.withColumn("n_words", F.size("words").cast("long")).withColumn(
        "start", F.explode_outer(starts)
    )
    positions = positions.join(
        F.broadcast(prefixes),
        hash_prefix("words", F.col("start")) == F.col("slot"),
        "left",
    )
    positions = positions.where(F.col("slot").isNotNull() | (F.col("start") == 0))
    positions = positions.withColumn("width", F.explode_outer("widths"))
    ngram = F.when(
        F.col("start") + F.col("width") <= F.col("n_words"),
        F.slice("words", F.col("start") + 1, "width"),
    )
    # Rows without a candidate get a per-document placeholder that never matches, to avoid skew on one join key.
    return positions.select(
        *DOCUMENT_COLUMNS,
        "start",
        F.coalesce(ngram, F.array(F.concat(F.lit(" "), "doc_id"))).alias("found"),
    )
