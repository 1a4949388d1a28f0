"""Licence text detection by diagonal voting, using only built-in Spark functions.

A word k-gram at position ``p`` in a document and ``t`` in a template votes for the diagonal ``p - t``. An exact match
puts all its votes on one diagonal; each word insertion or deletion shifts later votes to an adjacent diagonal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.licence_texts import TEMPLATES, Template
from tidecast.llm.word_windows import (
    DOCUMENT_COLUMNS,
    find_windows,
    normalised_words,
    sliding_windows,
)
from tidecast.runtime import create_small_dataframe

NGRAM_SIZE = 3
MAX_DRIFT = 6


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    k: int = NGRAM_SIZE,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and licence ``matches`` for each document, deduplicated by id and text.

    A match has zero-based word offsets ``start`` and ``end`` (exclusive), the ``template`` index, its ``label`` and a
    ``score``: the number of words matched in order, divided by the template or span length, whichever is greater.
    Matches are sorted by start, and the array is empty if there are none.

    A diagonal is a peak if it has the most votes within ``max_drift``, with ties going to the lowest diagonal. Votes
    in that range are merged into the peak. Diagonals of exact-match templates are never merged, so all occurrences are
    found, including overlapping ones.
    """
    votes = find_windows(docs, _build_template_ngrams(docs, templates, k)).select(
        "*", F.inline_outer("places")
    )
    diagonals = votes.groupBy(
        *DOCUMENT_COLUMNS,
        "template",
        (F.col("start") - F.col("offset")).alias("diagonal"),
    ).agg(F.collect_set(F.struct("start", "offset", "width")).alias("votes"))

    spacing = F.when(F.col("template.least_score") < 1, 1).otherwise(max_drift + 1)
    window = Window.partitionBy(*DOCUMENT_COLUMNS, "template.number").orderBy(
        F.col("diagonal").cast("long") * spacing
    )
    window = window.rangeBetween(-max_drift, max_drift)
    rank_key = F.struct(
        F.size("votes").alias("n_votes"), (-F.col("diagonal")).alias("earliness")
    )
    merged = diagonals.repartition(*DOCUMENT_COLUMNS).select(
        *DOCUMENT_COLUMNS,
        "template",
        (
            F.col("template").isNotNull() & (rank_key == F.max(rank_key).over(window))
        ).alias("is_peak"),
        F.sort_array(F.flatten(F.collect_list("votes").over(window))).alias("votes"),
    )

    spans = merged.withColumn(
        "span", F.when(F.col("is_peak"), _align_span(F.col("votes")))
    )
    score = F.col("span.n_agreeing") / F.greatest(
        "template.n_words", F.col("span.end") - F.col("span.start")
    )
    match = F.struct(
        "span.start",
        "span.end",
        F.col("template.number").alias("template"),
        "template.label",
        score.alias("score"),
    )
    matches = F.sort_array(
        F.collect_set(F.when(score >= F.col("template.least_score"), match))
    )
    return (
        spans.groupBy(*DOCUMENT_COLUMNS).agg(matches.alias("matches")).drop("text_hash")
    )


def _build_template_ngrams(
    docs: DataFrame, templates: Sequence[Template], k: int
) -> DataFrame:
    """Build an inverted index from each k-gram to its occurrences (``places``) in the templates."""
    records = [(index, *template) for index, template in enumerate(templates)]
    df = create_small_dataframe(
        docs.sparkSession,
        records,
        "number int, label string, text string, least_score double",
    )
    df = df.withColumn("words", normalised_words("text"))
    template = F.struct(
        "number", "label", "least_score", F.size("words").alias("n_words")
    )
    ngrams = sliding_windows(df.select(template.alias("template"), "words"), k)
    return ngrams.groupBy("window").agg(
        F.collect_list(F.struct("template", "offset")).alias("places")
    )


def _align_span(votes: Column) -> Column:
    """Align a span by scanning its votes in document order, counting only words that also advance in the template."""

    def make_span(*values: Column) -> Column:
        return F.struct(
            *map(Column.alias, values, ("start", "end", "template_end", "n_agreeing"))
        )

    def extend_span(acc: Column, vote: Column) -> Column:
        end = vote["start"] + vote["width"]
        template_end = vote["offset"] + vote["width"]
        n_new = F.least(
            vote["width"], end - acc["end"], template_end - acc["template_end"]
        )
        return F.when(
            n_new > 0,
            make_span(acc["start"], end, template_end, acc["n_agreeing"] + n_new),
        ).otherwise(acc)

    return F.aggregate(
        votes, make_span(votes[0]["start"], F.lit(0), F.lit(0), F.lit(0)), extend_span
    )
