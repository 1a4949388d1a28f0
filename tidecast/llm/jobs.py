"""Predefined jobs over the ``documents``, ``pages``, ``labels`` and ``benchmark`` tables in a data directory.

Jobs that need a vocabulary load it from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment
variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.decontamination import find_contamination
from tidecast.llm.html_text import fit_extractor, extract_main_text
from tidecast.llm.language_model import score_leave_one_out
from tidecast.llm.layouts import generate_annotated_layouts
from tidecast.llm.licence_texts import KEY_PHRASES, TEMPLATES
from tidecast.llm.licences import scan_licences
from tidecast.llm.packing import tokenize_into_chunks, assign_chunks_to_sequences
from tidecast.llm.quality import fit_quality_model, classify_quality
from tidecast.llm.secret_scan import GENERIC_RULES, compile_rules
from tidecast.llm.simhash import find_near_duplicate_groups
from tidecast.llm.token_counts import PieceAutomaton, count_tokens, read_pieces
from tidecast.llm.urls import ALLOW, BLOCK, fit_reputation, classify_urls, url_path
from tidecast.sources.tables import read_table

COUNTING_VOCABULARY = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's stupid-backoff trigram score and perplexity using leave-one-out counts."""
    return score_leave_one_out(read_table(spark, data_dir, "documents"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points, using an extractor fitted on the built-in layouts."""
    text = extract_main_text("html", fit_extractor(generate_annotated_layouts(spark)))
    articles = read_table(spark, data_dir, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedily matched subword tokens and unknown words in each document."""
    automaton = PieceAutomaton.build(
        read_pieces(_tokenizer_path(tokenizer_dir, COUNTING_VOCABULARY))
    )
    counts = read_table(spark, data_dir, "documents").select(
        "doc_id", count_tokens("text", automaton).alias("found")
    )
    return counts.select("doc_id", "found.*")


def report_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence labels and highest match score (0 if nothing matches).

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover only the three key phrases: their match count,
    first and last start position, and labels.
    """

    def format_labels(matches_col: str) -> Column:
        return F.array_join(
            F.array_sort(F.array_distinct(F.col(f"{matches_col}.label"))), ","
        )

    phrase_ids = [TEMPLATES.index(phrase) for phrase in KEY_PHRASES]
    scanned = scan_licences(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["template"].isin(phrase_ids))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of the generic rule matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    scanned = read_table(spark, data_dir, "documents").select(
        "doc_id", compile_rules().find("text").alias("spans")
    )
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words per document covered by benchmark 13-grams, with a digest of the matched item ids."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    ids = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    n_items = F.size("item_ids").cast("long").alias("n_items")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        F.sha2(ids, 256).alias("items_sha256"),
        "contaminated",
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using ``URL_RULES``, falling back to host reputation.

    A page's training label is the quality label of its document, whose id is the last number in the URL path.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        url_path(F.col("url")), r"(?<![0-9])([0-9]++)[^0-9]*+$", 1
    ).try_cast("long")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (F.col("quality") == 0).alias("is_bad")
    )
    result = classify_urls(
        pages,
        fit_reputation(pages.withColumn("doc_id", doc_id).join(labels, "doc_id")),
        URL_RULES,
    )
    return result.select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
    )


def classify_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and classify it using fixed rules and a model fitted on the quality labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", classify_quality("text", model).alias("found")).select(
        "doc_id", "found.*"
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign document chunks to 2048-token sequences, returning a CRC-32 in place of each chunk's token ids."""
    return assign_chunks_to_sequences(
        build_document_chunks(
            read_table(spark, data_dir, "documents"), tokenizer_dir
        ).drop("ids")
    )


def build_document_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents with the standard tokenizer into chunks of at most 2048 ``ids``, each with its CRC-32."""
    chunks = tokenize_into_chunks(
        docs, _tokenizer_path(tokenizer_dir, PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"pass the folder that holds {filename}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, filename)
