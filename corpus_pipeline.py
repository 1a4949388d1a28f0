"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes all rows of
``docs``. All stages except the last preserve the input schema, including any extra columns. Null text is treated
as an empty string, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.decontamination import drop_contaminated
from tidecast.llm.jobs import build_document_chunks
from tidecast.llm.packing import assign_chunks_to_sequences
from tidecast.llm.quality import fit_quality_model, classify_quality
from tidecast.llm.secret_scan import compile_rules
from tidecast.llm.simhash import drop_near_duplicates
from tidecast.runtime import build_session
from tidecast.sources.storage import resolve_output_folder, store_table
from tidecast.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules (e.g. empty text) or by a model trained on ``labels``.

    Duplicate rows are either all kept or all dropped.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(classify_quality("text", model)["kept"])


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID from each near-duplicate cluster.

    Clusters are connected components of documents whose 3-word-shingle SimHashes are within Hamming distance 3.
    """
    return drop_near_duplicates(docs, shingle_words=3, distance=3)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which ``benchmark`` n-grams cover at least 5% of the words.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. No rows are dropped."""
    redacted = compile_rules().redact("text")
    updates = {"text": redacted}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(
            redacted != F.col("text"), F.length(redacted)
        ).otherwise(F.col("n_chars"))
    return docs.withColumns(updates)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents into 2048-token sequences, returning one row per chunk with its ``ids``."""
    return assign_chunks_to_sequences(build_document_chunks(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", decontaminate_documents),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet under the stage name and reading it back."""
    output_root = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "sf_dir",
        metavar="tables",
        help="the folder with the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "output_dir", metavar="output", help="a new folder on shared storage"
    )
    run(build_session(), **vars(parser.parse_args()))
