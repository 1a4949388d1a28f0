"""Categorical encoding and class balancing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.jobs.datasets import RETAIL_CATEGORICALS, USER_BINARY_LABELS
from tidecast.operators.encoding import (
    encode,
    build_flag_index,
    add_sparse_flags,
    build_value_codes,
)
from tidecast.operators.sampling import build_balance_plan, mark_balanced
from tidecast.sources.storage import materialise, resolve_output_folder, store_table
from tidecast.sources.tables import read_table


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode each retail row's supplier and item type in sparse form. Writes the feature index to ``flags``."""
    retail_df = read_table(spark, data_dir, "retail_months").select(
        "row_id", *RETAIL_CATEGORICALS
    )
    flag_index, n_flags = build_flag_index(
        materialise(build_value_codes(retail_df, RETAIL_CATEGORICALS)),
        RETAIL_CATEGORICALS,
    )
    stored_index = store_table(
        flag_index, f"{resolve_output_folder(spark, output_dir, 'one-hot')}/flags"
    )
    encoded = add_sparse_flags(retail_df, stored_index, RETAIL_CATEGORICALS)
    return encoded.select(
        "row_id", F.lit(n_flags).alias("n_flags"), "set_flags", "set_names"
    )


def encode_text_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode three string columns of any cardinality. Writes the lookup table for decoding to ``codes``."""
    categorical_cols = ["supplier", "item_code", "item_type"]
    retail_df = read_table(spark, data_dir, "retail_months").select(
        "row_id", *categorical_cols
    )
    codes = store_table(
        build_value_codes(retail_df, categorical_cols),
        f"{resolve_output_folder(spark, output_dir, 'text-codes')}/codes",
    )
    for name in categorical_cols:
        retail_df = encode(retail_df, codes, name, into=f"{name}_no").drop(name)
    return retail_df


def class_balance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each class's code and its row counts before and after balancing, for every user label."""
    return build_balance_plan(
        read_table(spark, data_dir, "user_activity"), [*USER_BINARY_LABELS, "tier"]
    )


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a reproducible random sample of users, undersampling each tier to at most 1.2 times the smallest."""
    return mark_balanced(
        read_table(spark, data_dir, "user_activity").select("row_id", "tier"),
        "tier",
        "row_id",
    )
