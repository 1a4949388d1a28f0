"""Skew-aware lookup joins for per-key statistics and codes, where one key may hold a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import all_of, column, columns
from tidecast.runtime import get_size_setting

BROADCAST_BYTES = 32 << 20
HOT_KEY_ROWS = 1_000_000
MAX_HOT_KEYS = 2_000


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per join key, using null-safe equality.

    The lookup is scanned first to estimate its size, so pass a stored or materialised one. A small lookup is
    broadcast. A large one uses a shuffle join, with hot keys salted to spread their rows across tasks.
    """
    aliases = [f"_lookup{i}" for i in range(len(keys))]
    lookup_df = lookup_df.withColumnsRenamed(dict(zip(keys, aliases)))
    join_condition = all_of(
        column(key).eqNullSafe(F.col(alias)) for key, alias in zip(keys, aliases)
    )
    if _estimate_size_bytes(lookup_df) <= get_size_setting(
        df.sparkSession, "broadcastBytes", BROADCAST_BYTES
    ):
        return df.join(F.broadcast(lookup_df), join_condition, how).drop(*aliases)

    hot_key_hashes = _find_hot_key_hashes(df, keys)
    n_salts = df.sparkSession.sparkContext.defaultParallelism
    salt = F.pmod(F.hash(*columns(df.columns)), F.lit(n_salts))
    salted_df = df.withColumn(
        "_salt",
        F.when(F.xxhash64(*columns(keys)).isin(hot_key_hashes), salt).otherwise(0),
    )
    max_salt = F.when(F.xxhash64(*aliases).isin(hot_key_hashes), n_salts - 1).otherwise(
        0
    )
    replicated_df = lookup_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), max_salt))
    )
    joined_df = salted_df.join(
        replicated_df, join_condition & (F.col("_salt") == F.col("_copy")), how
    )
    return joined_df.drop("_salt", "_copy", *aliases)


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the DataFrame's size as JSON, a conservative estimate of its in-memory size."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).collect()[0][0] or 0


def _find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the most frequent join keys.

    Any omitted key holds less than ``1 / MAX_HOT_KEYS`` of the rows or does not exceed the hot-key threshold.
    """
    counts_df = df.groupBy(F.xxhash64(*columns(keys)).alias("key")).count()
    hot_keys_df = counts_df.where(
        F.col("count") > get_size_setting(df.sparkSession, "hotKeyRows", HOT_KEY_ROWS)
    )
    return [
        row.key
        for row in hot_keys_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    ]
