"""Deterministic shuffling and class balancing.

Rows are ranked by a seeded hash of their unique id instead of ``rand()``. Samples are therefore reproducible
across runs, regardless of input layout or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.errors import InvalidInputError
from tidecast.functions.columns import column
from tidecast.operators.encoding import build_value_codes
from tidecast.operators.lookup import join_lookup
from tidecast.operators.order import POS, SERIES_ROWS, order_rows, lookup_by_index
from tidecast.operators.quantiles import resolve_ranks
from tidecast.operators.splits import SPLIT, TRAIN
from tidecast.sources.storage import materialise

DEFAULT_SEED = 42

# Maximum size of a class after balancing, as a multiple of the smallest class.
CLASS_SIZE_RATIO = 1.2

_MAX_DRAWS = 4


def _lot(id_column: str, seed: int, salt: str) -> Column:
    """Hash each row's id to a pseudo-random number. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), column(id_column))


def add_random_positions(
    df: DataFrame,
    id_column: str,
    seed: int = DEFAULT_SEED,
    within: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Assign row positions in random order, either globally or ``within`` each group."""
    hashed_df = df.withColumn(
        "_lot", _lot(id_column, seed, "draw" if within else "shuffle")
    )
    return (
        order_rows(hashed_df, ["_lot", id_column], within, n_rows)
        .numbered()
        .drop("_lot")
    )


def shuffle_train(
    df: DataFrame, id_column: str, into: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write randomly permuted train positions to the column ``into``; other rows keep their ``pos``.

    ``df`` is read several times, so materialise it first.
    """
    train_df = df.where(F.col(SPLIT) == TRAIN).select(
        F.struct("*").alias("_row"), column(id_column)
    )
    shuffled_df = add_random_positions(train_df, id_column, seed).select(
        "_row.*", F.col(POS).alias("_new")
    )
    holdout_df = df.where(F.col(SPLIT) != TRAIN).withColumn("_new", F.col(POS))
    return (
        shuffled_df.unionByName(holdout_df).withColumn(into, F.col("_new")).drop("_new")
    )


def compute_class_cap(class_sizes: Sequence[int]) -> int:
    """Return the maximum number of rows per class after balancing."""
    return math.floor(min(class_sizes, default=0) * CLASS_SIZE_RATIO)


def undersample(
    df: DataFrame,
    code_col: str,
    class_sizes: Sequence[int],
    id_column: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Undersample oversized classes to exactly :func:`compute_class_cap` rows, using a filter with no shuffle.

    ``class_sizes`` is indexed by class code. Each row gets a sort key made of its class code and a seeded hash; a few
    narrow scans find each class's cutoff key. In the rare case of a tie at a cutoff, sampling retries with a new salt.
    """
    cap = compute_class_cap(class_sizes)
    starts = accumulate(class_sizes, initial=0)
    ends = {
        code: start + cap
        for code, (size, start) in enumerate(zip(class_sizes, starts))
        if size > cap
    }
    if not ends:
        return df
    hash_bits = 62 - len(class_sizes).bit_length()
    ranks = [rank for end in ends.values() for rank in (end - 1, end)]
    for attempt in range(_MAX_DRAWS):
        row_hash = F.shiftrightunsigned(
            _lot(id_column, seed, f"draw {attempt}"), 64 - hash_bits
        )
        sort_key = F.shiftleft(column(code_col).cast("bigint"), hash_bits) + row_hash
        histogram = resolve_ranks(
            df.select(sort_key.alias("ticket")), ["ticket"], lambda _: ranks
        )["ticket"]
        if all(
            histogram.value_at(end - 1) < histogram.value_at(end)
            for end in ends.values()
        ):
            cutoffs = {code: histogram.value_at(end) for code, end in ends.items()}
            return df.where(
                F.coalesce(
                    sort_key < lookup_by_index(cutoffs, "bigint", column(code_col)),
                    F.lit(True),
                )
            )
    raise InvalidInputError(f"the id column {id_column!r} is not unique")


def build_balance_plan(df: DataFrame, target_cols: Sequence[str]) -> DataFrame:
    """Return one row per target and class with its code, the target's ``cap``, and its original and balanced sizes."""
    classes_df = materialise(build_value_codes(df, target_cols))
    caps_df = classes_df.groupBy("column_name").agg(
        F.floor(F.min("n_rows") * CLASS_SIZE_RATIO).alias("cap")
    )
    # caps_df has one row per target column, so it is always small enough to broadcast.
    return classes_df.join(F.broadcast(caps_df), "column_name").selectExpr(
        "column_name AS target_name",
        "value AS label",
        "int(code) AS code",
        "n_rows",
        "int(n_values) AS n_classes",
        "cap",
        "least(n_rows, cap) AS n_kept",
    )


def mark_balanced(
    df: DataFrame, target_col: str, id_column: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add the class ``code`` and ``n_kept`` to labelled rows, and flag ``n_kept`` rows per class as ``kept``."""
    labelled_df = df.where(column(target_col).isNotNull())
    plan_df = build_balance_plan(labelled_df, [target_col]).selectExpr(
        "label AS _label", "code", "n_kept"
    )
    shuffled_df = add_random_positions(
        labelled_df, id_column, seed, within=[target_col]
    )
    joined_df = join_lookup(
        shuffled_df.withColumn("_label", column(target_col).cast("string")),
        plan_df,
        ["_label"],
    )
    return joined_df.withColumn("kept", F.col(POS) < F.col("n_kept")).drop(
        "_label", POS, SERIES_ROWS
    )
