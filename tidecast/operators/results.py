"""Validation of reported predictions, and their assembly into series for charts and inspection."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.columns import number
from tidecast.operators.lookup import join_lookup
from tidecast.operators.order import SERIES_ROWS, add_row_positions
from tidecast.operators.splits import SPLITS
from tidecast.sources.storage import materialise

_NUM_SALT_BUCKETS = 64
_BATCHES_PER_LOCAL_DEDUP = 64


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per id, assuming rows that share an id are identical. Streaming state stores only the ids.

    Spark deduplicates before the shuffle only in batch queries. For streams, each partition is deduplicated locally
    first; otherwise all copies of a heavily duplicated row would be shuffled to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_LOCAL_DEDUP)):
            table = pa.Table.from_batches(chunk)
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates([id_column])


def prediction_quality_report(
    df: DataFrame, id_column: str, group_cols: Sequence[str], step_col: str
) -> DataFrame:
    """Count missing ``actual`` and ``predicted`` values, repeated steps and redelivered rows per group.

    Rows that share an id are duplicates and are counted once.
    """
    missing_flags = [
        number(name).isNull().cast("int").alias(f"n_missing_{name}")
        for name in ("actual", "predicted")
    ]
    count_cols = ["n_rows", "n_redelivered", "n_missing_actual", "n_missing_predicted"]
    sums = [F.sum(name).alias(name) for name in count_cols]
    return (
        df.groupBy(*group_cols, step_col, id_column, *missing_flags)
        .agg(F.lit(1).alias("n_rows"), (F.count(F.lit(1)) - 1).alias("n_redelivered"))
        .groupBy(*group_cols, step_col)
        .agg(*sums)
        .groupBy(*group_cols)
        .agg(*sums, F.sum(F.col("n_rows") - 1).alias("n_repeated_steps"))
        .withColumn(
            "passed",
            F.expr("n_missing_actual + n_missing_predicted + n_repeated_steps = 0"),
        )
    )


def build_validated_series(
    df: DataFrame, id_column: str, model_col: str, split_col: str, step_col: str
) -> tuple[DataFrame, DataFrame]:
    """Concatenate each model's train, val and test predictions into one series; also return the rejected models.

    Adds ``pos``, ``val_start`` and ``test_start``. A model with a missing value or a repeated step within a
    split is rejected with a ``reason``. ``df`` must already be deduplicated and is read several times.
    """
    known_splits_df = df.where(F.col(split_col).isin(*SPLITS))
    failure_messages = {
        "n_missing_actual": "missing actual",
        "n_missing_predicted": "missing prediction",
        "n_repeated_steps": "repeated step",
    }
    reason = F.concat_ws(
        ", ",
        *(
            F.when(F.sum(name) > 0, message)
            for name, message in failure_messages.items()
        ),
    )
    n_train, n_val, n_test = (
        F.sum(F.when(F.col(split_col) == name, F.col("n_rows")).otherwise(0))
        for name in SPLITS
    )
    validation_df = materialise(
        prediction_quality_report(
            known_splits_df, id_column, [model_col, split_col], step_col
        )
        .groupBy(model_col)
        .agg(
            reason.alias("reason"),
            F.when(n_val > 0, n_train).alias("val_start"),
            F.when(n_test > 0, n_train + n_val).alias("test_start"),
        )
    )
    split_order_df = known_splits_df.withColumn(
        "_stage", F.array_position(F.lit(list(SPLITS)), F.col(split_col))
    )
    numbered_df = add_row_positions(
        split_order_df, ["_stage", step_col, id_column], [model_col]
    ).drop("_stage", SERIES_ROWS)
    series_df = join_lookup(
        numbered_df,
        validation_df.where("reason = ''").drop("reason"),
        [model_col],
        "inner",
    )
    return series_df, validation_df.where("reason != ''").select(model_col, "reason")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], n_rows: int
) -> DataFrame:
    """Return the first ``n_rows`` rows of each group, with their 0-based ``pos``.

    Rows are first ranked and filtered within salt buckets, so no task receives an entire large group.
    """

    def filter_top_n(
        candidates_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return candidates_df.withColumn("_place", row_number).where(
            F.col("_place") <= n_rows
        )

    salted_df = df.withColumn(
        "_heat", F.pmod(F.hash(*order_cols), F.lit(_NUM_SALT_BUCKETS))
    )
    top_n_df = filter_top_n(filter_top_n(salted_df, [*group_cols, "_heat"]), group_cols)
    return top_n_df.withColumn("pos", F.col("_place") - 1).drop("_heat", "_place")
