"""Explainability reports for fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import columns
from tidecast.plans.training import ADDITIVE, BOOSTED, Model


def leaf_report(model: Model, df: DataFrame) -> DataFrame:
    """Return one row for each leaf of a boosted model reached by at least one prepared row.

    The columns are ``tree_no`` (in fitting order), ``leaf``, ``n_rows``, the ``lowest`` and ``highest`` value of each
    numeric feature in the leaf, and the leaf's ``value`` in original target units (log-odds for a classifier).
    """
    if model.kind != BOOSTED:
        raise ValueError("only boosted trees have leaves")
    numeric_cols = columns(model.features.numeric)
    target_scale = model.scaler.scales.get(model.target)
    leaves = model.estimator.leaves(model.tree_inputs)
    return (
        df.select(*numeric_cols, F.posexplode(leaves).alias("_tree", "_leaf"))
        .groupBy(F.col("_tree").alias("tree_no"), F.col("_leaf.leaf").alias("leaf"))
        .agg(
            F.count("*").alias("n_rows"),
            F.array(*map(F.min, numeric_cols)).alias("lowest"),
            F.array(*map(F.max, numeric_cols)).alias("highest"),
            (
                F.min("_leaf.value") * (target_scale.scale if target_scale else 1.0)
            ).alias("value"),
        )
    )


def forecast_components(model: Model, df: DataFrame) -> DataFrame:
    """Add ``segment``, the components ``trend``, ``seasonal`` and ``feature_effect``, and their sum ``predicted``."""
    if model.kind != ADDITIVE:
        raise ValueError("only forecasters have components")
    components_df = model.estimator.decompose(df, model.days, model.features)
    return components_df.withColumn(
        "predicted", F.expr("trend + seasonal + feature_effect")
    )
