"""End-to-end gradient-boosted tree jobs: 100 trees, depth 5, learning rate 0.1, fitted on the training split only.

Unless noted otherwise, each job writes ``predictions``, per-split ``scores`` and the ``model``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.columns import constant
from tidecast.jobs.datasets import (
    RETAIL_RECIPE,
    STORE_ITEM_KEYS,
    USER_BINARY_LABELS,
    load_daily_demand,
    prepare_meals,
    prepare_orders,
    prepare_users,
    load_users_with_binary_labels,
)
from tidecast.models.features import FeatureSet
from tidecast.operators.metrics import apply_threshold, outcome_counts
from tidecast.operators.order import POS, order_rows
from tidecast.operators.splits import (
    ALL_TRAIN,
    SPLIT,
    TEST,
    TRAIN,
    split_history_and_new,
    only,
    split_by_id,
    add_split_column,
)
from tidecast.operators.windows import build_history_windows
from tidecast.plans.explain import leaf_report
from tidecast.plans.preparation import (
    PreparedDataset,
    PreparationConfig,
    find_complete_numeric_columns,
    prepare_regression,
)
from tidecast.plans.training import BOOSTED, Model, Trainer, train
from tidecast.runtime import run_concurrently
from tidecast.sources.storage import materialise, resolve_output_folder, store_table
from tidecast.sources.tables import read_table

PURCHASE_THRESHOLD = 0.3
LEAF_REGULARISATION = {"leaf_penalty": 10.0, "smallest_leaf_weight": 20.0}

_REGRESSION_COLUMNS = ("row_id", SPLIT, "actual", "predicted")


def train_boosted_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict weekly meal orders from raw data; return actual and predicted values for the rows left after cleaning."""
    run = train(
        prepare_meals(spark, data_dir),
        BOOSTED,
        resolve_output_folder(spark, output_dir, "boosted-meals"),
    )
    return run.predictions.select(*_REGRESSION_COLUMNS)


def train_boosted_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict next month's retail sales from three numeric features plus one-hot encoded supplier and item type."""
    config = replace(
        RETAIL_RECIPE,
        drop=[*RETAIL_RECIPE.drop, RETAIL_RECIPE.date],
        date=None,
        number_rows=False,
    )
    prepared = prepare_regression(read_table(spark, data_dir, "retail_months"), config)
    run = train(
        prepared, BOOSTED, resolve_output_folder(spark, output_dir, "boosted-retail")
    )
    return run.predictions.select(*_REGRESSION_COLUMNS)


def train_boosted_prepared(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict planned quantities from order plans that need neither cleaning nor scaling."""
    run = train(
        prepare_orders(spark, data_dir),
        BOOSTED,
        resolve_output_folder(spark, output_dir, "boosted-orders"),
    )
    return run.predictions.select(*_REGRESSION_COLUMNS)


def report_boosted_leaves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: Mapping[str, float] = LEAF_REGULARISATION,
) -> DataFrame:
    """Fit the order-plan model with ``params`` and compute the saved model's leaf statistics on the training split.

    Returns one row per tree, with parallel arrays of each leaf's feature minima and maxima, row count and value.
    """
    prepared = prepare_orders(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "boosted-leaves")
    train(prepared, BOOSTED, folder, {"leaves_in_order": True, **params})
    leaves = leaf_report(
        Model.load(spark, f"{folder}/model"), only(prepared.rows, TRAIN)
    )
    sorted_leaves = F.sort_array(
        F.collect_list(F.struct("leaf", "lowest", "highest", "n_rows", "value"))
    )
    trees = leaves.groupBy("tree_no").agg(
        F.sum("n_rows").alias("n_train"), sorted_leaves.alias("leaves")
    )
    array_exprs = (
        "leaves.lowest",
        "leaves.highest",
        "leaves.n_rows AS leaf_rows",
        "leaves.value AS leaf_values",
    )
    return trees.selectExpr("tree_no", "n_train", *array_exprs)


def score_saved_history_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a ``model`` that predicts NOx three steps ahead from three-row windows, reload it and score raw readings.

    Trains on the first 80% of readings with a non-null wind direction. Returns one row per holdout window, with
    its numeric inputs (oldest first) and the predictions of both the original and the reloaded model.
    """
    model_path = f"{resolve_output_folder(spark, output_dir, 'history-model')}/model"
    numeric_cols = ["co", "no2", "temperature"]
    readings = read_table(spark, data_dir, "air_readings").where("wind IS NOT NULL")
    train_df, holdout_df = split_history_and_new(
        readings.select("reading_id", *numeric_cols, "wind", "nox"), "reading_id"
    )
    config = PreparationConfig(
        "nox", "reading_id", ratios=ALL_TRAIN, fw_steps=3, n_hist=3, drop_sparse=False
    )
    model = Trainer(prepare_regression(train_df, config), BOOSTED).fit()
    model.save(spark, model_path)

    scored = Model.load(spark, model_path).score(holdout_df.drop("nox"), fill_gaps=True)
    comparison = model.score(scored.withColumnRenamed("predicted", "from_saved")).where(
        "from_saved IS NOT NULL"
    )
    input_cols_sql = ", ".join(
        f"{name}{lag_suffix}"
        for lag_suffix in ("_lag2", "_lag1", "")
        for name in numeric_cols
    )
    prediction_exprs = "predicted AS predicted_before", "from_saved AS predicted"
    return comparison.selectExpr(
        "reading_id", f"array({input_cols_sql}) AS inputs", *prediction_exprs
    )


def boosted_history_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_size: int = 7,
) -> DataFrame:
    """Train one model across all store items to predict daily units from the previous ``window_size`` days."""
    daily_demand = order_rows(
        materialise(load_daily_demand(spark, data_dir)), ["sale_date"], STORE_ITEM_KEYS
    )
    windows = add_split_column(
        build_history_windows(
            daily_demand, F.col("units").cast("double"), window_size, ahead=1
        )
    )
    lags = {
        f"units_lag{k}": F.col("history")[window_size - k]
        for k in range(1, window_size + 1)
    }
    lagged_df = windows.withColumns({**lags, "last_units": lags["units_lag1"]})
    features_df = materialise(
        lagged_df.select(
            "row_id", *STORE_ITEM_KEYS, SPLIT, "last_units", *lags, "units"
        )
    )
    prepared = PreparedDataset(
        features_df,
        PreparationConfig(target="units", scaler=None),
        FeatureSet(list(lags)),
    )
    return train(
        prepared, BOOSTED, resolve_output_folder(spark, output_dir, "boosted-demand")
    ).predictions


def train_boosted_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a churn classifier on class-balanced, shuffled users. Also writes a ``class_report``."""
    prepared = prepare_users(
        load_users_with_binary_labels(spark, data_dir), "is_churner"
    )
    run = train(
        prepared, BOOSTED, resolve_output_folder(spark, output_dir, "boosted-churn")
    )
    probability = run.model.probability_of(1).alias("probability")
    return run.predictions.select(
        POS, SPLIT, "row_id", "actual", probability, "predicted"
    )


def train_selected_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    preset: Sequence[str] | None = None,
) -> DataFrame:
    """Predict day-3 retention using features selected on class-balanced users, or the ``preset`` features if given."""
    prepared = prepare_users(
        load_users_with_binary_labels(spark, data_dir), "d3_come"
    ).with_selection(preset)
    run = train(
        prepared, BOOSTED, resolve_output_folder(spark, output_dir, "selected-return")
    )
    feature_names = constant(prepared.features.names, "array<string>").alias(
        "feature_names"
    )
    probability = run.model.probability_of(1).alias("probability")
    return run.predictions.select(
        POS, SPLIT, "row_id", feature_names, "actual", probability, "predicted"
    )


def classify_many_classes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each user's tier with multiclass (softmax) boosting, decoding predictions to the original labels."""
    prepared = prepare_users(read_table(spark, data_dir, "user_activity"), "tier")
    run = train(
        prepared, BOOSTED, resolve_output_folder(spark, output_dir, "boosted-tiers")
    )
    return run.predictions.select(POS, SPLIT, "row_id", "actual", "predicted")


def classify_all_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the churn, retention and purchase classifiers concurrently and return their test confusion counts.

    Each classifier writes to its own folder.
    """
    users = load_users_with_binary_labels(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "user-classifiers")
    is_test = F.col(SPLIT) == TEST

    def train_and_evaluate(target: str) -> DataFrame:
        return train(
            prepare_users(users, target), BOOSTED, f"{folder}/{target}"
        ).predictions.select(
            F.lit(target).alias("target_name"),
            F.count(F.lit(1)).alias("n_kept"),
            F.count_if(is_test).alias("n_test"),
            *outcome_counts(
                F.when(is_test, F.col("actual") == 1), F.col("predicted") == 1
            ),
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark,
            [partial(train_and_evaluate, target) for target in USER_BINARY_LABELS],
        ),
    )


def score_saved_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = PURCHASE_THRESHOLD,
) -> DataFrame:
    """Save a purchase ``model`` fitted on the first 80% of users, reload it and write ``scores`` for all users.

    Also returns the original model's probability so that the save/load round trip can be verified.
    """
    folder = resolve_output_folder(spark, output_dir, "purchase-scores")
    users = load_users_with_binary_labels(spark, data_dir)
    # Holdout users are scored too, so features must have no missing values in the entire table.
    users = split_by_id(
        users.select(*find_complete_numeric_columns(users, without=[])), "row_id"
    )
    prepared = prepare_users(only(users, TRAIN).drop(SPLIT), "is_purchaser", ALL_TRAIN)
    model = Trainer(prepared, BOOSTED).fit()
    model.save(spark, f"{folder}/model")

    loaded_model = Model.load(spark, f"{folder}/model")
    original_scores = model.score(users).withColumn(
        "probability_before", model.probability_of(1)
    )
    scores = loaded_model.score(original_scores).select(
        "row_id",
        (F.col(SPLIT) != TRAIN).alias("is_new"),
        F.col("is_purchaser").alias("actual"),
        "probability_before",
        loaded_model.probability_of(1).alias("probability"),
        apply_threshold(loaded_model.probability_of(1), threshold).alias("flagged"),
    )
    return store_table(scores, f"{folder}/scores")
