"""End-to-end forecasting jobs with trend, seasonality and regressors, fitted on the training split only.

The ``train_`` jobs write ``predictions``, per-split ``scores`` and the ``model``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.columns import all_finite, all_not_null
from tidecast.jobs.datasets import (
    AIR_RECIPE,
    MEALS_RECIPE,
    STORE_ITEM_KEYS,
    load_daily_demand,
    prepare_air,
    prepare_orders,
    prepare_retail,
)
from tidecast.models.features import FeatureSet
from tidecast.models.posterior import GROWTHS, SEASONALITY_MODES, AdditiveParams
from tidecast.models.series_forecasts import (
    DailySeriesSpec,
    evaluate_candidates_per_series,
    forecast_series,
)
from tidecast.operators.metrics import compute_regression_metrics
from tidecast.operators.order import add_row_positions
from tidecast.operators.outliers import remove_outliers
from tidecast.operators.splits import (
    ALL_TRAIN,
    SPLIT,
    TRAIN,
    VAL,
    SplitRatios,
    split_history_and_new,
    split_by_id,
    add_split_column,
)
from tidecast.plans.explain import forecast_components
from tidecast.plans.preparation import PreparedDataset, prepare_regression
from tidecast.plans.training import ADDITIVE, BOOSTED, DAY_NO, Model, Trainer, train
from tidecast.runtime import run_concurrently, create_small_dataframe
from tidecast.sources.storage import materialise, resolve_output_folder, store_table
from tidecast.sources.tables import read_table

DEMAND_SERIES = DailySeriesSpec(
    series=STORE_ITEM_KEYS, date="sale_date", target="units", regressors=("promo",)
)
FEW_CHANGEPOINTS = {"changepoints": 5, "changepoint_spacing": "observations"}

_RESULT_COLUMNS = (SPLIT, "actual", "predicted")


def train_additive_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast NOx from raw readings, using all other measurements and one-hot encoded wind direction as regressors."""
    run = train(
        prepare_air(spark, data_dir),
        ADDITIVE,
        resolve_output_folder(spark, output_dir, "additive-air"),
    )
    return run.predictions.select("reading_id", "measured_at", *_RESULT_COLUMNS)


def train_additive_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast retail sales with hundreds of one-hot regressors. Writes rows with invalid dates to ``bad_dates``."""
    run = train(
        prepare_retail(spark, data_dir),
        ADDITIVE,
        resolve_output_folder(spark, output_dir, "additive-retail"),
    )
    return run.predictions.select(
        "row_id", F.col("month_text").alias("month_start"), *_RESULT_COLUMNS
    )


def train_additive_undated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast planned quantities without dates, using a synthetic time index of one day per order plan."""
    prepared = prepare_orders(spark, data_dir, number_rows=True)
    run = train(
        prepared, ADDITIVE, resolve_output_folder(spark, output_dir, "additive-orders")
    )
    return run.predictions.select("row_id", DAY_NO, *_RESULT_COLUMNS)


def score_saved_forecaster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a NOx ``model`` fitted on the earliest 80% of readings, reload it and forecast the remaining readings.

    Also returns the original model's forecast so that the save/load round trip can be verified.
    """
    model_path = f"{resolve_output_folder(spark, output_dir, 'saved-forecaster')}/model"
    prepared = _prepare_chronological_readings(spark, data_dir)
    model = Trainer(prepared, ADDITIVE).fit()
    model.save(spark, model_path)

    original_forecasts = model.score(
        prepared.rows.where(F.col(SPLIT) != TRAIN)
    ).withColumnRenamed("predicted", "predicted_before")
    forecasts = Model.load(spark, model_path).score(original_forecasts)
    return forecasts.select(
        "reading_id",
        "measured_at",
        F.col("nox").alias("actual"),
        "predicted_before",
        "predicted",
    )


def score_saved_undated_forecaster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a ``model`` fitted on the first 80% of the undated meal orders, reload it and forecast the raw holdout rows.

    The synthetic day index continues from the last training day. Also returns the original model's forecast.
    """
    model_path = (
        f"{resolve_output_folder(spark, output_dir, 'undated-forecaster')}/model"
    )
    train_df, holdout_df = split_history_and_new(
        read_table(spark, data_dir, "meal_orders"), MEALS_RECIPE.id_column
    )
    model = Trainer(
        prepare_regression(train_df, replace(MEALS_RECIPE, ratios=ALL_TRAIN)), ADDITIVE
    ).fit()
    model.save(spark, model_path)

    scored = (
        Model.load(spark, model_path)
        .score(holdout_df.drop(MEALS_RECIPE.target), fill_gaps=True)
        .where(F.col(DAY_NO).isNotNull())
    )
    comparison = model.score(scored.withColumnRenamed("predicted", "from_saved"))
    return comparison.selectExpr(
        "row_id", DAY_NO, "predicted AS predicted_before", "from_saved AS predicted"
    )


def report_forecast_components(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: Mapping[str, Any] = FEW_CHANGEPOINTS,
) -> DataFrame:
    """Fit a NOx model with ``params`` and decompose each forecast into trend, seasonality and feature effect."""
    prepared = _prepare_chronological_readings(spark, data_dir)
    run = train(
        prepared,
        ADDITIVE,
        resolve_output_folder(spark, output_dir, "forecast-components"),
        params,
    )
    components = forecast_components(
        run.model, prepared.rows.withColumnRenamed(AIR_RECIPE.target, "actual")
    )
    component_cols = "segment", "trend", "seasonal", "feature_effect", "predicted"
    return components.select(
        "reading_id", "measured_at", SPLIT, "actual", *component_cols
    )


def _prepare_chronological_readings(
    spark: SparkSession, data_dir: str
) -> PreparedDataset:
    """Prepare readings with CO and NO2 as features and a chronological 80/20 train/test split."""
    features = FeatureSet(["co", "no2"])
    indexed_df = add_row_positions(
        _load_complete_readings(spark, data_dir, features.numeric),
        ["measured_at", "reading_id"],
    )
    return PreparedDataset(
        materialise(add_split_column(indexed_df, SplitRatios(0.8, 0.0))),
        AIR_RECIPE,
        features,
    )


def compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare errors of the additive model, boosted trees and a training-mean baseline on the same NOx splits.

    ``is_best`` marks the model with the lowest validation RMSE. Each model's predictions are written to its own folder.
    """
    folder = resolve_output_folder(spark, output_dir, "model-comparison")
    features = FeatureSet(["co", "no2", "temperature"])
    prepared = PreparedDataset(
        split_by_id(
            _load_complete_readings(spark, data_dir, features.numeric), "reading_id"
        ),
        AIR_RECIPE,
        features,
    )
    train_mean = F.lit(prepared.scaler.scales["nox"].centre).alias("predicted")

    def train_and_evaluate(model_kind: str) -> DataFrame:
        if model_kind == "mean":
            baseline_predictions = prepared.rows.select(
                "reading_id", SPLIT, F.col("nox").alias("actual"), train_mean
            )
            metrics = compute_regression_metrics(
                store_table(baseline_predictions, f"{folder}/mean/predictions"), [SPLIT]
            )
        else:
            metrics = train(prepared, model_kind, f"{folder}/{model_kind}").scores
        return metrics.withColumn("kind", F.lit(model_kind))

    metric_dfs = run_concurrently(
        spark,
        [
            partial(train_and_evaluate, model_kind)
            for model_kind in (ADDITIVE, BOOSTED, "mean")
        ],
    )
    metric_rows = reduce(DataFrame.unionByName, metric_dfs).collect()
    baseline_rmse = {row.split: row.rmse for row in metric_rows if row.kind == "mean"}
    _, best_kind = min(
        ((row.rmse, row.kind) for row in metric_rows if row.split == VAL),
        default=(None, None),
    )
    return create_small_dataframe(
        spark,
        [
            (
                row.kind,
                row.split,
                row.n_rows,
                baseline_rmse[row.split],
                row.rmse,
                row.mae,
                row.kind == best_kind,
            )
            for row in metric_rows
        ],
        "model_kind string, split string, n_rows bigint, baseline_rmse double, rmse double, mae double,"
        " is_best boolean",
    )


def _load_complete_readings(
    spark: SparkSession, data_dir: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Load readings that have a timestamp and finite NOx and feature values, excluding NOx outliers."""
    readings = read_table(spark, data_dir, "air_readings").select(
        *AIR_RECIPE.roles, *feature_cols
    )
    return remove_outliers(
        readings.where(
            all_not_null([AIR_RECIPE.date])
            & all_finite([AIR_RECIPE.target, *feature_cols])
        ),
        AIR_RECIPE.target,
    )


def forecast_per_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one forecaster per store item in a single pass. Writes ``scores`` and the series ``too_short`` to fit."""
    folder = resolve_output_folder(spark, output_dir, "series-forecasts")
    forecasts = materialise(
        _with_actual(forecast_series(load_daily_demand(spark, data_dir), DEMAND_SERIES))
    )
    valid_forecasts = forecasts.where("predicted IS NOT NULL")
    reports = {
        "scores": compute_regression_metrics(
            valid_forecasts, [*STORE_ITEM_KEYS, SPLIT]
        ),
        "too_short": forecasts.where("predicted IS NULL")
        .groupBy(*STORE_ITEM_KEYS)
        .agg(F.count(F.lit(1)).alias("n_rows")),
    }
    run_concurrently(
        spark,
        [
            partial(store_table, report, f"{folder}/{name}")
            for name, report in reports.items()
        ],
    )
    return valid_forecasts.select(
        "row_id", *STORE_ITEM_KEYS, "sale_date", *_RESULT_COLUMNS
    )


def forecast_multiplicative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units per store item as ``trend * (1 + effect)``, so seasonality and promotions scale with the trend."""
    params = AdditiveParams(seasonality_mode="multiplicative")
    forecasts = forecast_series(
        load_daily_demand(spark, data_dir), DEMAND_SERIES, params
    )
    valid_forecasts = _with_actual(forecasts).where("predicted IS NOT NULL")
    return valid_forecasts.select(
        "row_id",
        *STORE_ITEM_KEYS,
        "sale_date",
        SPLIT,
        "actual",
        "trend",
        "effect",
        "predicted",
    )


def tune_forecast_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over growth and seasonality mode for each store item and flag its best combination."""
    candidates = [
        AdditiveParams(growth=growth, seasonality_mode=mode)
        for growth in GROWTHS
        for mode in SEASONALITY_MODES
    ]
    search_results = evaluate_candidates_per_series(
        load_daily_demand(spark, data_dir), DEMAND_SERIES, candidates
    )
    return search_results.select(
        *STORE_ITEM_KEYS,
        "growth",
        "seasonality_mode",
        "loss",
        "baseline_loss",
        "is_best",
    )


def _with_actual(forecasts: DataFrame) -> DataFrame:
    return forecasts.withColumn("actual", F.col(DEMAND_SERIES.target).cast("double"))
