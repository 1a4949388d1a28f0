"""Tests for model jobs with no exact expected result: row selection, splits, holdout accuracy and saved outputs."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_matches_sql, rmse
from tidecast.jobs import boosting, forecasting, preparing
from tidecast.jobs.preparing_sql import (
    PREPARED_AIR_CTE,
    PREPARED_MEALS_CTE,
    PREPARED_RETAIL_CTE,
    build_preparation_cte,
)
from tidecast.jobs.shared_sql import split
from tidecast.models.search import Dimension

RETAIL_MEASURES = ["retail_sales", "retail_transfers", "warehouse_sales"]

UNDATED_RETAIL_CTE = build_preparation_cte(
    "retail_months",
    "row_id",
    "retail_sales_future",
    RETAIL_MEASURES,
    ["supplier", "item_type"],
)
ORDERS_CTE = (
    f"WITH kept AS {split('factory_orders', 'row_id', train=0.7, val=0.15, each=True)}"
)
LATEST_DEMAND_SQL = """(SELECT * FROM store_demand WHERE sale_date IS NOT NULL AND units IS NOT NULL AND promo IS NOT NULL
                  QUALIFY row_id = max(row_id) OVER (PARTITION BY store_id, item_id, sale_date))"""
DEMAND_CTE = (
    f"WITH kept AS {split(LATEST_DEMAND_SQL, 'sale_date', 'store_id, item_id')}"
)


def _by_split(pdf):
    return (pdf[pdf["split"] == name] for name in ("train", "val", "test"))


@pytest.mark.parametrize(
    ("job", "kept", "key", "target"),
    [
        (boosting.train_boosted_regression, PREPARED_MEALS_CTE, "row_id", "num_orders"),
        (
            boosting.train_boosted_wide,
            UNDATED_RETAIL_CTE,
            "row_id",
            "retail_sales_future",
        ),
        (boosting.train_boosted_prepared, ORDERS_CTE, "row_id", "planned_qty"),
        (forecasting.train_additive_forecast, PREPARED_AIR_CTE, "reading_id", "nox"),
        (
            forecasting.train_additive_wide,
            PREPARED_RETAIL_CTE,
            "row_id",
            "retail_sales_future",
        ),
        (forecasting.train_additive_undated, ORDERS_CTE, "row_id", "planned_qty"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_regression_job_uses_expected_rows_and_beats_mean_baseline(
    spark, data_dir, tmp_path, job, kept, key, target
):
    result = job(spark, data_dir, str(tmp_path))
    sql = f"{kept} SELECT {key}, split, {target}::DOUBLE AS actual FROM kept"
    assert_matches_sql(result.select(key, "split", "actual"), data_dir, sql)
    train, _, test = _by_split(result.toPandas())
    test_rmse = rmse(test["actual"], test["predicted"])
    assert test_rmse < 0.65 * rmse(test["actual"], train["actual"].mean())
    assert pd.read_parquet(tmp_path / "scores").set_index("split")["rmse"][
        "test"
    ] == pytest.approx(test_rmse)
    assert (tmp_path / "model/model.json").exists()


def test_boosted_history_forecast_beats_last_value_baseline(spark, data_dir):
    result = boosting.boosted_history_forecast(spark, data_dir)
    sql = f"""{DEMAND_CTE} SELECT row_id, store_id, item_id, split,
              lag(units::DOUBLE) OVER (PARTITION BY store_id, item_id ORDER BY pos) AS last_units,
              units::DOUBLE AS actual
              FROM kept QUALIFY pos >= 7"""
    assert_matches_sql(result.drop("predicted"), data_dir, sql)
    *_, test = _by_split(result.toPandas())
    assert (test["actual"] - test["predicted"]).abs().mean() < 0.8 * (
        test["actual"] - test["last_units"]
    ).abs().mean()


@pytest.mark.parametrize(
    "job", [forecasting.forecast_per_series, forecasting.forecast_multiplicative]
)
def test_series_forecasts_beat_per_series_mean_baseline(spark, data_dir, job):
    result = job(spark, data_dir)
    sql = f"{DEMAND_CTE} SELECT row_id, sale_date, split, units::DOUBLE AS actual FROM kept WHERE n >= 3"
    assert_matches_sql(
        result.select("row_id", "sale_date", "split", "actual"), data_dir, sql
    )
    pdf = result.toPandas()
    train_actuals = pdf["actual"].where(pdf["split"] == "train")
    pdf["mean"] = train_actuals.groupby([pdf["store_id"], pdf["item_id"]]).transform(
        "mean"
    )
    *_, test = _by_split(pdf)
    assert rmse(test["actual"], test["predicted"]) < 0.7 * rmse(
        test["actual"], test["mean"]
    )
    if "trend" in pdf:
        assert np.array_equal(pdf["predicted"], pdf["trend"] * (1 + pdf["effect"]))


def test_tuned_forecast_beats_mean_baseline_for_most_series(spark, data_dir):
    pdf = forecasting.tune_forecast_per_series(spark, data_dir).toPandas()
    best = (
        pdf.sort_values(["loss", "growth", "seasonality_mode"])
        .groupby(["store_id", "item_id"])
        .head(1)
    )
    assert best["is_best"].all() and pdf["is_best"].sum() == len(best) == len(pdf) / 4
    assert (best["loss"] < best["baseline_loss"]).mean() > 0.8


@pytest.mark.parametrize(
    ("job", "target", "accuracy"),
    [
        (boosting.train_boosted_classifier, "is_churner", 0.75),
        (boosting.classify_many_classes, "tier", 0.45),
    ],
)
def test_classification_job_balances_shuffles_and_meets_min_accuracy(
    spark, data_dir, tmp_path, job, target, accuracy
):
    pdf = job(spark, data_dir, str(tmp_path)).toPandas().sort_values("pos")
    labels = pd.read_parquet(f"{data_dir}/user_activity.parquet").set_index("row_id")[
        target
    ]
    counts = labels.value_counts()
    assert (
        pdf["actual"].value_counts().to_dict()
        == counts.clip(upper=math.floor(1.2 * counts.min())).to_dict()
    )
    assert pdf["pos"].tolist() == list(range(len(pdf))) and pdf["row_id"].is_unique
    assert pdf["actual"].tolist() == labels[pdf["row_id"]].tolist()
    assert abs(pdf["pos"].corr(pdf["row_id"])) < 0.1
    train, _, test = _by_split(pdf)
    assert (len(train), len(pdf) - len(test)) == (
        len(pdf) * 8 // 10,
        len(pdf) * 9 // 10,
    )
    assert (test["actual"] == test["predicted"]).mean() >= accuracy
    assert len(pd.read_parquet(tmp_path / "class_report")) == 3 * (len(counts) + 3)


def test_all_user_classifiers_meet_min_accuracy(spark, data_dir, tmp_path):
    results = boosting.classify_all_targets(spark, data_dir, str(tmp_path)).collect()
    assert len(results) == 3
    for target, n_kept, n_test, tp, fp, fn, tn, accuracy in results:
        assert tp + fp + fn + tn == n_test == n_kept - n_kept * 9 // 10
        assert accuracy == (tp + tn) / n_test >= 0.75
        assert (tmp_path / target / "model/model.json").exists()


def test_loaded_classifier_reproduces_scores_and_separates_new_users(spark, data_dir):
    pdf = boosting.score_saved_classifier(spark, data_dir).toPandas()
    assert pdf["probability"].equals(pdf["probability_before"])
    assert (pdf["flagged"] == (pdf["probability"] >= 0.3)).all() and (
        ~pdf["is_new"]
    ).sum() == len(pdf) * 8 // 10
    mean_probabilities = pdf[pdf["is_new"]].groupby("actual")["probability"].mean()
    assert mean_probabilities[1] - mean_probabilities[0] > 0.4


def test_loaded_forecaster_reproduces_predictions(spark, data_dir):
    pdf = forecasting.score_saved_forecaster(spark, data_dir).toPandas()
    assert pdf["predicted"].equals(pdf["predicted_before"])
    assert rmse(pdf["actual"], pdf["predicted"]) < 0.5 * pdf["actual"].std()


def test_both_models_beat_mean_baseline_and_best_has_lowest_validation_rmse(
    spark, data_dir
):
    pdf = forecasting.compare_models(spark, data_dir).toPandas()
    fitted = pdf[pdf["model_kind"] != "mean"]
    val = pdf[pdf["split"] == "val"]
    assert len(pdf) == 9 and (fitted["rmse"] < 0.5 * fitted["baseline_rmse"]).all()
    assert pdf["is_best"].equals(
        pdf["model_kind"] == val["model_kind"][val["rmse"].idxmin()]
    )


@pytest.mark.parametrize(
    ("job", "strongest", "constant"),
    [
        (preparing.select_features_regression, "co", "inlet_m"),
        (preparing.select_features_classification, "active_days", "app_build"),
    ],
)
def test_feature_selection_keeps_strong_feature_and_rejects_constant(
    spark, data_dir, job, strongest, constant
):
    pdf = job(spark, data_dir).toPandas().set_index("feature")
    assert pdf["hits"][strongest] == 5 and pdf["hits"][constant] == 0
    assert pdf["selected"].equals(pdf["hits"] == 5)


@pytest.mark.parametrize(
    "preset", [None, ["item_type_juice", "item_type_Juice", "retail_sales"]]
)
def test_export_contains_only_selected_features(spark, data_dir, tmp_path, preset):
    train, *_ = _by_split(
        preparing.prepare_selected_export(
            spark, data_dir, str(tmp_path), preset
        ).toPandas()
    )
    names = list(train["feature_names"].iloc[0])
    features = np.stack(train["features"])
    assert (
        names == sorted(preset or names) and "retail_sales" in names and len(names) < 10
    )
    assert features.mean(axis=0) == pytest.approx(0, abs=1e-9) and features.std(
        axis=0
    ) == pytest.approx(1)
    header = pd.read_csv(next((tmp_path / "table").glob("*.csv"))).columns.tolist()
    assert header == ["row_id", "pos", "split", *names, "retail_sales_future"]


def _small_search_config(depth_dim):
    return {
        "space": [
            Dimension("trees", "randint", 8, 14),
            depth_dim,
            Dimension("rate", "uniform", 0.01, 0.5),
        ]
    }


@pytest.mark.parametrize(
    ("job", "kept"),
    [
        (
            boosting.train_boosted_regression,
            f"{PREPARED_MEALS_CTE} SELECT row_id, split FROM kept",
        ),
        (
            forecasting.train_additive_forecast,
            f"{PREPARED_AIR_CTE} SELECT reading_id, split FROM kept",
        ),
        (
            forecasting.train_additive_wide,
            f"{PREPARED_RETAIL_CTE} SELECT row_id, split FROM kept",
        ),
        (
            forecasting.forecast_multiplicative,
            f"{DEMAND_CTE} SELECT row_id, split FROM kept WHERE n >= 3",
        ),
        (forecasting.report_forecast_components, None),
        (boosting.train_selected_classifier, None),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_models_predict_every_retained_row_of_edge_case_tables(
    spark, odd_dir, job, kept
):
    result = job(spark, odd_dir)
    pdf = result.toPandas()
    assert (
        len(pdf)
        and pdf[result.columns[0]].is_unique
        and np.isfinite(pdf["predicted"]).all()
    )
    if kept:
        assert_matches_sql(result.select(result.columns[0], "split"), odd_dir, kept)


def test_every_series_is_scored_or_reported_as_too_short(spark, odd_dir, tmp_path):
    pdf = forecasting.forecast_per_series(spark, odd_dir, str(tmp_path)).toPandas()
    keys = ["store_id", "item_id"]
    errors = {
        key: rmse(group["actual"], group["predicted"])
        for key, group in pdf.groupby([*keys, "split"])
    }
    assert pd.read_parquet(tmp_path / "scores").set_index([*keys, "split"])[
        "rmse"
    ].to_dict() == pytest.approx(errors)
    sql = f"{DEMAND_CTE} SELECT DISTINCT store_id, item_id, n AS n_rows FROM kept WHERE n < 3"
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/too_short"), odd_dir, sql)
