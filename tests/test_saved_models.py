"""Tests that saved models score raw and manually prepared rows alike, and that model reports are consistent."""

import numpy as np
import pandas as pd
import pytest

from tests.support import rmse, collect_sorted
from tidecast.jobs import boosting, forecasting
from tidecast.jobs.datasets import ORDER_QUANTITIES
from tidecast.plans.training import Model


def _split_history_and_new(pdf):
    pdf = pdf.sort_values(pdf.columns[0]).replace([np.inf, -np.inf], np.nan)
    return pdf[: len(pdf) * 8 // 10], pdf[len(pdf) * 8 // 10 :].reset_index(drop=True)


def _predict_directly(spark, model, pdf):
    predictions_df = model.predict(model.features.encode(spark.createDataFrame(pdf)))
    return [
        value
        for _, value in collect_sorted(predictions_df, pdf.columns[0], "predicted")
    ]


def test_saved_history_model_scores_new_raw_rows(spark, data_dir, tmp_path):
    scored = (
        boosting.score_saved_history_model(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("reading_id")
    )
    measures = ["co", "no2", "temperature"]
    readings = pd.read_parquet(f"{data_dir}/air_readings.parquet")
    history, new = _split_history_and_new(
        readings.dropna(subset="wind")[["reading_id", *measures, "wind", "nox"]]
    )
    new[[*measures, "nox"]] = new[[*measures, "nox"]].interpolate(
        limit_direction="both"
    )
    windows = new.assign(
        **{
            f"{name}_lag{k}": new[name].shift(k)
            for name in [*measures, "wind"]
            for k in (1, 2)
        }
    )[2:]
    assert scored["reading_id"].tolist() == windows["reading_id"].tolist()
    assert np.allclose(
        np.stack(scored["inputs"]),
        np.hstack([new[measures].shift(k)[2:] for k in (2, 1, 0)]),
    )
    expected = _predict_directly(spark, Model.load(spark, f"{tmp_path}/model"), windows)
    # An interpolated value can fall on a split threshold, where floating-point rounding determines the branch.
    assert np.isclose(scored["predicted"], expected).mean() > 0.995
    assert scored["predicted"].equals(scored["predicted_before"])
    target = windows["nox"].shift(-3)
    assert (target - scored["predicted"].to_numpy()).abs().mean() < 0.9 * (
        target - history["nox"].mean()
    ).abs().mean()


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_saved_undated_forecaster_continues_day_numbering(
    spark, request, tmp_path, tables
):
    input_dir = request.getfixturevalue(tables)
    scored = (
        forecasting.score_saved_undated_forecaster(spark, input_dir, str(tmp_path))
        .toPandas()
        .sort_values("row_id")
    )
    model = Model.load(spark, f"{tmp_path}/model")
    numeric_cols = [*model.features.numeric, "num_orders"]
    orders = pd.read_parquet(f"{input_dir}/meal_orders.parquet")
    history, new = (
        pdf.assign(
            **pdf[numeric_cols].astype(float).interpolate(limit_direction="both")
        )
        for pdf in _split_history_and_new(
            orders[["row_id", *numeric_cols, *model.features.coded]]
        )
    )
    q1, q3 = history["num_orders"].quantile([0.25, 0.75])
    is_inlier = history["num_orders"].between(
        q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    )
    history, new = history[is_inlier].dropna(), new.dropna()
    new = new.assign(day_no=len(history) - 1 + np.arange(len(new)))
    assert (
        scored[["row_id", "day_no"]].to_numpy().tolist()
        == new[["row_id", "day_no"]].to_numpy().tolist()
    )
    assert scored["predicted"].tolist() == pytest.approx(
        _predict_directly(spark, model, new)
    )
    assert scored["predicted"].equals(scored["predicted_before"])
    if len(new) >= 500:
        errors = (
            new["num_orders"] - pred
            for pred in (scored["predicted"].to_numpy(), history["num_orders"].mean())
        )
        assert next(errors).abs().mean() < 0.9 * next(errors).abs().mean()


def test_reported_leaves_partition_training_rows_and_apply_l2_penalty(spark, data_dir):
    trees = sorted(boosting.report_boosted_leaves(spark, data_dir).collect())
    orders = pd.read_parquet(f"{data_dir}/factory_orders.parquet").sort_values("row_id")
    train = orders[: int(0.7 * len(orders))]
    features = train[list(ORDER_QUANTITIES)].to_numpy()
    residuals = train["planned_qty"] - train["planned_qty"].mean()
    assert [tree.tree_no for tree in trees] == list(range(100))
    for tree in trees:
        leaf_mask = (
            (features[:, None] >= tree.lowest) & (features[:, None] <= tree.highest)
        ).all(axis=2)
        assert tree.n_train == len(train) and (leaf_mask.sum(axis=1) == 1).all()
        assert (
            leaf_mask.sum(axis=0).tolist() == tree.leaf_rows
            and min(tree.leaf_rows) >= 20
            and len(tree.lowest) <= 32
        )
        expected = (
            0.1 * (residuals.to_numpy() @ leaf_mask) / (leaf_mask.sum(axis=0) + 10)
        )
        assert tree.leaf_values == pytest.approx(expected, abs=1e-3)
        residuals -= leaf_mask @ tree.leaf_values
    assert rmse(residuals, 0) < 0.7 * train["planned_qty"].std()


def test_forecast_components_have_expected_form_and_sum_to_prediction(spark, data_dir):
    pdf = (
        forecasting.report_forecast_components(spark, data_dir)
        .toPandas()
        .sort_values("measured_at")
    )
    pdf = pdf.merge(
        pd.read_parquet(f"{data_dir}/air_readings.parquet")[["reading_id", "co", "no2"]]
    )
    pdf["day"] = (
        pdf["measured_at"] - pdf["measured_at"].min()
    ).dt.total_seconds() / 86_400
    assert pdf["segment"].is_monotonic_increasing and set(pdf["segment"]) == set(
        range(6)
    )
    assert np.allclose(
        pdf["predicted"], pdf["trend"] + pdf["seasonal"] + pdf["feature_effect"]
    )
    assert (pdf.groupby("measured_at")["seasonal"].nunique() == 1).all()
    design_matrix = pdf[["co", "no2"]].assign(constant=1).to_numpy()
    assert np.allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, pdf["feature_effect"])[0],
        pdf["feature_effect"],
    )
    trend_coefs = np.array(
        [
            np.polyfit(group["day"], group["trend"], 1)
            for _, group in pdf.groupby("segment")
        ]
    )
    assert np.allclose(
        trend_coefs[pdf["segment"], 0] * pdf["day"] + trend_coefs[pdf["segment"], 1],
        pdf["trend"],
    )
    assert (
        np.abs(np.diff(pdf["trend"]))
        <= np.abs(trend_coefs[:, 0]).max() * np.diff(pdf["day"]) + 1e-6
    ).all()
    train, test = (pdf[pdf["split"] == name] for name in ("train", "test"))
    assert (len(train), len(test)) == (len(pdf) * 8 // 10, len(pdf) - len(train))
    assert rmse(test["actual"], test["predicted"]) < 0.7 * rmse(
        test["actual"], train["actual"].mean()
    )


def test_classifier_is_fitted_and_saved_with_only_selected_features(
    spark, data_dir, tmp_path
):
    pdf = (
        boosting.train_selected_classifier(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("row_id")
    )
    users = (
        pd.read_parquet(f"{data_dir}/user_activity.parquet")
        .set_index("row_id")
        .loc[pdf.index]
    )
    (names,) = set(map(tuple, pdf["feature_names"]))
    strongest = (
        users[["sessions", "active_days", "play_minutes"]]
        .corrwith(pdf["actual"])
        .abs()
        .idxmax()
    )
    assert (
        strongest in names
        and "app_build" not in names
        and list(names) == [n for n in users.columns if n in names]
    )
    assert Model.load(spark, f"{tmp_path}/model").features.names == list(names)
    assert pdf["actual"].tolist() == users["d3_come"].tolist() and pdf.index.is_unique
    assert (pdf["predicted"] == (pdf["probability"] > 0.5)).all()
    assert (pdf["actual"] == pdf["predicted"])[pdf["split"] == "test"].mean() >= 0.7
