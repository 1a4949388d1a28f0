"""End-to-end tests for preparation options, exports, run configs and the CLI."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.support import frame, rmse, collect_sorted
from tidecast.cli import main
from tidecast.jobs import preparing
from tidecast.plans.preparation import (
    PreparationConfig,
    prepare_classification,
    prepare_regression,
)
from tidecast.plans.run_files import read_run_file

EXAMPLES = sorted((Path(__file__).parent.parent / "examples").glob("*.yaml"))


def _read_export(export_dir):
    return pd.concat(
        pd.read_csv(part) for part in sorted((export_dir / "table").glob("*.csv"))
    )


@pytest.fixture(scope="module")
def shop(spark):
    """Return 20 daily rows with a null, an outlier, a sparse column and a second date, plus a synthetic bad date."""
    rows = [
        (
            10 * n,
            f"2021-02-{n + 1:02}",
            "1/2/2021",
            float(n),
            None if n % 2 else 1.0,
            "ab"[n % 2],
            100.0 + n,
        )
        for n in range(20)
    ]
    rows[4] = (*rows[4][:3], None, *rows[4][4:])
    rows[7] = (*rows[7][:6], 9_000.0)
    rows.append((1_000, "2021-02-30", *rows[0][2:]))
    schema = "row_id long, `sale day` string, printed string, `air temp` double, sparse double, kind string"
    schema += ", `cups sold` double"
    return frame(spark, rows, schema).checkpoint()


def test_regression_preparation_cleans_shifts_and_lags(shop):
    config = PreparationConfig(
        "cups sold",
        date="sale day",
        fw_steps=2,
        n_hist=2,
        detect_dates=True,
        shuffle_train=True,
    )
    prepared = prepare_regression(shop, config)
    inliers = [n for n in range(20) if n != 7]
    assert prepared.features.names == [
        "air_temp",
        "air_temp_lag1",
        "kind_a",
        "kind_b",
        "kind_lag1_a",
        "kind_lag1_b",
    ]
    assert collect_sorted(
        prepared.rows, "row_id", "air_temp", "air_temp_lag1", "kind_lag1", "cups_sold"
    ) == [
        (10 * day, day, lag, lag % 2, 100 + lead)
        for lag, day, lead in zip(inliers, inliers[1:], inliers[3:])
    ]
    _, splits, positions = zip(*collect_sorted(prepared.rows, "row_id", "split", "pos"))
    assert splits == ("train",) * 12 + ("val",) * 2 + ("test",) * 2
    assert sorted(positions[:12]) == list(range(12)) != list(
        positions[:12]
    ) and positions[12:] == (12, 13, 14, 15)
    assert collect_sorted(prepared.bad_dates, "row_id", "sale_day") == [
        (1_000, "2021-02-30")
    ]


@pytest.mark.parametrize(
    "dropped", [[], ["air temp"]], ids=["with gaps", "without gaps"]
)
def test_disabling_row_numbering_preserves_rows_and_splits(shop, dropped, capsys):
    config = PreparationConfig("cups sold", date="sale day", drop=dropped)
    numbered, unnumbered = (
        prepare_regression(shop, replace(config, number_rows=flag)).rows
        for flag in (True, False)
    )
    unnumbered.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert collect_sorted(unnumbered) == collect_sorted(numbered, *unnumbered.columns)


def test_classification_shifts_label_before_shuffling(shop):
    prepared = prepare_classification(shop, PreparationConfig("kind", fw_steps=1))
    assert prepared.labels == ["a", "b"] and prepared.features.names == ["cups_sold"]
    assert collect_sorted(prepared.rows, "row_id", "kind") == [
        (10 * n, (n + 1) % 2) for n in range(20)
    ]


@pytest.mark.parametrize("prepare", [prepare_regression, prepare_classification])
def test_preparing_empty_table_returns_no_rows(shop, prepare):
    assert prepare(shop.limit(0), PreparationConfig("cups sold")).rows.count() == 0


@pytest.mark.parametrize("prepare", [prepare_regression, prepare_classification])
@pytest.mark.parametrize(
    "recipe",
    [
        PreparationConfig("cups"),
        PreparationConfig("cups sold", drop=["Kind"]),
        PreparationConfig("kind", drop=["kind"]),
    ],
)
def test_missing_target_or_drop_column_raises(shop, prepare, recipe):
    with pytest.raises(ValueError, match="not found"):
        prepare(shop, recipe)


@pytest.mark.parametrize("path", EXAMPLES, ids=lambda path: path.name)
def test_example_configs_are_valid(path):
    pytest.importorskip("yaml")
    assert read_run_file(str(path)).description.target_col


def _write_sectioned_config(config_dir, defaults, search_space=None, **data_overrides):
    data = {
        "traindir": "in.csv",
        "target": "y",
        "train_val_test_ratio": [0.6, 0.3],
        "n_hist": 2,
        "date_col": None,
    }
    model = {
        "load_model": False,
        "hyperparameter_defaults": defaults,
        "hyperparameter_tuning": search_space,
    }
    run = {"tasktype": "Classification", "model": "xgboost", "modelpath": "saved"}
    sections = {
        "init_config": run,
        "data_config": data | data_overrides,
        "model_config": model,
    }
    (config_dir / "run.json").write_text(json.dumps(sections))
    return f"{config_dir}/run.json"


def test_sectioned_config_enables_feature_selection_and_sets_leaf_params(tmp_path):
    path = _write_sectioned_config(
        tmp_path, {"reg_lambda": 3, "min_child_weight": 7}, select_features=True
    )
    config = read_run_file(path).description
    assert config.select_features and config.params == {
        "leaf_penalty": 3,
        "smallest_leaf_weight": 7,
    }


@pytest.mark.parametrize(
    "fixed",
    [{"booster": "gblinear"}, {"objective": "count:poisson"}, {"subsample": 0.5}],
)
def test_unsupported_hyperparameters_that_affect_the_model_are_rejected(
    tmp_path, fixed
):
    with pytest.raises(ValueError, match="no parameters"):
        read_run_file(_write_sectioned_config(tmp_path, fixed))


def test_wide_export_contains_all_one_hot_columns_scaled_as_reported(
    spark, tiny_dir, tmp_path
):
    report = (
        preparing.prepare_wide_export(spark, tiny_dir, str(tmp_path))
        .toPandas()
        .set_index("column_name")
    )
    table = _read_export(tmp_path)
    assert table["pos"].tolist() == list(range(len(table)))
    features = sorted(set(report.index) - {"retail_sales_future"})
    assert table.columns.tolist() == [
        "row_id",
        "pos",
        "split",
        *features,
        "retail_sales_future",
        "date",
    ]
    train, test = (
        table.loc[table["split"] == name, report.index] for name in ("train", "test")
    )
    assert train.mean().to_numpy() == pytest.approx(0, abs=1e-9)
    assert test.max().to_numpy() == pytest.approx(report["test_max"].to_numpy())
    saved_scale = json.loads((tmp_path / "target_scaler.json").read_text())["scales"][
        "retail_sales_future"
    ]
    assert saved_scale["centre"] == report["centre"]["retail_sales_future"]
    assert len(pd.read_parquet(tmp_path / "bad_dates")) > 0


@pytest.mark.parametrize("kind", ["boosted", "additive"])
def test_cli_trains_and_scores_from_csv(spark, tmp_path, kind):
    rng, n_rows = np.random.default_rng(0), 300
    dates = pd.date_range("2021-01-01", periods=n_rows).strftime("%m/%d/%Y")
    table = pd.DataFrame({"Date": dates, "air temp": rng.random(n_rows)})
    table["shop's name"] = rng.choice(["north", "south"], n_rows)
    table["NOx(GT)"] = (
        50 + 20 * table["air temp"] + 10 * (table["shop's name"] == "north")
    )
    table.loc[5, "air temp"] = None
    table.to_csv(tmp_path / "in.csv", index=False)
    config = {"task_type": "Regression", "model_kind": kind, "target_col": "NOx(GT)"}
    config |= {"date_col": "Date", "mixed_dates": True}
    (tmp_path / "run.json").write_text(json.dumps(config))

    input_args = ["--input", f"{tmp_path}/in.csv", "--copy", f"{tmp_path}/copy"]
    main(["train", f"{tmp_path}/run.json", *input_args, "--output", f"{tmp_path}/run"])
    main(
        [
            "score",
            f"{tmp_path}/run/model",
            *input_args,
            "--output",
            f"{tmp_path}/scored",
        ]
    )
    scored = pd.read_parquet(tmp_path / "scored").set_index("row_id").sort_index()
    assert scored["shop_s_name"].tolist() == table["shop's name"].tolist()
    assert scored.index[scored["predicted"].isna()].tolist() == [5]
    assert rmse(scored["NOx(GT)"][-30:], scored["predicted"][-30:]) < 1


def test_export_can_be_used_as_preprocessed_training_input(spark, tiny_dir, tmp_path):
    base_config = {
        "task_type": "regression",
        "model_kind": "additive",
        "target_col": "nox",
    }
    export_config = {
        "input": f"{tiny_dir}/air_readings.parquet",
        "date_col": "measured_at",
        "drop_cols": ["station_id"],
    }
    train_config = {"date_col": "date", "mixed_dates": True, "preprocessed": True}
    train_config |= {
        "input": f"{tmp_path}/export/table",
        "drop_cols": ["reading_id", "pos", "split"],
    }
    for command, config in (("export", export_config), ("train", train_config)):
        (tmp_path / f"{command}.json").write_text(json.dumps(base_config | config))
        file_format = "parquet" if command == "export" else "csv"
        main(
            [
                command,
                f"{tmp_path}/{command}.json",
                "--format",
                file_format,
                "--output",
                f"{tmp_path}/{command}",
            ]
        )
    assert (
        pd.read_parquet(tmp_path / "train/scores").set_index("split")["r2"]["test"]
        > 0.6
    )
