"""Tests for the forecaster against known synthetic signals and a reference model fitted on raw rows."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import frame, rmse, collect_sorted
from tidecast.errors import InvalidInputError
from tidecast.models.features import FeatureSet
from tidecast.models.forecaster import Forecaster, ForecastProblem
from tidecast.models.posterior import (
    NOISE_SCALE,
    REGRESSOR_SCALE,
    TREND_SCALE,
    AdditiveParams,
)
from tidecast.models.series_forecasts import (
    DailySeriesSpec,
    evaluate_candidates_per_series,
    forecast_series,
)

FEATURES = FeatureSet(["x"], {"shop": ["a", "b", "c"], "shift": ["day", "night"]})
N_ROWS, N_TRAIN = 1_500, 1_200
VARIANTS = [
    AdditiveParams(seasonality_mode=mode, growth=growth)
    for mode in ("additive", "multiplicative")
    for growth in ("flat", "linear")
]


@pytest.fixture(scope="module")
def planted(spark):
    """Additive and multiplicative series with a piecewise linear trend, weekly seasonality, a regressor and a flag."""
    rng = np.random.default_rng(2)
    days = 19_000 + np.arange(N_ROWS) / 4
    x = rng.normal(size=N_ROWS)
    shop = rng.integers(-1, 3, N_ROWS)
    shift = rng.integers(-1, 2, N_ROWS)
    trend = 50 + 0.6 * (days - 19_000) - 0.4 * np.maximum(days - 19_120, 0)
    effect = 0.2 * np.sin(2 * np.pi * days / 7) + 0.05 * x + 0.1 * (shop == 1)
    noise = rng.normal(size=N_ROWS)
    split = np.repeat(["train", "val", "test"], [N_TRAIN, 150, 150])
    rows = zip(
        days,
        split,
        1e6 + x,
        shop,
        shift,
        trend + 100 * effect + noise,
        trend * (1 + effect) + noise,
    )
    schema = "days double, split string, x double, shop int, shift int, additive double, multiplicative double"
    return frame(spark, rows, schema).checkpoint()


def _collect_forecasts(model, df):
    return (
        model.predict(df, F.col("days"), FEATURES, "predicted")
        .toPandas()
        .sort_values("days")
    )


@pytest.mark.parametrize("mode", ["additive", "multiplicative"])
def test_true_variant_has_lowest_loss_and_moment_losses_match_row_level_rmse(
    spark, planted, tmp_path, mode
):
    problem = ForecastProblem(planted, F.col("days"), FEATURES, mode)
    losses = problem.losses(VARIANTS)
    assert VARIANTS[np.argmin(losses)] == AdditiveParams(seasonality_mode=mode)
    assert min(losses) < 1.3
    for index, (params, loss) in enumerate(zip(VARIANTS, losses)):
        problem.fit(params).save(spark, f"{tmp_path}/{index}")
        val = _collect_forecasts(
            Forecaster.load(spark, f"{tmp_path}/{index}"),
            planted.where("split = 'val'"),
        )
        assert rmse(val[mode], val["predicted"]) == pytest.approx(loss, rel=1e-7)


@pytest.mark.parametrize(
    ("params", "copies"),
    [
        (AdditiveParams(), 1),
        (AdditiveParams(), 40),
        (AdditiveParams(changepoint_scale=0.005, seasonality_scale=0.01), 1),
        (AdditiveParams(changepoints=4, changepoint_spacing="observations"), 1),
    ],
    ids=["default", "seven rows an hour", "tight priors", "four changepoints"],
)
def test_fit_matches_posterior_mode_from_raw_design_matrix(planted, params, copies):
    planted = planted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    model = ForecastProblem(planted, F.col("days"), FEATURES, "additive").fit(params)
    train = _collect_forecasts(model, planted.where("split = 'train'"))
    n_changepoints = params.changepoints
    days = train["days"].to_numpy()
    y_scale = train["additive"].abs().max()
    t = (days - days[0]) / (days[-1] - days[0])
    y = train["additive"].to_numpy() / y_scale
    harmonics = [(7, k) for k in (1, 2, 3)] + [(1, k) for k in (1, 2, 3, 4)]
    fourier_terms = [
        fn(2 * np.pi * k * days / period)
        for period, k in harmonics
        for fn in (np.sin, np.cos)
    ]
    indicators = [
        train[name] == code
        for name, values in FEATURES.coded.items()
        for code in range(len(values))
    ]
    regressors = [
        (train["x"] - train["x"].mean()) / train["x"].std(ddof=0),
        *indicators,
    ]
    hinges = [
        np.maximum(t - knot, 0) for knot in np.linspace(0, 0.8, n_changepoints + 1)[1:]
    ]
    design_matrix = np.column_stack(
        [np.ones(len(t)), t, *fourier_terms, *regressors, *hinges]
    ).astype(float)
    scales = np.repeat(
        [TREND_SCALE, params.seasonality_scale, REGRESSOR_SCALE],
        [2, len(fourier_terms), len(regressors)],
    )
    gram = design_matrix.T @ design_matrix
    xty = design_matrix.T @ y
    deltas = np.ones(n_changepoints)
    variance = 1e-4
    for _ in range(1_000):
        precisions = np.concatenate(
            [scales**-2, 1 / (params.changepoint_scale * (np.abs(deltas) + 1e-14))]
        )
        weights = np.linalg.solve(gram + variance * np.diag(precisions), xty)
        sse = y @ y - 2 * weights @ xty + weights @ gram @ weights
        deltas = weights[-n_changepoints:]
        variance = sse / (len(t) + variance / NOISE_SCALE**2)
    assert (
        rmse(train["predicted"], design_matrix @ weights * y_scale) < 0.02 / copies**0.5
    )


def test_candidates_can_have_different_changepoint_counts(planted):
    problem = ForecastProblem(planted, F.col("days"), FEATURES, "additive")
    linear_loss, piecewise_loss, repeated_loss = problem.losses(
        [AdditiveParams(changepoints=n) for n in (0, 2, 0)]
    )
    assert linear_loss == repeated_loss > 10 * piecewise_loss


def test_rejects_model_over_memory_limit_before_scan(planted, configure):
    configure(modelBytes=10_000)
    with pytest.raises(InvalidInputError, match="fewer flags"):
        ForecastProblem(planted, F.col("days"), FEATURES, "additive").fit()


@pytest.mark.parametrize(
    ("days", "values"),
    [
        ([5.0], [7.0]),
        ([5.0] * 4, [7.0] * 4),
        (range(40), [0.0] * 40),
        (range(900), [-3.0] * 900),
    ],
    ids=["one row", "one instant", "all zero", "constant"],
)
def test_degenerate_series_forecast_their_constant_value(spark, days, values):
    history = [("train", float(day), value) for day, value in zip(days, values)]
    df = frame(spark, history, "split string, d double, y double")
    problem = ForecastProblem(df, F.col("d"), FeatureSet(), "y")
    for params in VARIANTS:
        forecast_df = problem.fit(params).predict(
            spark.range(1), F.lit(days[-1] + 1.0), FeatureSet(), "y"
        )
        assert forecast_df.first()["y"] == pytest.approx(values[0], abs=1e-3)
    with pytest.raises(ValueError, match="no validation rows"):
        problem.losses(VARIANTS)


@pytest.fixture(scope="module")
def daily(spark):
    rng = np.random.default_rng(4)
    start = datetime.date(2021, 1, 1)
    rows = [
        (
            key,
            start + datetime.timedelta(day),
            int(level + day / 10 + 8 * (day % 7 == 5) + 20 * promo),
            int(promo),
        )
        for key, length, level in [(1, 300, 40), (2, 120, 400), (3, 2, 5), (4, 3, 5)]
        for day, promo in enumerate(rng.random(length) < 0.2)
    ]
    return frame(spark, rows, "key int, day date, units int, promo int").checkpoint()


SPEC = DailySeriesSpec(["key"], "day", "units", ["promo"])


def test_per_series_forecast_matches_standalone_fit(daily):
    forecasts = forecast_series(daily, SPEC).checkpoint()
    assert collect_sorted(
        forecasts.where("predicted IS NULL").select("key").distinct()
    ) == [(3,)]
    series_df = forecasts.where("key = 1")
    days = F.unix_date("day").cast("double")
    features = FeatureSet(["promo"])
    pdf = (
        ForecastProblem(series_df, days, features, "units")
        .fit()
        .predict(series_df, days, features, "alone")
        .toPandas()
    )
    assert pdf["predicted"].to_numpy() == pytest.approx(
        pdf["alone"].to_numpy(), abs=1e-4
    )
    assert rmse(pdf["units"], pdf["predicted"]) < 1


def test_every_series_with_validation_rows_has_exactly_one_best_variant(daily):
    results = evaluate_candidates_per_series(daily, SPEC, VARIANTS).toPandas()
    best = results[results["is_best"]].set_index("key").sort_index()
    assert best.index.tolist() == [1, 2] and len(results) == 2 * len(VARIANTS)
    assert (best["loss"] == results.groupby("key")["loss"].min()).all()
    assert (best["growth"] == "linear").all() and (
        best["loss"] < best["baseline_loss"]
    ).all()
