"""Test quantiles, outlier bounds, scalers, splits and profiles against NumPy and hand-computed results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, connect_duckdb, frame, collect_sorted
from tidecast.jobs.cleaning import approx_outlier_bounds
from tidecast.jobs.profiling import approx_one_hot_width
from tidecast.jobs.scaling import approx_robust_scalers, fit_scalers
from tidecast.operators.metrics import (
    class_report,
    compute_classification_metrics,
    compute_regression_metrics,
)
from tidecast.operators.order import add_row_positions
from tidecast.operators.outliers import (
    OutlierBounds,
    fit_outlier_bounds,
    remove_outliers,
)
from tidecast.operators.quantiles import (
    compute_exact_quantiles,
    compute_grouped_quantiles,
    value_counts,
)
from tidecast.operators.scaling import (
    SCALER_KINDS,
    ScaleParams,
    Scaler,
    fit_scaler,
    compute_indicator_scale,
)
from tidecast.operators.splits import (
    SplitRatios,
    filter_first_n_by_id,
    split_by_id,
    synthetic_day_number,
    add_split_column,
)

PROBABILITIES = [0.0, 0.25, 0.5, 0.75, 1.0]


def test_exact_quantiles_match_numpy_on_edge_case_distributions(spark):
    rng, n = np.random.default_rng(0), 50_002
    samples = {
        "normal": rng.normal(size=n),
        "far from zero": 1e9 + rng.normal(size=n) * 1e-4,
        "any magnitude": rng.choice([-1, 1], n) * np.exp(rng.uniform(-700, 700, n)),
        "one hot value": np.where(rng.random(n) < 0.6, 0.1, rng.random(n)),
        "zeros": rng.choice([-0.0, 0.0], n),
    }
    schema = ", ".join(f"`{name}` double" for name in samples)
    missing_rows = [
        (value,) * len(samples) for value in (None, math.nan, math.inf, -math.inf)
    ]
    actual = compute_exact_quantiles(
        frame(spark, [*zip(*samples.values()), *missing_rows], schema),
        list(samples),
        PROBABILITIES,
    )
    for name, values in samples.items():
        assert actual[name] == (
            n,
            pytest.approx(np.quantile(values, PROBABILITIES), rel=1e-15, abs=0),
        ), name


def test_grouped_quantiles_match_numpy_when_groups_span_chunks(spark, configure):
    configure(rowsPerPiece=7)
    rng = np.random.default_rng(1)
    groups = {
        key: rng.integers(0, 60, size).astype(float)
        for key, size in [(1, 300), (2, 1), (3, 2), (None, 11)]
    }
    df = frame(
        spark,
        [(key, x) for key, values in groups.items() for x in values] + [(4, None)],
        "key int, x double",
    )
    actual_df = compute_grouped_quantiles(
        value_counts(df, ["key"], "x"), ["key"], {"low": 0.25, "high": 0.9}
    )
    expected = [
        (key, len(values), *np.quantile(values, [0.25, 0.9]).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(collect_sorted(actual_df), expected)


def test_outlier_bounds_are_inclusive(spark):
    values = [-4.5, -4.0, 2.0, 3.0, 4.0, 5.0, 6.0, 12.0, 12.5, None, math.nan, math.inf]
    df = frame(spark, [(x,) for x in values], "x double")
    assert fit_outlier_bounds(df, "x") == OutlierBounds(9, 2.0, 6.0, -4.0, 12.0)
    assert [x for (x,) in collect_sorted(remove_outliers(df, "x"))] == values[1:8]
    assert remove_outliers(df.where("x IS NULL"), "x").count() == 0


@pytest.mark.parametrize(
    ("kind", "centre", "scale"),
    [("standard", 4, math.sqrt(12.5)), ("minmax", 1, 9), ("robust", 2.5, 3)],
)
def test_scalers_fit_save_and_invert(spark, tmp_path, kind, centre, scale):
    rows = [(a, 0.1, None) for a in (1.0, 2.0, 3.0, 10.0, math.nan)]
    df = frame(spark, rows, "a double, constant double, empty int")
    fit_scaler(df, df.columns, kind).save(spark, f"{tmp_path}/scaler.json")
    scaler = Scaler.load(spark, f"{tmp_path}/scaler.json")
    assert scaler.scales == {
        "a": pytest.approx((4, centre, scale)),
        "constant": (5, 0.1, 1),
        "empty": (0, None, None),
    }
    restored_df = scaler.transform(df).select(
        scaler.restored("a", F.col("a")), "constant", "empty"
    )
    assert_same_rows(
        collect_sorted(restored_df)[:4], [(a, 0.0, None) for a in (1.0, 2.0, 3.0, 10.0)]
    )


@pytest.mark.parametrize("kind", SCALER_KINDS)
def test_indicator_scales_from_counts_match_fitted_scales(spark, kind):
    df = spark.range(6).select(
        *((F.col("id") < n_set).alias(f"set{n_set}") for n_set in range(7))
    )
    fitted = fit_scaler(df, df.columns, kind).scales
    assert [compute_indicator_scale(n_set, 6, kind) for n_set in range(7)] == [
        pytest.approx(scale) for scale in fitted.values()
    ]
    assert compute_indicator_scale(0, 0, kind) == ScaleParams(0, None, None)


def test_rejects_unknown_scaler(spark, tiny_dir):
    with pytest.raises(ValueError, match="unknown scaler"):
        fit_scalers(spark, tiny_dir, kinds=["standard", "quantile"])


def test_floor_each_changes_split_boundary_rounding():
    assert SplitRatios(0.7, 0.1).ends(10) == (7, 7)
    assert SplitRatios(0.7, 0.1, floor_each=True).ends(10) == (7, 8)
    assert SplitRatios(0.7, 0.15, floor_each=True).ends(90) == (62, 75)


@pytest.mark.parametrize("shares", [(0, 0.1), (0.9, 0.2), (0.5, -0.1), (math.nan, 0.1)])
def test_rejects_invalid_split_ratios(shares):
    with pytest.raises(ValueError, match="ratios"):
        SplitRatios(*shares)


@pytest.mark.parametrize("n_rows", [1, 90])
def test_split_by_id_matches_split_by_position_beyond_double_precision(spark, n_rows):
    df = spark.range(2**62, 2**62 + n_rows)
    ratios = SplitRatios(0.7, 0.15, floor_each=True)
    by_position_df = add_split_column(add_row_positions(df, ["id"]), ratios)
    assert collect_sorted(split_by_id(df, "id", ratios)) == collect_sorted(
        by_position_df, "id", "split"
    )
    assert collect_sorted(filter_first_n_by_id(df, "id", 7)) == collect_sorted(df)[:7]


def test_synthetic_day_numbers_repeat_at_split_boundaries(spark):
    df = frame(
        spark,
        [(n, pos) for n in (1, 2, 10) for pos in range(n)],
        "series_rows long, pos long",
    )
    days = [
        day for *_, day in collect_sorted(df.withColumn("day", synthetic_day_number()))
    ]
    assert days == [0, 0, 0, 0, 1, 2, 3, 4, 5, 6, 7, 7, 7]


def test_r2_handles_constant_single_and_shifted_actuals(spark):
    cases = {
        "single": [(1, 2)],
        "perfect constant": [(0.1, 0.1)] * 3,
        "missed constant": [(0.1, 0.1), (0.1, 0.2), (0.1, 0.1)],
        "plain": [(1, 1), (2, 3), (3, 3)],
        "shifted": [(1e9 + 1, 1e9 + 1), (1e9 + 2, 1e9 + 3), (1e9 + 3, 1e9 + 3)],
    }
    rows = [(key, *pair) for key, pairs in cases.items() for pair in pairs]
    df = frame(spark, rows, "k string, actual double, predicted double")
    r2_by_case = dict(collect_sorted(compute_regression_metrics(df, ["k"]), "k", "r2"))
    assert [r2_by_case[key] for key in cases] == [
        None,
        1,
        0,
        pytest.approx(0.5),
        pytest.approx(0.5),
    ]


def test_classification_metrics_match_hand_computed_values(spark):
    df = frame(
        spark,
        zip("aaaaa", [0, 0, 1, 2, 2], [0, 1, 1, 2, 0]),
        "k string, actual int, predicted int",
    )
    assert_same_rows(
        collect_sorted(compute_classification_metrics(df, ["k"])),
        [("a", 5, 3, 0.6, (1 / 2 + 4 / 3) / 3, 0.6, 0.6)],
    )
    per_class_df = (
        class_report(df, ["k"]).where("row_kind = 'class'").drop("k", "row_kind")
    )
    assert_same_rows(
        collect_sorted(per_class_df),
        [("0", 0.5, 0.5, 0.5, 2), ("1", 0.5, 1.0, 2 / 3, 1), ("2", 1.0, 0.5, 2 / 3, 2)],
    )


def _is_within_rank_error(estimate, sorted_values, p, relative_error):
    n = len(sorted_values)
    min_rank = max(math.floor((p - relative_error) * n), 1)
    max_rank = min(math.ceil((p + relative_error) * n) + 1, n)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_outlier_bounds_are_within_rank_error(spark, data_root):
    input_dir = f"{data_root}/sf0.1"
    values = (
        connect_duckdb(input_dir)
        .sql("SELECT nox FROM air_readings WHERE isfinite(nox) ORDER BY 1")
        .df()["nox"]
        .to_numpy()
    )
    (bounds,) = approx_outlier_bounds(spark, input_dir).collect()
    assert bounds.n_values == len(values)
    assert _is_within_rank_error(
        bounds.q1, values, 0.25, 0.001
    ) and _is_within_rank_error(bounds.q3, values, 0.75, 0.001)
    assert (
        bounds.n_kept
        == ((values >= bounds.lower_bound) & (values <= bounds.upper_bound)).sum()
    )


def test_approx_robust_scalers_are_within_rank_error(spark, data_dir):
    sql = """SELECT station_id, name, list(value ORDER BY value)
             FROM (UNPIVOT air_readings ON co, no2, nox, temperature, humidity) WHERE isfinite(value) GROUP BY 1, 2"""
    values_by_key = {
        (station, name): values
        for station, name, values in connect_duckdb(data_dir).sql(sql).fetchall()
    }
    actual = approx_robust_scalers(spark, data_dir).collect()
    assert len(actual) == len(values_by_key)
    for station, name, n_values, q1, centre, q3, scale in actual:
        values = values_by_key[station, name]
        assert (
            n_values == len(values) and q1 <= centre <= q3 and scale == (q3 - q1 or 1)
        )
        assert all(
            _is_within_rank_error(x, values, p, 0.01)
            for x, p in [(q1, 0.25), (centre, 0.5), (q3, 0.75)]
        )


def test_approx_one_hot_width_is_within_five_percent(spark, data_dir):
    actual = approx_one_hot_width(spark, data_dir).collect()
    connection = connect_duckdb(data_dir)
    assert len(actual) == 17
    for table, name, n_filled, n_flags in actual:
        ((n_non_null, n_distinct),) = connection.sql(
            f"SELECT count({name}), count(DISTINCT {name}) FROM {table}"
        ).fetchall()
        assert n_filled == n_non_null and abs(n_flags - n_distinct) <= max(
            2, 0.05 * n_distinct
        )


@pytest.mark.parametrize("n_rows", [0, 50])
def test_scale_params_are_independent_of_table_width(spark, n_rows):
    names = [f"x.{n}" for n in range(40)]
    df = spark.range(n_rows).selectExpr(
        *(f"nullif(id % {n + 1}, 2) AS `{name}`" for n, name in enumerate(names))
    )
    wide_scaler = fit_scaler(df, names)
    narrow_scaler = fit_scaler(df, names[::8])
    assert list(wide_scaler.scales) == names
    assert all(
        wide_scaler.scales[name] == pytest.approx(scale)
        for name, scale in narrow_scaler.scales.items()
    )
