"""Tests that row positions, interpolation and windows match plain Python results for any chunk size."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, frame, collect_sorted
from tidecast.operators.gaps import interpolate
from tidecast.operators.order import order_rows, add_row_positions
from tidecast.operators.pieces import CHUNK
from tidecast.operators.timeline import (
    add_positions_by_date,
    parse_dates,
    time_order_report,
    zip_by_position,
)
from tidecast.operators.windows import (
    build_history_windows,
    add_lead_columns,
    shift_target,
)

SERIES_LENGTHS = {"hot": 70, "Hot": 9, None: 12, "": 1, "dead": 6}


@pytest.fixture(params=[1, 4, 1000], ids=lambda size: f"pieces of {size}")
def any_piece_size(request, configure):
    configure(rowsPerPiece=request.param)


@pytest.fixture(scope="module")
def series():
    """Return ordered ``(key, id, step, value)`` rows per series, with tied steps, trailing null steps and long gaps."""
    rng, rows_by_key, next_id = np.random.default_rng(3), {}, 0
    for key, length in SERIES_LENGTHS.items():
        values = [
            None if rng.random() < 0.4 or 20 < i < 45 or key == "dead" else rng.normal()
            for i in range(length)
        ]
        steps = [None if i > length - 3 else i // 3 for i in range(length)]
        rows_by_key[key] = [
            (key, next_id + 10 * i, steps[i], values[i]) for i in range(length)
        ]
        next_id -= 10_000
    return rows_by_key


@pytest.fixture
def ordered(spark, series, any_piece_size):
    schema = "`the key` string, id long, step int, `x.y` double"
    df = frame(spark, [row for rows in series.values() for row in rows], schema)
    return order_rows(df, ["step", "id"], ["the key"])


def test_rows_are_numbered_within_each_series(ordered, series):
    expected = [
        (row[1], pos, len(rows))
        for rows in series.values()
        for pos, row in enumerate(rows)
    ]
    assert collect_sorted(ordered.numbered(), "id", "pos", "series_rows") == sorted(
        expected
    )


def test_interpolation_matches_pandas(ordered, series):
    expected = []
    for rows in series.values():
        filled = pd.Series([row[3] for row in rows], dtype=float).interpolate(
            limit_direction="both"
        )
        expected += [
            (row[1], pos, None if np.isnan(x) else x)
            for pos, (row, x) in enumerate(zip(rows, filled))
        ]
    actual = interpolate(ordered, ["x.y"], with_positions=True).rows
    assert_same_rows(collect_sorted(actual, "id", "pos", "`x.y`"), expected)


def test_interpolating_columns_in_batches_gives_same_values(ordered, configure):
    with_z = ordered.with_rows(
        ordered.rows.withColumn(
            "z", F.expr("if(pmod(hash(id), 11) = 0, hash(id), null)")
        )
    )
    expected = collect_sorted(
        interpolate(with_z, ["x.y", "z"]).rows, "id", "`x.y`", "z"
    )
    configure(gapLookupBytes=0)
    assert (
        collect_sorted(interpolate(with_z, ["x.y", "z"]).rows, "id", "`x.y`", "z")
        == expected
    )


def test_windows_span_chunk_boundaries(ordered, series):
    expected = [
        (rows[start + 6][1], start, [row[3] for row in rows[start : start + 5]])
        for rows in series.values()
        for start in range(len(rows) - 6)
    ]
    windows = build_history_windows(ordered, F.col("`x.y`"), length=5, ahead=2)
    assert collect_sorted(windows, "id", "start_pos", "history") == sorted(expected)


def test_lead_and_lag_preserve_original_columns(ordered, series):
    expected = [
        (rows[i][1], rows[i][3], rows[i - 1][1], rows[i + 2][1], i - 1, len(rows) - 3)
        for rows in series.values()
        for i in range(1, len(rows) - 2)
    ]
    df = add_lead_columns(
        ordered,
        2,
        lambda lead: {"a": lead(F.col("id"), -1), "b": lead(F.col("id"), 2)},
        behind=1,
    )
    assert collect_sorted(df, "id", "`x.y`", "a", "b", "pos", "series_rows") == sorted(
        expected
    )


def test_interpolation_replaces_non_finite_values_and_fills_edges_with_nearest(spark):
    values = [None, 1.0, float("nan"), float("inf"), 4.0, None]
    filled = interpolate(
        order_rows(frame(spark, enumerate(values), "id long, x double"), ["id"]), ["x"]
    )
    assert [x for _, x in collect_sorted(filled.rows, "id", "x")] == [1, 1, 2, 3, 4, 4]


def test_skewed_series_is_chunked_even_when_all_timestamps_are_equal(spark, configure):
    configure(rowsPerPiece=2_000)
    df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 100) AS key", "timestamp_ntz'2021-01-01' AS t"
    )
    chunk_sizes = (
        order_rows(df, ["t", "id"], ["key"]).rows.groupBy("key", CHUNK).count()
    )
    assert chunk_sizes.agg(F.max("count")).first()[0] < 4_500
    assert collect_sorted(
        chunk_sizes.where(F.col(CHUNK).isNotNull()).select("key").distinct()
    ) == [(-1,)]


def test_global_row_numbering_uses_one_hash_shuffle(spark, capsys):
    add_row_positions(spark.range(1_000), ["id"]).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == plan.count("Exchange") == 1
    assert "from_json" not in plan


def test_chunk_boundaries_preserve_order_of_extreme_keys(spark):
    ids = [-(2**63), -1, 0, 2**53, 2**53 + 1, 2**63 - 1]
    values = [float("-inf"), -1e308, 5e-324, 1e308, float("inf"), float("nan")]
    df = frame(spark, zip(ids, values), "id long, x double")
    for key in ("id", "x"):
        assert collect_sorted(add_row_positions(df, [key]), "pos", "id") == list(
            enumerate(ids)
        )


@pytest.mark.parametrize(
    "key",
    [
        "(1L << 62) + k",
        "-(1L << 62) - k * 1000",
        "timestamp_ntz'1970-01-01' + make_dt_interval(0, 0, 0, (k - 3) * 0.4)",
        "timestamp_ntz'9999-12-31' + make_dt_interval(0, 0, 0, k * 0.000001)",
        "timestamp_micros(k * 400000 - 1000000)",
        "date_add(date'1969-12-29', int(k))",
        "array(-0D, 0D, double('NaN'), double('-inf'), 1e305D, 1e306D, 1D)[k]",
        "concat(repeat('same start ', 20), k)",
        "cast(k AS decimal(30, 2))",
        "k > 2",
    ],
)
def test_low_cardinality_keys_of_any_type_are_chunked_evenly_and_numbered_correctly(
    spark, configure, key
):
    configure(rowsPerPiece=40)
    df = (
        spark.range(1_500)
        .selectExpr("id", "nullif(pmod(hash(id), 8), 7) AS k")
        .selectExpr("id", f"{key} AS key")
    )
    ordered = order_rows(df, ["key", "id"])
    expected = [
        row.id for row in df.sort(F.asc_nulls_last("key"), "id").select("id").collect()
    ]
    assert collect_sorted(ordered.numbered(), "pos", "id") == list(enumerate(expected))
    assert max(chunk.end - chunk.start for chunk in ordered.pieces()[0]) < 100


def test_query_plan_scales_to_large_chunk_counts(spark, configure):
    configure(rowsPerPiece=1)
    df = spark.range(130_000).selectExpr(
        "id", "id % 2 AS key", "id div 1000 AS t", "if(id % 14 < 2, id, null) AS x"
    )
    ordered = order_rows(df, ["t", "id"], ["key"])
    assert len(ordered.series_of_piece) > 30_000
    shifted = shift_target(interpolate(ordered, ["x"]), "x", 3).where("id < 129900")
    assert collect_sorted(
        shifted.groupBy(F.expr("pos = id div 2 AND x = id + 6")).count()
    ) == [(True, 129_900)]


def test_windows_use_one_scan_and_one_shuffle(spark, capsys):
    build_history_windows(
        order_rows(spark.range(1_000), ["id"]), F.col("id"), length=3
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("Range (") == 1


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_shift_target_returns_no_rows_when_table_is_too_short(spark, n_rows):
    filled = interpolate(
        order_rows(spark.range(n_rows).selectExpr("id", "id AS y"), ["id"]), ["y"]
    )
    assert filled.numbered().count() == n_rows
    assert shift_target(filled, "y", 3).count() == 0


def test_invalid_arguments_are_rejected(spark):
    df = spark.range(0)
    with pytest.raises(ValueError, match="order by"):
        order_rows(df, [])
    with pytest.raises(ValueError, match="at least one row"):
        build_history_windows(order_rows(df, ["id"]), F.col("id"), length=0)
    with pytest.raises(ValueError, match="date column"):
        add_positions_by_date(df, None, "id", into="at")


def test_zip_by_position_pads_shorter_table_with_nulls(spark):
    left = order_rows(
        frame(spark, [(5, "a"), (9, "b"), (70, "c")], "id long, x string"), ["id"]
    )
    right = order_rows(frame(spark, [(1, "p")], "id long, y string"), ["id"])
    assert collect_sorted(zip_by_position(left, right)) == [
        (0, "a", "p"),
        (1, "b", None),
        (2, "c", None),
    ]


def test_null_dates_do_not_hide_out_of_order_rows(spark):
    days = [datetime.date(2021, 1, day) if day else None for day in (5, 0, 4, 4, 6)]
    report = time_order_report(
        frame(spark, enumerate(days), "id long, day date"), "day", "id"
    )
    assert collect_sorted(report) == [(5, 1, 1, 1, False)]


def test_strict_parsing_rejects_invalid_dates_but_allows_missing_dates(spark):
    # The invalid date is synthetic test data.
    df = frame(
        spark,
        [(1, "2021-02-28"), (2, ""), (3, None), (4, "2021-02-30")],
        "id long, text string",
    )
    parsed_df = parse_dates(df.where("id < 4"), "text", "at", strict=True)
    assert collect_sorted(parsed_df, "id", "status") == [
        (1, "ok"),
        (2, "missing"),
        (3, "missing"),
    ]
    with pytest.raises(ValueError, match="2021-02-30"):
        parse_dates(df, "text", "at", strict=True)
