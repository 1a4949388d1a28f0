"""Tests for column name cleaning, label and one-hot encoding, lookup joins, class balancing and shuffling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import frame, collect_sorted
from tidecast.functions.columns import clean_name, clean_name_expr
from tidecast.jobs.encoding import balance_classes
from tidecast.jobs.ordering import shuffle_train_rows
from tidecast.models.features import MAX_FLAGS, FeatureSet
from tidecast.operators.encoding import decode, encode, build_value_codes
from tidecast.operators.lookup import join_lookup
from tidecast.operators.sampling import mark_balanced, undersample
from tidecast.operators.scaling import Scaler
from tidecast.operators.schema import drop_columns, normalise_column_names
from tidecast.sources.storage import materialise


def test_name_cleaning_matches_in_python_and_spark(spark):
    expected = {
        "a__ b": "a__b",
        " x'y": "_x_y",
        "a___b": "a__b",
        "NOx(GT)\n수량": "NOx(GT)_수량",
        "": "",
    }
    names_df = frame(spark, [(name,) for name in expected], "name string")
    assert (
        dict(collect_sorted(names_df.select("name", clean_name_expr(F.col("name")))))
        == expected
    )
    assert {name: clean_name(name) for name in expected} == expected


def test_rejects_colliding_and_unknown_column_names(spark):
    df = spark.range(1).selectExpr("id AS `a b`", "id AS a_b")
    with pytest.raises(ValueError, match="collide"):
        normalise_column_names(df)
    with pytest.raises(ValueError, match="not found"):
        drop_columns(df, ["A_B"])


def test_label_encoding_uses_code_point_or_numeric_order_and_round_trips(spark):
    texts = [None, "", " a", "10", "9", "Z", "a", "é", "é", "￿", "\U0001f600"]
    df = frame(spark, enumerate(texts, start=-1), "n long, text string")
    codes = materialise(build_value_codes(df, ["text", "n"]))
    encoded_df = encode(
        encode(df, codes, "text", into="text_no"), codes, "n", into="n_no"
    ).drop("text")
    assert collect_sorted(encoded_df) == [
        (n, n, n + 1) for n in range(-1, len(texts) - 1)
    ]
    assert collect_sorted(
        decode(encoded_df, codes, "text", "text_no"), "n", "text"
    ) == collect_sorted(df)


def test_salted_lookup_join_matches_broadcast_join(spark, configure, capsys):
    df = spark.range(3_000).selectExpr("id", "if(id % 3 = 0, null, id % 500) AS key")
    lookup_df = spark.range(400).selectExpr("nullif(id, 0) AS key", "id * 2 AS value")
    broadcast_rows = collect_sorted(join_lookup(df, lookup_df, ["key"]))
    configure(broadcastBytes=100, hotKeyRows=100)
    salted_df = join_lookup(df, lookup_df, ["key"])
    salted_df.explain()
    assert "_salt" in capsys.readouterr().out
    assert collect_sorted(salted_df) == broadcast_rows
    assert (
        len(broadcast_rows) == 3_000
        and broadcast_rows[0] == (0, None, 0)
        and broadcast_rows[401] == (401, 401, None)
    )


@pytest.mark.parametrize("n_values", [3, 50])
def test_one_hot_encodes_known_categories_only(spark, n_values):
    categories = [f"v{n:02}" for n in range(n_values)]
    features = FeatureSet.fit(
        frame(spark, [(value,) for value in categories], "text string"), [], ["text"]
    )
    df = features.encode(
        frame(spark, enumerate(["v01", "V01", None, "v02"]), "id long, text string")
    )
    assert collect_sorted(df) == [(0, 1), (1, -1), (2, -1), (3, 2)]
    features, df = features.narrowed(df, ["text_v00", "text_v02"])
    one_hot_df = df.select("id", features.scaled_array(Scaler.identity(features.names)))
    assert collect_sorted(one_hot_df) == [
        (0, [0, 0]),
        (1, [0, 0]),
        (2, [0, 0]),
        (3, [0, 1]),
    ]


def test_too_many_categories_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="flags"):
        FeatureSet.fit(
            spark.range(MAX_FLAGS + 1).selectExpr("string(id) AS text"), [], ["text"]
        )


def test_balanced_sampling_is_exact_unbiased_and_independent_of_partitioning(
    spark, configure
):
    label_expr = "CASE id % 12 WHEN 0 THEN 'rare' WHEN 1 THEN null ELSE 'common' END"
    df = spark.range(6_000).selectExpr("id", f"{label_expr} AS y")
    sampled_rows = collect_sorted(mark_balanced(df, "y", "id").where("kept"), "id", "y")
    assert Counter(label for _, label in sampled_rows) == {"rare": 500, "common": 600}
    assert np.mean(
        [row_id for row_id, label in sampled_rows if label == "common"]
    ) == pytest.approx(3_000, abs=250)
    configure(rowsPerPiece=300)
    assert (
        collect_sorted(
            mark_balanced(df.repartition(5), "y", "id").where("kept"), "id", "y"
        )
        == sampled_rows
    )
    assert (
        collect_sorted(mark_balanced(df, "y", "id", seed=1).where("kept"), "id", "y")
        != sampled_rows
    )


def test_undersampling_is_exact_unbiased_and_avoids_shuffle(spark, capsys):
    df = spark.range(60_000).selectExpr(
        "id", "int(CASE id % 12 WHEN 0 THEN 1 ELSE id % 2 * 2 END) AS code"
    )
    class_counts = [25_000, 5_000, 30_000]
    balanced_df = undersample(df, "code", class_counts, "id")
    balanced_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    sampled_rows = collect_sorted(balanced_df)
    assert Counter(code for _, code in sampled_rows) == {0: 6_000, 1: 5_000, 2: 6_000}
    assert np.mean(
        [row_id for row_id, code in sampled_rows if code != 1]
    ) == pytest.approx(30_000, abs=600)
    assert (
        collect_sorted(undersample(df.repartition(3), "code", class_counts, "id"))
        == sampled_rows
    )
    with pytest.raises(ValueError, match="not unique"):
        undersample(df.withColumn("id", F.lit(1)), "code", class_counts, "id")


def test_balancing_keeps_target_user_count_per_tier(spark, data_dir):
    tiers = balance_classes(spark, data_dir).toPandas().groupby("tier")
    cap = math.floor(1.2 * tiers.size().min())
    assert (
        tiers["kept"].sum().tolist()
        == tiers["n_kept"].first().tolist()
        == tiers.size().clip(upper=cap).tolist()
    )
    assert tiers["code"].first().tolist() == list(range(tiers.ngroups))


def test_only_training_rows_are_shuffled(spark, data_dir):
    pdf = shuffle_train_rows(spark, data_dir).toPandas().sort_values("row_id")
    train = pdf[pdf["split"] == "train"]
    holdout = pdf[pdf["split"] != "train"]
    assert pdf["pos"].tolist() == list(range(len(pdf)))
    assert sorted(train["new_pos"]) == list(range(math.floor(0.7 * len(pdf))))
    assert (holdout["new_pos"] == holdout["pos"]).all()
    assert abs(train["pos"].corr(train["new_pos"])) < 0.1
