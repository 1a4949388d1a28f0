"""Jobs that fit scalers on training rows, apply them and inverse-transform scaled values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.jobs.datasets import (
    MEALS_RECIPE,
    RETAIL_RECIPE,
    RETAIL_MEASURES,
    STATION_KEYS,
)
from tidecast.models.features import FeatureSet
from tidecast.operators.encoding import encode
from tidecast.operators.order import add_row_positions
from tidecast.operators.scaling import (
    SCALER_KINDS,
    check_scaler_kind,
    estimate_robust_scalers,
    fit_scaler,
    fit_series_scalers,
    scale_by_series,
)
from tidecast.operators.schema import cast_to_finite_doubles
from tidecast.operators.splits import SPLIT, TRAIN, only, split_by_id, add_split_column
from tidecast.plans.export import export_table, read_exported_target
from tidecast.plans.fitted import FittedPreparation, fit_preparation
from tidecast.plans.preparation import PreparedDataset
from tidecast.runtime import run_concurrently
from tidecast.sources.storage import materialise, resolve_output_folder, store_table
from tidecast.sources.tables import read_table


def fit_scalers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kinds: Sequence[str] = SCALER_KINDS,
) -> DataFrame:
    """Fit each scaler kind on the training readings, save it as ``<kind>.json`` and return the fitted statistics."""
    for kind in kinds:
        check_scaler_kind(kind)
    numeric_cols = [
        "co",
        "no2",
        "nox",
        "ozone",
        "temperature",
        "humidity",
        "battery_mv",
        "inlet_m",
    ]
    train_df = only(
        split_by_id(read_table(spark, data_dir, "air_readings"), "reading_id"), TRAIN
    )
    scalers = run_concurrently(
        spark, [partial(fit_scaler, train_df, numeric_cols, kind) for kind in kinds]
    )
    output_folder = resolve_output_folder(spark, output_dir, "scalers")
    for scaler in scalers:
        scaler.save(spark, f"{output_folder}/{scaler.kind}.json")
    return reduce(DataFrame.unionByName, (scaler.to_frame(spark) for scaler in scalers))


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale meal orders so training rows span [0, 1]. Validation and test rows may fall outside that range."""
    numeric_cols = ["week_no", "base_price", "checkout_price", "num_orders"]
    return _split_and_scale(
        read_table(spark, data_dir, "meal_orders"), numeric_cols, "minmax"
    )


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the heavy-tailed retail measures using the exact median and IQR of the training rows."""
    return _split_and_scale(
        read_table(spark, data_dir, "retail_months"),
        [*RETAIL_MEASURES, RETAIL_RECIPE.target],
        "robust",
    )


def _split_and_scale(
    df: DataFrame, numeric_cols: Sequence[str], kind: str
) -> DataFrame:
    split_df = split_by_id(df, "row_id").select("row_id", SPLIT, *numeric_cols)
    return fit_scaler(only(split_df, TRAIN), numeric_cols, kind).transform(split_df)


def scale_per_station(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each station's series chronologically and standardise it using its own training rows. Writes ``scalers``."""
    numeric_cols = ["co", "nox", "temperature"]
    readings_df = read_table(spark, data_dir, "air_readings").where(
        "measured_at IS NOT NULL"
    )
    numbered_df = add_row_positions(
        readings_df, ["measured_at", "reading_id"], STATION_KEYS
    )
    split_df = materialise(
        add_split_column(numbered_df).select(
            "reading_id", *STATION_KEYS, SPLIT, *numeric_cols
        )
    )
    output_folder = resolve_output_folder(spark, output_dir, "station-scalers")
    scalers_df = store_table(
        fit_series_scalers(only(split_df, TRAIN), STATION_KEYS, numeric_cols),
        f"{output_folder}/scalers",
    )
    return scale_by_series(split_df, scalers_df, STATION_KEYS)


def approx_robust_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and IQR per station and column in a single scan, using quantile sketches (1% rank error)."""
    numeric_cols = ["co", "no2", "nox", "temperature", "humidity"]
    return estimate_robust_scalers(
        read_table(spark, data_dir, "air_readings"),
        STATION_KEYS,
        numeric_cols,
        rank_error=0.01,
    )


def restore_exported_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export standardised meal orders, then inverse-transform the target to order counts using only the exported files."""
    output_folder = resolve_output_folder(spark, output_dir, "meal-export")
    orders_df = (
        read_table(spark, data_dir, "meal_orders")
        .select("row_id", MEALS_RECIPE.target)
        .dropna()
    )
    export_table(
        PreparedDataset(split_by_id(orders_df, "row_id"), MEALS_RECIPE, FeatureSet()),
        output_folder,
    )
    return read_exported_target(spark, output_folder).withColumn(
        "row_id", F.col("row_id").cast("bigint")
    )


def apply_fitted_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save outlier bounds, scalers and the supplier encoding, then apply them to the holdout rows.

    The first 80% of the monthly retail rows are used for fitting; the rest are the holdout.
    """
    output_folder = resolve_output_folder(spark, output_dir, "fitted-preparation")
    numeric_cols = ["retail_sales", "retail_transfers"]
    retail_df = split_by_id(
        cast_to_finite_doubles(
            read_table(spark, data_dir, "retail_months"), [RETAIL_RECIPE.target]
        ),
        "row_id",
    )
    fit_preparation(
        only(retail_df, TRAIN),
        RETAIL_RECIPE.target,
        numeric_cols,
        ["supplier"],
        output_folder,
    )

    fitted = FittedPreparation.load(spark, output_folder)
    is_outlier = fitted.is_outlier.alias("is_outlier")
    holdout_df = retail_df.where(F.col(SPLIT) != TRAIN).select(
        "row_id", is_outlier, *numeric_cols, "supplier"
    )
    encoded_df = encode(
        fitted.scaler.transform(holdout_df),
        fitted.codes,
        "supplier",
        into="supplier_flag",
    )
    return encoded_df.withColumn(
        "supplier_flag", F.col("supplier_flag").cast("int")
    ).drop("supplier")
