"""Streaming jobs. Each job processes the available input files and returns its persisted output.

Rerun a job with the same ``output_dir`` to resume: it reads only new files, without dropping or duplicating
rows. Results are independent of micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.jobs.datasets import (
    CSV_SCHEMAS,
    MODEL_SPLIT_KEYS,
    ORDER_QUANTITIES,
    ORDERS_RECIPE,
    STATION_KEYS,
    STORE_ITEM_KEYS,
    get_valid_class_predictions,
    get_valid_regression_predictions,
)
from tidecast.models.features import FeatureSet
from tidecast.operators.metrics import confusion_counts, compute_regression_metrics
from tidecast.operators.order import POS
from tidecast.operators.profile import compute_column_statistics
from tidecast.operators.splits import TRAIN, only, split_by_id
from tidecast.plans.fitted import FittedPreparation, fit_preparation
from tidecast.plans.preparation import PreparedDataset
from tidecast.plans.training import BOOSTED, Model, Trainer
from tidecast.runtime import run_concurrently
from tidecast.sources.storage import (
    resolve_output_folder,
    read_document,
    write_document,
    write_once,
)
from tidecast.sources.tables import read_table, stream_table
from tidecast.streaming.ordered import interpolate_stream, window_stream
from tidecast.streaming.rows import ingest_csv_records, prepare_stream
from tidecast.streaming.sinks import (
    append_to_table,
    upsert_latest_versions,
    upsert_into_table,
)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest power CSV files into a typed table and return skipped, rejected and loaded counts per file."""
    records = (
        stream_table(spark, data_dir, "csv_records")
        .where("dataset_key = 'power'")
        .drop("dataset_key")
    )
    folder = resolve_output_folder(spark, output_dir, "power-stream")
    ingested = ingest_csv_records(records, CSV_SCHEMAS["power"], "meter,", folder)
    return ingested.groupBy("file_id").agg(
        F.count_if(F.col("route") == "skipped").alias("n_skipped"),
        F.count_if(F.col("route") == "quarantine").alias("n_rejected"),
        F.count_if(F.col("route") == "loaded").alias("n_loaded"),
        F.sum(F.when(F.col("route") == "loaded", F.col("load_kw"))).alias(
            "total_load_kw"
        ),
    )


def stream_demand_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest demand record per store, item and day, and quarantine rows with a null date."""
    folder = resolve_output_folder(spark, output_dir, "demand-stream")
    keys = [*STORE_ITEM_KEYS, "sale_date"]
    demand = stream_table(spark, data_dir, "store_demand")
    valid_demand = demand.where("sale_date IS NOT NULL")
    merged, _ = run_concurrently(
        spark,
        [
            lambda: upsert_latest_versions(
                valid_demand, keys, "row_id", f"{folder}/demand", date="sale_date"
            ),
            lambda: append_to_table(
                demand.where("sale_date IS NULL"), f"{folder}/quarantine"
            ),
        ],
    )
    return merged


def stream_column_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update completeness counts and scaler statistics per station, so scaling needs no rescan."""
    measure_cols = ["co", "nmhc", "no2", "nox", "ozone", "humidity"]
    statistics = compute_column_statistics(
        stream_table(spark, data_dir, "air_readings"), STATION_KEYS, measure_cols
    )
    return upsert_into_table(
        statistics,
        [*STATION_KEYS, "column_name"],
        resolve_output_folder(spark, output_dir, "station-stats"),
    )


def stream_interpolate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interpolate missing NOx per station once the next valid value arrives. IDs must increase across runs."""
    readings = stream_table(spark, data_dir, "air_readings", whole_backlog=True)
    return interpolate_stream(
        readings,
        "reading_id",
        STATION_KEYS,
        "nox",
        resolve_output_folder(spark, output_dir, "filled-nox"),
    )


def stream_history_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, length: int = 7
) -> DataFrame:
    """Append a labelled lookback window of units for each new demand row. IDs must increase across runs."""
    demand = stream_table(spark, data_dir, "store_demand", whole_backlog=True).where(
        "units IS NOT NULL"
    )
    folder = resolve_output_folder(spark, output_dir, "demand-windows")
    windows = window_stream(demand, "row_id", STORE_ITEM_KEYS, "units", length, folder)
    return windows.select(
        "row_id", *STORE_ITEM_KEYS, POS, "history", F.col("units").alias("target")
    )


def stream_prepare_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag outliers and scale new readings using statistics fitted once on the first 80% of the initial data."""
    folder = resolve_output_folder(spark, output_dir, "prepared-readings")
    measure_cols = ["co", "no2", "nox"]

    def fit_and_save(path: str) -> None:
        train_df = only(
            split_by_id(read_table(spark, data_dir, "air_readings"), "reading_id"),
            TRAIN,
        )
        fit_preparation(train_df, "nox", measure_cols, [], path)

    fitted = FittedPreparation.load(
        spark, write_once(spark, f"{folder}/fitted", fit_and_save)
    )
    readings = stream_table(spark, data_dir, "air_readings").select(
        "reading_id", *measure_cols
    )
    prepared = prepare_stream(readings, fitted, folder)
    scaled_cols = [
        F.when(F.col("status") == "ok", F.col(name)).alias(name)
        for name in measure_cols
    ]
    return prepared.select("reading_id", "status", *scaled_cols)


def stream_score_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score new order plans with a boosted model trained once on the first 70% of the initial data."""
    folder = resolve_output_folder(spark, output_dir, "order-scores")

    def fit_and_save(path: str) -> None:
        train_df = only(
            split_by_id(
                read_table(spark, data_dir, "factory_orders"),
                "row_id",
                ORDERS_RECIPE.ratios,
            ),
            TRAIN,
        )
        Trainer(
            PreparedDataset(train_df, ORDERS_RECIPE, FeatureSet(ORDER_QUANTITIES)),
            BOOSTED,
        ).fit().save(spark, path)
        write_document(
            spark,
            f"{path}/last_train_id.json",
            train_df.agg(F.max("row_id")).first()[0],
        )

    model_path = write_once(spark, f"{folder}/model", fit_and_save)
    scores = (
        Model.load(spark, model_path)
        .score(stream_table(spark, data_dir, "factory_orders"))
        .select(
            "row_id",
            (
                F.col("row_id")
                > read_document(spark, f"{model_path}/last_train_id.json")
            ).alias("is_new"),
            F.col(ORDERS_RECIPE.target).cast("double").alias("actual"),
            "predicted",
        )
    )
    return append_to_table(scores, folder)


def stream_daily_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert daily error metrics per regression model. Late records are always accepted; duplicates count once."""
    predictions = stream_table(spark, data_dir, "scored_values").withColumn(
        "scored_on", F.to_date("scored_at")
    )
    keys = ["model_id", "scored_on"]
    metrics = compute_regression_metrics(
        get_valid_regression_predictions(
            predictions.where("scored_on IS NOT NULL"), keys
        ),
        keys,
    ).drop("r2")
    return upsert_into_table(
        metrics,
        keys,
        resolve_output_folder(spark, output_dir, "daily-errors"),
        date="scored_on",
    )


def stream_confusion_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert confusion matrix counts per classifier. Records are deduplicated however late they arrive."""
    label_renames = {"actual": "actual_label", "predicted": "predicted_label"}
    counts = confusion_counts(
        get_valid_class_predictions(stream_table(spark, data_dir, "scored_labels")),
        MODEL_SPLIT_KEYS,
    )
    folder = resolve_output_folder(spark, output_dir, "confusion-counts")
    return upsert_into_table(
        counts.withColumnsRenamed(label_renames),
        [*MODEL_SPLIT_KEYS, *label_renames.values()],
        folder,
    )
