"""Export a prepared dataset for other tools and read it back."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.columns import column, quoted
from tidecast.models.features import Flag
from tidecast.operators.order import POS, SERIES_ROWS, lookup_by_index
from tidecast.operators.scaling import Scaler
from tidecast.operators.schema import require_distinct
from tidecast.operators.splits import SPLIT, TEST, SplitRatios, only, split_by_id
from tidecast.plans.preparation import PreparedDataset
from tidecast.runtime import (
    run_concurrently,
    get_size_setting,
    create_small_dataframe,
    compute_task_count,
)
from tidecast.sources.csv_files import (
    RFC_4180,
    WIDE_TABLE_COLUMNS,
    csv_text,
    read_csv_through_copy,
    write_csv,
    write_csv_lines,
)
from tidecast.sources.storage import write_document

# A scaled value takes about 20 bytes as text, even for an unset one-hot flag, so this is roughly 100 MB.
PLAIN_EXPORT_CELLS = 5_000_000


def export_table(prepared: PreparedDataset, output_dir: str) -> None:
    """Write all splits as one scaled CSV table, along with the metadata needed to invert the transformations.

    ``table`` holds the id, ``pos`` and ``split``, a column per feature and one-hot flag, the target and ``date``.
    Row order is preserved across part files. ``feature_scaler.json``, ``target_scaler.json`` or ``labels.json``,
    and any ``bad_dates`` are written alongside it.

    Part files are gzipped if the table has more than ``spark.tidecast.plainExportCells`` cells.
    """
    spark = prepared.rows.sparkSession
    config = prepared.recipe
    scaler, n_rows = run_concurrently(
        spark, [lambda: prepared.scaler, lambda: _get_row_count(prepared.rows)]
    )
    df = _partition_for_export(prepared, n_rows)
    key_cols = [
        name for name in (config.id_column, POS, SPLIT) if name in prepared.rows.columns
    ]
    require_distinct(
        [
            *key_cols,
            *prepared.features.names,
            config.target,
            *(["date"] if config.date else []),
        ],
        "columns",
    )
    # A one-hot flag has only two values, so format them once here instead of once per cell.
    feature_exprs = prepared.features.scaled_sql(scaler, flag_type="string")
    df = (
        df
        if prepared.labels is not None
        else scaler.subset([config.target]).transform(df)
    )
    fields = (
        {name: quoted(name) for name in key_cols}
        | feature_exprs
        | {config.target: quoted(config.target)}
    )
    fields |= {"date": quoted(config.date)} if config.date else {}
    is_large = n_rows * len(fields) > get_size_setting(
        spark, "plainExportCells", PLAIN_EXPORT_CELLS
    )

    def write_table() -> None:
        if is_large and len(prepared.features.flags) > WIDE_TABLE_COLUMNS:
            write_csv_lines(
                df,
                list(fields),
                list(_build_csv_segments(prepared, fields)),
                f"{output_dir}/table",
            )
        else:
            export_df = df.selectExpr(
                *(f"{sql} AS {quoted(name)}" for name, sql in fields.items())
            )
            write_csv(export_df, f"{output_dir}/table", is_large)

    run_concurrently(spark, [write_table, lambda: quarantine(prepared, output_dir)])
    save_fitted_state(prepared, output_dir)


def _build_csv_segments(
    prepared: PreparedDataset, fields: Mapping[str, str]
) -> Iterator[Column]:
    """Yield CSV line segments: one per categorical column's adjacent flags, and one per run of other fields."""
    flags = {flag.name: flag for flag in prepared.features.flags}
    for source_col, names in groupby(
        fields, lambda name: flags[name].column if name in flags else None
    ):
        if source_col is None:
            yield csv_text([fields[name] for name in names])
        else:
            yield _format_one_hot_fields(
                [flags[name] for name in names], prepared.scaler
            )


def _format_one_hot_fields(flags: Sequence[Flag], scaler: Scaler) -> Column:
    """Format a column's one-hot flags as CSV. At most one is set, so it is overlaid on a constant template."""
    scales = [scaler.scales[flag.name] for flag in flags]
    off_values, on_values = (
        [
            repr(float((x - centre) / scale)) if scale else ""
            for _, centre, scale in scales
        ]
        for x in (0, 1)
    )
    starts = accumulate((len(text) + 1 for text in off_values), initial=1)
    overlays = {
        flag.code: {"text": new, "start": start, "n": len(old)}
        for flag, new, start, old in zip(flags, on_values, starts, off_values)
    }
    overlay = lookup_by_index(
        overlays, "struct<text: string, start: int, n: int>", column(flags[0].column)
    )
    # Use binary because byte offsets resolve in constant time, while string offsets require a character scan.
    template = F.lit(",".join(off_values)).cast("binary")
    overlaid = F.overlay(
        template, overlay["text"].cast("binary"), overlay["start"], overlay["n"]
    )
    return F.coalesce(overlaid, template).cast("string")


def _get_row_count(df: DataFrame) -> int:
    return (
        (df.select(SERIES_ROWS).first() or [0])[0]
        if SERIES_ROWS in df.columns
        else df.count()
    )


def _partition_for_export(prepared: PreparedDataset, n_rows: int) -> DataFrame:
    """Repartition before one-hot expansion to shuffle narrow rows, sizing partitions for the expanded output."""
    df = prepared.rows
    n_partitions = compute_task_count(
        df.sparkSession, n_rows * (len(df.columns) + len(prepared.features.flags))
    )
    if POS not in df.columns:
        row_id = column(prepared.recipe.id_column)
        return df.repartitionByRange(n_partitions, row_id).sortWithinPartitions(row_id)
    partition_id = F.expr(f"int({POS} div {n_rows // n_partitions + 1})")
    return df.repartitionById(n_partitions, partition_id).sortWithinPartitions(POS)


def save_fitted_state(prepared: PreparedDataset, output_dir: str) -> None:
    """Write the feature scaler and either the target scaler or the label encoding and class count."""
    spark = prepared.rows.sparkSession
    prepared.scaler.subset(prepared.features.names).save(
        spark, f"{output_dir}/feature_scaler.json"
    )
    if prepared.labels is None:
        prepared.scaler.subset([prepared.recipe.target]).save(
            spark, f"{output_dir}/target_scaler.json"
        )
    else:
        codes = [
            {"label": label, "code": code} for code, label in enumerate(prepared.labels)
        ]
        write_document(spark, f"{output_dir}/labels.json", codes)
        write_document(spark, f"{output_dir}/n_classes.json", len(codes))


def quarantine(prepared: PreparedDataset, output_dir: str) -> None:
    """Write the raw rows with unparseable dates, if the input has a string date column."""
    if prepared.bad_dates is not None:
        prepared.bad_dates.write.parquet(f"{output_dir}/bad_dates")


def read_exported_target(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each row's string id, ``split``, and ``scaled`` and ``restored`` target, using only the export."""
    scaler = Scaler.load(spark, f"{export_dir}/target_scaler.json")
    (target,) = scaler.scales
    df = spark.read.options(**RFC_4180).csv(f"{export_dir}/table")
    scaled = column(target).cast("double")
    return df.select(
        column(df.columns[0]),
        SPLIT,
        scaled.alias("scaled"),
        scaler.restored(target, scaled).alias("restored"),
    )


def reload_export(
    spark: SparkSession, export_dir: str, ratios: SplitRatios = SplitRatios()
) -> DataFrame:
    """Load a regression export as a typed DataFrame, re-split it in line order and unscale the target.

    The first call writes a Parquet ``copy`` alongside the table, which later calls read instead.
    """
    scaler = Scaler.load(spark, f"{export_dir}/target_scaler.json")
    (target,) = scaler.scales
    export_df = read_csv_through_copy(
        spark,
        f"{export_dir}/table",
        f"{export_dir}/copy",
        id_column="_line",
        line_breaks=True,
    )
    split_df = split_by_id(
        export_df.drop(POS).withColumnRenamed("_line", POS), POS, ratios
    )
    return split_df.withColumn(target, scaler.restored(target, column(target)))


def range_report(prepared: PreparedDataset) -> DataFrame:
    """Return each exported column's ``centre`` and ``scale``, and its scaled min and max on the test split.

    Test values far outside the training range indicate drift before any model is fitted.
    """
    scales = prepared.scaler.scales
    flags = {flag.name: flag for flag in prepared.features.flags}
    numeric_cols = [name for name in scales if name not in flags]
    ranges_df = only(prepared.rows, TEST).agg(
        F.array(*(F.array(F.min(column(n)), F.max(column(n))) for n in numeric_cols))
    )
    ranges = dict(zip(numeric_cols, ranges_df.collect()[0][0]))
    for name, flag in flags.items():
        code_counts = prepared.flag_counts.get((TEST, flag.column), {})
        ranges[name] = (
            (code_counts.keys() == {flag.code}, flag.code in code_counts)
            if code_counts
            else (None, None)
        )
    records = [
        (
            name,
            centre,
            scale,
            *(
                None if None in (x, scale) else (x - centre) / scale
                for x in ranges[name]
            ),
        )
        for name, (_, centre, scale) in scales.items()
    ]
    schema = "column_name string, centre double, scale double, test_min double, test_max double"
    return create_small_dataframe(prepared.rows.sparkSession, records, schema)
