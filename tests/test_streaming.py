"""Test that streaming results match batch results across arrival patterns, restarts, failures and replays."""

import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import write_edge_case_tables
from tests.support import frame, rmse, collect_sorted
from tidecast.jobs import streams
from tidecast.streaming.sinks import BatchTable, upsert_batch


@pytest.fixture(scope="module")
def source(tiny_dir, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("source")
    write_edge_case_tables(tiny_dir, source_dir)
    return source_dir


def _write_micro_batches(source_dir, input_dir, table, cumulative_fractions, in_order):
    """Write the table to the input directory one file at a time, yielding after each file."""
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    rows = rows.sort_by(rows.column_names[0]) if in_order else rows
    (table_dir := input_dir / f"{table}.parquet").mkdir()
    end_offsets = [int(fraction * len(rows)) for fraction in cumulative_fractions]
    for start, end in zip([0, *end_offsets], end_offsets):
        pq.write_table(rows[start:end], table_dir / f"{start}-{end}.parquet")
        yield


def test_ordered_stream_rejects_out_of_order_rows(spark, source, tmp_path):
    next(_write_micro_batches(source, tmp_path, "store_demand", [1.0], in_order=True))
    streams.stream_history_windows(spark, str(tmp_path), f"{tmp_path}/out")
    pq.write_table(
        pq.read_table(f"{source}/store_demand.parquet")[:9],
        tmp_path / "store_demand.parquet/late.parquet",
    )
    with pytest.raises(StreamingQueryException, match="id order"):
        streams.stream_history_windows(spark, str(tmp_path), f"{tmp_path}/out")


def test_pending_rows_are_stored_once_during_sensor_outage(spark, tmp_path, configure):
    configure(rowsPerBatch=20)
    rows = [(n, n % 2, float(n) if n % 2 or n in (0, 58) else None) for n in range(60)]
    readings_df = frame(spark, rows, "reading_id long, station_id long, nox double")
    readings_df.write.parquet(f"{tmp_path}/air_readings.parquet")
    interpolated_df = streams.stream_interpolate(
        spark, str(tmp_path), f"{tmp_path}/out"
    )
    assert collect_sorted(interpolated_df, "reading_id", "nox") == [
        (n, pytest.approx(n)) for n in range(60)
    ]
    pending_df = spark.read.parquet(
        *map(str, (tmp_path / "out/table").glob("*/part=waiting"))
    )
    assert collect_sorted(pending_df, "reading_id") == [(n,) for n in range(2, 40, 2)]


def test_single_key_upsert_rewrites_one_bucket_and_expires_old_versions(
    spark, tmp_path, configure
):
    days = [datetime.date(2021, month, 5) for month in (1, 2)]
    schema = "shop int, day date, n int"
    initial_rows = [(shop, day, 0) for shop in range(20) for day in days]
    table = BatchTable(spark, str(tmp_path), frame(spark, initial_rows, schema).schema)

    def upsert(batch_id, rows):
        upsert_batch(
            table, frame(spark, rows, schema), batch_id, ["shop", "day"], "day"
        )

    configure(tableBuckets=3)
    upsert(0, initial_rows)
    configure(tableBuckets=5)
    for batch_id in (1, 2, 0):
        upsert(batch_id, [(0, days[0], batch_id)])
    assert collect_sorted(table.current()) == [(0, days[0], 2), *initial_rows[1:]]
    assert len(table.before(3)["parts"].items() - table.before(1)["parts"].items()) == 1
    assert (
        len(list(tmp_path.glob("table/*/part=*"))) == 2 * 3 + 1
        and table.superseded() == []
    )

    table = BatchTable(spark, table.folder, table.schema)
    upsert(3, [(0, days[0], 3)])
    assert (
        len(list(tmp_path.glob("table/*/part=*"))) == 2 * 3 + 2
        and len(table.superseded()) == 1
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_prepare_rows, "air_readings"),
        (streams.stream_score_orders, "factory_orders"),
    ],
)
def test_restarted_stream_reuses_initial_state(spark, source, tmp_path, job, table):
    next(_write_micro_batches(source, tmp_path, table, [1.0], in_order=True))
    first_output = collect_sorted(
        job(spark, str(tmp_path), f"{tmp_path}/out").drop("is_new")
    )
    rows = pq.read_table(f"{source}/{table}.parquet")
    rows = rows.sort_by(rows.column_names[0])
    resent_rows = rows[:150].set_column(
        0, rows.column_names[0], [np.arange(150) + 10**15]
    )
    pq.write_table(resent_rows, tmp_path / f"{table}.parquet/resent.parquet")
    second_output = collect_sorted(
        job(spark, str(tmp_path), f"{tmp_path}/out").drop("is_new")
    )
    assert second_output[: len(first_output)] == first_output
    assert [row[1:] for row in second_output[len(first_output) :]] == [
        row[1:] for row in first_output[:150]
    ]


def test_streaming_predictions_beat_mean_baseline_on_new_rows(spark, data_dir):
    scored_pdf = streams.stream_score_orders(spark, data_dir).toPandas()
    train_pdf = scored_pdf[~scored_pdf["is_new"]]
    new_pdf = scored_pdf[scored_pdf["is_new"]]
    assert (
        len(train_pdf) == int(0.7 * len(scored_pdf))
        and train_pdf["row_id"].max() < new_pdf["row_id"].min()
    )
    assert rmse(new_pdf["actual"], new_pdf["predicted"]) < 0.5 * rmse(
        new_pdf["actual"], train_pdf["actual"].mean()
    )
