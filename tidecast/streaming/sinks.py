"""Streaming sinks that write to Parquet tables with exactly-once semantics.

Each runner processes all available data and returns. Calling it again with the same folder resumes from
the checkpoint stored there, so it can be scheduled at any interval.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tidecast.functions.columns import all_of, column, columns, quoted
from tidecast.operators.timeline import get_latest_versions
from tidecast.runtime import collect_at_most, get_size_setting, create_small_dataframe
from tidecast.sources.storage import (
    exists,
    list_documents,
    materialise,
    read_document,
    remove_run_folder,
    write_document,
)

PART = "part"
MAX_PARTS = 1_000_000


def process_available_data(writer: DataStreamWriter, base_path: str) -> None:
    """Process all available data, split into micro-batches according to the source's rate limits."""
    query = (
        writer.option("checkpointLocation", f"{base_path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_table(
    stream_df: DataFrame, base_path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a stateless stream to ``<base_path>/table`` using Spark's file sink, and return that table."""
    path = f"{base_path}/table"
    process_available_data(
        stream_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path),
        base_path,
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table whose partitions are written incrementally from ``foreachBatch``.

    Each batch writes to a new directory and then commits a manifest of the current partition locations. Until
    then readers see the previous batch, and a batch whose manifest exists is never rewritten.

    The ``appended`` partitions retain every batch's output. For other partitions, a version written by this instance
    is deleted one batch after it is replaced. Versions from earlier runs are never deleted here;
    :meth:`superseded` lists them.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    appended: Sequence[str] = ()
    _own_versions: set[str] = field(default_factory=set, init=False, repr=False)

    def n_batches(self) -> int:
        """Return the number of committed batches."""
        return len(self._commit_paths())

    def is_committed(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return exists(self.spark, self._commit_path(batch_id))

    def before(self, batch_id: int) -> dict:
        """Return the previous batch's commit manifest, containing its ``parts`` and ``note``."""
        return (
            read_document(self.spark, self._commit_path(batch_id - 1))
            if batch_id
            else {"parts": {}, "note": None}
        )

    def commit(
        self,
        batch_id: int,
        df: DataFrame,
        partitions: Iterable[str],
        note: object = None,
    ) -> None:
        """Commit ``df``, which must have a ``part`` column, as the new contents of the given partitions."""
        version = f"{batch_id}-{uuid.uuid4().hex}"
        df.write.partitionBy(PART).parquet(f"{self.folder}/table/{version}")
        previous_locations = self.before(batch_id)["parts"]
        locations = dict(previous_locations)
        for partition in partitions:
            locations[partition] = f"table/{version}/{PART}={partition}"
            if not exists(self.spark, f"{self.folder}/{locations[partition]}"):
                del locations[partition]
            elif partition not in self.appended:
                self._own_versions.add(locations[partition])
        write_document(
            self.spark, self._commit_path(batch_id), {"parts": locations, "note": note}
        )
        for location in self._own_versions - {
            *previous_locations.values(),
            *locations.values(),
        }:
            remove_run_folder(self.spark, f"{self.folder}/{location}")
            self._own_versions.remove(location)

    def superseded(self) -> list[str]:
        """List stale directories that neither of the last two batches needs, for the storage owner to delete."""
        commits = [
            read_document(self.spark, path)["parts"].items()
            for path in self._commit_paths()
        ]
        replaced = set().union(*commits[:-2]).difference(*commits[-2:])
        paths = (
            f"{self.folder}/{location}"
            for partition, location in replaced
            if partition not in self.appended
        )
        return sorted(path for path in paths if exists(self.spark, path))

    def read(
        self, commits: Iterable[dict], partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default) from the locations in the commit manifests."""
        selected_partitions = None if partitions is None else set(partitions)
        paths = {
            f"{self.folder}/{location}"
            for commit in commits
            for partition, location in commit["parts"].items()
            if selected_partitions is None or partition in selected_partitions
        }
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(*sorted(paths))

    def current(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return the table snapshot as of the latest commit."""
        return self.read(
            (read_document(self.spark, path) for path in self._commit_paths()[-1:]),
            partitions,
        )

    def accumulated(self, partition: str, first_batch: int = 0) -> DataFrame:
        """Return all rows written to an append-only partition from ``first_batch`` onwards."""
        return self.read(
            (
                read_document(self.spark, path)
                for path in self._commit_paths()[first_batch:]
            ),
            [partition],
        )

    def _commit_path(self, batch_id: int) -> str:
        return f"{self.folder}/commits/{batch_id:012}.json"

    def _commit_paths(self) -> list[str]:
        return list_documents(self.spark, f"{self.folder}/commits")


def merge_batch(
    table: BatchTable,
    changes: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    date: str | None,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite only the affected partitions by applying ``merge_fn`` to their existing rows. Replays are no-ops.

    The table is partitioned by a hash bucket of the keys and, if one key is a ``date``, by month. The first batch
    fixes the number of buckets from ``spark.tidecast.tableBuckets``, which defaults to one per core.
    """
    if table.is_committed(batch_id):
        return
    previous_commit = table.before(batch_id)
    spark = table.spark
    n_buckets = previous_commit["note"] or get_size_setting(
        spark, "tableBuckets", spark.sparkContext.defaultParallelism
    )
    if batch_id and not previous_commit["note"]:
        raise ValueError(
            f"{table.folder} holds a table without buckets; start again in a new folder"
        )
    bucket = F.pmod(
        F.xxhash64(F.lit(0), *columns(key for key in keys if key != date)),
        F.lit(n_buckets),
    )
    partition = F.concat_ws(
        "-", *([F.year(column(date)), F.month(column(date))] if date else []), bucket
    )
    affected_partitions = [
        row[0]
        for row in collect_at_most(
            changes.select(partition).distinct(), MAX_PARTS, "table parts"
        )
    ]
    merged_df = merge_fn(table.read([previous_commit], affected_partitions))
    table.commit(
        batch_id,
        merged_df.withColumn(PART, partition).hint("rebalance", PART),
        affected_partitions,
        note=n_buckets,
    )


def upsert_batch(
    table: BatchTable,
    changes: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    date: str | None = None,
) -> None:
    """Upsert the changed rows by key."""
    # Compute the batch even on replay, because the aggregation's state store must commit it.
    changes = materialise(changes)

    def apply_upserts(existing_df: DataFrame) -> DataFrame:
        join_condition = all_of(
            existing_df[quoted(key)].eqNullSafe(changes[quoted(key)]) for key in keys
        )
        return existing_df.join(changes, join_condition, "left_anti").unionByName(
            changes
        )

    merge_batch(table, changes, batch_id, keys, date, apply_upserts)


def upsert_into_table(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    base_path: str,
    date: str | None = None,
) -> DataFrame:
    """Upsert a streaming aggregation's results into a Parquet table, and return that table.

    Each batch rewrites only the affected key buckets and, if one of the keys is a ``date``, only the affected months.
    """
    table = BatchTable(aggregated_df.sparkSession, base_path, aggregated_df.schema)
    writer = aggregated_df.writeStream
    process_available_data(
        writer.outputMode("update").foreachBatch(
            partial(upsert_batch, table, keys=keys, date=date)
        ),
        base_path,
    )
    return table.current()


def upsert_latest_versions(
    stream_df: DataFrame,
    keys: Sequence[str],
    version: str,
    base_path: str,
    date: str | None = None,
) -> DataFrame:
    """Upsert the row with the highest ``version`` per key, with its ``n_versions`` count, and return the table.

    All state is held in the table itself, so no state store grows with the number of keys.
    """
    records_df = stream_df.withColumn("n_versions", F.lit(1).cast("bigint"))
    deduplicate = partial(
        get_latest_versions, keys=keys, version=version, summed=["n_versions"]
    )
    table = BatchTable(
        records_df.sparkSession, base_path, deduplicate(records_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(
            table,
            batch_df,
            batch_id,
            keys,
            date,
            lambda existing_df: deduplicate(existing_df.unionByName(batch_df)),
        )

    process_available_data(
        records_df.writeStream.foreachBatch(process_batch), base_path
    )
    return table.current()
