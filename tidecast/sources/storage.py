"""Shared storage helpers for checkpoints, output directories, result tables and small JSON documents.

All I/O uses the Hadoop FileSystem API, so paths may point to HDFS or an object store. Existing paths are never
overwritten, and only this application's own temporary tables and table versions are ever deleted.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tidecast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this run under the shared directory."""
    return (
        output_dir
        or f"{get_shared_folder(spark)}/tidecast/{job_name}-{uuid.uuid4().hex}"
    )


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a reliable checkpoint, which survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise_as_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`materialise`, but write Parquet so repeated scans of a wide table benefit from column pruning.

    The table is written to a unique directory that is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = f"{get_shared_folder(spark)}/tidecast-work/{uuid.uuid4().hex}"
    stored_df = store_table(rows, path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return stored_df


def store_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back, so downstream steps do not recompute it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only for paths that this run generated and created."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def change_suffix(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Change the suffix of the part files in a table that this run has just written."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    for status in fs.listStatus(hadoop_path):
        if (name := status.getPath().getName()).endswith(old_suffix):
            _, new_path = _get_filesystem_and_path(
                spark, f"{directory}/{name.removesuffix(old_suffix)}{new_suffix}"
            )
            if not fs.rename(status.getPath(), new_path):
                raise OSError(f"could not rename {directory}/{name}")


def list_documents(spark: SparkSession, directory: str) -> list[str]:
    """List the paths of the committed JSON documents in a directory, sorted by name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [f"{directory}/{name}" for name in sorted(names) if name.endswith(".json")]


def write_document(spark: SparkSession, path: str, content: Any) -> None:
    """Write a new JSON document atomically, so readers never see a partial file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _get_filesystem_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


def read_document(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_document`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_once(
    spark: SparkSession, base_path: str, write_fn: Callable[[str], object]
) -> str:
    """Call ``write_fn`` unless output is already committed for ``base_path``, and return the output directory.

    Each attempt writes to a new directory, and the commit marker ``<base_path>.json`` is written only on success.
    Partial output from failed attempts is therefore never read and needs no cleanup.
    """
    marker_path = f"{base_path}.json"
    if not exists(spark, marker_path):
        attempt_id = uuid.uuid4().hex
        write_fn(f"{base_path}/{attempt_id}")
        write_document(spark, marker_path, {"attempt": attempt_id})
    return f"{base_path}/{read_document(spark, marker_path)['attempt']}"


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
