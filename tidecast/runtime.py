"""SparkSession setup and helpers for task sizing, concurrent actions and bounded driver-side data."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidecast.errors import InvalidInputError

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SMALL_TASK_CELLS = 100_000
LARGE_TASK_CELLS = 32_000_000
DEFAULT_MAX_MODEL_BYTES = 1 << 30

_CONCURRENT_STEPS = ContextVar("steps_abreast", default=1)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. All jobs also accept a user-provided session."""
    builder = SparkSession.builder.appName("tidecast").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_size_setting(spark: SparkSession, name: str, default: int) -> int:
    """Read ``spark.tidecast.<name>``. These settings change how work is divided, never its result."""
    return int(spark.conf.get(f"spark.tidecast.{name}", str(default)))


def compute_task_count(
    spark: SparkSession, n_cells: int, limit_multiplier: int = 1
) -> int:
    """Return the task count for work that scales with a table's cell count rather than its size in bytes.

    Uses at least two tasks and scales up to one per core, or beyond if needed to stay within the per-task cell
    limit. ``limit_multiplier`` scales that limit.
    """
    parallelism = min(
        n_cells // SMALL_TASK_CELLS, spark.sparkContext.defaultParallelism
    )
    return max(
        2,
        parallelism,
        math.ceil(
            n_cells
            / limit_multiplier
            / get_size_setting(spark, "cellsPerTask", LARGE_TASK_CELLS)
        ),
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as fitted state or a report, without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame to the driver, raising an error rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise InvalidInputError(f"more than {limit:,} {description}")
    return rows


def require_model_fits(spark: SparkSession, n_bytes: int, hint: str) -> None:
    """Fail if a model outgrows ``spark.tidecast.modelBytes``. Every process that applies it has to hold all of it."""
    if n_bytes > (
        limit := get_size_setting(spark, "modelBytes", DEFAULT_MAX_MODEL_BYTES)
    ):
        raise InvalidInputError(
            f"the model needs over {limit:,} bytes; {hint}, or raise spark.tidecast.modelBytes"
        )


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Any]], max_workers: int = 4
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    concurrency = steps_abreast() * min(len(steps), max_workers)
    with ThreadPoolExecutor(
        max_workers, initializer=_CONCURRENT_STEPS.set, initargs=(concurrency,)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def steps_abreast() -> int:
    """Return the number of :func:`run_concurrently` steps that may be sharing cores, including the caller."""
    return _CONCURRENT_STEPS.get()
