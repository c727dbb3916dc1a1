"""SparkSession configuration, scratch paths and execution helpers shared by all jobs."""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Settings required for correct results.
REQUIRED_SETTINGS = {
    # An object with duplicate keys is still valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Give non-string values the same string representation whether parsed from a file or from a column.
    "spark.sql.json.enableExactStringParsing": "false",
}

# Settings that only affect performance and housekeeping.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_CHECKPOINT_SETUP_LOCK = threading.Lock()


def build_session(
    app_name: str = "cupel", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults, overridden by `settings`."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return configure_session(
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session. Every source calls this."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{_ensure_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage to avoid recomputation on reuse or executor loss."""
    _ensure_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block.

    The cache is populated eagerly, so concurrent readers share it and the planner has accurate size statistics when
    choosing broadcast joins. Lineage is preserved, so partitions can be recomputed after executor loss.
    """
    rows = rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, wait for all, and return the results or raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _ensure_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _CHECKPOINT_SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get("spark.checkpoint.dir", None)
                or _create_temp_folder(sc.master)
            )
    return sc.getCheckpointDir()


def _create_temp_folder(master: str) -> str:
    """Create a temporary directory that is removed at exit. Local mode only, as remote executors cannot access it."""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(prefix="cupel-", ignore_cleanup_errors=True)
    atexit.register(temp_dir.cleanup)
    return temp_dir.name
