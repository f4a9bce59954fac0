"""Spark session setup, the shared working directory and concurrent job execution."""

from __future__ import annotations

import gc
import logging
import math
import os
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

from pyspark import SparkContext, TaskContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

logger = logging.getLogger(__name__)

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
LOCAL_DIR_ENV_VAR = "USAGERANK_LOCAL_DIR"
MAX_CONCURRENT_JOBS = 10

# An aggregation task holds one entry per group, so this bounds its memory usage.
ROWS_PER_PARTITION = 1_000_000

# Throttle driver GC with a minimum interval and a maximum fraction of elapsed time.
GC_INTERVAL_SECONDS = 30
MAX_GC_TIME_FRACTION = 0.02

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single feature matrix fills the default codegen cache, forcing every batch to recompile.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing a call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let workers reuse memory from temporary NumPy arrays instead of calling mmap each time.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(128 << 20),
}

_shared_dir_lock = threading.Lock()
_gc_lock = threading.Lock()
_next_sweep = -math.inf


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``settings``."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("usagerank").config(map=options).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors for checkpoints and intermediate tables.

    On a cluster, it must be set in ``spark.checkpoint.dir``. If that is unset, a local session
    falls back to ``USAGERANK_LOCAL_DIR``, then to a subdirectory of its warehouse.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        shared_dir = (
            spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {SHARED_DIR_CONFIG_KEY} to a folder on shared storage"
                )
            default_dir = (
                f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/usagerank"
            )
            shared_dir = os.environ.get(LOCAL_DIR_ENV_VAR) or default_dir
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> str:
    """Return ``output_dir`` if given; otherwise log and return a new run directory."""
    if output_dir:
        return output_dir
    run_dir = new_run_dir(spark, purpose)
    logger.info("writing %s to %s", purpose, run_dir)
    return run_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def repartition_by_size(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Hash-partition by ``keys``, scaling the partition count to an estimated ``size`` rows."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(size / ROWS_PER_PARTITION)), *keys
    )


@cache
def prepare_for_short_tasks() -> None:
    """Exclude already loaded objects from garbage collection, once per Python worker.

    GC runs after every task, and scanning all loaded modules takes as long as a short task itself.
    """
    if TaskContext.get() is not None:
        gc.collect()
        gc.freeze()


def maybe_run_driver_gc(sc: SparkContext) -> None:
    """Run garbage collection on the driver if it is due. Call between jobs in a long loop.

    Spark frees the broadcasts, shuffles and checkpoints of finished jobs only after a GC, which it
    triggers every 30 minutes by default. Until then, the JVM grows its heap under load and never
    releases the memory, however little is in use.
    """
    global _next_sweep
    with _gc_lock:
        start_time = time.monotonic()
        if start_time >= _next_sweep:
            gc.collect()
            sc._jvm.System.gc()
            elapsed = time.monotonic() - start_time
            _next_sweep = start_time + max(
                GC_INTERVAL_SECONDS, elapsed / MAX_GC_TIME_FRACTION
            )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so their Spark jobs run concurrently.

    The threads inherit the caller's job group and tags, so cancellation propagates to their jobs.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)
