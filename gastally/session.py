"""SparkSession setup and a helper for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings only reduce runtime and memory usage; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions (very large accounts or deals), even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A row can hold a megabyte of XML, so the default batch of 4096 rows would not fit in task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # XML compresses so well that even small files are expensive to process; the default would not split them.
    "spark.sql.files.openCostInBytes": "192k",
    # Listing a few dozen partitions on the driver is faster than launching a job for it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Capturing the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # An audit has more stages than the default codegen cache holds, and streams rerun them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # AQE regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` is normally set by spark-submit."""
    builder = SparkSession.builder.appName("gastally")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit.

    A worker holds two batches at a time, and rows containing whole files fill the 64 MB default. The setting is
    session-scoped and read at query execution time, so it is not restored afterwards. It does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def run_concurrently(tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent tasks concurrently and return their results in order.

    Tasks inherit the caller's job group, so cancelling the caller cancels them too. Exceptions are
    raised only after all tasks have finished, so no write is left running in the background.
    """
    tasks = list(tasks)
    if len(tasks) < 2:
        return [task() for task in tasks]
    wrap_target = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [pool.submit(wrap_target(task)) for task in tasks]
    return [future.result() for future in futures]
