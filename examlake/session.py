"""SparkSession setup for the CLI and tests, plus helpers for running jobs concurrently."""

import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from examlake.sources import folders

T = TypeVar("T")

# These settings only improve performance and keep logs consistent; they do not affect results.
SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Local inputs are small, so use smaller partitions to keep every core busy, and list folders
# on the driver instead of launching a job. Without its native library, Hadoop spawns a
# subprocess for each local file, so use vfork to reduce that overhead.
LOCAL_SPARK_CONF = {
    "spark.driver.memory": "8g",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}
if sys.platform == "linux":
    LOCAL_SPARK_CONF["spark.driver.defaultJavaOptions"] = (
        "-Djdk.lang.Process.launchMechanism=vfork"
    )


def build_session(
    local_cores: int | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session: local if ``local_cores`` is set, else on the submitted master."""
    builder = SparkSession.builder.appName("examlake").config(map=SPARK_CONF)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config(map=LOCAL_SPARK_CONF)
        )
    spark = builder.config(map=dict(overrides or {})).getOrCreate()
    if local_cores:
        # Parquet has built-in checksums, and .crc sidecar files would double the file count.
        folders.locate(spark, "file:/")[0].setWriteChecksum(False)
    return spark


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle.

    Waits for all jobs to finish before raising the first failure, so no write is left in flight.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def run_concurrently_for_each(
    spark: SparkSession, items: Iterable[T], job: Callable[[T], None]
) -> None:
    """Call ``job`` on each item via ``run_concurrently``. Intended for a small number of items."""
    run_concurrently(spark, *(partial(job, item) for item in items))
