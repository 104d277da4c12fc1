"""Spark session setup and concurrent job execution."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Outcome = TypeVar("Outcome")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet has no statistics for Spark's default timestamp type (INT96), so time filters could not skip any data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Joins rely on adaptive query execution to broadcast a side based on its runtime size or split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # CSV files are scanned twice and need identical splits both times, even if the number of executors changes.
    "spark.sql.files.minPartitionNum": "64",
}
# These only take effect when a session starts.
STARTUP_SETTINGS = {
    # Capturing the Python call site costs several extra JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches repeat their plans, which would be recompiled once the default 100-class cache overflows.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(app_name: str) -> SparkSession:
    """Start or join a session. Master, sizing and ``spark.checkpoint.dir`` come from the cluster's own settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS | SETTINGS)
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Outcome]]
) -> list[Outcome]:
    """Run independent jobs concurrently, so that one job's small stages do not leave the cluster idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
