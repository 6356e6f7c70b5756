"""Spark session configuration, broadcast threshold and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

# These settings do not affect results. Jobs also run on an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A rating takes about five bytes of Parquet, so even a small file is worth several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Multi-pass jobs repeat their plans, and the default cache holds only 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates the planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

BROADCAST_LIMIT_SETTING = "spark.halfstar.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("halfstar")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether the uncompressed ``size_bytes`` is within the broadcast limit."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured ``size_bytes`` is within the limit."""
    return broadcast(df) if fits_broadcast(df.sparkSession, size_bytes) else df


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Any], at_once: int = MAX_CONCURRENT_JOBS
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets the short stages of one job use cores that another leaves idle. Each thread inherits
    the caller's job group, scheduler pool and context variables.
    """
    with ThreadPoolExecutor(at_once) as pool:
        wrapped_jobs = map(inheritable_thread_target(spark), jobs)
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Any], Any],
    items: Iterable[Any],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[Any]:
    """Run ``job`` once per item using :func:`run_concurrently`."""
    return run_concurrently(
        spark, *(partial(job, item) for item in items), at_once=at_once
    )
