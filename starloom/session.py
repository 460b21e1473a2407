"""Spark session configuration and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance and stability tuning for large jobs. These settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions, Spark averages block sizes, which prevents skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Write validation metrics arrive as a listener event; task events must not overflow the queue.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # A load repeatedly runs the same few dozen plans, which exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("starloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def at_most_partitions(spark: SparkSession, max_partitions: int) -> Iterator[None]:
    """Temporarily cap the session's number of shuffle partitions.

    A stream started in this context permanently keeps that many state stores and writes to all of
    them in every micro-batch, so streams with little state should use few partitions.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, min(int(original_value), max_partitions))
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def run_together(spark: SparkSession, jobs: Iterable[Callable[[], Any]]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in input order.

    This lets small jobs use the cores that a large job leaves idle. All jobs finish before the
    first failure is raised, so no write is still in progress when the caller sees an error. The
    jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers=16) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
