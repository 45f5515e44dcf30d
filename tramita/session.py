"""Utilities for building a SparkSession and working with a caller-provided one."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only: job results do not depend on these settings.
SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The application is single-user, so generated code can be compiled once and shared.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Above 2000 partitions Spark averages shuffle block sizes, which hides skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Cluster sizing is left to ``spark-submit`` and ``settings``."""
    builder = SparkSession.builder.appName("tramita").config(map=SETTINGS)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether the master URL runs Spark in local mode."""
    return master == "local" or master.startswith("local[")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def session_defaults(
    spark: SparkSession, settings: Mapping[str, object]
) -> AbstractContextManager:
    """Temporarily apply tuning settings that are not already set on the session."""
    unset = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    return session_settings(spark, unset)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently so that stragglers don't leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
