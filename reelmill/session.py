"""Helpers for creating Spark sessions and running independent jobs concurrently."""

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance and housekeeping settings; none of them affects results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the catalog jobs. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("reelmill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Create an isolated session with the same config plus ``overrides``, leaving other jobs unaffected."""
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, str(value))
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def task_count(spark: SparkSession) -> int:
    """Return the target task count: the number of shuffle partitions, but at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle. Errors propagate."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
