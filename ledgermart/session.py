"""Helpers for configuring a SparkSession and running independent jobs concurrently in it."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance. Results are the same in any session with ANSI mode on.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    config = RECOMMENDED_SETTINGS | (settings or {})
    return SparkSession.builder.appName("ledgermart").config(map=config).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def clone_session(spark: SparkSession, settings: dict[str, str | int]) -> SparkSession:
    """Copy the config into a new session and apply `settings` without affecting concurrent jobs."""
    new_session = spark.newSession()
    inherited_config = new_session.conf.getAll
    for name, value in (spark.conf.getAll | settings).items():
        if value != inherited_config.get(name):
            new_session.conf.set(name, value)
    return new_session


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run `job` on all items concurrently so that small tables do not leave the cluster idle.

    Every job runs to completion even if another fails; the first failure is then raised. The jobs
    share the caller's scratch scope.
    """
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        jobs = (inheritable_thread_target(spark)(job) for _ in items)
        futures = [pool.submit(copy_context().run, *pair) for pair in zip(jobs, items)]
    return [future.result() for future in futures]
