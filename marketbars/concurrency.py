"""Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def submit(
    spark: SparkSession, pool: ThreadPoolExecutor, action: Callable[[], Any]
) -> Future:
    """Submit `action` to the thread pool, inheriting the caller's job group and scheduler pool."""
    return pool.submit(inheritable_thread_target(spark)(action))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run `actions` concurrently. Once all finish, return the results or raise the first error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [submit(spark, pool, action) for action in actions]
    return [future.result() for future in futures]
