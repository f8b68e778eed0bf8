"""Submit independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 8

Name, Result = TypeVar("Name"), TypeVar("Result")


def run_concurrently(
    spark: SparkSession, names: Iterable[Name], job: Callable[[Name], Result]
) -> dict[Name, Result]:
    """Run ``job`` for each name in the caller's job group. The first failure is raised after all jobs finish."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
