"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply `action` to each item in a thread pool and return the results in input order.

    Iterative fits run many short Spark jobs in sequence, so a single fit leaves the cluster idle
    between jobs. The threads inherit the caller's job group, so cancelling it stops them too.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def call_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the given callables concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
