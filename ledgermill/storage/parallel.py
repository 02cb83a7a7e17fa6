"""Concurrent execution of independent writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield ``submit(action, *args, **kwargs)``, which runs a Spark action in a background thread.

    This lets small writes use executors that a large write leaves idle. On exit, the block waits
    for all actions and raises the first error in submission order. Actions inherit the caller's
    job group.
    """
    futures = []
    with ThreadPoolExecutor() as pool:

        def submit(action: Callable[..., object], *args, **kwargs) -> None:
            futures.append(
                pool.submit(inheritable_thread_target(spark)(action), *args, **kwargs)
            )

        yield submit
    for future in futures:
        future.result()
