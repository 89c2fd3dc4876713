"""Concurrent submission of independent Spark jobs, so that stragglers do not leave the cluster idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Action = Callable[[], object]


def run_together(spark: SparkSession, *actions: Action) -> list:
    """Run the actions concurrently in the caller's job group and scratch scope, and return their results in order."""
    with in_background(spark, len(actions)) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]


@contextmanager
def in_background(
    spark: SparkSession, at_once: int
) -> Iterator[Callable[[Action], Future]]:
    """Yield a function that submits an action to a thread pool, in the caller's job group and scratch scope.

    An action may wait on any action submitted before it. On exit, the context manager waits for all
    actions and re-raises the first failure in submission order.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(max_workers=max(at_once, 1)) as executor:

        def submit(action: Action) -> Future:
            futures.append(
                executor.submit(
                    copy_context().run, inheritable_thread_target(spark)(action)
                )
            )
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
