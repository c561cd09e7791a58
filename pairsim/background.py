"""Run independent Spark jobs concurrently so that straggler tasks don't leave cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class BackgroundTasks:
    """Runs tasks in background threads. Exiting the `with` block waits for all tasks and raises if any failed."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._pool = ThreadPoolExecutor()
        self._started: list[Future] = []

    def start(self, func: Callable[..., None], *args: object) -> None:
        """Submit `func` to a thread that inherits the caller's job group, scheduler pool and scratch context."""
        thread_target = inheritable_thread_target(self.spark)(func)
        self._started.append(
            self._pool.submit(copy_context().run, thread_target, *args)
        )

    def wait(self) -> None:
        """Block until all submitted tasks complete, or raise the first error."""
        while self._started:
            self._started.pop(0).result()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        self._pool.shutdown()
        if exc_type is None:
            self.wait()
