"""Submit independent Spark jobs concurrently so that a small job does not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Sequence[Item],
    after: Callable[[Item], Iterable[Item]] = lambda item: (),
) -> list[Result]:
    """Run ``action`` on each item in its own thread and return the results in input order.

    ``after`` returns an item's dependencies, which must precede it in ``items``. The item waits for them and is
    skipped if any of them fails. The threads inherit the caller's job group, so cancelling the caller also cancels
    their jobs.
    """

    def run(item: Item, upstream_futures: list[Future]) -> Result:
        for future in upstream_futures:
            future.result()
        return action(item)

    futures: list[Future] = []
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        for item in items:
            upstream_futures = [
                futures[items.index(dependency)]
                for dependency in after(item)
                if dependency in items
            ]
            futures.append(
                pool.submit(
                    inheritable_thread_target(spark)(run), item, upstream_futures
                )
            )
    return [future.result() for future in futures]
