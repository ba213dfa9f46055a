"""Running independent Spark jobs at the same time.

Loads of different tables, or the billing and session branches of the mart
build, share nothing, so they are submitted from separate threads and Spark
schedules their tasks side by side. A small table then no longer leaves most
executor cores idle while it is written.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_concurrently(tasks: list[Callable[[], T]]) -> list[T]:
    """Run the callables in parallel threads; results in task order.

    The first failure is raised once every task has finished, so no job is
    left running behind the caller's back.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        errors = [f.exception() for f in futures]
    for err in errors:
        if err is not None:
            raise err
    return [f.result() for f in futures]
