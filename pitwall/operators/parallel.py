"""Run independent Spark steps at the same time."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def side_by_side(steps: Mapping[str, Callable[[], Result]], at_once: int = 4) -> dict[str, Result]:
    """The result of each step by its name, in the given order.

    A drop is many small jobs that leave most cores idle; started from several
    threads, they share the cluster.  Steps mustn't write the same table.  If one
    fails, the others still end before its error is raised.
    """
    if at_once <= 1:
        return {name: step() for name, step in steps.items()}
    inherit = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(at_once) as pool:
        started = {name: pool.submit(inherit(step)) for name, step in steps.items()}
    return {name: done.result() for name, done in started.items()}
