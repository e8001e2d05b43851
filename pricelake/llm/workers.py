"""Care for the Python processes that run tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Give memory that this process no longer uses back to the system, where its C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing_memory(step: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``step`` over a task's batches, after which the process holds no more than it needs.

    Spark keeps its Python processes for later tasks.  What they hold while
    they wait is missing to the executor, which may run quite other work.
    """

    @wraps(step)
    def run(batches: Iterator) -> Iterator:
        yield from step(batches)
        release_memory()

    return run
