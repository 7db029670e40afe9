"""Memory of Python workers, which Spark keeps for later tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import wraps
from inspect import isgeneratorfunction

import pyarrow as pa

# Only the GNU C library has it.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def free_unused() -> None:
    """Give memory that is free inside this process back to the system."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def lean(work: Callable) -> Callable:
    """``work`` on the batches or the group of a task, after which the worker holds no more memory than it needs.

    Executors count the memory of idle workers as well, so what a task leaves
    behind would be missing for the next stage.
    """
    if isgeneratorfunction(work):
        @wraps(work)
        def emit(batches):
            try:
                yield from work(batches)
            finally:
                free_unused()
        return emit

    @wraps(work)
    def once(group):
        try:
            return work(group)
        finally:
            free_unused()
    return once
