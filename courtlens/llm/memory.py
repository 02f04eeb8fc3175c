"""Memory of Python workers, which live on after a task beside the next ones."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa

from courtlens.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)


def freeing(function: Callable[[Iterable], Iterator]) -> Callable[[Iterable], Iterator]:
    """``function`` over batches, handing all memory back to the system once it ends.

    Freed memory otherwise stays with the worker. Where several operators follow
    each other, that adds up beside the executor's own heap.
    """

    @wraps(function)
    def run(batches: Iterable) -> Iterator:
        yield from function(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim is not None:
            trim(0)

    return run
