"""Release Python worker memory between tasks."""

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def returns_memory(func: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a generator function to release freed memory to the OS once it is exhausted.

    Spark reuses workers across stages, and their allocators would otherwise retain the peak memory of earlier tasks.
    """

    @wraps(func)
    def wrapper(*args, **kwargs) -> Iterator:
        yield from func(*args, **kwargs)
        gc.collect(1)
        pa.default_memory_pool().release_unused()
        if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
            malloc_trim(0)

    return wrapper
