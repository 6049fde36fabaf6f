"""Helpers for Python tasks: batches cut by their amount of text, and values that outlive a task."""

from __future__ import annotations

import contextlib
import ctypes
import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES = 4 << 20


def release() -> None:
    """Give freed memory back to the system; allocators keep it otherwise, and many workers share a machine."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(OSError, AttributeError):  # not every C library can trim
        ctypes.CDLL(None).malloc_trim(0)


def slices(batch: pa.RecordBatch, column: int, size: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes in a text column; a longer text stands alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    a = 0
    while a < len(batch):
        b = max(a + 1, int(np.searchsorted(sizes, (sizes[a - 1] if a else 0) + size, "right")))
        yield batch.slice(a, b - a)
        a = b
    release()


def _store() -> types.ModuleType:
    """Where a worker process keeps its value.  This package's code travels with every task, so a global of its own would start afresh each time."""
    return sys.modules.setdefault("_cohortloss_kept", types.ModuleType("_cohortloss_kept"))


def kept[T](key: str, make: Callable[[], T]) -> T:
    """A value that the worker process makes once and keeps for its later tasks, until one with another key takes its place."""
    store = _store()
    if getattr(store, "key", None) != key:
        store.key = store.value = None
        store.value, store.key = make(), key
    return store.value


def forget() -> None:
    """Drop the value that an earlier job left in the worker process, for tasks that need the memory and not the value."""
    store = _store()
    store.key = store.value = None
