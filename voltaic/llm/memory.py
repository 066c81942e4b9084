"""Tasks that give their memory back.

Spark uses a Python worker again for later tasks.  The C library keeps what a
task frees, so without this a worker would stay as large as its largest task,
beside the JVM of the same executor.  What a task keeps for the next ones, such
as a loaded tokenizer, goes as soon as the worker gets a task of another kind.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa


_kept: dict = {}
_kind: list[str] = [""]


def kept(name: str, make: Callable):
    """What ``make`` gives, kept under ``name`` for later tasks of the same kind."""
    if name not in _kept:
        _kept[name] = make()
    return _kept[name]


def begin(kind: str) -> None:
    """Forget what tasks of another ``kind`` kept."""
    if _kind[0] != kind:
        _kept.clear()
        _kind[0] = kind


def give_back() -> None:
    """Return freed memory to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def lean(task: Callable) -> Callable:
    """``task``, for ``mapInArrow`` or ``applyInArrow``, with its memory given back at its end."""
    kind = f"{task.__module__}.{task.__qualname__}"

    def run(data):
        begin(kind)
        made = task(data)
        if isinstance(made, Iterator):
            return _until_end(made)
        give_back()
        return made

    return run


def _until_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from batches
    give_back()
