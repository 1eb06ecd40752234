"""What a Python process keeps between tasks.

Spark reuses Python processes for tasks of any kind. An encoder that remembers words serves the
next task of its job well, but would take memory from all later work if it stayed. So a
process keeps one such object at most, and work that needs none lets it go.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import pyarrow as pa

_kept: dict[Hashable, Any] = {}


def kept(key: Hashable, build: Callable[[], Any]) -> Any:
    """The object that this process built for ``key`` last, or a new one in place of what it kept."""
    if key not in _kept:
        make_room()
        _kept[key] = build()
    return _kept[key]


def make_room() -> None:
    """Let go of what earlier tasks left, and give freed memory back to the system."""
    _kept.clear()
    pa.default_memory_pool().release_unused()
    # The C library keeps what numpy frees for later use; glibc can hand it back.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def with_room(step: Callable[..., Any], *given: Any) -> Any:
    """What ``step`` makes of ``given``, with room made before it and after it.

    Processes that wait for their next task so hold nothing of what the last one worked with.
    """
    make_room()
    made = step(*given)
    make_room()
    return made


def tidy(batches: Iterable[Any]) -> Iterator[Any]:
    """A task's batches, with room made before the first and after the last."""
    make_room()
    yield from batches
    make_room()
