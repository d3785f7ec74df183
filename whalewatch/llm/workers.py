"""What Python workers keep from one task to the next."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from typing import TypeVar

T = TypeVar("T")
_KEPT: dict[Hashable, object] = {}


def kept_in_worker(key: Hashable, make: Callable[[], T]) -> T:
    """``make()``, called once in each worker process for ``key``.

    For tables that take a while to build and are the same for every task.
    """
    if key not in _KEPT:
        _KEPT[key] = make()
    return _KEPT[key]


@contextmanager
def collection_paused() -> Iterator[None]:
    """Run a batch without the cycle collector.

    Large tables of strings hold no cycles, and searching them again and again
    takes a fifth of the time of a lookup-heavy batch.
    """
    gc.disable()
    try:
        yield
    finally:
        gc.enable()
