"""The model that a Python worker holds between tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_held: dict[tuple[Callable, Hashable], Any] = {}


def held(build: Callable, argument: Hashable) -> Any:
    """``build(argument)``, held for later tasks of this worker in place of any other model."""
    if (build, argument) not in _held:
        _held.clear()
        _held[build, argument] = build(argument)
    return _held[build, argument]


def drop() -> None:
    """Free the memory of the model held, for tasks that need none."""
    _held.clear()
