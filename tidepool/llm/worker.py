"""What a Python worker keeps between tasks: encoders, models and their caches."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_KEPT: dict[tuple[str, Hashable], Any] = {}


def kept(operator: str, key: Hashable, make: Callable[[], Any]) -> Any:
    """The object that ``make`` builds, once for each worker and key.

    Workers outlive an operator, so its objects go as soon as another operator needs
    its own: the caches of several would not fit an executor together.
    """
    if (operator, key) not in _KEPT:
        for other in [k for k in _KEPT if k[0] != operator]:
            del _KEPT[other]
        _KEPT[operator, key] = make()
    return _KEPT[operator, key]
