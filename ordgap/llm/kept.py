"""What a Python worker keeps from one task to the next.

Workers outlive their tasks, and so does what they hold. Only the latest object is kept, and operators
that keep nothing release it, so the memory of one operator isn't missing in the next.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_latest: dict[str, Any] = {}


def kept(make: Callable, *args: Any) -> Any:
    """make(*args), or the last object if it came from the same call."""
    if _latest.get("call") != (make, args):
        release()
        _latest.update(made=make(*args), call=(make, args))
    return _latest["made"]


def release() -> None:
    _latest.clear()
