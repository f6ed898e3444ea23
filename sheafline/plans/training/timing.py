"""Wall-clock timing for the training reports."""

import time
from collections.abc import Callable
from typing import TypeVar

Result = TypeVar("Result")


def timed(func: Callable[..., Result], *args: object) -> tuple[Result, float]:
    """Call ``func`` and return its result and the elapsed time in seconds."""
    start_time = time.perf_counter()
    return func(*args), time.perf_counter() - start_time
