"""Iteration limits that warn when a fit does not converge."""

import warnings
from collections.abc import Iterator


class ConvergenceWarning(UserWarning):
    """A fit reached its iteration limit before meeting its convergence criterion."""


def iterate_with_limit(max_iter: int, description: str) -> Iterator[int]:
    """Yield up to ``max_iter`` iteration indices and warn if the caller's loop never breaks."""
    yield from range(max_iter)
    warnings.warn(
        f"{description} has not converged after {max_iter:,} steps",
        ConvergenceWarning,
        2,
    )
