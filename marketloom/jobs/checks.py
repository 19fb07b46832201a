"""Data quality checks for job output."""

from __future__ import annotations


class DataCheckError(RuntimeError):
    """Raised when a job's output violates an invariant that downstream jobs rely on."""


def require_equal(actual: int, expected: int, description: str) -> None:
    if actual != expected:
        raise DataCheckError(f"Expected {expected} {description}, found {actual}.")
