"""Failure reasons a reader can act on."""

from __future__ import annotations


def reason(exc: BaseException) -> str:
    """The innermost cause of a failure, on one line of at most 500 characters."""
    # A failed JVM call carries the Java exception; Spark's own errors keep it as their origin.
    cause = getattr(exc, "java_exception", None) or getattr(exc, "_origin", None)
    if cause is not None:
        while cause.getCause() is not None:
            cause = cause.getCause()
        name, text = cause.getClass().getSimpleName(), cause.getMessage()
    else:
        name, text = type(exc).__name__, str(exc)
    lines = [line for line in (text or "").splitlines() if line.strip()]
    return f"{name}: {lines[0] if lines else ''}"[:500]
