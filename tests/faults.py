"""Fault injection helpers for testing the state left by an interrupted job."""

from itertools import count

import pytest


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_failure(
    monkeypatch: pytest.MonkeyPatch,
    target: object,
    name: str,
    times: int = 1,
    after: bool = False,
    calls_before: int = 0,
) -> None:
    """Patch a function to run normally for `calls_before` calls, then raise `Stopped` on the next `times` calls.

    If `after` is true, failing calls run the original function before raising.
    """
    original = getattr(target, name)
    call_counter = count()

    def failing_wrapper(*args, **kwargs):
        if not calls_before <= next(call_counter) < calls_before + times:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    monkeypatch.setattr(target, name, failing_wrapper)
