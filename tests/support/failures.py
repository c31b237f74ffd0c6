"""Fault injection for interrupting a job at a specific step."""

from __future__ import annotations

import pytest


def fail_once(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str, after: bool = False
):
    """Patch a function to raise on its next call. If ``after`` is true, run the original first."""
    original = getattr(target, name)

    def inject_failure(*args: object, **kwargs: object) -> None:
        monkeypatch.setattr(target, name, original)
        if after:
            original(*args, **kwargs)
        raise InterruptedError(f"{name} was interrupted")

    monkeypatch.setattr(target, name, inject_failure)
