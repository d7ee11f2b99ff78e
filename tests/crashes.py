"""Fault injection helpers that simulate a process crash at a chosen point in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def crash_at(
    owner: object, method: str, when: Callable[..., bool] = lambda *args: True
) -> Iterator[None]:
    """Inject a failure at the first ``method`` call whose arguments satisfy ``when``, and assert the block raises."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise RuntimeError("staged crash")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="staged crash"
    ):
        monkeypatch.setattr(owner, method, inject_failure)
        yield


@contextmanager
def crash_after(owner: object, method: str) -> Iterator[None]:
    """Inject a failure right after the first ``method`` call completes, and assert the block raises."""
    original = getattr(owner, method)
    with crash_at(owner, method, lambda *args: original(*args) or True):
        yield
