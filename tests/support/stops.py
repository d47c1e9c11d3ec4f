"""Fault injection for simulating a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

_INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopped_after(owner: object, method: str, n_calls: int = 1) -> Iterator[None]:
    """Inject a failure after ``n_calls`` successful calls to ``method`` and assert that the block raises it."""
    original_method = getattr(owner, method)
    results = []

    def call_then_fail(*args, **kwargs):
        results.append(original_method(*args, **kwargs))
        if len(results) == n_calls:
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
        return results[-1]

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, method, call_then_fail)
        yield
