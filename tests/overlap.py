"""Run parametrized test cases concurrently, since jobs on small datasets are mostly idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def started_together(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit `run(name)` for the `name` of every selected test that uses the calling fixture."""
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in dependent_tests)
    pool = ThreadPoolExecutor(8)
    try:
        yield {name: pool.submit(run, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)
