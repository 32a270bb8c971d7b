"""Run test cases concurrently, since stage startup overhead dominates job runtime on small tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def started(
    request: pytest.FixtureRequest, run_case: Callable[[object], object]
) -> Iterator[dict[object, Future]]:
    """Submit ``run_case`` for each ``case`` parameter of the selected tests using the calling module-scoped fixture."""
    tests = [test for test in request.session.items if test.module is request.module]
    cases = dict.fromkeys(
        test.callspec.params["case"]
        for test in tests
        if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(8) as pool:
        yield {case: pool.submit(run_case, case) for case in cases}
        pool.shutdown(cancel_futures=True)
