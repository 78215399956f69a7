"""Run the Spark jobs of multiple tests concurrently. Jobs on tiny inputs mostly wait, so they parallelize well."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_MAX_WORKERS = 6


def submit_for_selected_tests(
    request: pytest.FixtureRequest, job: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``job`` for the ``name`` of each selected test using the calling fixture, and yield the futures by name."""
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = dict.fromkeys(item.callspec.params["name"] for item in dependent_tests)
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        yield {name: pool.submit(job, name) for name in names}
        pool.shutdown(cancel_futures=True)
