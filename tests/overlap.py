"""Run a module's Spark tests concurrently, since a single test leaves most cores idle.

Each test still reports its own outcome. Tests run concurrently only if they request the same fixtures,
ignoring read-only fixtures and ``tmp_path``, which is created separately for each test.
"""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

READ_ONLY_FIXTURES = {
    "spark",
    "data_dir",
    "small_tables",
    "odd_tables",
    "folders",
    "small_graph",
    "wanted",
    "tmp_path",
}
# Tests that request any of these fixtures modify or observe global state, so they run serially.
EXCLUSIVE_FIXTURES = {
    "alone",
    "caplog",
    "capsys",
    "configure",
    "datasets",
    "monkeypatch",
    "request",
    "run",
}
FUTURE_KEY = pytest.StashKey[Future]()


def _get_params(item) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}


def _get_fixture_names(item) -> set[str]:
    return set(inspect.signature(item.function).parameters) - set(_get_params(item))


def _get_group_key(item):
    fixtures = _get_fixture_names(item)
    if (
        "spark" not in fixtures
        or fixtures & EXCLUSIVE_FIXTURES
        or hasattr(item.function, "hypothesis")
    ):
        return None
    return item.module, fixtures - READ_ONLY_FIXTURES


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if (group_key := _get_group_key(pyfuncitem)) is None:
        return None
    if FUTURE_KEY not in pyfuncitem.stash:
        get_fixture = pyfuncitem.funcargs["request"].getfixturevalue

        def resolve_fixture(name):
            return (
                get_fixture("tmp_path_factory").mktemp("test")
                if name == "tmp_path"
                else get_fixture(name)
            )

        with ThreadPoolExecutor(min(os.cpu_count(), 8)) as pool:
            for item in pyfuncitem.session.items:
                if _get_group_key(item) == group_key:
                    fixtures = {
                        name: resolve_fixture(name) for name in _get_fixture_names(item)
                    }
                    item.stash[FUTURE_KEY] = pool.submit(
                        item.function, **fixtures, **_get_params(item)
                    )
    pyfuncitem.stash[FUTURE_KEY].result()
    return True


@pytest.fixture(autouse=True)
def fixture_access(request):
    """Expose ``request`` to ``pytest_pyfunc_call`` so it can resolve fixtures."""


@pytest.fixture
def alone():
    """Opt the requesting test out of concurrent execution."""
