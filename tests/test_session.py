"""Session helpers used by jobs that run in several threads."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import tessera
from tessera.session import ship_package


def _session(application: str, added: list[str]):
    def add(path: str) -> None:
        time.sleep(0.05)
        added.append(path)

    return SimpleNamespace(sparkContext=SimpleNamespace(applicationId=application, addPyFile=add))


def test_threads_ship_a_package_once_per_application():
    for application in ("first", "second"):
        added: list[str] = []
        session = _session(application, added)
        with ThreadPoolExecutor(8) as pool:
            paths = list(pool.map(lambda _: ship_package(session, tessera), range(8)))
        assert len(added) == 1 and set(paths) == set(added)
