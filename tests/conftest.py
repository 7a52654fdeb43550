from __future__ import annotations

import os

import pytest

from thinfile.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", partitions=8, app="thinfile-tests")
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")
