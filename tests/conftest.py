"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import math
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from marketlens.session import build_session

    ck = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[4]", "marketlens-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(ck),
    })
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(ck))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables")
    return path


def close(a, b, rel=1e-9) -> bool:
    """Equality for result cells: floats within a relative tolerance, NaN = NaN."""
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * (1 + abs(b))
    return a == b


def rows_match(got, expected, rel=1e-9):
    """Compare two lists of tuples as multisets, floats within tolerance."""
    def key(r):
        return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6g}") for v in r)
    g, e = sorted(got, key=key), sorted(expected, key=key)
    if len(g) != len(e):
        return False, f"{len(g)} rows vs {len(e)} expected"
    for x, y in zip(g, e):
        if not all(close(u, v, rel) for u, v in zip(x, y)):
            return False, f"{x} != {y}"
    return True, ""
