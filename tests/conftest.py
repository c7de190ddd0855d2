"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import os
import sys

import pytest

HERE = os.path.dirname(os.path.abspath(__file__))
if HERE not in sys.path:
    sys.path.insert(0, HERE)



@pytest.fixture(scope="session")
def spark():
    from support import make_session

    session = make_session()
    yield session
    session.stop()
