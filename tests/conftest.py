import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from yearpanel.session import build_session


def data_dir(name: str) -> str:
    """Folder of one table set under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{name}"


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="yearpanel-tests", shuffle_partitions=4)
    yield s
    s.stop()
