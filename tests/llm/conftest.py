import os
from pathlib import Path

import pytest

from halfspace.llm import joins


@pytest.fixture(scope="session")
def corpus() -> str:
    """Return the directory containing the tables of the 1,000-document test corpus."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test twice: with default join settings, then with broadcasting disabled and salting forced."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
