import os
from pathlib import Path

import pytest

from usagerank.operators import skew


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def large_table_joins(monkeypatch) -> None:
    """Treat every lookup table as too large for a broadcast join."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)
