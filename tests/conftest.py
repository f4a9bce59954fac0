from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.quick_stack import QUICK_STACK
from tests.sample_tables import EXAMPLE_TABLES, make_edge_case_rows
from tests.support import data_folder, collect_rows, write_tables
from usagerank.queries import models
from usagerank.runtime import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # The tests run thousands of tiny jobs, and this makes the Python ones start faster.
            "spark.python.unix.domain.socket.enabled": "true",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), EXAMPLE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory) -> str:
    """Source tables at the smallest scale factor, with edge-case rows appended."""
    return write_mixed_tables(tmp_path_factory.mktemp("mixed"), "sf0.001")


@pytest.fixture(scope="session")
def larger_dir(tmp_path_factory) -> str:
    """Source tables with enough users for model training, with edge-case rows appended."""
    return write_mixed_tables(tmp_path_factory.mktemp("larger"), "sf0.01")


@pytest.fixture
def quick_models(monkeypatch) -> None:
    """Patch the model queries to use the small stacking ensemble."""
    monkeypatch.setattr(models, "STACK", QUICK_STACK)
    for name in models.BASE_MODELS:
        monkeypatch.setitem(models.BASE_MODELS, name, QUICK_STACK.base[f"p_{name}"])


def write_mixed_tables(output_dir: Path, scale_factor: str) -> str:
    source_dir = Path(data_folder(scale_factor))
    tables = {
        name: collect_rows(pq.read_table(source_dir / f"{name}.parquet")) + rows
        for name, rows in make_edge_case_rows().items()
    }
    write_tables(output_dir, tables)

    events = pq.read_table(source_dir / "events.parquet")
    edge_case_events = [
        {
            "event_id": 0,
            "user_id": user_id,
            "event_type": event_type,
            "value": value,
            "props": props,
        }
        for user_id, event_type, value, props in [
            (None, "unseen", 1.0, "a"),
            (-1, None, None, None),
            (-2, "Click", float("nan"), "a"),
            (-2, "a.b `c`", float("inf"), "a"),
            (-2, "", -2.5, "A"),
            (-2, "click ", float("-inf"), None),
        ]
    ]
    events = pa.concat_tables(
        [events, pa.Table.from_pylist(edge_case_events, events.schema)]
    )
    pq.write_table(events, output_dir / "events.parquet")
    return str(output_dir)
