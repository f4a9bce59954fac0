"""Distribute the package to executors so tasks can import it even if it is not installed."""

from __future__ import annotations

import io
import threading
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from usagerank.runtime import new_run_dir
from usagerank.sources import files

_PACKAGE = "usagerank"
_ARCHIVE = "usagerank-tasks.zip"
_lock = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Zip the package into the shared directory and add it to Spark, once per application."""
    with _lock:
        if any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, resources.files(_PACKAGE), _PACKAGE)
        path = files.join(new_run_dir(spark, "code"), _ARCHIVE)
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
