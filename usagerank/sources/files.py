"""Helpers for output directories and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

COMMIT_FILE = "_commit.json"

# Holds archived outputs and staged writes. The leading underscore hides it from Spark readers.
SUPERSEDED_MARKER = "_superseded"

# Matches part files, partition directories, markers, staging directories and checksums.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*|\w+=.*|_.*|\..*\.crc|\.spark-staging-.*")


def join(directory: str, *names: str) -> str:
    return "/".join([str(directory).rstrip("/"), *names])


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_dirs(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new or empty directory whose contents are at ``path`` when the block exits.

    Existing output stays in place until the new output is complete, and is then archived. Raises
    ``FileExistsError`` if ``path`` contains anything other than Spark output files.
    """
    names = list_dir(spark, path)
    if unexpected := [
        name for name in names if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{path} is not an earlier output: it holds {unexpected[0]}"
        )
    if not names:
        yield path
        return
    staging_path = new_staging_path(_split_path(spark, path)[0])
    yield staging_path
    set_aside(spark, path)
    rename(spark, staging_path, path)
    spark.catalog.refreshByPath(path)


def new_staging_path(directory: str) -> str:
    """Return a unique staging path under ``directory`` that is hidden from its readers."""
    return join(directory, SUPERSEDED_MARKER, f"draft-{uuid.uuid4().hex}")


def set_aside(spark: SparkSession, path: str) -> None:
    """Archive ``path``, if it exists, by moving it to ``PARENT/_superseded/TIME-ID/NAME``."""
    if exists(spark, path):
        parent, name = _split_path(spark, path)
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex}"
        archive_path = join(parent, SUPERSEDED_MARKER, version, name)
        rename(spark, path, archive_path)
        logger.info("the earlier %s is kept as %s", path, archive_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_bytes(spark, path, json.dumps(content, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def commit(
    spark: SparkSession, directory: str, record: dict[str, Any] | None = None
) -> None:
    """Atomically write the commit marker that flags a directory as complete."""
    temp_path = join(directory, f"_draft-{uuid.uuid4().hex}.json")
    write_json(spark, temp_path, record or {})
    rename(spark, temp_path, join(directory, COMMIT_FILE))


def is_committed(spark: SparkSession, directory: str) -> bool:
    return exists(spark, join(directory, COMMIT_FILE))


def read_commit_record(spark: SparkSession, directory: str) -> dict[str, Any]:
    return read_json(spark, join(directory, COMMIT_FILE))


def _split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    return hadoop_path.getParent().toString(), hadoop_path.getName()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
