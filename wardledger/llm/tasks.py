"""Helpers for running Python on executors: package distribution and shared file access."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from wardledger.sources.folders import create_scratch_folder, write_bytes

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those added later."""
    context = spark.sparkContext
    if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    folder = create_scratch_folder(spark, "code", scoped=False)
    location = f"{folder}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    write_bytes(spark, location, buffer.getvalue())
    context.addPyFile(location)
    _shipped_contexts.add(context)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def task_count(spark: SparkSession, total_units: int, units_per_task: int) -> int:
    """Return the number of tasks needed to stay within ``units_per_task`` and use every core."""
    return max(-(-total_units // units_per_task), spark.sparkContext.defaultParallelism)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write a file from a task to a temporary path, and rename it on success.

    A failed attempt leaves at most a hidden temporary file, and a retry overwrites the output.
    """
    filesystem, path = _resolve_filesystem(location)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as sink:
        yield sink
    filesystem.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file from a task for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path string to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe="/:@")
    )
