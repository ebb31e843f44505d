"""Utilities for scratch folders and staged DataFrames on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.types import StructType

from wardledger.operators.sizing import largest_input_bytes
from wardledger.session import session_settings

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
AQE_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
BYTES_PER_FILE = 8 * 2**20
COMPLETION_MARKER = "_SUCCESS"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ScratchFolderRegistry:
    """Tracks the folders created by the running job so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def __iter__(self) -> Iterator[str]:
        return iter(self._made)

    def claim(self, folder: str) -> str:
        """Register a folder for cleanup unless it already exists, and return its path."""
        if not exists(self._spark, folder):
            self._made.add(folder)
        return folder

    def remove(self, folders: Iterable[str]) -> None:
        """Delete the given folders, skipping any that are not registered."""
        for folder in self._made & set(folders):
            fs, path = _resolve_filesystem(self._spark, folder)
            fs.cancelDeleteOnExit(path)
            fs.delete(path, True)
            self._made.remove(folder)


_scoped_folders: ContextVar[ScratchFolderRegistry | None] = ContextVar(
    "scoped_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    Local sessions fall back to a temporary directory. On a cluster the setting is required,
    because data in a node-local directory would be lost along with the node.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardledger-"))
    return sc.getCheckpointDir()


def create_scratch_folder(
    spark: SparkSession, purpose: str, scoped: bool = True
) -> str:
    """Create a scratch folder under the shared folder, to be deleted on application exit.

    If ``scoped`` is true, it is deleted earlier, when the enclosing ``scratch_scope`` exits.
    """
    folder = f"{shared_folder(spark)}/wardledger-{purpose}-{uuid.uuid4().hex}"
    if scoped and (registry := _scoped_folders.get()) is not None:
        registry.claim(folder)
    fs, path = _resolve_filesystem(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scoped scratch folders created inside the ``with`` block when it exits."""
    registry = ScratchFolderRegistry(spark)
    token = _scoped_folders.set(registry)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        registry.remove(registry)


def overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a static-overwrite writer that emits ``_SUCCESS``, regardless of session config."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the ``_SUCCESS`` marker of a completed write."""
    fs, marker_path = _resolve_filesystem(spark, f"{folder}/{COMPLETION_MARKER}")
    return fs.exists(marker_path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _resolve_filesystem(spark, location)
    return fs.exists(path)


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder, or reuse an empty one, and return its fully qualified path."""
    fs, path = _resolve_filesystem(spark, folder)
    if fs.exists(path) and len(fs.listStatus(path)):
        raise FileExistsError(f"{folder} is not empty")
    fs.mkdirs(path)
    return qualify_path(spark, folder)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, so it resolves identically everywhere."""
    fs, path = _resolve_filesystem(spark, location)
    return fs.makeQualified(path).toString()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write ``content`` to a single small file."""
    fs, path = _resolve_filesystem(spark, location)
    with closing(fs.create(path)) as output_stream:
        output_stream.write(content)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve_filesystem(spark, location)
    with closing(fs.open(path)) as input_stream:
        return bytes(input_stream.readAllBytes()).decode()


def contains_path(spark: SparkSession, folder: str, location: str) -> bool:
    """Return whether ``location`` is ``folder`` itself or is nested under it."""
    parent, child = (
        qualify_path(spark, path).rstrip("/") + "/" for path in (folder, location)
    )
    return child.startswith(parent)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the immediate subfolders, or an empty list if ``folder`` is missing."""
    fs, path = _resolve_filesystem(spark, folder)
    if not fs.exists(path):
        return []
    return [
        status.getPath().getName()
        for status in fs.listStatus(path)
        if status.isDirectory()
    ]


def list_partition_folders(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each partition value to its folder. The null partition is keyed by an empty string."""
    names = [name for name in list_subfolders(spark, folder) if "=" in name]
    values = (
        unquote(name.split("=", 1)[1]).replace(NULL_PARTITION, "") for name in names
    )
    return {value: f"{folder}/{name}" for value, name in zip(values, names)}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema]
    return spark.range(0).filter("false").selectExpr(columns)


def store(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the Parquet table in ``folder`` with ``rows`` and read it back."""
    overwrite_writer(rows).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in a scratch folder and read it back.

    The staged copy truncates lineage, survives executor loss and, unlike a checkpoint, supports
    column pruning and accurate size statistics. Shuffle file cleanup is enabled for the write,
    because shuffle output would otherwise fill the executors' disks in a job with many steps.
    """
    return _write_stage(create_scratch_folder(rows.sparkSession, purpose), rows)


def stage_result(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate data it staged."""
    folder = create_scratch_folder(spark, purpose)
    with scratch_scope(spark):
        return _write_stage(folder, compute())


class RollingCheckpoint:
    """Checkpoints loop state on each iteration, retaining only the latest copy."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._folder = create_scratch_folder(spark, purpose)
        self._made = ScratchFolderRegistry(spark)
        self._steps = count()

    def advance(self, rows: DataFrame) -> DataFrame:
        """Stage the next state, then delete the previous one, which ``rows`` may depend on."""
        previous_folders = list(self._made)
        staged_df = _write_stage(
            self._made.claim(f"{self._folder}/step-{next(self._steps)}"), rows
        )
        self._made.remove(previous_folders)
        return staged_df


def _write_stage(folder: str, rows: DataFrame) -> DataFrame:
    with session_settings(rows.sparkSession, {SHUFFLE_CLEANUP_SETTING: "true"}):
        return store(_coalesce_small_stage(rows), folder)


def _coalesce_small_stage(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame to avoid many small files when AQE coalescing is disabled."""
    spark = rows.sparkSession
    if all(spark.conf.get(setting) == "true" for setting in AQE_COALESCE_SETTINGS):
        return rows
    num_files = max(
        largest_input_bytes(rows) // BYTES_PER_FILE,
        spark.sparkContext.defaultParallelism,
    )
    is_small = 4 * num_files < int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_files) if is_small else rows


def _resolve_filesystem(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location in any supported scheme."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
