"""File operations that the DataFrame API lacks, implemented with the Hadoop FileSystem API."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scratch_folders: set[str] = set()
_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with the scheme and authority of the file system that Spark resolves it to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def entries(spark: SparkSession, folder: str) -> list[str]:
    """List the names directly under a folder, excluding marker and hidden files. Empty if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a single small UTF-8 file at exactly this path, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> object:
    """Read a small JSON file. Return None if it is missing or was left empty by an interrupted write."""
    return json.loads(read_text(spark, path) or "null") if exists(spark, path) else None


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to `num_bytes` from the start of a file of any size."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def get_mtime_micros(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch microseconds, according to the file system's clock."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime() * 1000


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of a DataFrame's sources. Spark reports a very large value if it is unknown."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder that all executors can access, deleted by the time the application exits.

    The folder is created under `spark.checkpoint.dir`. That setting is optional only in local mode.
    """
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    folder = f"{base_dir}/tidegate-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    _scratch_folders.add(folder)
    if (scoped_folders := _scoped_scratch_folders.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_folders.append(folder)
    return folder


def delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Delete a scratch folder early, but only if `create_scratch_folder` created it in this run."""
    if folder in _scratch_folders:
        _scratch_folders.remove(folder)
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this block on exit, so long-running jobs do not leak storage."""
    scoped_folders: list[str] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            delete_scratch_folder(spark, folder)
