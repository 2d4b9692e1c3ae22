"""Shared storage utilities built on the Hadoop FileSystem API, so any URI scheme works."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from groundstop.errors import InvalidSetting, MissingInputError, OutputExistsError

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("scratch folders")


class FileFormat(Enum):
    """Supported input formats, identified by their magic bytes."""

    PARQUET = b"PAR1"
    SEQUENCE_FILE = b"SEQ\x06"
    TEXT = b""


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def require_input(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``MissingInputError`` if ``path`` does not exist. ``what`` describes the input in the message."""
    if not exists(spark, path):
        raise MissingInputError(f"No {what} found at {path}")


def require_new_output(spark: SparkSession, path: str) -> None:
    """Fail fast with ``OutputExistsError`` if ``path`` already exists. Jobs never overwrite output."""
    if exists(spark, path):
        raise OutputExistsError(f"{path} already exists; choose a new output path")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file. Intended for small files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def literal_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark and Hadoop treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match the glob ``pattern``."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{literal_glob(folder)}/{pattern}"
    )
    depth = pattern.count("/") + 1
    matched_paths = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in matched_paths)


def file_format(spark: SparkSession, path: str) -> FileFormat:
    """Detect the format of the file at ``path``, or of the first data file under it."""
    if path.rstrip("/").endswith(".parquet"):
        return FileFormat.PARQUET
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    root = fs.makeQualified(hadoop_path).toString()
    file_iterator = fs.listFiles(hadoop_path, True)
    while file_iterator.hasNext():
        file_path = file_iterator.next().getPath()
        if re.search(r"/[_.]", file_path.toString().removeprefix(root)):
            continue
        stream = fs.open(file_path)
        try:
            magic_bytes = bytes(stream.readNBytes(4))
        finally:
            stream.close()
        return next(fmt for fmt in FileFormat if magic_bytes.startswith(fmt.value))
    return FileFormat.TEXT


def _get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a session that runs on one machine may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise InvalidSetting(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, name: str, scoped: bool = True) -> str:
    """An unused path in a new folder under ``spark.checkpoint.dir``.

    The folder goes when the application ends or, if ``scoped``, with the ``scratch_scope`` around this call.
    """
    folder = f"{_get_checkpoint_root(spark)}/groundstop-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if scoped:
        _scoped_scratch_folders.get([]).append(folder)
    return f"{folder}/{name}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch folders created in a ``with`` block on exit. Intended for long-running applications.

    Yields a function that retains a DataFrame beyond the block by transferring the folders of its input files to the
    parent scope. Files read only by a subquery or a cached plan are not detected as input files.
    """
    scope_folders = []
    parent_folders = _scoped_scratch_folders.get([])

    def retain(rows: DataFrame) -> DataFrame:
        path_segments = {
            segment for path in rows.inputFiles() for segment in path.split("/")
        }
        retained_folders = [
            folder
            for folder in scope_folders
            if folder.rpartition("/")[2] in path_segments
        ]
        parent_folders.extend(retained_folders)
        scope_folders[:] = [
            folder for folder in scope_folders if folder not in retained_folders
        ]
        return rows

    token = _scoped_scratch_folders.set(scope_folders)
    try:
        yield retain
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scope_folders:
            fs, hadoop_path = _get_filesystem_and_path(spark, folder)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a scratch path as Parquet and read them back.

    Later actions then see the same rows even after executor loss, and benefit from column pruning.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(literal_glob(path))
