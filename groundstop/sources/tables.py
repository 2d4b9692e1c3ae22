"""Versioned output tables stored as plain Parquet folders.

Nothing is overwritten or renamed. Each write goes to a new ``version=N`` folder and is committed by
a ``_SUCCESS`` marker. An interrupted job therefore leaves the previous version readable, even on
object stores. Concurrent writers to the same table are not supported.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from groundstop import storage
from groundstop.errors import MissingInputError
from groundstop.sources.files import Written, read_parquet, write_parquet

SUCCESS_MARKER = "_SUCCESS"


def _parse_partition_value(folder: str) -> int:
    return int(folder.partition("=")[2])


def current_version(spark: SparkSession, path: str) -> str | None:
    """Return the folder of the latest committed version under ``path``, or None if there is none."""
    markers = storage.find(spark, path, f"version=*/{SUCCESS_MARKER}")
    return f"{path}/{markers[-1].partition('/')[0]}" if markers else None


def current_partitions(
    spark: SparkSession, path: str, pattern: str = "*=*"
) -> dict[str, str]:
    """Map each committed partition under ``path`` to the folder of its latest committed version."""
    marker_parts = (
        marker.split("/")
        for marker in storage.find(spark, path, f"{pattern}/version=*/{SUCCESS_MARKER}")
    )
    return {
        partition: f"{path}/{partition}/{version}"
        for partition, version, _ in marker_parts
    }


def resolve_data_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the current data folders of the versioned table, partitioned table or plain files at ``path``."""
    if not storage.find(spark, path, "*=*"):
        return [path]
    version_folder = current_version(spark, path)
    folders = (
        [version_folder]
        if version_folder
        else list(current_partitions(spark, path).values())
    )
    if not folders and any(
        storage.find(spark, path, pattern) for pattern in ("version=*", "*=*/version=*")
    ):
        raise MissingInputError(f"No complete version of a table found at {path}")
    return folders or [path]


def fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint the current files at ``path`` by name, size and modification time, without opening them."""
    storage.require_input(spark, path, "input")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(
        list(map(storage.literal_glob, resolve_data_folders(spark, path)))
    )
    return f"{path}@{files_df.selectExpr('hex(bit_xor(xxhash64(path, length, modificationTime)))').first()[0]}"


def publish[T](spark: SparkSession, path: str, write_fn: Callable[[str], T]) -> T:
    """Call ``write_fn`` with a new version folder under ``path``, then commit that version."""
    next_version = 1 + max(
        map(_parse_partition_value, storage.find(spark, path, "version=*")), default=0
    )
    folder = f"{path}/version={next_version:09d}"
    result = write_fn(folder)
    storage.touch(spark, f"{folder}/{SUCCESS_MARKER}")
    return result


@dataclass(frozen=True)
class VersionedTable:
    """A table where each write publishes a full snapshot as a new version."""

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        return current_version(self.spark, self.path) is not None

    def read(self) -> DataFrame:
        folder = current_version(self.spark, self.path)
        if folder is None:
            raise MissingInputError(
                f"No complete version of a table found at {self.path}"
            )
        return read_parquet(self.spark, folder, self.schema)

    def write(self, df: DataFrame) -> Written:
        projected_df = df.selectExpr(*self.schema.names)
        return publish(
            self.spark, self.path, lambda folder: write_parquet(projected_df, folder)
        )


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by an integer key, with each ``key=N`` partition versioned independently."""

    spark: SparkSession
    path: str
    schema: StructType
    key: str

    def partition(self, value: int) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path}/{self.key}={value}", self.schema
        )

    def finished(self) -> list[int]:
        """Return the values of the committed partitions in ascending order."""
        return sorted(
            map(
                _parse_partition_value,
                current_partitions(self.spark, self.path, f"{self.key}=*"),
            )
        )

    def read(self, values: Iterable[int] | None = None) -> DataFrame:
        """Read the committed partitions, restricted to ``values`` if given."""
        value_glob = "*" if values is None else "{" + ",".join(map(str, values)) + "}"
        folders = current_partitions(self.spark, self.path, f"{self.key}={value_glob}")
        return read_parquet(self.spark, list(folders.values()), self.schema)

    def add(self, value: int, df: DataFrame) -> None:
        """Write a partition idempotently, skipping the write if it is already committed."""
        partition = self.partition(value)
        if not partition.exists():
            partition.write(df)
