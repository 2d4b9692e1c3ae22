"""Multi-member gzip files that tasks write in full and read by byte range."""

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import Self

from pyarrow.fs import FileSystem

_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Byte ranges at most this far apart are coalesced into one request.
_READ_GAP_BYTES = 64 << 10
_READ_BYTES = 4 << 20


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop URI, mapping the s3a and s3n schemes to s3."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))


class MemberWriter:
    """Write gzip members to a new file under the shared ``folder`` URI.

    Each task attempt uses a unique file name, and only the attempt that Spark accepts is listed in the job's
    result. A failed or speculative attempt may leave an orphan file, but can never corrupt a listed one.
    """

    def __init__(self, folder: str, suffix: str, level: int):
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self.size = 0
        self._files, root = _resolve_filesystem(folder)
        self._files.create_dir(root)
        self._path = f"{root}/{self.name}"
        self._level = level
        self._stream = self._files.open_output_stream(
            f"{self._path}.open", compression=None, buffer_size=_READ_BYTES
        )

    def append(self, content: bytes) -> tuple[int, int]:
        """Append ``content`` as one gzip member and return its offset and compressed length."""
        offset = self.size
        member = zlib.compress(content, self._level, _GZIP_WBITS)
        self.size += self._stream.write(member)
        return offset, len(member)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        self._stream.close()
        if exc_type is None:
            self._files.move(f"{self._path}.open", self._path)


def read_members(
    folder: str, entries: Iterable[tuple]
) -> Iterator[tuple[tuple, bytes]]:
    """Yield each index entry (file name, offset, length, ...) with its member's decompressed content."""
    fs, root = _resolve_filesystem(folder)
    for name, file_entries in groupby(entries, lambda entry: entry[0]):
        with fs.open_input_file(f"{root}/{name}") as file:
            for batch in _group_adjacent_reads(file_entries):
                start = batch[0][1]
                data = memoryview(
                    file.read_at(batch[-1][1] + batch[-1][2] - start, start)
                )
                for entry in batch:
                    yield entry, zlib.decompress(
                        data[entry[1] - start :][: entry[2]], _GZIP_WBITS
                    )


def _group_adjacent_reads(entries: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, n_bytes = [], 0
    for entry in entries:
        if batch and (
            n_bytes >= _READ_BYTES
            or not batch[-1][1]
            <= entry[1]
            <= batch[-1][1] + batch[-1][2] + _READ_GAP_BYTES
        ):
            yield batch
            batch, n_bytes = [], 0
        n_bytes += max(entry[2], entry[1] - batch[-1][1] if batch else 0)
        batch.append(entry)
    if batch:
        yield batch
