"""Web archives: WARC 1.1 files with one compressed record per page, and an index to fetch pages by URL.

An archive is a directory containing ``warc`` (the records), ``captures`` (a manifest table) and ``index`` (the
capture index). Payloads are deduplicated: each is stored once in a response record, and duplicates become revisits.
"""

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Self
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from groundstop import storage
from groundstop.llm.batches import map_partition_rows
from groundstop.llm.capture_index import BLOCK_LINES, search_index, write_index
from groundstop.llm.corpus import store_lookup
from groundstop.llm.gzip_members import MemberWriter, read_members
from groundstop.session import shuffle_partitions

FILE_BYTES = 1 << 30
# Reads are partitioned into file chunks of this size, so large files are split across tasks and read sequentially.
_CHUNK_BYTES = 1 << 20

_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "refers_to_url": pa.string(),
        "payload": pa.binary(),
    }
)
# The profile that the WARC standard defines for a revisit with the same payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class WarcArchive:
    """A WARC archive in ``folder``, which must be on storage shared by all executors and supported by pyarrow."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        file_bytes: int = FILE_BYTES,
        block_lines: int = BLOCK_LINES,
        level: int = 4,
    ) -> Self:
        """Write one record per row of ``pages`` (page_id, url, html) to a new archive in ``folder``.

        The payload is the UTF-8 encoded html, or empty if null. Payloads of at least ``min_revisit_bytes`` are
        deduplicated: the first page by page_id (nulls last), then url, becomes the response and the rest become
        revisits. Exact duplicates of that first row are also written as responses. Null ids and URLs are preserved.
        """
        spark = pages.sparkSession
        storage.require_new_output(spark, folder)
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        warc_dir = storage.qualify_path(spark, f"{folder}/warc")
        write_partition = partial(
            _write_records,
            folder=warc_dir,
            date=date,
            file_bytes=file_bytes,
            level=level,
        )
        map_partition_rows(
            _deduplicate_payloads(pages, min_revisit_bytes),
            write_partition,
            _CAPTURE_SCHEMA,
        ).write.parquet(f"{folder}/captures")
        archive = cls(spark, folder)
        write_index(archive.captures(), f"{folder}/index", block_lines)
        return archive

    def captures(self) -> DataFrame:
        """Return the page_id, url, record_type, payload_digest, file, offset and length of every record."""
        return self.spark.read.parquet(storage.literal_glob(f"{self.folder}/captures"))

    def find(self, urls: DataFrame) -> DataFrame:
        """Look up the ``captures`` for ``urls`` (url) in the index, including those of equivalent URL variants."""
        return search_index(
            urls, f"{self.folder}/index", from_arrow_schema(_CAPTURE_SCHEMA)
        )

    def read(self, captures: DataFrame, payloads: bool = True) -> DataFrame:
        """Read and parse the records listed in ``captures``. A payload digest mismatch fails the job.

        Returns page_id, payload_bytes, payload_digest, record_type, refers_to, url, refers_to_url and, if
        ``payloads`` is true, payload. Revisits have no payload but report the size and digest of the original.
        """
        locations = captures.select("file", "offset", "length")
        # Each location is a few bytes but expands to a full record, so Spark must not coalesce partitions by size.
        partitioned = locations.repartition(
            shuffle_partitions(self.spark), "file", F.expr(f"offset DIV {_CHUNK_BYTES}")
        )
        warc_dir = storage.qualify_path(self.spark, f"{self.folder}/warc")

        def read_partition(location_rows: Iterator[tuple]) -> Iterator[tuple]:
            return (
                _parse_record(record, payloads)
                for _, record in read_members(warc_dir, location_rows)
            )

        records = map_partition_rows(
            partitioned.sortWithinPartitions("file", "offset"),
            read_partition,
            _RECORD_SCHEMA,
        )
        return records if payloads else records.drop("payload")

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return the pages (page_id, url, html) captured for ``urls``, resolving revisits to their response's html."""
        records = storage.materialize(self.read(self.find(urls)), "records")
        revisits = records.where("record_type = 'revisit'").drop("payload")
        responses = self.find(revisits.selectExpr("refers_to_url AS url")).where(
            "record_type = 'response'"
        )
        referenced_responses = responses.join(
            revisits.select("payload_digest").distinct(), "payload_digest"
        )
        originals = self.read(
            referenced_responses.dropDuplicates(["payload_digest"])
        ).select("payload_digest", "payload")
        resolved_revisits = store_lookup(originals).join(
            revisits, ["payload_digest"], ["page_id", "url"]
        )
        pages = records.where("record_type = 'response'").unionByName(resolved_revisits)
        return pages.selectExpr("page_id", "url", "cast(payload AS string) AS html")


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its digest, payload_bytes and either its payload or a reference to the original page."""
    hashed_pages = pages.selectExpr(
        "struct(page_id IS NULL AS unnamed, bigint(page_id) AS page_id, string(url) AS url) AS page",
        "cast(coalesce(html, '') AS binary) AS payload",
    ).selectExpr(
        "page",
        "unhex(sha1(payload)) AS digest",
        "length(payload) AS payload_bytes",
        "payload",
    )
    by_digest = hashed_pages.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = store_lookup(
        by_digest.agg(F.min("page").alias("first"), F.count("*").alias("pages")).where(
            "pages > 1"
        )
    )
    return originals.join(hashed_pages, ["digest"], ["page"], "left").selectExpr(
        "page",
        "digest",
        "payload_bytes",
        "if(first != page, NULL, payload)",
        "if(first != page, first, NULL)",
    )


def _write_records(
    rows: Iterator[tuple], folder: str, date: str, file_bytes: int, level: int
) -> Iterator[tuple]:
    for first_row in rows:
        with MemberWriter(folder, ".warc.gz", level) as writer:
            warcinfo_fields = {
                "WARC-Filename": writer.name,
                "Content-Type": "application/warc-fields",
            }
            writer.append(
                _serialise_record(
                    "warcinfo",
                    date,
                    warcinfo_fields,
                    b"format: WARC File Format 1.1\r\n",
                )
            )
            for page, digest, size, payload, original in chain([first_row], rows):
                record_type, digest = (
                    "revisit" if original else "response"
                ), base64.b32encode(digest).decode()
                http_header = (
                    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
                    % size
                )
                location = writer.append(
                    _serialise_record(
                        record_type,
                        date,
                        _build_header_fields(page, digest, original, date),
                        http_header + (payload or b""),
                    )
                )
                yield page["page_id"], page[
                    "url"
                ], record_type, digest, writer.name, *location
                if writer.size >= file_bytes:
                    break


def _build_header_fields(
    page: dict, digest: str, original: dict | None, date: str
) -> dict[str, str]:
    """Build a page's WARC header fields. The two extension fields preserve the exact id and URL as JSON."""

    def format_target_uri(target_page: dict) -> str:
        return (
            quote(target_page["url"], safe="%/:?#[]@!$&'()*+,;=")
            if target_page["url"]
            else "about:blank"
        )

    fields = {
        "WARC-Target-URI": format_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page": json.dumps([page["page_id"], page["url"]]),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": format_target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page": json.dumps([original["page_id"], original["url"]]),
        }
    return fields


def _serialise_record(
    record_type: str, date: str, fields: dict[str, str], block: bytes
) -> bytes:
    header = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        **fields,
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return b"WARC/1.1\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        lines.encode(),
        len(block),
        block,
    )


def _parse_record(record: bytes, keep_payload: bool) -> tuple:
    header, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        b"\r\n\r\n"
    )
    size = int(http_header.rpartition(b"Content-Length:")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and (
        len(payload),
        base64.b32encode(hashlib.sha1(payload).digest()).decode(),
    ) != (size, digest):
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its header"
        )
    page_id, url = json.loads(fields["Page"])
    refers_to, refers_to_url = (
        (None, None) if is_response else json.loads(fields["Refers-To-Page"])
    )
    output_payload = payload if is_response and keep_payload else None
    return (
        page_id,
        size,
        digest,
        fields["WARC-Type"],
        refers_to,
        url,
        refers_to_url,
        output_payload,
    )
