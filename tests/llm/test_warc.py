"""Tests for WARC archives: lossless round trips, file format and capture index lookups."""

import base64
import gzip
import hashlib
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest

from groundstop.errors import OutputExistsError
from groundstop.llm import capture_index, warc
from groundstop.llm.capture_index import url_key
from groundstop.llm.gzip_members import MemberWriter
from groundstop.llm.warc import WarcArchive
from tests.llm import texts
from tests.support import assert_rows_equal, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"
# The URL with a line break and the payload resembling a WARC record are synthetic cases that test record framing.
PAGES = [
    *[
        (
            n,
            f"https://s{n % 7}.example.org/{n}",
            f"<p>{texts.generate_prose(n % 40, 20)}</p>",
        )
        for n in range(100, 160)
    ],
    *[(n, "http://example.com/hot", f"<p>{n % 2}") for n in range(200, 230)],
    (
        1,
        "http://example.com/a b\r\nWARC-Type: x/é",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n😀",
    ),
    (2, None, None),
    (3, "", ""),
    (None, "http://example.com/unnamed", "<p>0"),
    (4, "http://example.com/" + "long" * 500, texts.generate_prose(4, 300_000)),
    *[(5, "http://example.com/twice", "twice")] * 2,
]


def create_urls_df(spark, *urls: str | None):
    return texts.create_df(spark, [(url,) for url in urls], "url string")


def expected_records(pages: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    records = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, text in pages
            if (text or "") == (html or "") and other_id is not None
        )
        type_and_ref = (
            ("response", None)
            if page_id == canonical_id or len(payload) < min_revisit_bytes
            else ("revisit", canonical_id)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return records


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    pages_df = texts.with_conflicting_columns(
        texts.create_df(spark, PAGES, PAGES_SCHEMA)
    )
    folder = str(tmp_path_factory.mktemp("warc") / "an archive")
    return WarcArchive.write(
        pages_df,
        folder,
        captured_at=datetime(2020, 1, 2, tzinfo=UTC),
        file_bytes=5_000,
        block_lines=4,
    )


def test_reads_records_via_index(spark, archive):
    records_df = archive.read(
        archive.find(texts.create_df(spark, PAGES, PAGES_SCHEMA)), payloads=False
    )
    assert_rows_equal(
        [row[:5] for row in collect_rows(records_df)], expected_records(PAGES)
    )


@pytest.mark.usefixtures("either_plan")
def test_pages_round_trip_exactly(spark, archive):
    assert_rows_equal(
        archive.fetch(texts.create_df(spark, PAGES, PAGES_SCHEMA)),
        [(n, url, html or "") for n, url, html in PAGES],
    )


def test_url_lookup_returns_exactly_the_matching_captures(spark, archive):
    urls_df = create_urls_df(
        spark,
        "HTTPS://www.Example.com:443/hot#x",
        "example.com/hot",
        "example.com/ho",
        "zz.zz",
        "a.a",
    )
    assert_rows_equal(
        archive.find(urls_df).select("page_id"), [(n,) for n in range(200, 230)]
    )
    assert_rows_equal(archive.fetch(create_urls_df(spark, PAGES[59][1])), [PAGES[59]])


def test_files_conform_to_warc_spec(archive):
    files = list(Path(archive.folder, "warc").iterdir())
    record_types = []
    assert len(files) > 3
    for content in (gzip.decompress(file.read_bytes()) for file in files):
        while content:
            header, _, rest = content.partition(b"\r\n\r\n")
            assert re.fullmatch(rb"WARC/1\.1(\r\n[A-Za-z-]+: [ -~]+)+", header)
            fields = dict(
                line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
            )
            assert fields["WARC-Date"] == "2020-01-02T00:00:00Z" and fields[
                "WARC-Record-ID"
            ].startswith("<urn:uuid:")
            assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")
            assert rest[int(fields["Content-Length"]) :].startswith(b"\r\n\r\n")
            content = rest[int(fields["Content-Length"]) + 4 :]
            record_types.append(fields["WARC-Type"])
    assert sorted(record_types) == sorted(
        ["warcinfo"] * len(files) + [record[3] for record in expected_records(PAGES)]
    )


@pytest.mark.usefixtures("either_plan")
def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [(n, "http://example.com/", "ab" * (1 + n % 2)) for n in range(4)]
    small_archive = WarcArchive.write(
        texts.create_df(spark, pages, PAGES_SCHEMA),
        f"{tmp_path}/small",
        min_revisit_bytes=4,
    )
    assert_rows_equal(
        [row[:5] for row in collect_rows(small_archive.read(small_archive.captures()))],
        expected_records(pages, 4),
    )
    with pytest.raises(OutputExistsError):
        WarcArchive.write(
            texts.create_df(spark, pages, PAGES_SCHEMA), f"{tmp_path}/small"
        )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://www.Example.com:443/a?y=1&x=2#top": "com,example)/a?x=2&y=1",
        "http://user@blog.example.org:8080": "org,example,blog:8080)/",
        "example.net/A b": "net,example)/A%20b",
        None: ")/",
    }
    assert_rows_equal(
        create_urls_df(spark, *expected_keys).select("url", url_key("url")),
        expected_keys.items(),
    )


def test_shard_search_reads_only_directory_and_one_block(tmp_path, monkeypatch):
    lines = ((b"key%04d {%d}" % (n, n),) for n in range(1_000))
    [shard] = capture_index._write_shard(lines, tmp_path.as_uri(), block_lines=10)
    read_calls = []
    original_lines_at = capture_index._lines_at
    monkeypatch.setattr(
        capture_index,
        "_lines_at",
        lambda *args: read_calls.append(args) or original_lines_at(*args),
    )
    matches = capture_index._search_shard(
        tmp_path.as_uri(), shard, [b"key0500", b"key0509"]
    )
    assert list(matches) == [("{500}",), ("{509}",)]
    assert len(read_calls) == 2


def test_failed_write_leaves_no_committed_file(tmp_path):
    with pytest.raises(KeyboardInterrupt), MemberWriter(
        tmp_path.as_uri(), ".warc.gz", 1
    ) as writer:
        writer.append(b"half")
        raise KeyboardInterrupt
    assert not list(tmp_path.glob("*.warc.gz"))


def test_rejects_corrupt_payload(tmp_path):
    # The payload deliberately does not match the digest.
    page = {"page_id": 1, "url": "u"}, hashlib.sha1(b"good").digest(), 4, b"evil", None
    [(*_, file_name, offset, length)] = warc._write_records(
        iter([page]), tmp_path.as_uri(), "2020-01-02T00:00:00Z", 999, 1
    )
    with pytest.raises(ValueError, match="does not match"):
        warc._parse_record(
            gzip.decompress(
                (tmp_path / file_name).read_bytes()[offset : offset + length]
            ),
            True,
        )
