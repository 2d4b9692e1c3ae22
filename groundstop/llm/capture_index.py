"""A two-level index for looking up the captures of a URL with a few range reads.

Captures are sorted by a reversed-host URL key, which keeps a site's pages contiguous, and written as text lines in
compressed blocks. A sparse block index stores only the first and last key of each block. A lookup binary-searches the
shard list, then the shard's block index, and reads only the blocks that may contain the key.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundstop import storage
from groundstop.llm.batches import make_text_udf, map_partition_rows
from groundstop.llm.gzip_members import MemberWriter, read_members
from groundstop.session import shuffle_partitions

BLOCK_LINES = 1_000
# The shard list is broadcast, so the shard count and key length are capped. Longer keys are truncated and
# suffixed with a hash of the full key.
MAX_SHARDS = 16_384
MAX_KEY_CHARS = 256

_SHARD = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "first": pa.binary(),
        "last": pa.binary(),
    }
)
_FOUND = pa.schema({"capture": pa.string()})
_URL_PARTS = r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def url_key(url: Column | str) -> Column:
    """The sort key of a URL: ``https://www.Example.com:443/a?y=1&x=2#top`` gives ``com,example)/a?x=2&y=1``.

    Scheme, user, default port, a leading www and the fragment are left out. A null URL counts as an empty one.
    """
    authority, path, query = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group)
        for group in (1, 2, 3)
    )
    host = F.regexp_replace(F.lower(authority), r"^www\d*\.|\.?(:\d*)?$", "")
    port = F.regexp_extract(authority, r"(:(?!80$|443$)\d+)$", 1)
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        port,
        F.lit(")"),
        F.coalesce(F.nullif(path, F.lit("")), F.lit("/")),
        F.when(query != "", F.concat(F.lit("?"), sorted_query)).otherwise(""),
    )

    def truncate_key(full_key: Column) -> Column:
        truncated = F.concat(
            F.left(full_key, F.lit(MAX_KEY_CHARS - 40)), F.sha1(full_key)
        )
        return F.when(F.length(full_key) > MAX_KEY_CHARS, truncated).otherwise(full_key)

    return F.transform(
        F.array(F.regexp_replace(key, r"[\x00-\x20]", "%20")), truncate_key
    )[0]


def write_index(
    captures_df: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index of ``captures_df`` (url, file, offset and any other columns) to a new ``folder``.

    Shards are range-partitioned on the full line, so the captures of a very frequent URL span multiple shards.
    """
    spark = captures_df.sparkSession
    lines_df = captures_df.select(
        F.concat_ws(" ", url_key("url"), F.to_json(F.struct("*")))
        .cast("binary")
        .alias("line")
    )
    partitioned_df = storage.materialize(lines_df, "lines").repartitionByRange(
        min(shuffle_partitions(spark), MAX_SHARDS), "line"
    )
    write_partition = partial(
        _write_shard,
        folder=storage.qualify_path(spark, f"{folder}/blocks"),
        block_lines=block_lines,
    )
    map_partition_rows(
        partitioned_df.sortWithinPartitions("line"), write_partition, _SHARD
    ).write.parquet(f"{folder}/shards")


def search_index(
    urls_df: DataFrame, folder: str, schema: StructType | str
) -> DataFrame:
    """Return each capture whose key matches a ``url`` in ``urls_df`` exactly once, parsed with ``schema``."""
    spark = urls_df.sparkSession
    shard_rows = spark.read.parquet(storage.literal_glob(f"{folder}/shards")).collect()
    broadcast_shards = spark.sparkContext.broadcast(
        sorted(map(tuple, shard_rows), key=itemgetter(3, 4))
    )
    blocks_path = storage.qualify_path(spark, f"{folder}/blocks")

    def find_shards(keys: pa.LargeBinaryArray) -> list[list[int]]:
        return [
            list(_find_candidate_blocks(broadcast_shards.value, key))
            for key in keys.to_pylist()
        ]

    def search_partition(probes: Iterator[tuple]) -> Iterator[tuple]:
        for shard_id, shard_probes in groupby(probes, itemgetter(0)):
            yield from _search_shard(
                blocks_path,
                broadcast_shards.value[shard_id],
                map(itemgetter(1), shard_probes),
            )

    keys_df = urls_df.select(url_key("url").cast("binary").alias("key")).distinct()
    probes_df = keys_df.select(
        F.explode(make_text_udf(find_shards, pa.list_(pa.int32()))("key")).alias(
            "shard"
        ),
        "key",
    )
    matches_df = map_partition_rows(
        probes_df.repartition("shard").sortWithinPartitions("shard", "key"),
        search_partition,
        _FOUND,
    )
    return matches_df.select(F.inline(F.array(F.from_json("capture", schema))))


def _parse_key(line: bytes) -> bytes:
    return line[: line.index(b" ")]


def _find_candidate_blocks(entries: Sequence[tuple], key: bytes) -> range:
    """Return the indices of sorted ``entries`` (file, offset, length, first key, last key) that may contain ``key``."""
    return range(
        bisect_left(entries, key, key=itemgetter(4)),
        bisect_right(entries, key, key=itemgetter(3)),
    )


def _write_shard(
    rows: Iterator[tuple], folder: str, block_lines: int
) -> Iterator[tuple]:
    """Write sorted lines as blocks, then the block index as a final gzip member. Yield its location and key range."""
    blocks = batched(map(itemgetter(0), rows), block_lines)
    if (first_block := next(blocks, None)) is None:
        return
    with MemberWriter(folder, ".cdxj.gz", level=6) as writer:
        block_index = []
        for block in chain([first_block], blocks):
            offset, length = writer.append(b"\n".join(block) + b"\n")
            block_index.append(
                b"%d %d %s %s\n"
                % (offset, length, _parse_key(block[0]), _parse_key(block[-1]))
            )
        index_location = writer.append(b"".join(block_index))
    yield writer.name, *index_location, _parse_key(first_block[0]), _parse_key(
        block[-1]
    )


def _lines_at(folder: str, place: tuple) -> list[bytes]:
    [(_, content)] = read_members(folder, [place])
    return content.split(b"\n")[:-1]


def _search_shard(folder: str, shard: tuple, keys: Iterator[bytes]) -> Iterator[tuple]:
    """Yield the captures in one shard that match the sorted ``keys``, reading each block at most once."""
    entries = map(bytes.split, _lines_at(folder, shard))
    block_index = [
        (shard[0], int(offset), int(length), first_key, last_key)
        for offset, length, first_key, last_key in entries
    ]
    cached_block_id, lines = None, []
    for key in keys:
        for block_id in _find_candidate_blocks(block_index, key):
            if block_id != cached_block_id:
                cached_block_id = block_id
                lines = _lines_at(folder, block_index[block_id])
            for line in lines[
                bisect_left(lines, key + b" ") : bisect_left(lines, key + b"!")
            ]:
                yield (line[len(key) + 1 :].decode(),)
