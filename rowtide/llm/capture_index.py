"""A two-level index from URLs to the byte ranges of their archive records.

Captures are sorted by a key that begins with the reversed host, so that a site's pages are
adjacent, and written as lines of text in gzip blocks. The *directory* is a sparse index of each
block's first key, last key and byte range. A lookup binary-searches the directory and reads only
the matching blocks.

The blocks and directory are sharded by key range, and each shard is written by one task. The
Parquet table ``shards`` is the manifest: it stores their key ranges and commits their files.
"""

import gzip
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    make_valid_utf8,
    md5,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    substring_index,
    when,
)

from rowtide.llm.text import lower_ascii
from rowtide.llm.workers import create_file, map_batches, open_file, iter_rows
from rowtide.runtime.files import HadoopFolder

BLOCK_LINES = 3000
# Longer keys are truncated and suffixed with a hash of the full key. Together with MAX_SHARDS,
# this bounds the size of the broadcast key ranges.
MAX_KEY_CHARACTERS = 256
MAX_SHARDS = 20_000

_SHARD_SCHEMA = "first_key string, last_key string, blocks string, directory string"
_CAPTURE_SCHEMA = "url_key string, archive string, offset long, length long"
# Upper bound for prefix scans: sorts after anything that can follow a prefix.
_MAX_UNICODE_CHAR = "\U0010ffff"


def url_key(url: Column) -> Column:
    """Build a URL's sort key: ``http://www.Example.com/a?b#c`` becomes ``com,example)/a?b``.

    The scheme, user info, ``www.``, default port and fragment are dropped. Null is treated as an
    empty URL.
    """
    prefix_pattern = r"^(?:[^:/?#]*://)?(?:[^/?#]*@)?(?i:www\.)?"
    url_pattern = rf"{prefix_pattern}([^/?#:]*)(?::(?:80|443)\b)?([^/?#]*)/?([^#]*)"
    host, port, path_and_query = (
        regexp_extract(coalesce(url, lit("")), url_pattern, n) for n in (1, 2, 3)
    )
    reversed_host = array_join(reverse(split(lower_ascii(host), r"\.")), ",")
    key = regexp_replace(
        concat(reversed_host, port, lit(")/"), path_and_query), r"[\x00-\x20]", "%20"
    )
    truncated_key = concat(left(key, lit(MAX_KEY_CHARACTERS - 32)), md5(key))
    return (
        when(F.length(key) <= MAX_KEY_CHARACTERS, key)
        .otherwise(truncated_key)
        .alias("url_key")
    )


class CaptureIndex:
    """A stored capture index. Lookups return ``url_key``, ``archive``, ``offset`` and ``length``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._shards = f"{path}/shards"
        self._files = HadoopFolder(spark, f"{path}/blocks").uri()

    def build(self, captures: DataFrame, block_lines: int = BLOCK_LINES) -> None:
        """Index a materialized table of captures. A single key may span blocks and shards."""
        base_uri = self._files

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            rows, directory = iter_rows(batches), []
            if not (lines := list(islice(rows, block_lines))):
                return
            blocks_name, stream = create_file(base_uri, ".cdx.gz")
            with stream:
                while lines:
                    byte_range = stream.tell(), stream.write(_compress(lines))
                    directory.append((lines[0][0], lines[-1][0], *byte_range))
                    lines = list(islice(rows, block_lines))
            directory_name, stream = create_file(base_uri, ".idx.gz")
            with stream:
                stream.write(_compress(directory))
            yield directory[0][0], directory[-1][1], blocks_name, directory_name

        sort_columns = ("url_key", "archive", "offset", "length")
        partitioned = captures.select(*sort_columns).repartitionByRange(
            self._tasks(), *sort_columns
        )
        manifest = map_batches(
            partitioned.sortWithinPartitions(*sort_columns), write_shard, _SHARD_SCHEMA
        )
        manifest.write.parquet(self._shards)

    def lookup(self, urls: DataFrame) -> DataFrame:
        """Return the captures whose key matches that of any ``url``, each only once."""
        keys = urls.select(url_key(make_valid_utf8("url")))
        return self._scan(keys.selectExpr("url_key AS low", "url_key AS high"))

    def under_hosts(self, hosts: DataFrame) -> DataFrame:
        """Return the distinct captures for every ``host`` and its subdomains."""
        reversed_host = substring_index(url_key(col("host")), ")", 1)
        prefixes = array(
            *(concat(reversed_host, lit(delimiter)) for delimiter in "),:")
        )
        lower_bounds = hosts.select(explode(prefixes).alias("low"))
        key_ranges = lower_bounds.withColumn(
            "high", concat("low", lit(_MAX_UNICODE_CHAR))
        )
        return self._scan(key_ranges).distinct()

    def _scan(self, key_ranges: DataFrame) -> DataFrame:
        """Return captures with keys from ``low`` to ``high``. Each block is read by one task."""
        manifest = self._spark.read.schema(_SHARD_SCHEMA).parquet(self._shards)
        shards = self._spark.sparkContext.broadcast(
            sorted(map(tuple, manifest.collect()))
        )
        base_uri = self._files

        def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            @lru_cache(maxsize=4)
            def read_directory(directory_name: str) -> list[list[str]]:
                with open_file(f"{base_uri}/{directory_name}") as file:
                    return _decompress(file.read())

            for low, high in iter_rows(batches):
                for *_, blocks_name, directory_name in _find_overlapping_entries(
                    shards.value, low, high
                ):
                    for *_, offset, length in _find_overlapping_entries(
                        read_directory(directory_name), low, high
                    ):
                        yield blocks_name, int(offset), int(length), low, high

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for (blocks_name, offset, length), block_requests in groupby(
                iter_rows(batches), itemgetter(0, 1, 2)
            ):
                with open_file(f"{base_uri}/{blocks_name}") as file:
                    lines = _decompress(file.read_at(length, offset))
                for *_, low, high in block_requests:
                    for key, archive, start, size in _find_overlapping_entries(
                        lines, low, high, last=0
                    ):
                        yield key, archive, int(start), int(size)

        sorted_ranges = (
            key_ranges.distinct().repartitionByRange("low").sortWithinPartitions("low")
        )
        schema = "blocks string, offset long, length long, low string, high string"
        requests = map_batches(sorted_ranges, find_blocks, schema)
        block_key = ("blocks", "offset")
        requests_by_block = requests.repartition(
            self._tasks(), *block_key
        ).sortWithinPartitions(*block_key)
        return map_batches(requests_by_block, read_blocks, _CAPTURE_SCHEMA)

    def _tasks(self) -> int:
        return min(
            MAX_SHARDS, int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        )


def _find_overlapping_entries(
    entries: Sequence, low: str, high: str, last: int = 1
) -> Sequence:
    """Return the sorted entries whose key range (field 0 to field ``last``) overlaps [low, high]."""
    start = bisect_left(entries, low, key=itemgetter(last))
    return entries[start : bisect_right(entries, high, lo=start, key=itemgetter(0))]


def _compress(lines: list[tuple]) -> bytes:
    text = "".join(" ".join(map(str, line)) + "\n" for line in lines)
    return gzip.compress(text.encode(), mtime=0)


def _decompress(block: bytes) -> list[list[str]]:
    return [
        line.split(" ") for line in gzip.decompress(block).decode().split("\n")[:-1]
    ]
