"""Write web pages as WARC 1.1 archives with revisit records, and read records back by byte range.

Each record is a separate gzip member, which allows random access. Identical payloads are
deduplicated across pages. ``capture_index`` looks up records by URL.
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    sha2,
    shiftright,
    unhex,
    zeroifnull,
)

from rowtide.llm.capture_index import CaptureIndex, url_key
from rowtide.llm.joins import skew_join, join_null_safe
from rowtide.llm.workers import create_file, map_batches, open_file, iter_rows
from rowtide.operators.small_side import SmallSide
from rowtide.runtime.files import HadoopFolder
from rowtide.runtime.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"

# File rollover size recommended by the WARC standard.
MAX_ARCHIVE_BYTES = 10**9
COMPRESSION_LEVEL = 4
# Target record bytes per read task. Records are assigned in 2^20-byte file offset buckets.
READ_TASK_BYTES, _STRETCH_BITS = 128 * 2**20, 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_CAPTURE_SCHEMA = "url_key string, archive string, offset long, length long"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, refers_to_url string, "
    "payload_bytes long, payload_digest string, payload binary"
)


class WebArchive:
    """A folder of WARC files and their capture index, on a file system shared by the executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._captures = f"{path}/captures"
        self._archives = HadoopFolder(spark, f"{path}/archives").uri()
        self.index = CaptureIndex(spark, f"{path}/index")

    def write(
        self,
        pages: DataFrame,
        *,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
    ) -> None:
        """Archive and index each row of ``pages`` (``page_id``, ``url``, ``html``) in a new folder.

        The payload is the UTF-8 encoded HTML. Among pages with identical payloads of at least
        ``min_revisit_bytes``, the one with the largest id is the response and the others are
        revisit records that refer to it.

        Null HTML is treated as empty, and a null or empty URL as ``about:blank``. Every row becomes
        a record: rows that tie for the largest id are all responses, and null ids sort lowest.
        An empty table produces an empty archive.
        """
        date = f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        folder = self._archives

        def write_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            rows = iter_rows(batches)
            for first_row in rows:
                name, stream = create_file(folder, ".warc.gz")
                with stream:
                    stream.write(_build_warcinfo_record(date, name))
                    for key, *page in chain([first_row], rows):
                        yield key, name, stream.tell(), stream.write(
                            _build_page_record(date, *page)
                        )
                        if stream.tell() >= MAX_ARCHIVE_BYTES:
                            break

        records = _with_revisit_references(pages, min_revisit_bytes).select(
            url_key(col("url")),
            "page_id",
            "url",
            "payload",
            "original_id",
            "original_url",
        )
        map_batches(records, write_archives, _CAPTURE_SCHEMA).write.parquet(
            self._captures
        )
        self.index.build(self.captures())

    def captures(self) -> DataFrame:
        """Return each record's location: ``url_key``, ``archive``, ``offset`` and ``length``."""
        return self._spark.read.schema(_CAPTURE_SCHEMA).parquet(self._captures)

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Look up the key of each ``url`` in the index and ``read`` every matching record once."""
        return self.read(self.index.lookup(urls))

    def read(self, captures: DataFrame) -> DataFrame:
        """Read the records at the locations in ``captures``.

        Returns ``page_id``, ``url``, ``record_type``, a revisit's response as ``refers_to`` and
        ``refers_to_url``, and the full payload's ``payload_bytes`` and ``payload_digest`` (base32
        SHA-1). Responses include their ``payload``; a digest mismatch fails the job.
        """
        folder = self._archives

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for name, ranges in groupby(iter_rows(batches), itemgetter(0)):
                with open_file(f"{folder}/{name}") as archive:
                    for _, offset, length in ranges:
                        yield _parse_record(
                            gzip.decompress(archive.read_at(length, offset))
                        )

        # Spark would size partitions by these small rows, not by the records they point to.
        locations = materialize(captures.select("archive", "offset", "length"))
        (total_bytes,) = locations.select(zeroifnull(F.sum("length"))).first()
        num_partitions = max(
            self._spark.sparkContext.defaultParallelism, total_bytes // READ_TASK_BYTES
        )
        partitioned = locations.repartition(
            num_partitions, "archive", shiftright("offset", _STRETCH_BITS)
        )
        return map_batches(
            partitioned.sortWithinPartitions("archive", "offset"),
            read_ranges,
            _RECORD_SCHEMA,
        )


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with ``payload``, plus ``original_id`` and ``original_url`` for revisits."""
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    digests = materialize(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    originals = materialize(
        digests.groupBy("content")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("copies"))
        .where("copies > 1")
    )
    original_urls = (
        digests.withColumnRenamed("page_id", "original_id")
        .join(originals, ["content", "original_id"])
        .groupBy(*originals.columns)
        .agg(F.max("url").alias("original_url"))
    )
    revisits = materialize(
        skew_join(digests.drop("url"), materialize(original_urls), "content", "copies")
        .where("NOT page_id <=> original_id")
        .distinct()
    )
    return join_null_safe(
        hashed_pages, SmallSide(revisits).frame, ("content", "page_id"), "left"
    )


def _build_warcinfo_record(date: str, filename: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, filename).urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: rowtide\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    original_url: str | None,
) -> bytes:
    digest = _digest(payload)
    is_revisit = original_id is not None
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_id, original_url, digest),
            "WARC-Refers-To-Target-URI": _target(original_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original_id,
        }
    return _build_gzip_member(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _build_gzip_member(fields: dict[str, str | int | None], block: bytes) -> bytes:
    """Serialize a record as a gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, COMPRESSION_LEVEL, mtime=0
    )


def _parse_record(record: bytes) -> tuple:
    header, _, body = record.partition(_BLANK_LINE)
    fields = _parse_headers(header)
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        _BLANK_LINE
    )
    record_type = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if record_type == REVISIT:
        payload = None
        size = int(_parse_headers(http_header)["Content-Length"])
    elif _digest(payload) == digest:
        size = len(payload)
    else:
        raise ValueError(f"The payload of record {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    url = fields["WARC-Target-URI"]
    refers_to_url = fields.get("WARC-Refers-To-Target-URI")
    return page_id, url, record_type, refers_to, refers_to_url, size, digest, payload


def _parse_headers(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target(url: str | None) -> str:
    """Format a URL as a header value, percent-encoding whitespace and non-ASCII characters."""
    return quote(url or "about:blank", safe=punctuation)


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Build a deterministic record id that revisit records and task retries can recompute."""
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_target(url)} {page_id} {digest}').urn}>"
    )
