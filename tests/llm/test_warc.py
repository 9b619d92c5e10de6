"""Tests for WARC round trips and capture index lookups by URL.

All pages and URLs are synthetic.
"""

import base64
import gzip
import hashlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from rowtide.llm import plans
from rowtide.llm.capture_index import CaptureIndex, url_key
from rowtide.llm.warc import WebArchive
from tests.llm.corpus import (
    sort_rows,
    generate_random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.builders import frame
from tests.support.results import collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (
        3,
        "http://a.example/x y\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\n\r\né\U0001f600",
    ),
    (4, "http://a.example/" + "long" * 500, generate_random_text(200_000, 4)),
    (5, "http://bü.example/\u2028\U0001f600", "twice"),
    (5, "http://bü.example/\u2028\U0001f600", "twice"),
    (None, "no scheme", "twice"),
    (None, "://", "alone"),
    *((page_id, "http://hot.example/", "popular") for page_id in range(-100, 1)),
]


def expected_records(pages):
    max_id_by_html = {}
    for page_id, _, html in pages:
        if page_id is not None:
            max_id_by_html[html or ""] = max(
                page_id, max_id_by_html.get(html or "", page_id)
            )
    for page_id, _, html in pages:
        payload = (html or "").encode()
        response_id = max_id_by_html.get(html or "")
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        yield page_id, len(payload), digest, *type_and_reference


def test_plan_fetches_one_record_per_page(spark, sample_shop, tmp_path):
    sample_pages = read_table_rows(sample_shop, "pages", "page_id", "url", "html")
    pages = [
        *EDGE_CASE_PAGES,
        *((1000 + page_id, *rest) for page_id, *rest in sample_pages),
    ]
    with_conflicting_columns(frame(spark, PAGE_SCHEMA, *pages)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert collect_sorted_rows(plans.archived_pages(spark, str(tmp_path))) == sort_rows(
        expected_records(pages)
    )


def test_writes_standard_warc_and_skips_revisits_for_small_payloads(spark, tmp_path):
    pages = [
        (n, f"http://a.example/{n}", html)
        for n, html in enumerate(["hello"] * 2 + ["hi"] * 2)
    ]
    archive = WebArchive(spark, str(tmp_path))
    captured_at = datetime(2025, 3, 5, 12, tzinfo=timezone.utc)
    archive.write(
        frame(spark, PAGE_SCHEMA, *pages), min_revisit_bytes=3, captured_at=captured_at
    )
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("archives/*")
    )
    headers = {}
    for record in content.split(b"WARC/1.1\r\n")[1:]:
        header, block = record.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in header.decode().splitlines())
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        headers[int(fields.get("Page-ID", -1))] = fields
    record_types = [headers[page_id]["WARC-Type"] for page_id in range(-1, 4)]
    assert record_types == ["warcinfo", "revisit", "response", "response", "response"]
    assert headers[0]["WARC-Refers-To"] == headers[1]["WARC-Record-ID"]
    assert headers[0]["WARC-Date"] == "2025-03-05T12:00:00Z"
    urls_df = frame(
        spark,
        "url string",
        ("https://WWW.a.example:443/1#top",),
        ("http://a.example/9",),
    )
    assert collect_sorted_rows(archive.fetch(urls_df), "page_id", "payload") == [
        (1, b"hello")
    ]
    revisit_df = archive.fetch(frame(spark, "url string", ("http://a.example/0",)))
    assert collect_sorted_rows(revisit_df, "payload", "refers_to_url") == [
        (None, "http://a.example/1")
    ]


def test_read_raises_on_corrupt_payload(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(frame(spark, PAGE_SCHEMA, (1, "http://a.example/", "hello")))
    (path,) = tmp_path.glob("archives/*")
    # Deliberately corrupt the record's payload.
    content = path.read_bytes()
    offset = archive.captures().first().offset
    corrupt_record = gzip.compress(
        gzip.decompress(content[offset:]).replace(b"hello", b"jello")
    )
    path.write_bytes(content[:offset] + corrupt_record)
    with pytest.raises(PythonException, match="is damaged"):
        archive.read(
            archive.captures().withColumn("length", lit(len(corrupt_record)))
        ).collect()


def test_lookups_span_blocks_and_shards_and_skip_unrelated_blocks(spark, tmp_path):
    hosts = [
        "example.com",
        "blog.example.com",
        "example.com:8080",
        "examples.com",
        "example.org",
    ]
    urls = [
        f"http://{host}/{page}"
        for host in hosts
        for page in [*range(20), *["hot"] * 30]
    ]
    captures_df = frame(
        spark, "url string, offset bigint", *zip(urls, range(len(urls)))
    ).select(
        url_key(col("url")), lit("a").alias("archive"), "offset", lit(1).alias("length")
    )
    index = CaptureIndex(spark, str(tmp_path))
    index.build(captures_df, block_lines=7)

    def collect_urls(df):
        return sorted(urls[row.offset] for row in df.collect())

    lookup_urls = [
        f"http://{host}/{page}"
        for host in hosts
        for page in ("hot", "7", "7", "absent")
    ]
    assert collect_urls(
        index.lookup(frame(spark, "url string", *zip(lookup_urls)))
    ) == sorted(url for url in urls if url in lookup_urls)
    assert collect_urls(
        index.under_hosts(frame(spark, "host string", ("example.com",)))
    ) == sorted(urls[:150])
    for path in tmp_path.glob("blocks/*.cdx.gz"):
        path.write_bytes(b"??" + path.read_bytes()[2:])
    assert collect_urls(
        index.lookup(frame(spark, "url string", ("example.org/7",)))
    ) == [urls[207]]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(frame(spark, PAGE_SCHEMA))
    assert archive.fetch(frame(spark, "url string", ("http://a.example/",))).isEmpty()
