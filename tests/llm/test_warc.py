"""Web archives and their index. All pages and addresses are made up for the tests."""

import base64
import gzip
import hashlib
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException

from tests.builders import make_df
from tests.llm.samples import with_clashing_columns
from tests.support import LARGE_DATA_CONF, evaluate_expression, rows, settings
from threatlens.llm.capture_index import CaptureIndex, url_key
from threatlens.llm.warc import WebArchive, parse_record

EDGE_CASE_PAYLOAD = "é😀\0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
PAGES = [
    (9, "https://www.example.org/a?y=2&x=1#top", "same"),
    (4, "http://example.org/a?x=1&y=2", "same"),
    (None, "http://example.org/b", "same"),
    (5, None, None),
    (6, "", ""),
    (7, "http://sub.example.org/é \r\nWARC-Type: forged ", EDGE_CASE_PAYLOAD),
    (8, "http://example-shop.org/", "twin"),
    (8, "http://example-shop.org/", "twin"),
    (10, "http://example.net/long", "long " * 1_000_000),
    *((n, "http://example.net/hot", f"capture {n}") for n in range(100, 140)),
    *((n, f"http://example.net/{n}", f"page {n}") for n in range(200, 260)),
]


@pytest.fixture(scope="module")
def location(tmp_path_factory):
    return tmp_path_factory.mktemp("web archive")


@pytest.fixture(scope="module")
def archive(spark, location):
    web_archive = WebArchive(spark, str(location))
    with settings(spark, LARGE_DATA_CONF):
        pages = with_clashing_columns(make_df(spark, "pages", PAGES))
        captured_at = datetime(2025, 3, 9, 12, tzinfo=timezone.utc)
        web_archive.write(
            pages, captured_at=captured_at, file_bytes=2_000, block_lines=3
        )
    return web_archive


def count_matching_page_ids(spark, lookup_fn, *values):
    matches = lookup_fn(
        make_df(spark, "value string", [(value,) for value in values]), "value"
    )
    return Counter(row.page_id for row in matches.collect())


def test_url_key_starts_with_reversed_host(spark):
    expected_keys = {
        "https://user@WWW2.Example.ORG:443/Path?b=2&a=1#x": "org,example)/Path?a=1&b=2",
        "http://a.b.example.org.:8080": "org,example,b,a:8080)/",
        " example.org/a b ": "org,example)/a%20b",
        "http://[::1]/": "[::1])/",
        None: ")/",
    }
    assert evaluate_expression(spark, url_key("text"), expected_keys) == list(
        expected_keys.values()
    )


def test_all_pages_round_trip_through_index(spark, archive):
    records = archive.read(archive.index.find(make_df(spark, "pages", PAGES))).collect()
    expected = Counter(
        (page_id, url, (html or "").encode()) for page_id, url, html in PAGES
    )
    assert Counter((row.page_id, row.url, row.payload) for row in records) == expected
    for row in records:
        assert (
            base64.b32decode(row.payload_digest) == hashlib.sha1(row.payload).digest()
        )
        assert (row.refers_to is None) == (row.record_type == "response")
    revisits = [
        (row.page_id, row.refers_to) for row in records if row.record_type == "revisit"
    ]
    assert Counter(revisits) == Counter([(9, 4), (None, 4), (6, 5), (8, 8)])
    assert archive.captures().count() == len(PAGES)


def test_lookups_span_blocks_and_shards(spark, archive):
    assert count_matching_page_ids(
        spark, archive.index.find, "example.net/hot"
    ) == Counter(range(100, 140))
    urls = (
        "HTTP://example.org:80/a?x=1&y=2",
        "a.aa",
        "example.net/20",
        "example.net/200",
        "z.zz",
    )
    assert count_matching_page_ids(spark, archive.index.find, *urls, *urls) == Counter(
        [4, 9, 200]
    )
    domain_matches = count_matching_page_ids(
        spark, archive.index.find_domains, "example.org"
    )
    assert domain_matches == Counter([4, 9, None, 7])


def test_nested_domains_match_each_capture_once_on_any_port(spark, folder):
    matching_urls = [
        "a.org/x",
        "a.org:8080/",
        "b.a.org",
        "c.b.a.org:81/y",
        "http://[::1]:82/",
    ]
    non_matching_urls = ["a-b.org", "a0.org", "ab.org", "a.net", "http://[::2]/", None]
    index = CaptureIndex(spark, folder, "page_id long, url string")
    index.write(
        make_df(spark, index.schema, enumerate(matching_urls + non_matching_urls)),
        2,
        shard_blocks=1,
    )
    domains = "a.org", "www.a.org", "c.b.a.org", "[::1]"
    assert count_matching_page_ids(spark, index.find_domains, *domains) == Counter(
        range(len(matching_urls))
    )


def test_writes_standard_warc_files_and_sorted_index(archive, location):
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in location.glob("records/*")
    )
    assert warc_bytes.count(b"WARC/1.1\r\nWARC-Type: ") == len(PAGES)
    assert warc_bytes.count(b"WARC-Date: 2025-03-09T12:00:00Z\r\n") == len(PAGES)
    assert warc_bytes.count(b"\r\n\r\nsame\r\n\r\n") == 1
    assert warc_bytes.count(b"\r\nWARC-Refers-To: <urn:uuid:") == 4
    assert b"\nWARC-Type: forged" not in warc_bytes

    shards = [
        gzip.decompress(file.read_bytes()) for file in location.glob("index/blocks/*")
    ]
    lines = [
        line for shard in sorted(shards) for line in shard.split(b"\n") if b" {" in line
    ]
    assert len(shards) > 1 and len(lines) == len(PAGES) and lines == sorted(lines)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, folder):
    pages = make_df(spark, "pages", zip(range(4), "uuuu", ["ab", "ab", "éa", "éa"]))
    archive = WebArchive(spark, folder)
    archive.write(pages, min_revisit_bytes=3)
    actual = rows(archive.read(archive.captures()), "page_id", "refers_to")
    assert actual == {(0, None), (1, None), (2, None), (3, 2)}


def test_corrupt_records_raise_errors(archive):
    revisit = archive.captures().filter("page_id = 9")
    self_referencing_revisit = revisit.selectExpr("url", "record", "record AS original")
    with pytest.raises(PythonException, match="damaged"):
        archive.read(self_referencing_revisit).collect()
    with pytest.raises(ValueError, match="complete"):
        parse_record(b"WARC/1.1\r\nContent-Length: 9\r\n\r\ncut")


def test_lookup_in_empty_archive_returns_no_rows(spark, folder):
    archive = WebArchive(spark, folder)
    archive.write(make_df(spark, "pages", []))
    assert (
        archive.read(archive.index.find(make_df(spark, "pages", PAGES[:1]))).collect()
        == []
    )
