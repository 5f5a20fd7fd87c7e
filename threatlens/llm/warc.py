"""Indexed web archives in WARC 1.1 format (ISO 28500) with payload deduplication.

An archive consists of a directory of ``.warc.gz`` files, a captures table and a ``CaptureIndex``.
Only files referenced by the table are part of it, so orphans from failed task attempts are ignored.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm.capture_index import CaptureIndex
from threatlens.llm.frames import (
    Arrays,
    Batches,
    digest,
    map_batches,
    iter_rows,
    rows_to_column_chunks,
)
from threatlens.llm.member_files import MemberReader, new_member_file
from threatlens.operators.scaling import join_skewed, top_n_per_group
from threatlens.session import checkpoint
from threatlens.sources.files import FileSystem

_RECORD_LOCATION_TYPE = "struct<file string, offset long, length long>"
CAPTURE_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, payload_digest string, "
    f"record {_RECORD_LOCATION_TYPE}, original {_RECORD_LOCATION_TYPE}"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_READ_SPAN_BYTES = 4 << 20


class WebArchive:
    """A WARC archive in the directory ``location``, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = FileSystem(spark, location).qualified(location)
        self.index = CaptureIndex(spark, f"{self.location}/index", CAPTURE_SCHEMA)

    def write(
        self,
        pages_df: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        file_bytes: int = 1 << 30,
        compression_level: int = 1,
        block_lines: int = 1000,
    ) -> None:
        """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the first row by ID and URL
        (nulls last) becomes a response record and the rest, including exact duplicate rows, become
        revisits of it. Null HTML is written as an empty payload and a null URL as ``about:blank``.
        Extra columns are ignored. Files roll over once they reach ``file_bytes``.
        """
        capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
        date = capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")
        records_dir = f"{self.location}/records"

        def write_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
            for first_row in rows:
                with new_member_file(
                    records_dir, ".warc.gz", compression_level
                ) as file:
                    for page_id, url, content_hash, size, payload, original in chain(
                        [first_row], rows
                    ):
                        fields, record = _build_record(
                            page_id, url, date, size, payload, original
                        )
                        location = (file.name, *file.add(record))
                        yield page_id, url, *fields, location, original and original[
                            "record"
                        ], content_hash
                        if file.size >= file_bytes:
                            break

        def write_records(batches: Batches) -> Iterator[Arrays]:
            return rows_to_column_chunks(write_rows(iter_rows(batches)))

        def write_captures(df: DataFrame, subdir: str) -> DataFrame:
            path = f"{self.location}/captures/{subdir}"
            schema = f"{CAPTURE_SCHEMA}, content binary"
            map_batches(df, write_records, schema).write.parquet(path)
            return self.spark.read.schema(schema).parquet(path)

        payload = F.coalesce(pages_df["html"].cast("binary"), F.lit(b""))
        payloads_df = pages_df.select(
            pages_df["page_id"].cast("long").alias("page_id"),
            pages_df["url"].cast("string").alias("url"),
            digest(payload).alias("content"),
            F.octet_length(payload).alias("size"),
            payload.alias("payload"),
        )
        is_small = (
            F.col("size") < min_revisit_bytes if min_revisit_bytes else F.lit(False)
        )
        deduped_df = _deduplicate_by_content(payloads_df.filter(~is_small)).union(
            payloads_df.filter(is_small)
        )
        responses_df = write_captures(
            deduped_df.withColumn("original", F.lit(None).cast("int")), "responses"
        )
        revisits_df = write_captures(
            _find_revisits(payloads_df.filter(~is_small).drop("payload"), responses_df),
            "revisits",
        )
        self.index.write(responses_df.union(revisits_df).drop("content"), block_lines)

    def captures(self) -> DataFrame:
        """Return the location of every record, for a full scan of the archive."""
        return self.spark.read.schema(CAPTURE_SCHEMA).parquet(
            f"{self.location}/captures/*"
        )

    def read(self, captures_df: DataFrame) -> DataFrame:
        """Fetch the records in ``captures_df`` (e.g. an index lookup result) using range reads.

        The result has ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``
        (base32 SHA-1) and ``payload``. A revisit resolves to the payload of the original response,
        with that page's ID in ``refers_to``. A payload digest mismatch raises an error.
        """
        records_dir = f"{self.location}/records"

        def iter_records(batches: Batches) -> Iterator[tuple]:
            with MemberReader(records_dir) as reader, MemberReader(
                records_dir
            ) as original_reader:
                for url, location, original in iter_rows(batches):
                    header, payload = parse_record(reader.read(*location.values()))
                    original_header = {}
                    if header["WARC-Type"] == "revisit":
                        original_header, payload = parse_record(
                            original_reader.read(*original.values())
                        )
                    sha1 = _sha1_base32(payload)
                    if header["WARC-Payload-Digest"] != f"sha1:{sha1}":
                        raise ValueError(
                            f"The payload of the record at {location} is damaged."
                        )
                    record_type = header["WARC-Type"]
                    yield _parse_page_id(header), url, record_type, _parse_page_id(
                        original_header
                    ), sha1, payload

        def read_records(batches: Batches) -> Iterator[Arrays]:
            return rows_to_column_chunks(
                iter_records(batches), size_of=lambda row: len(row[-1])
            )

        partition_key = F.xxhash64(
            "record.file", F.floor(F.col("record.offset") / _READ_SPAN_BYTES)
        )
        sorted_df = (
            captures_df.select(
                "url", "record", "original", partition_key.alias("stretch")
            )
            .repartition(
                int(self.spark.conf.get("spark.sql.shuffle.partitions")), "stretch"
            )
            .sortWithinPartitions("record.file", "record.offset")
            .drop("stretch")
        )
        return map_batches(
            sorted_df,
            read_records,
            "page_id long, url string, record_type string, refers_to long, payload_digest string, "
            "payload binary",
        )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and HTTP response body."""
    header_bytes, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    header = dict(line.split(": ", 1) for line in lines)
    length = int(header["Content-Length"])
    if not version.startswith("WARC/") or rest[length:] != _BLANK_LINE:
        raise ValueError("This is not one complete WARC record.")
    return header, rest[:length].partition(_BLANK_LINE)[2]


def _deduplicate_by_content(df: DataFrame, *tie_breakers: str) -> DataFrame:
    order_by = [F.asc_nulls_last("page_id"), F.asc_nulls_last("url"), *tie_breakers]
    return top_n_per_group(df, ["content"], order_by)


def _find_revisits(df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return the rows not written as responses, each joined to the response with the same content.

    Unique row IDs distinguish exact duplicates, so they need not be shuffled to a single task.
    """
    with_ids_df = checkpoint(df.withColumn("number", F.monotonically_increasing_id()))
    response_ids_df = _deduplicate_by_content(with_ids_df, "number").selectExpr(
        "content", "number AS answered"
    )
    originals_df = responses_df.select("content", F.struct("*").alias("original"))
    return (
        join_skewed(
            with_ids_df, originals_df.join(response_ids_df, "content"), "content"
        )
        .filter("number != answered")
        .select(
            "page_id", "url", "content", "size", F.lit(b"").alias("payload"), "original"
        )
        .hint("rebalance")
    )


def _build_record(
    page_id: int | None,
    url: str | None,
    date: str,
    size: int,
    payload: bytes,
    original: dict | None,
) -> tuple[tuple[str, str, str], bytes]:
    """Serialize a WARC record and return ``((type, ID, payload digest), bytes)``."""
    record_type = "revisit" if original else "response"
    sha1 = original["payload_digest"] if original else _sha1_base32(payload)
    record_id = f"<{uuid.uuid4().urn}>"
    block = _HTTP_HEADER_TEMPLATE.format(size).encode() + payload
    header = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Payload-Digest": f"sha1:{sha1}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        header |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in header.items() if value is not None
    )
    return (
        record_type,
        record_id,
        sha1,
    ), f"WARC/1.1\r\n{lines}\r\n".encode() + block + _BLANK_LINE


def _escape_uri(url: str | None) -> str:
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_page_id(header: dict[str, str]) -> int | None:
    return int(header["Page-ID"]) if "Page-ID" in header else None
