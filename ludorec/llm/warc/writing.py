"""Write pages to ``.warc.gz`` files, deduplicating identical payloads."""

import gzip
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    md5,
    sha2,
    struct,
    to_json,
    unhex,
)

from ludorec.functions.batches import Batches
from ludorec.llm import text
from ludorec.llm.warc import framing
from ludorec.operators.joins import join_dimension
from ludorec.runtime.files import Location
from ludorec.runtime.scratch import checkpoint

# The WARC specification's profile URI for a revisit with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
NO_URL = "about:blank"
MAX_RECORD_BYTES = (1 << 24) - 1

_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class Layout:
    """Archive size settings. Payloads smaller than ``min_revisit_bytes`` are not deduplicated."""

    segment_bytes: int = 32 << 10
    chunk_bytes: int = 8 << 10
    records_per_file: int = 50_000
    min_revisit_bytes: int = 0
    compression_level: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.segment_bytes <= MAX_RECORD_BYTES // 2 or self.chunk_bytes < 1:
            raise ValueError(
                "chunks and segments must hold a byte, and segments under 8 MiB"
            )


def write_archives(
    pages: DataFrame,
    folder: str,
    layout: Layout = Layout(),
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``page_id``, ``url`` and ``html`` row. The folder must not exist yet.

    Among pages with identical payloads, the one with the lowest id is written as a response and the
    rest as revisits of it. Responses use chunked transfer encoding and are split into continuation
    records if they exceed the segment size.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and null ids sort last.
    Spaces and control characters in URLs are percent-encoded. Duplicate rows share a record id and
    are deduplicated on read. Other columns are ignored, and an empty DataFrame produces an archive
    with no records.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    record_hash = md5(to_json(struct("page_id", "url", "content_key")))
    hashed_pages = (
        pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
        .withColumn("content_key", unhex(sha2("payload", 256)))
        .withColumn("identity", record_hash)
    )
    sort_key = struct(col("page_id").isNull(), "page_id", "identity")
    originals = checkpoint(
        hashed_pages.filter(length("payload") >= layout.min_revisit_bytes)
        .groupBy("content_key")
        .agg(F.min(sort_key)["identity"].alias("original"), count("*").alias("n_pages"))
        .filter("n_pages > 1")
        .drop("n_pages")
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    joined = join_dimension(hashed_pages, originals, ["content_key"], "left").drop(
        "content_key"
    )
    members = text.map_texts(
        joined, partial(_members, layout=layout, date=date), "value BINARY"
    )
    # Spark's text writer commits safely on any file system, but ends every value with a separator.
    # The last byte of a gzip member of under 16 MiB is zero, so that byte serves as the separator.
    writer = members.select(col("value").cast("string")).write
    writer.option("maxRecordsPerFile", layout.records_per_file).text(
        folder, "none", lineSep="\0"
    )
    output_dir = Location(pages.sparkSession, folder)
    for name in output_dir.names():
        if name.endswith(".txt"):
            (output_dir / name).move_into(
                output_dir, f"{name.removesuffix('.txt')}.warc.gz"
            )


def _members(batches: Batches, layout: Layout, date: str) -> Batches:
    """Compress each record as a separate gzip member, omitting the member's last byte."""
    pages = (row.as_py() for batch in batches for row in batch.to_struct_array())
    records = (
        record for page in pages for record in _build_records(page, layout, date)
    )
    for batch_records in text.batch_by_size(records, 4 << 20):
        if max(map(len, batch_records)) > MAX_RECORD_BYTES:
            raise ValueError("a URL is too long for a record")
        members = [
            gzip.compress(record, layout.compression_level, mtime=0)
            for record in batch_records
        ]
        yield pa.record_batch({"value": [member[:-1] for member in members]})


def _build_records(page: dict, layout: Layout, date: str) -> Iterator[bytes]:
    record_id = uuid.UUID(page["identity"], version=3)
    url = _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), page["url"] or NO_URL)
    common_headers = {"WARC-Date": date, "WARC-Target-URI": url}
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{framing.digest(page['payload'])}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if page["original"] not in (None, page["identity"]):
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{uuid.UUID(page['original'], version=3).urn}>",
        }
        yield framing.record(headers | revisit_headers, HTTP_HEAD)
        return
    block = HTTP_HEAD + framing.encode_chunked(page["payload"], layout.chunk_bytes)
    segment_size = layout.segment_bytes
    offsets = range(segment_size, len(block), segment_size)
    yield framing.record(
        headers | {"WARC-Segment-Number": 1 if offsets else None}, block[:segment_size]
    )
    for segment_number, offset in enumerate(offsets, 2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid3(record_id, str(segment_number)).urn}>",
            **common_headers,
            "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if offset == offsets[-1] else None,
        }
        yield framing.record(
            continuation_headers, block[offset : offset + segment_size]
        )
