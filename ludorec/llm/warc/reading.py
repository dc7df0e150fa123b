"""Read captures from WARC files, reassembling segmented records across files."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
)

from ludorec.functions.batches import Batches
from ludorec.llm import text
from ludorec.llm.warc import framing
from ludorec.operators.joins import salted_join
from ludorec.runtime.files import Location
from ludorec.runtime.scratch import checkpoint_to_parquet

BYTES_PER_BATCH = 4 << 20
CAPTURE_TYPES = ("response", "revisit", "continuation")

_HEADER_COLUMNS = {
    "record_id": "STRING",
    "record_type": "STRING",
    "page_id": "BIGINT",
    "url": "STRING",
    "refers_to": "STRING",
    "payload_digest": "STRING",
    "problem": "STRING",
}
_RECORD_COLUMNS = {
    **_HEADER_COLUMNS,
    "number": "BIGINT",
    "total_length": "BIGINT",
    "block": "BINARY",
}
_CAPTURE_COLUMNS = {**_HEADER_COLUMNS, "payload_bytes": "BIGINT", "payload": "BINARY"}
_ARROW_TYPES = {"STRING": pa.string(), "BIGINT": pa.int64(), "BINARY": pa.binary()}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the responses and revisits from all ``.warc`` and ``.warc.gz`` files under a folder.

    Each row has ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_digest``, and either
    the decoded ``payload`` with its ``payload_bytes`` or the referenced record id in ``refers_to``.
    Segments may be spread across files, out of order or duplicated. Only segments are shuffled: the
    files are scanned once for segments and once for unsegmented records. Each task loads one file
    at a time, and files are limited to 2 GiB.

    Corrupt data never fails the job. A record with missing segments, a total length mismatch,
    malformed chunks or a digest mismatch gets a ``problem`` instead of a payload, as does each
    segment without an origin id. If a file cannot be parsed to the end, one row reports the error,
    with the file path as ``url``. Other record types are skipped.
    """
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = reader.format("binaryFile").load(Location(spark, folder).literal)

    def scan_records(segmented: bool) -> DataFrame:
        scan_fn = partial(_scan_archives, segmented=segmented)
        return text.map_texts(
            files.select("path", "content"), scan_fn, _to_ddl_schema(_RECORD_COLUMNS)
        )

    unsegmented = scan_records(segmented=False).select(
        *_HEADER_COLUMNS, array("block").alias("blocks")
    )
    records = unsegmented.unionByName(
        _reassemble_segments(scan_records(segmented=True))
    )
    return text.map_texts(records, _decode_captures, _to_ddl_schema(_CAPTURE_COLUMNS))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Deduplicate captures, drop their payloads and join each revisit to its original response.

    A revisit gets the response's ``payload_bytes`` and its page id as ``original_page``, or a
    ``problem`` if the response is missing or corrupt.
    """
    index = checkpoint_to_parquet(captures.drop("payload").distinct())
    originals = index.filter(col("payload_bytes").isNotNull()).select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original_page"),
        "payload_bytes",
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    unresolved_problem = when(col("payload_bytes").isNull(), "no response to revisit")
    resolved = salted_join(
        index.filter(is_revisit).drop("payload_bytes"), originals, ["refers_to"], "left"
    ).withColumn("problem", coalesce("problem", unresolved_problem))
    return index.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Group segments by origin id, sort by number, and validate completeness and total length."""
    sorted_segments = sort_array(collect_set(struct("number", "block")))
    grouped = segments.groupBy(col("record_id").alias("origin")).agg(
        min_by(struct(*_HEADER_COLUMNS), struct("number")).alias("head"),
        F.max("total_length").alias("total_length"),
        sorted_segments.alias("parts"),
    )
    expected_numbers = sequence(lit(1).cast("long"), array_size("parts"))
    actual_length = aggregate(
        "parts.block", lit(0).cast("long"), lambda acc, x: acc + length(x)
    )
    problem = when(
        (col("parts.number") != expected_numbers) | col("total_length").isNull(),
        "missing or conflicting segments",
    ).when(actual_length != col("total_length"), "wrong total length")
    validated = grouped.withColumn("head", col("head").withField("problem", problem))
    return validated.select("head.*", col("parts.block").alias("blocks"))


def _scan_archives(batches: Batches, segmented: bool) -> Batches:
    rows = (
        row
        for batch in batches
        for path, content in zip(batch["path"], batch["content"])
        for row in _parse_archive(path.as_py(), content.as_py(), segmented)
    )
    return _to_record_batches(rows, _RECORD_COLUMNS, "block")


def _parse_archive(path: str, content: bytes, segmented: bool) -> Iterator[dict]:
    try:
        for headers, block in framing.iter_records(content):
            segment_number = framing.parse_int64(headers.get("warc-segment-number"))
            origin_id = headers.get("warc-segment-origin-id") or headers.get(
                "warc-record-id"
            )
            # Treat segments without an origin id as unsegmented, or they would all share one group.
            is_segment = segment_number is not None and bool(origin_id)
            is_orphan = segment_number is not None and not origin_id
            if headers.get("warc-type") in CAPTURE_TYPES and is_segment == segmented:
                algorithm, _, declared_digest = headers.get(
                    "warc-payload-digest", ""
                ).partition(":")
                is_base32_sha1 = (
                    algorithm.lower() == "sha1" and len(declared_digest) == 32
                )
                yield {
                    "record_id": origin_id,
                    "record_type": headers["warc-type"],
                    "page_id": framing.parse_int64(headers.get("page-id")),
                    "url": headers.get("warc-target-uri"),
                    "refers_to": headers.get("warc-refers-to"),
                    "payload_digest": (
                        declared_digest.upper() if is_base32_sha1 else None
                    ),
                    "problem": "segment without an origin" if is_orphan else None,
                    "number": segment_number,
                    "total_length": framing.parse_int64(
                        headers.get("warc-segment-total-length")
                    ),
                    "block": block,
                }
    except framing.WarcFormatError as error:
        if not segmented:
            yield {"url": path, "problem": str(error)}


def _decode_captures(batches: Batches) -> Batches:
    rows = (
        _decode_capture(row.as_py())
        for batch in batches
        for row in batch.to_struct_array()
    )
    return _to_record_batches(rows, _CAPTURE_COLUMNS, "payload")


def _decode_capture(row: dict) -> dict:
    blocks = row.pop("blocks")
    if row["problem"] or row["record_type"] == "revisit":
        return row
    try:
        payload = framing.extract_http_payload(b"".join(blocks))
    except framing.WarcFormatError as error:
        return row | {"problem": str(error)}
    digest = framing.digest(payload)
    if row["payload_digest"] not in (None, digest):
        return row | {"problem": "wrong digest"}
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _to_record_batches(
    rows: Iterator[dict], columns: dict[str, str], binary_column: str
) -> Batches:
    row_type = pa.struct(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in columns.items()}
    )
    for batch in text.batch_by_size(
        rows, BYTES_PER_BATCH, lambda row: 256 + len(row.get(binary_column, b""))
    ):
        yield pa.RecordBatch.from_struct_array(pa.array(batch, row_type))


def _to_ddl_schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
