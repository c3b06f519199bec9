"""Write pages to WARC files and read them back, reassembling segmented records.

A large response is stored as a first segment plus continuation records, which may be in any file.
The reader groups segments by origin id, sorts them by segment number, validates completeness and
the declared total length, and then decodes the chunked transfer encoding. Unsegmented records are
never shuffled.
"""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from cursorsift.llm.batches import slice_by_size
from cursorsift.llm.warc_records import (
    format_record,
    format_response,
    parse_records,
    payload_digest,
    response_payload,
)
from cursorsift.operators.columns import derive, summarize
from cursorsift.operators.skew import salted_join, with_group_totals
from cursorsift.sources.storage import Folder, materialize

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 2**22
_LINES_PER_FILE = 64
_CONCURRENT_RENAMES = 32

# Columns read directly from WARC header fields. The page id is this library's extension.
_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "refers_to_record": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
    "origin_id": "warc-segment-origin-id",
}
_NUMBER_FIELDS = {
    "page_id": "page-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_RAW_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(_TEXT_FIELDS, pa.string())
    | dict.fromkeys(_NUMBER_FIELDS, pa.int64())
    | {"block": pa.binary(), "error": pa.string()}
)
_DECODED_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(("record_id", "record_type", "url", "refers_to_record"), pa.string())
    | {"page_id": pa.int64(), "payload": pa.binary(), "payload_bytes": pa.int64()}
    | dict.fromkeys(("payload_digest", "error"), pa.string())
)


@dataclass(frozen=True)
class ArchiveLayout:
    """WARC output size settings. Payloads under ``min_revisit_bytes`` are never deduplicated."""

    segment_bytes: int = 2**15
    chunk_bytes: int = 2**12
    file_bytes: int = 2**26
    min_revisit_bytes: int = 0


def _batches_to_rows(
    batches: Iterable[pa.RecordBatch], binary_column: str
) -> Iterator[dict]:
    for batch in batches:
        sizes = pc.binary_length(batch[binary_column]).fill_null(0).to_numpy()
        for row_slice in slice_by_size(sizes, _BATCH_BYTES):
            yield from batch[row_slice].to_pylist()


def _rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, binary_column: str
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += 256 + len(row.get(binary_column) or b"")
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"


def _format_page_records(
    page: dict, date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    record_id = _record_id(page["key"])
    common_fields = {"WARC-Date": date, "WARC-Target-URI": page["url"]}
    fields = {"WARC-Type": "response", "WARC-Record-ID": record_id} | common_fields
    fields["WARC-Payload-Digest"] = f"sha1:{payload_digest(page['payload'])}"
    fields |= {
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"]:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE}
        fields["WARC-Refers-To"] = _record_id(page["original"])
        yield format_record(fields, format_response(None, layout.chunk_bytes))
        return

    block = format_response(page["payload"], layout.chunk_bytes)
    size = layout.segment_bytes
    fields["WARC-Segment-Number"] = 1 if len(block) > size else None
    yield format_record(fields, block[:size])
    for segment, start in enumerate(range(size, len(block), size), 2):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(f"{record_id}{segment}"),
        }
        fields |= common_fields | {
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment,
        }
        fields["WARC-Segment-Total-Length"] = (
            len(block) if start + size >= len(block) else None
        )
        yield format_record(fields, block[start : start + size])


def _gzip_lines(records: Iterable[bytes], line_bytes: int) -> Iterator[dict]:
    """Yield concatenated gzip members, omitting the final NUL that Spark's text writer appends.

    A gzip member ends with the high byte of its uncompressed size. If a line's last byte is not 0,
    an empty member is appended so that the line ends in NUL.
    """
    members = (gzip.compress(record, 6, mtime=0) for record in records)
    for first_member in members:
        line = bytearray(first_member)
        while len(line) < line_bytes and (member := next(members, None)):
            line += member
        if line[-1]:
            line += gzip.compress(b"", mtime=0)
        yield {"line": bytes(line[:-1])}


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Deduplicate pages, adding ``key`` and, for revisits, the key of the ``original`` page."""
    normalized = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "coalesce(binary(html), X'') AS payload",
    )
    hashed = derive(normalized, content="sha2(payload, 256)")
    keyed = derive(hashed, key="md5(to_json(struct(page_id, url, content)))")

    candidates = keyed.where(f"length(payload) >= {min_revisit_bytes}")
    digests = materialize(candidates.select("page_id", "key", "content"))
    sort_key = "struct(page_id IS NULL, page_id, key)"
    ranked = with_group_totals(digests, ["content"], "key", first=("min", sort_key))
    revisits = ranked.where("key != first.key").selectExpr(
        "key", "first.key AS original"
    )
    return (
        keyed.drop("content")
        .join(revisits.distinct(), "key", "left")
        .dropDuplicates(["key"])
    )


def write_archives(
    pages: DataFrame,
    path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write pages (page_id, url, html) to ``*.warc.gz`` files in the new directory ``path``.

    Among pages with identical payloads, the lowest id is written as a response and the rest as
    revisit records; null ids sort last, and a hash breaks ties. Each record is a separate gzip
    member. Spark commits the files, so task retries do not duplicate output.

    Null html is written as an empty payload, and a null id or URL is omitted from the record. Large
    pages are segmented. Duplicate rows produce one record, while distinct rows that share an id
    produce one each. Empty input produces an empty archive, and other columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_records = (
            _format_page_records(page, date, layout)
            for page in _batches_to_rows(batches, "payload")
        )
        lines = _gzip_lines(
            chain.from_iterable(page_records), layout.file_bytes // _LINES_PER_FILE
        )
        return _rows_to_batches(lines, pa.schema({"line": pa.binary()}), "line")

    lines = _with_originals(pages, layout.min_revisit_bytes).mapInArrow(
        encode, "line binary"
    )
    writer = lines.selectExpr("string(line)").write.option(
        "maxRecordsPerFile", _LINES_PER_FILE
    )
    writer.text(path, compression="none", lineSep="\0")

    folder = Folder(pages.sparkSession, path)
    part_names = [name for name in folder.names() if name.endswith(".txt")]
    warc_names = [f"{name.removesuffix('.txt')}.warc.gz" for name in part_names]
    with ThreadPoolExecutor(_CONCURRENT_RENAMES) as pool:
        list(pool.map(folder.rename, part_names, warc_names))


def _parse_long(text: str) -> int:
    number = int(text)
    if not -(2**63) <= number < 2**63:
        raise ValueError(f"{text} does not fit a long")
    return number


def _read_raw_records(archive: dict) -> Iterator[dict]:
    stream = io.BytesIO(archive["content"])
    if archive["content"].startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for fields, block in parse_records(stream):
            row = {column: fields.get(name) for column, name in _TEXT_FIELDS.items()}
            numeric_fields = {
                column: fields.get(name) for column, name in _NUMBER_FIELDS.items()
            }
            row |= {
                column: _parse_long(value)
                for column, value in numeric_fields.items()
                if value
            }
            yield row | {"block": block}
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
        yield {"url": archive["path"], "error": "damaged_archive"}


def _scan(spark: SparkSession, path: str, segmented: bool) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            row
            for archive in _batches_to_rows(batches, "content")
            for row in _read_raw_records(archive)
        )
        filtered = (row for row in records if ("segment" in row) == segmented)
        return _rows_to_batches(filtered, _RAW_RECORD_SCHEMA, "block")

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(
        parse, from_arrow_schema(_RAW_RECORD_SCHEMA)
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Merge deduplicated segments into one record per origin, using the first segment's header."""
    header_columns = [
        "record_type",
        "url",
        "refers_to_record",
        "stated_digest",
        "page_id",
    ]
    with_origin = derive(segments, origin="coalesce(origin_id, record_id)")
    grouped = summarize(
        with_origin,
        ["origin"],
        head=f"min(if(segment = 1, struct({', '.join(header_columns)}), NULL))",
        parts="sort_array(collect_set(struct(segment, string(block) AS block)))",
        total_length="max(total_length)",
    )
    reassembled = derive(grouped, block="binary(array_join(parts.block, ''))")
    error_expr = """CASE
        WHEN size(array_distinct(parts.segment)) < size(parts) THEN 'conflicting_segments'
        WHEN parts.segment != sequence(1L, size(parts)) THEN 'missing_segment'
        WHEN total_length IS NULL THEN 'missing_segment'
        WHEN length(block) != total_length THEN 'wrong_total_length'
    END"""
    return reassembled.selectExpr(
        "origin AS record_id", "head.*", "block", f"{error_expr} AS error"
    )


def _decode_record(record: dict) -> dict:
    algorithm, _, expected = (record["stated_digest"] or "").partition(":")
    expected = (
        expected.upper()
        if algorithm.lower() == "sha1" and len(expected) == 32
        else None
    )
    if record["error"] or record["record_type"] == "revisit":
        return record | {"payload_digest": expected}
    payload = record["block"]
    if record["record_type"] == "response" and payload.startswith(b"HTTP/"):
        try:
            payload = response_payload(payload)
        except ValueError:
            return record | {"payload_digest": expected, "error": "bad_framing"}
    digest = payload_digest(payload)
    decoded = {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }
    return (
        record
        | decoded
        | {"error": "wrong_digest" if expected not in (None, digest) else None}
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files at ``path`` into one row per logical record.

    The columns are record_id, record_type, url, refers_to_record, page_id, payload, payload_bytes,
    payload_digest and error. A revisit has a digest but no payload. Invalid records are kept and
    flagged as ``missing_segment``, ``conflicting_segments``, ``wrong_total_length``,
    ``bad_framing`` or ``wrong_digest``. A truncated file yields its intact records plus one
    ``damaged_archive`` row with the file path as the url. Each task holds one compressed file in
    memory at a time, and files must be under 2 GiB.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rows_to_batches(
            map(_decode_record, _batches_to_rows(batches, "block")),
            _DECODED_RECORD_SCHEMA,
            "payload",
        )

    reassembled = _reassemble_segments(_scan(spark, path, segmented=True))
    records = reassembled.union(
        _scan(spark, path, segmented=False).select(*reassembled.columns)
    )
    return records.mapInArrow(decode, from_arrow_schema(_DECODED_RECORD_SCHEMA))


def index_pages(records: DataFrame) -> DataFrame:
    """Build a page index with one row per record returned by ``read_archives``.

    The columns are page_id, payload_bytes, payload_digest, record_type, refers_to, url and error.
    For a revisit, ``payload_bytes`` and ``refers_to`` are the size and page id of the referenced
    response. If that response is missing, the row is flagged as ``dangling_revisit``.
    """
    metadata = materialize(records.drop("payload"))
    responses = metadata.where("record_type = 'response'").selectExpr(
        "record_id AS refers_to_record", "struct(page_id, payload_bytes) AS original"
    )
    revisits = salted_join(
        metadata.where("record_type = 'revisit'"),
        responses.dropDuplicates(["refers_to_record"]),
        ["refers_to_record"],
        "record_id",
        "left",
    )
    non_revisits = metadata.where("record_type IS DISTINCT FROM 'revisit'")
    dangling_expr = (
        "if(record_type = 'revisit' AND original IS NULL, 'dangling_revisit', NULL)"
    )
    return revisits.unionByName(non_revisits, allowMissingColumns=True).selectExpr(
        "page_id",
        "coalesce(payload_bytes, original.payload_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "url",
        f"coalesce(error, {dangling_expr}) AS error",
    )
