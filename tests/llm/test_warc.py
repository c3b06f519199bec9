"""Test lossless WARC round trips and hand-built archives. All pages and corruption are synthetic."""

import gzip
import io
import zlib

import pytest

from cursorsift.llm.warc import (
    ArchiveLayout,
    index_pages,
    read_archives,
    write_archives,
)
from cursorsift.llm.warc_records import (
    format_record,
    format_response,
    parse_records,
    payload_digest,
    response_payload,
)
from cursorsift.sources.tables import small_table
from tests.comparison import assert_same_rows, tuples
from tests.llm.corpus import LONG_TEXT, random_text, with_clashing_columns

CHUNKED_HEAD = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def make_pages(spark, rows):
    return with_clashing_columns(
        small_table(spark, rows, "page_id long, url string, html string")
    )


def make_segmented_records(
    record_id: str, block: bytes, total: int | None = None
) -> list[bytes]:
    first_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Segment-Number": 1,
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": record_id,
    }
    last_headers = {
        "WARC-Segment-Number": 3,
        "WARC-Segment-Total-Length": total or len(block),
    }
    return [
        format_record(first_headers, block[:30]),
        format_record(continuation_headers | {"WARC-Segment-Number": 2}, block[30:100]),
        format_record(continuation_headers | last_headers, block[100:]),
    ]


def test_decodes_chunked_transfer_encoding():
    body = b"4;note=x\r\nWiki\r\nA \r\n\r\n0\r\n\r\n123\r\n0\r\nTrailer: 1\r\n\r\n"
    assert response_payload(CHUNKED_HEAD + body) == b"Wiki\r\n0\r\n\r\n123"
    assert response_payload(b"HTTP/1.1 200 OK\r\n\r\n" + body) == body
    assert payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


@pytest.mark.parametrize(
    "body", [b"4\r\nWiki\r\n", b"5\r\nWiki\r\n0\r\n\r\n", b"x\r\n"]
)
def test_rejects_malformed_chunked_body(body):
    with pytest.raises(ValueError):
        response_payload(CHUNKED_HEAD + body)


def test_edge_case_pages_round_trip_across_segments_and_files(
    spark, many_partitions, tmp_path
):
    responses = [
        (1, "http://a.example/", None),
        (3, None, "WARC/1.1\r\n\r\n0\r\n\r\n\x00 é 日本" * 200),
        (4, "http://a.example/long", LONG_TEXT),
        (4, "http://a.example/same-id", "other"),
        (None, "http://a.example/no-id", "nameless"),
    ]
    revisits = [
        (2, "", ""),
        (None, "u", "other"),
        *((n, "hot", "other") for n in range(10, 99)),
    ]
    layout = ArchiveLayout(segment_bytes=3000, chunk_bytes=700, file_bytes=2**15)
    path = str(tmp_path / "archives")
    write_archives(
        make_pages(spark, responses + revisits + responses[1:3]), path, layout
    )
    records = read_archives(spark, path)
    assert len(records.inputFiles()) > 10

    payloads = records.where("record_type = 'response'").select(
        "page_id", "url", "payload"
    )
    assert_same_rows(
        tuples(payloads), [(*row[:2], (row[2] or "").encode()) for row in responses]
    )

    def make_index_row(page_id, url, html, record_type, original_page_id):
        payload = (html or "").encode()
        return (
            page_id,
            len(payload),
            payload_digest(payload),
            record_type,
            original_page_id,
            url,
            None,
        )

    expected = [make_index_row(*row, "response", None) for row in responses]
    expected += [
        make_index_row(*row, "revisit", 4 if row[2] else 1) for row in revisits
    ]
    assert_same_rows(tuples(index_pages(records)), expected)


def test_writes_one_gzip_member_per_record_and_skips_dedup_of_small_payloads(
    spark, tmp_path
):
    rows = [
        (n, "http://a.example/\r\nInjected: 1", "ab" if n < 2 else "abc")
        for n in range(4)
    ]
    write_archives(
        make_pages(spark, rows),
        str(tmp_path / "out"),
        ArchiveLayout(min_revisit_bytes=3),
    )

    record_types = {}
    for path in (tmp_path / "out").glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            [(headers, _)] = parse_records(
                io.BytesIO(decompressor.decompress(remaining))
            )
            assert decompressor.eof and headers["warc-target-uri"].endswith(
                "%0D%0AInjected: 1"
            )
            record_types[headers["page-id"]], remaining = (
                headers["warc-type"],
                decompressor.unused_data,
            )
    assert record_types == {
        "0": "response",
        "1": "response",
        "2": "response",
        "3": "revisit",
    }


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    payload = bytes(range(256)) + random_text(1, 20).encode()
    block = format_response(payload, 50)
    response_headers = {"WARC-Type": "response"}
    wrong_digest = {"WARC-Payload-Digest": f"sha1:{'A' * 32}"}
    records = [
        *make_segmented_records("sound", block) * 2,
        *make_segmented_records("gap", block)[::2],
        *make_segmented_records("headless", block)[1:],
        *make_segmented_records("endless", block)[:2],
        *make_segmented_records("short", block, total=len(block) + 1),
        *make_segmented_records("forked", block),
        make_segmented_records("forked", block.upper())[1],
        format_record(response_headers | {"WARC-Record-ID": "framing"}, block[:-9]),
        format_record(
            response_headers | {"WARC-Record-ID": "digest"} | wrong_digest, block
        ),
        format_record(
            {"WARC-Type": "revisit", "WARC-Record-ID": "lost", "Page-ID": 5}, b""
        ),
    ][::-1]
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]) + records[1][:-20])
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))

    records_df = read_archives(spark, str(tmp_path))
    results_by_id = {
        record_id: rest
        for record_id, *rest in tuples(
            records_df.select("record_id", "error", "payload")
        )
    }
    assert results_by_id.pop("sound") == [None, payload]
    assert {record_id: error for record_id, (error, _) in results_by_id.items()} == {
        "gap": "missing_segment",
        "headless": "missing_segment",
        "endless": "missing_segment",
        "short": "wrong_total_length",
        "forked": "conflicting_segments",
        "framing": "bad_framing",
        "digest": "wrong_digest",
        "lost": None,
        None: "damaged_archive",
    }
    assert (
        index_pages(records_df).where("page_id = 5").first().error == "dangling_revisit"
    )


def test_reports_out_of_range_headers_as_corrupt_and_keeps_preceding_records(
    spark, tmp_path
):
    valid_record = format_record({"WARC-Type": "resource"}, b"kept")
    corrupt_records = [
        *(
            b"WARC/1.1\r\nContent-Length: %d\r\n\r\nshort" % size
            for size in (10**15, 10**30)
        ),
        format_record({"WARC-Type": "resource", "Page-ID": 2**63}, b""),
        format_record(
            {"WARC-Type": "continuation", "WARC-Segment-Number": 10**30}, b""
        ),
    ]
    for index, record in enumerate(corrupt_records):
        (tmp_path / f"{index}.warc.gz").write_bytes(
            gzip.compress(valid_record + record)
        )

    counts = read_archives(spark, str(tmp_path)).groupBy("payload", "error").count()
    assert_same_rows(tuples(counts), [(b"kept", None, 4), (None, "damaged_archive", 4)])


def test_handles_empty_input(spark, tmp_path):
    write_archives(make_pages(spark, []), str(tmp_path / "out"))
    assert index_pages(read_archives(spark, str(tmp_path / "out"))).isEmpty()
