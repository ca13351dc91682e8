"""Round trips through WARC, and archives as other tools write or break them. The damage is made up for the tests."""

import gzip
import hashlib
import re

import pytest

from hearthlog.llm.warc import read_warc, resolve_revisits, write_warc
from hearthlog.llm.warc_format import WarcFormatError, dechunk
from tests.builders import table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 404 No\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE_HEADERS += (
    b"5;x=y\r\nhello\r\nA\r\n, world!\r\n\r\n0\r\nEnd: 1\r\n\r\n"
)


def record(block, **headers):
    lines = "".join(
        f"{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items()
    )
    return (
        f"WARC/1.0\r\n{lines}content-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def make_segmented_records(
    record_id, block=CHUNKED_RESPONSE_HEADERS, total=len(CHUNKED_RESPONSE_HEADERS)
):
    segments = [block[start : start + 8] for start in range(0, len(block), 8)]
    first_headers = {
        "WARC_Type": "response",
        "WARC_Record_ID": record_id,
        "Content_Type": "application/http;\r\n msgtype=response",
    }
    continuation_headers = {
        "WARC_Type": "continuation",
        "WARC_Segment_Origin_ID": record_id,
    }
    headers = [
        first_headers,
        *[continuation_headers] * (len(segments) - 2),
        continuation_headers | {"WARC_Segment_Total_Length": total},
    ]
    return [
        record(segment, **segment_headers, WARC_Segment_Number=n)
        for n, (segment, segment_headers) in enumerate(zip(segments, headers), 1)
    ]


def test_segmented_pages_round_trip_across_multiple_files(spark, tmp_path):
    duplicate_text = generate_text(1, 400)
    folder = tmp_path / "a b%20c"
    warc_like_text = "0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40
    texts = [
        duplicate_text,
        "é" * 500,
        "x" * 999,
        duplicate_text,
        "é" * 500,
        "x" * 999,
        duplicate_text,
        warc_like_text,
        generate_text(2, 9000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [{"page_id": page_id, "html": text} for page_id, text in enumerate(texts)]
    rows[1]["url"] = "http://a.example/1\r\nX: é"
    pages = with_conflicting_columns(table(spark, PAGES_SCHEMA, rows + rows[5:9]))
    n_files = write_warc(
        pages, str(folder), chunk_bytes=100, segment_bytes=700, file_bytes=3000
    )

    archive = b"".join(gzip.decompress(file.read_bytes()) for file in folder.iterdir())
    assert n_files == len(list(folder.glob("*.warc.gz"))) > 10
    assert (
        archive.count(b"WARC-Type: continuation") > 70
        and b"Transfer-Encoding: chunked" in archive
    )
    assert len(
        ids := re.findall(rb"WARC-Record-ID: (<urn:uuid:[-0-9a-f]{36}>)", archive)
    ) == len(set(ids))

    records = resolve_revisits(read_warc(spark, str(folder))).filter(
        "record_type != 'warcinfo'"
    )
    actual = collect_sorted(
        records.withColumn("page_id", records["page_id"].cast("int")), "page_id"
    )
    payloads = [(text or "").encode() for text in texts]
    assert [
        (row["status"], row["payload"], row["payload_bytes"], row["payload_digest"])
        for row in actual
    ] == [
        ("ok", payload, len(payload), hashlib.sha1(payload).hexdigest())
        for payload in payloads
    ]
    revisits = {
        row["page_id"]: row["original_page"]
        for row in actual
        if row["record_type"] == "revisit"
    }
    assert revisits == {0: "6", 3: "6", 1: "4"}
    assert [row["url"] for row in actual[:2]] == [
        "about:blank",
        "http://a.example/1%0D%0AX:%20%C3%A9",
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages, str(folder))


def test_reorders_and_validates_segments_and_reports_corruption(spark, tmp_path):
    valid_segments = make_segmented_records("sound")
    malformed_response = CHUNKED_RESPONSE_HEADERS.replace(b"A\r\n", b"F\r\n")
    assert len(valid_segments) > 10
    records = [
        *reversed(valid_segments),
        valid_segments[3],
        *make_segmented_records("headless")[1:],
        *make_segmented_records("tailless")[:-1],
        *make_segmented_records("holed")[:2],
        *make_segmented_records("holed")[3:],
        *make_segmented_records("short", total=5),
        *make_segmented_records("torn", malformed_response),
        *make_segmented_records("rivals"),
        make_segmented_records("rivals", CHUNKED_RESPONSE_HEADERS.upper())[3],
        record(
            b"text", WARC_Record_ID="forged", WARC_Payload_Digest="sha1:" + "0" * 40
        ),
        record(
            b"", WARC_Type="revisit", WARC_Record_ID="orphan", WARC_Refers_To="gone"
        ),
    ]
    (tmp_path / "even.warc").write_bytes(
        b"".join(records[::2]) + record(b"cut off")[:-9]
    )
    (tmp_path / "odd.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2]))
        + gzip.compress(valid_segments[0])[:30]
    )
    (tmp_path / "notes.txt").write_text("not an archive")

    rows = collect_sorted(
        resolve_revisits(read_warc(spark, str(tmp_path))), "record_id"
    )
    assert [(row["record_id"], row["status"]) for row in rows] == [
        ("forged", "wrong_digest"),
        ("headless", "missing_segment"),
        ("holed", "missing_segment"),
        ("orphan", "missing_original"),
        ("rivals", "conflicting_segments"),
        ("short", "wrong_total_length"),
        ("sound", "ok"),
        ("tailless", "missing_segment"),
        ("torn", "bad_chunking"),
        *[(None, "damaged_file")] * 2,
    ]
    assert [(row["http_status"], row["payload"]) for row in rows if row["payload"]] == [
        (404, b"hello, world!\r\n")
    ]


@pytest.mark.parametrize(
    "body",
    [b"2\r\nhi\r\n", b"5\r\nhi", b"x\r\n", b"1\r\nhi\r\n0\r\n", b"F" * 30 + b"\r\n"],
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(WarcFormatError):
        dechunk(body)


@pytest.mark.parametrize(("rows", "expected"), [([], []), ([{}], [(None, 0)])])
def test_handles_empty_input_and_all_null_page(spark, tmp_path, rows, expected):
    write_warc(table(spark, PAGES_SCHEMA, rows), str(tmp_path / "new"))
    records = resolve_revisits(read_warc(spark, str(tmp_path / "new"))).filter(
        "record_type = 'response'"
    )
    assert records.select("page_id", "payload_bytes").collect() == expected
