"""Write pages to WARC archives, and read archives back with their segments reassembled.

Tasks stream the files through PyArrow, so archives can be stored on any shared file system that PyArrow supports.
"""

import hashlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote, unquote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthlog.llm.batches import BATCH_BYTES, limit_arrow_batch_size, to_utf8_bytes
from hearthlog.llm.skew import salted_join
from hearthlog.llm.warc_format import (
    WarcFormatError,
    parse_http_payload,
    build_http_response,
    format_payload_digest,
    serialize_record,
    read_records,
    parse_declared_sha1,
)
from hearthlog.session import materialize_to_parquet
from hearthlog.storage.files import FileSystem
from hearthlog.storage.task_files import open_store, whole_file

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = (
    "file string, record_id string, record_type string, page_id string, url string, date string, refers_to string,"
    " http_status int, payload binary, payload_bytes bigint, payload_digest string, status string"
)
_SEGMENT_SCHEMA = (
    "origin_id string, segment_number bigint, headers map<string, string>, block binary"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    content_type: str = "text/html; charset=utf-8",
    revisit_bytes: int = 1000,
    chunk_bytes: int = 4 << 10,
    segment_bytes: int = 16 << 10,
    file_bytes: int = 1 << 30,
) -> int:
    """Write all pages to ``*.warc.gz`` files in a new or empty ``folder`` and return the number of files.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response record and the others as revisit records referring to it. Null payloads are treated as empty, null ids sort
    first, and null URLs become ``about:blank``. Rows with the same id, URL and payload are written as a single capture.
    Other columns are ignored.

    A file gets its final name only once it is complete, and a retried task rewrites the same files.

    Args:
        chunk_bytes: Payloads larger than this use chunked transfer encoding.
        segment_bytes: Records larger than this are split using continuation records, which may span files.
        file_bytes: The size at which a task rolls over to a new file.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    fs = FileSystem(spark, folder)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty.")
    fs.make_folder(folder)
    output_dir = fs.absolute(folder)
    date = f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    df = pages.select(page_id, F.col(url).cast("string"), to_utf8_bytes(payload)).toDF(
        "id", "url", "payload"
    )
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    df = df.withColumn(
        "capture", F.unhex(F.md5(F.to_json(F.struct("id", "url", "content"))))
    )
    candidates = materialize_to_parquet(
        df.where(F.length("payload") >= revisit_bytes).select(
            "content", "id", "capture"
        )
    )
    max_id_capture = F.max(F.struct("id", "capture"))["capture"].alias("original")
    originals = (
        candidates.groupBy("content")
        .agg(max_id_capture, F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    revisits = salted_join(candidates, originals, "content", F.col("capture")).where(
        "capture != original"
    )
    captures = df.drop("content").join(
        revisits.select("capture", "original").distinct(), "capture", "left"
    )
    row_number = F.row_number().over(Window.partitionBy("capture").orderBy("capture"))
    captures = (
        captures.withColumn("repeat", row_number)
        .where("repeat = 1")
        .sortWithinPartitions("capture")
    )

    def serialize_page(page: dict) -> Iterator[bytes]:
        common_headers = {
            "WARC-Date": date,
            "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        }
        headers = common_headers | {
            "WARC-Type": "revisit" if page["original"] else "response",
            "WARC-Record-ID": page["capture"],
            "WARC-Page-ID": page["id"] and quote(page["id"]),
            "WARC-Refers-To": page["original"],
            "WARC-Profile": page["original"] and _REVISIT_PROFILE,
            "WARC-Payload-Digest": format_payload_digest(page["payload"]),
            "Content-Type": "application/http; msgtype=response",
        }
        block = build_http_response(
            None if page["original"] else page["payload"], content_type, chunk_bytes
        )
        if len(block) <= segment_bytes:
            yield serialize_record(headers, block)
            return
        for segment_number, start in enumerate(range(0, len(block), segment_bytes), 1):
            total_length = len(block) if start + segment_bytes >= len(block) else None
            segment_headers = {
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": total_length,
            }
            yield serialize_record(
                headers | segment_headers, block[start : start + segment_bytes]
            )
            headers = common_headers | {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _derive_record_id(
                    f"{page['capture']}/{segment_number + 1}"
                ),
                "WARC-Segment-Origin-ID": page["capture"],
            }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(output_dir)
        task_context = TaskContext.get()
        records = chain.from_iterable(
            serialize_page(page) for batch in batches for page in batch.to_pylist()
        )
        for file_number, first_record in enumerate(records):
            filename = f"pages-{task_context.partitionId():06}-{file_number:04}.warc.gz"
            with whole_file(store, f"{path}/{filename}") as file:
                file.write(_build_warcinfo(filename, date))
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= file_bytes:
                        break
            yield pa.record_batch({"name": [filename]})

    output = captures.select(
        F.col("id").cast("string"),
        "url",
        "payload",
        _record_id("capture"),
        _record_id("original"),
    )
    return output.mapInArrow(write_partition, "name string").count()


def read_warc(spark: SparkSession, folder: str, *, payloads: bool = True) -> DataFrame:
    """Return one row per logical record in the ``*.warc`` and ``*.warc.gz`` files under ``folder``.

    Each file is read once. Segments are grouped by origin record across files, deduplicated and concatenated in segment
    number order. Unsegmented records are never shuffled. The payload is the dechunked body for HTTP messages and the
    content block for all other records. Revisit records have only their declared digest.

    Invalid records are kept with a null payload. ``status`` is ``ok`` for valid records and an error code otherwise:
    ``missing_segment``, ``conflicting_segments``, ``wrong_total_length``, ``bad_http``, ``bad_chunking`` or
    ``wrong_digest``. The unreadable remainder of a corrupt file is reported as one row with status ``damaged_file``.

    Args:
        payloads: Whether to return the ``payload`` itself in addition to its length and SHA-1.
    """
    limit_arrow_batch_size(spark)
    output_schema = StructType.fromDDL(_RECORD_SCHEMA)
    scan_schema = StructType.fromDDL(f"{_RECORD_SCHEMA}, {_SEGMENT_SCHEMA}")
    output_arrow_schema = to_arrow_schema(output_schema)
    scan_arrow_schema = to_arrow_schema(scan_schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (
            unquote(path)
            for batch in batches
            for path in batch["file_path"].to_pylist()
        )
        return _rows_to_batches(
            (row for path in paths for row in _scan_file(path, payloads)),
            scan_arrow_schema,
        )

    def reassemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("origin_id"),
        )
        return _rows_to_batches(
            (
                _reassemble_segments(origin_id, segments, payloads)
                for origin_id, segments in groups
            ),
            output_arrow_schema,
        )

    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    records = materialize_to_parquet(
        files.select("_metadata.file_path").mapInArrow(scan_partition, scan_schema)
    )
    segments = records.where("origin_id IS NOT NULL").select(
        "file", *StructType.fromDDL(_SEGMENT_SCHEMA).names
    )
    sorted_segments = segments.repartition("origin_id").sortWithinPartitions(
        "origin_id", "segment_number", "file"
    )
    unsegmented = records.where("origin_id IS NULL").select(output_schema.names)
    return unsegmented.unionByName(
        materialize_to_parquet(
            sorted_segments.mapInArrow(reassemble_partition, output_schema)
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the payload and ``original_page`` of each revisit from ``read_warc`` using the record it refers to.

    A revisit gets the status ``missing_original`` if its original is missing, is invalid or has a different digest.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit") & (F.col("status") == "ok")
    revisits = records.where(is_revisit).withColumn(
        "key", F.array("refers_to", "payload_digest")
    )
    other_records = records.where(~is_revisit)
    valid_records = other_records.where("status = 'ok' AND record_id IS NOT NULL")
    valid_records = valid_records.withColumn(
        "key", F.array("record_id", "payload_digest")
    )
    referenced = valid_records.join(
        revisits.select("key").distinct(), "key", "left_semi"
    )
    originals = referenced.groupBy("key").agg(
        F.max(F.struct("page_id", "payload_bytes", "payload")).alias("original")
    )
    resolved = salted_join(revisits, originals, "key", F.col("record_id")).withColumns(
        {
            "payload": F.col("original.payload"),
            "payload_bytes": F.col("original.payload_bytes"),
            "original_page": F.col("original.page_id"),
            "status": F.when(F.col("original").isNull(), "missing_original").otherwise(
                "ok"
            ),
        }
    )
    return resolved.select(*records.columns, "original_page").unionByName(
        other_records, allowMissingColumns=True
    )


def _record_id(digest_col: str) -> Column:
    """Format an MD5 digest column as a WARC record id (a version 3 UUID)."""
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(
        F.lower(F.hex(digest_col)), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"
    ).alias(digest_col)


def _derive_record_id(name: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _build_warcinfo(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _derive_record_id(f"{date}/{filename}"),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return serialize_record(
        headers, b"software: hearthlog\r\nformat: WARC File Format 1.1\r\n"
    )


def _scan_file(path: str, payloads: bool) -> Iterator[dict]:
    """Yield a file's parsed unsegmented records, along with its raw segments for later reassembly."""
    store, store_path = open_store(path)
    with store.open_input_stream(store_path, compression=None) as file:
        try:
            for headers, block in read_records(file):
                number = headers.get("warc-segment-number")
                origin_id = headers.get("warc-segment-origin-id") or headers.get(
                    "warc-record-id"
                )
                if number is None:
                    yield _parse_record(path, headers, block, payloads)
                elif origin_id and number.isdecimal() and len(number) < 19:
                    segment = {
                        "origin_id": origin_id,
                        "segment_number": int(number),
                        "headers": headers,
                        "block": block,
                    }
                    yield {"file": path} | segment
                else:
                    yield _build_base_row(path, headers, "missing_segment")
        except WarcFormatError as error:
            yield _build_base_row(path, {}, str(error))


def _reassemble_segments(
    origin_id: str, segments: Iterable[dict], payloads: bool
) -> dict:
    """Reassemble one record from its segments, which must be sorted by segment number."""
    blocks = []
    error_code = None
    total_length = None
    path = None
    headers = {"warc-record-id": origin_id}
    for segment in segments:
        number = segment["segment_number"]
        segment_headers = dict(segment["headers"])
        path = path or segment["file"]
        total_length = segment_headers.get("warc-segment-total-length")
        if number == len(blocks) + 1:
            headers = headers if blocks else segment_headers
            blocks.append(segment["block"])
        elif number > len(blocks):
            error_code = error_code or "missing_segment"
        elif [segment["block"]] != blocks[-1:]:
            error_code = error_code or "conflicting_segments"
    if error_code or total_length is None:
        return _build_base_row(path, headers, error_code or "missing_segment")
    if total_length.lstrip("0") != str(sum(map(len, blocks))).lstrip("0"):
        return _build_base_row(path, headers, "wrong_total_length")
    return _parse_record(path, headers, b"".join(blocks), payloads)


def _parse_record(
    path: str, headers: dict[str, str], block: bytes, payloads: bool
) -> dict:
    row = _build_base_row(path, headers, "ok")
    declared_digest = parse_declared_sha1(headers)
    if row["record_type"] == "revisit":
        return row | {"payload_digest": declared_digest}
    if headers.get("content-type", "").lower().startswith("application/http"):
        try:
            row["http_status"], block = parse_http_payload(block)
        except WarcFormatError as error:
            return row | {"status": str(error)}
    digest = hashlib.sha1(block).hexdigest()
    if declared_digest not in (None, digest):
        return row | {"status": "wrong_digest"}
    return row | {
        "payload": block if payloads else None,
        "payload_bytes": len(block),
        "payload_digest": digest,
    }


def _build_base_row(path: str, headers: dict[str, str], status: str) -> dict:
    page_id = headers.get("warc-page-id")
    return {
        "file": path,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": page_id and unquote(page_id),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to"),
        "status": status,
    }


def _rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, estimated_bytes = [], 0
    for row in rows:
        buffer.append(row)
        estimated_bytes += 1000 + len(row.get("payload") or row.get("block") or b"")
        if estimated_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, estimated_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
