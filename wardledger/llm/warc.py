"""Read and write WARC 1.1 web archives, compressed per record with a shared dictionary.

Files follow the "Zstandard Compression for WARC Files" layout: a skippable frame that holds the
dictionary, then one Zstandard frame per record. This allows random access to records, while the
dictionary offsets the poor compression of headers and markup in small frames.
"""

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardledger.llm.tasks import Batches, create_file, map_batches, open_file
from wardledger.llm.text import iter_chunk_slices
from wardledger.operators.aggregates import deduplicate
from wardledger.operators.joins import lookup, sparse_lookup
from wardledger.operators.limits import hash_sample
from wardledger.sources.folders import (
    COMPLETION_MARKER,
    create_output_folder,
    stage,
    write_bytes,
)

MIN_REVISIT_BYTES = 1000
DICTIONARY_BYTES = 112_640
SAMPLE_RECORDS = 2_000
SAMPLE_RECORD_BYTES = 16_384
BATCH_BYTES = 4 * 2**20
SUFFIX = ".warc.zst"

DICTIONARY_FRAME = struct.Struct("<II")
DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, revisits string, "
    "payload binary"
)

HeaderFields = dict[str, str]


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    level: int = 3,
    sample_records: int = SAMPLE_RECORDS,
) -> DataFrame:
    """Archive ``(page_id, url, html)`` rows; return ``file``, ``n_records`` and ``n_bytes``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response and the others as revisits of it. The dictionary is trained on
    prefixes of at most ``sample_records`` records. The folder must be new or empty; each task
    writes one file.

    Null html becomes an empty payload and a null url becomes ``about:blank``. Spaces and control
    characters in URLs are percent-encoded. Duplicate rows produce duplicate records. Rows with a
    null id are dropped, extra columns are ignored, and empty input produces no archive files.
    """
    spark = pages.sparkSession
    folder = create_output_folder(spark, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    captures = pages.where(isnotnull("page_id")).select(
        col("page_id").cast("long"),
        coalesce(make_valid_utf8("url"), lit(PLACEHOLDER_URL)).alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    dictionary = spark.sparkContext.broadcast(
        _train_dictionary(captures, date, sample_records)
    )
    file_stats = map_batches(
        _with_response_ids(captures, min_revisit_bytes),
        partial(_write_partition, folder, dictionary, date, level),
        "file string, n_records long, n_bytes long",
    )
    file_stats = stage(file_stats, "warc-files")
    write_bytes(spark, f"{folder}/{COMPLETION_MARKER}", b"")
    return file_stats


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from a folder of archives, streaming each file.

    Columns: ``page_id``, ``url``, ``record_type``, ``record_id``, ``revisits`` (the referenced
    record's id) and the stored ``payload`` (empty for a revisit). A corrupt file fails the job.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    return map_batches(
        files.select("path"), partial(_read_parts, schema), _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, whose page id is added as ``refers_to``.

    Pass ``payload`` to restore whole pages, or columns derived from it to move less data. The
    values are null if the referenced response is missing from ``records``.
    """
    records = stage(records, "warc-records")
    responses = records.where(isnull("revisits"))
    revisits = records.where(isnotnull("revisits")).drop(*columns)
    content = responses.selectExpr(
        "record_id AS revisits", "page_id AS refers_to", *columns
    )
    referenced = deduplicate(
        lookup(content, revisits.select("revisits"), "revisits", "left_semi"),
        "revisits",
    )
    resolved = lookup(revisits, stage(referenced, "warc-revisited"), "revisits", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def write_archive(
    sink: BinaryIO, records: Iterable[bytes], dictionary: bytes, level: int
) -> int:
    """Write the dictionary and one frame per record, and return the number of records."""
    sink.write(DICTIONARY_FRAME.pack(DICTIONARY_MAGIC, len(dictionary)) + dictionary)
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(level, compression_dict, write_checksum=True)
    count = 0
    for count, record in enumerate(records, 1):
        sink.write(compressor.compress(record))
    return count


def read_archive(source: BinaryIO) -> Iterator[tuple[HeaderFields, bytes]]:
    """Yield each record's header fields (with lowercase names) and content block."""
    magic, size = DICTIONARY_FRAME.unpack(source.read(DICTIONARY_FRAME.size))
    dictionary = None
    if magic == DICTIONARY_MAGIC:
        dictionary_data = source.read(size)
        is_compressed = dictionary_data.startswith(zstandard.FRAME_HEADER)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(dictionary_data) if is_compressed else dictionary_data
        )
    else:
        source.seek(0)
    stream = io.BufferedReader(
        _ZstdFrameReader(source, zstandard.ZstdDecompressor(dictionary))
    )
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("a WARC record must begin with its version")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.partition(b":")
            fields[name.decode().lower()] = value.strip().decode()
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("a WARC record is cut short")
        yield fields, block


class _ZstdFrameReader(io.RawIOBase):
    """Decompress consecutive frames. Unlike Zstandard's own reader, raise on a truncated frame."""

    def __init__(self, source: BinaryIO, decompressor: zstandard.ZstdDecompressor):
        self._parts = self._decompress(source, decompressor)
        self._waiting = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._waiting = self._waiting or memoryview(next(self._parts, b""))
        size = min(len(buffer), len(self._waiting))
        buffer[:size], self._waiting = self._waiting[:size], self._waiting[size:]
        return size

    @staticmethod
    def _decompress(
        source: BinaryIO, decompressor: zstandard.ZstdDecompressor
    ) -> Iterator[bytes]:
        frame_decoder, compressed = None, b""
        while compressed := compressed or source.read(io.DEFAULT_BUFFER_SIZE):
            frame_decoder = frame_decoder or decompressor.decompressobj()
            if content := frame_decoder.decompress(compressed):
                yield content
            frame_decoder, compressed = (
                (None, frame_decoder.unused_data)
                if frame_decoder.eof
                else (frame_decoder, b"")
            )
        if frame_decoder:
            raise ValueError("a WARC record is cut short")


def _with_response_ids(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """For duplicate payloads, add ``response_id``: the id of the page that stores the payload."""
    hashed = captures.withColumn("content", unhex(sha2("payload", 256)))
    duplicate_payloads = (
        hashed.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response_id"), F.min("page_id").alias("lowest_id"))
        .where("lowest_id < response_id")
        .drop("lowest_id")
    )
    return sparse_lookup(
        hashed, stage(duplicate_payloads, "warc-shared"), "content", "left"
    ).drop("content")


def _train_dictionary(captures: DataFrame, date: str, sample_records: int) -> bytes:
    """Train a compression dictionary on a uniform sample of records, selected by page id hash."""
    prefixes = {
        name: substring(name, 1, SAMPLE_RECORD_BYTES) for name in ("url", "payload")
    }
    sample = hash_sample(
        captures.withColumns(prefixes), "page_id", sample_records
    ).toArrow()
    records = [_build_capture_record(date, **page) for page in sample.to_pylist()]
    # Pad with empty-page records so that small tables still provide enough training samples.
    records += [
        _build_capture_record(date, page_id, PLACEHOLDER_URL, b"")
        for page_id in range(16)
    ]
    return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8).as_bytes()


def _build_capture_record(
    date: str, page_id: int, url: str, payload: bytes, response_id: int | None = None
) -> bytes:
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    is_revisit = response_id not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": digest,
        "WARC-Page-ID": str(page_id),
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(date, response_id, digest)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(payload)),
    }
    return _serialize_record(
        fields,
        _serialize_header("HTTP/1.1 200 OK", http_headers)
        + (b"" if is_revisit else payload),
    )


def _build_warcinfo_record(date: str, path: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, path),
        "WARC-Date": date,
        "WARC-Filename": path.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: wardledger\r\nformat: WARC File Format 1.1\r\n"
    )


def _serialize_record(fields: HeaderFields, block: bytes) -> bytes:
    return (
        _serialize_header("WARC/1.1", {**fields, "Content-Length": str(len(block))})
        + block
        + _BLANK_LINE
    )


def _serialize_header(first_line: str, fields: HeaderFields) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _record_id(*key_parts: object) -> str:
    """Return a deterministic id that task retries and revisits in other files can recompute."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _write_partition(
    folder: str, dictionary: Broadcast, date: str, level: int, batches: Batches
) -> Batches:
    chunks = (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["payload"])
    )
    records = (
        _build_capture_record(date, **page)
        for chunk in chunks
        for page in chunk.to_pylist()
    )
    if (first_record := next(records, None)) is None:
        return
    filename = f"pages-{TaskContext.get().partitionId():06d}{SUFFIX}"
    with create_file(f"{folder}/{filename}") as sink:
        initial_records = [
            _build_warcinfo_record(date, f"{folder}/{filename}"),
            first_record,
        ]
        count = write_archive(
            sink, chain(initial_records, records), dictionary.value, level
        )
        size = sink.tell()
    yield pa.record_batch(
        {"file": [filename], "n_records": [count - 1], "n_bytes": [size]}
    )


def _read_parts(schema: pa.Schema, batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_file(path) as source:
            for fields, block in read_archive(io.BufferedReader(source, BATCH_BYTES)):
                if fields["warc-type"] in ("response", "revisit"):
                    rows.append(_record_to_row(fields, block))
                    buffered_bytes += len(block)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(fields: HeaderFields, block: bytes) -> dict:
    page_id = fields.get("warc-page-id", "")
    return {
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "revisits": fields.get("warc-refers-to"),
        "payload": block.partition(_BLANK_LINE)[2],
    }
