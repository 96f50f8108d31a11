"""Read web archives record by record, with each file handled by a single task."""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lectern.llm.arrays import BLOCK_BYTES

MALFORMED = "malformed"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_END = re.compile(_BLANK_LINE)
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_MAX_VERSION_LINE_BYTES = len(b"WARC/0.18\r\n")
_FIELD = re.compile(r"^([^\s:]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_LINE_FOLD = re.compile(r"\r\n[ \t]+")
_STATUS_LINE = re.compile(rb"HTTP/\S+ (\d{3})")
_LENGTH_FIELD = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)

# Columns read directly from a WARC header field.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "content_type": "content-type",
    "declared_digest": "warc-payload-digest",
}
_COLUMNS = {
    "file": pa.string(),
    "offset": pa.int64(),
    **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
    "concurrent_to": pa.list_(pa.string()),
    "status": pa.int32(),
    "fields": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the ``*.warc.gz`` and ``*.warc`` files in a folder, returning one row per record.

    Besides the header columns, each row has its ``file`` and uncompressed ``offset``; the HTTP
    ``status``; the block's HTTP headers or WARC fields as ``fields``, with lowercased names; and
    the payload's size and base32 SHA-1. The raw ``payload`` is included if ``payloads`` is true.

    Unparseable bytes produce a row of type ``MALFORMED``, and parsing resumes at the next record.
    Compressed files are streamed regardless of size; uncompressed files are loaded in full.
    """
    schema = pa.schema({**_COLUMNS, "payload": pa.binary()} if payloads else _COLUMNS)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        rows, size = [], 0
        for file, file_chunks in groupby(chunks, itemgetter(0)):
            for offset, header, block in split_records(map(itemgetter(1), file_chunks)):
                rows.append(
                    {"file": file, "offset": offset, **_parse_record(header, block)}
                )
                if (size := size + len(header) + len(block)) > BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    # Split on blank lines so that a compressed file streams to its task in small, ordered chunks.
    compressed = spark.read.text(
        folder, lineSep=_BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    chunk = F.concat(F.col("value").cast("binary"), F.lit(_BLANK_LINE))
    uncompressed = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc"
    ).select("path", "content")
    chunks = uncompressed.union(compressed.select("_metadata.file_path", chunk))
    return chunks.mapInArrow(parse, from_arrow_schema(schema))


def split_records(chunks: Iterable[bytes]) -> Iterator[tuple[int, bytes, bytes]]:
    """Yield each record's offset, header and block. Malformed data has an empty header."""
    chunks, buffer, offset = iter(chunks), bytearray(), 0

    def read_chunk() -> bool:
        buffer.extend(chunk := next(chunks, b""))
        return bool(chunk)

    def find_next(pattern: re.Pattern, start: int) -> int:
        """Return the position of a short pattern's next match, or else the end of the stream."""
        while not (match := pattern.search(buffer, start)):
            start = max(start, len(buffer) - _MAX_VERSION_LINE_BYTES)
            if not read_chunk():
                return len(buffer)
        return match.start()

    def find_block_bounds() -> tuple[int, int] | None:
        """Return the block's start and end if the buffer begins with a complete record."""
        start = find_next(_HEADER_END, 0) + len(_BLANK_LINE)
        length_match = _VERSION_LINE.match(buffer) and _LENGTH_FIELD.search(
            buffer, 0, start
        )
        if not length_match:
            return None
        end = start + int(length_match[1])
        while len(buffer) < end + len(_BLANK_LINE) and read_chunk():
            pass
        return (start, end) if buffer.startswith(_BLANK_LINE, end) else None

    while buffer or read_chunk():
        if bounds := find_block_bounds():
            start, end = bounds
            yield offset, bytes(buffer[:start]), bytes(buffer[start:end])
            consumed = end + len(_BLANK_LINE)
        else:
            consumed = find_next(_VERSION_LINE, 1)
            if buffer[:consumed].strip():
                yield offset, b"", bytes(buffer[:consumed])
        del buffer[:consumed]
        offset += consumed


def _parse_record(header: bytes, block: bytes) -> dict[str, Any]:
    fields = _parse_header_fields(header)
    warc_headers = dict(fields) if header else {"warc-type": MALFORMED}
    row = {column: warc_headers.get(name) for column, name in _HEADER_COLUMNS.items()}
    row["concurrent_to"] = [
        value for name, value in fields if name == "warc-concurrent-to"
    ]
    content_type = warc_headers.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        http_header, _, block = block.partition(_BLANK_LINE)
        status = _STATUS_LINE.match(http_header)
        row |= {
            "status": status and int(status[1]),
            "fields": _parse_header_fields(http_header),
        }
    elif content_type.startswith("application/warc-fields"):
        row["fields"] = _parse_header_fields(block)
    digest = base64.b32encode(hashlib.sha1(block).digest())
    return row | {
        "payload": block,
        "payload_bytes": len(block),
        "payload_digest": digest,
    }


def _parse_header_fields(lines: bytes) -> list[tuple[str, str]]:
    unfolded = _LINE_FOLD.sub(" ", lines.decode(errors="replace"))
    return [(name.lower(), value.rstrip()) for name, value in _FIELD.findall(unfolded)]
