"""Archive web pages as WARC request, response or revisit, and metadata records."""

import datetime
import string
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.corpus import id_to_rank, select_exact
from lectern.operators.joins import skew_join
from lectern.operators.ranking import first_per_group
from lectern.sources import folders
from lectern.sources.scratch import materialize

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PAGE_ID_FIELD = "page-id"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CRLF = "\r\n"


def page_records(
    pages: DataFrame, fetched_at: datetime.datetime | None = None
) -> DataFrame:
    """Serialize rows of ``page_id``, ``url`` and ``html`` as WARC records in a ``record`` column.

    Each row produces a response or revisit, plus a request and a metadata record concurrent to it.
    The metadata record holds the page id. Payloads are deduplicated: the row with the smallest id
    (nulls last, ties broken by URL) gets the response, and the rest, including duplicate rows, get
    revisits. Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Other
    columns are ignored. Records are dated ``fetched_at``, which defaults to the current time.
    """
    timestamp = (fetched_at or datetime.datetime.now()).astimezone(datetime.UTC)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = select_exact(pages, "page_id", "url", "html").select(
        "page_id",
        F.struct(
            id_to_rank("page_id").alias("rank"), _sanitize_url("url").alias("url")
        ).alias("page"),
        F.sha1(payload).alias("digest"),
        F.length(payload).alias("bytes"),
        payload.alias("payload"),
    )
    responses = first_per_group(hashed_pages, ["digest"], ["page"])

    with_row_ids = hashed_pages.withColumn("row", F.monotonically_increasing_id())
    page_metadata = materialize(with_row_ids.drop("payload"))
    originals = page_metadata.groupBy("digest").agg(
        F.min(F.struct("page", "row")).alias("first")
    )
    revisits = skew_join(page_metadata, originals, "digest").filter("row <> first.row")
    captures = responses.unionByName(revisits, allowMissingColumns=True)
    return captures.select(
        F.explode(_build_warc_records(f"{timestamp:%Y-%m-%dT%H:%M:%SZ}")).alias(
            "record"
        )
    )


def write_archives(records: DataFrame, folder: str, compression_level: int = 1) -> None:
    """Write serialized records to ``*.warc.gz`` files in a new folder, one gzip member per record.

    Spark's built-in writer commits the files, so any file system works and task retries leave no
    duplicates. Empty input produces an empty archive.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [
                _compress_gzip_member(record.as_py(), compression_level)
                for record in batch["record"]
            ]
            yield pa.record_batch([pa.array(members, pa.binary())], names=["member"])

    members = records.select("record").mapInArrow(compress, "member binary")
    members.select(F.col("member").cast("string")).write.text(folder, lineSep="\0")
    for name in folders.list_children(records.sparkSession, folder):
        if name.endswith(".txt"):
            path = f"{folder}/{name}"
            folders.rename(
                records.sparkSession, path, path.removesuffix("txt") + "warc.gz"
            )


def _compress_gzip_member(record: bytes, level: int) -> bytes:
    """Gzip a record, omitting the final zero byte, which the text writer adds as its separator.

    A member ends with the most significant byte of the record's size. If that byte is nonzero, an
    empty member is appended so that the output still ends in zero.
    """
    member = zlib.compress(record, level, _GZIP_WBITS)
    if member[-1]:
        member += zlib.compress(b"", level, _GZIP_WBITS)
    return member[:-1]


def _build_warc_records(date: str) -> Column:
    """Build a row's three WARC records. Rows with a non-null ``first`` are revisits."""
    url = F.col("page.url")
    is_revisit = F.col("first").isNotNull()

    def make_record_id(
        role: str, page_col: str = "page", row_id: Column = F.col("row")
    ) -> Column:
        name = F.concat_ws(
            " ", F.lit(role), "digest", f"{page_col}.rank", f"{page_col}.url", row_id
        )
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return F.regexp_replace(
            F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    def serialize_record(headers: dict[str, Column | str], block: Column) -> Column:
        headers = {**headers, "WARC-Date": date, "WARC-Target-URI": url}
        lines = [
            F.concat(F.lit(f"{name}: "), F.lit(value))
            for name, value in headers.items()
        ]
        length = F.concat(F.lit("Content-Length: "), F.octet_length(block))
        parts = [F.lit("WARC/1.1"), *lines, length, F.lit(""), block, F.lit(_CRLF)]
        return F.concat_ws(_CRLF, *parts).cast("binary")

    def build_auxiliary_record(role: str, content_type: str, block: Column) -> Column:
        ids = {
            "WARC-Record-ID": make_record_id(role),
            "WARC-Concurrent-To": make_record_id("answer"),
        }
        return serialize_record(
            {"WARC-Type": role, **ids, "Content-Type": content_type}, block
        )

    host, path = (
        F.regexp_extract(url, r"^\w+://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    request = F.concat(
        F.lit("GET /"), path, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(_CRLF * 2)
    )
    header_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    body = F.col("payload").cast("string")
    response = F.concat_ws("", F.lit(header_prefix), "bytes", F.lit(_CRLF * 2), body)
    fields = F.concat_ws("", F.lit(f"{PAGE_ID_FIELD}: "), "page_id", F.lit(_CRLF))
    response_headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": make_record_id("answer"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32("digest")),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, make_record_id("answer", "first.page", F.lit(None))
        ),
        "WARC-Refers-To-Target-URI": F.col("first.page.url"),
        "Content-Type": "application/http; msgtype=response",
    }
    return F.array(
        build_auxiliary_record("request", "application/http; msgtype=request", request),
        serialize_record(response_headers, response),
        build_auxiliary_record("metadata", "application/warc-fields", fields),
    )


def _sanitize_url(url_col: str) -> Column:
    """Percent-encode whitespace to prevent header injection. Null URLs become ``about:blank``."""
    url = F.coalesce(url_col, F.lit("about:blank"))
    for character in string.whitespace:
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url


def _hex_to_base32(sha1: str) -> Column:
    """Convert a hexadecimal SHA-1 to RFC 4648 base32, 40 bits at a time."""
    groups = [
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in (1, 11, 21, 31)
    ]
    digits = string.digits + string.ascii_uppercase[:22]
    return F.translate(F.concat(*groups), digits, string.ascii_uppercase + "234567")
