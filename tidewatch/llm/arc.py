"""Convert legacy ARC crawl archives, versions 1 and 2, to WARC.

An ARC record is a header line ending in a length, followed by that many bytes. The first record,
`filedesc://...`, declares the version, which determines the fields of later header lines. ARC has
no record ids, record types or digests, so they are derived here deterministically.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.archive_bytes import BLOCK_BYTES, iter_lines, read_block
from tidewatch.llm.archive_files import RANGE_BYTES, ArchiveFormat, parse_files
from tidewatch.llm.warc import (
    FIELDS,
    HTTP_RESPONSE_CONTENT_TYPE,
    MIN_REVISIT_BYTES,
    sha1_digest,
    split_http,
    with_revisits,
    write_warc,
)

# Header patterns for both versions. Old crawlers left spaces in URLs, so the URL is whatever
# remains once the other fields have matched.
COMMON_FIELDS = (
    rb"(?P<url>\S.*?) (?P<ip_address>\S+) (?P<stamp>\d{8,17}) (?P<mime_type>\S+)"
)
V2_FIELDS = rb" (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) \S+ \S+"
LENGTH_FIELD = rb" (?P<length>\d{1,10})\r?\n"
HEADER_PATTERNS = {
    1: re.compile(COMMON_FIELDS + LENGTH_FIELD),
    2: re.compile(COMMON_FIELDS + V2_FIELDS + LENGTH_FIELD),
}
HEADER_FIELDS = (
    "url",
    "ip_address",
    "stamp",
    "mime_type",
    "status",
    "checksum",
    "location",
)
FILEDESC_PREFIX = "filedesc:"
DEFAULT_DATE = "1970-01-01T00:00:00Z"


def convert_to_warc(
    files: DataFrame,
    path: str,
    priority: Column | None = None,
    revisit_bytes: int = MIN_REVISIT_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> None:
    """Convert ARC `files`, as returned by `read_files`, to WARC files in the new directory `path`.

    Files may be of any size. Each split of about `range_bytes` becomes one task and one WARC file;
    splitting does not affect the records. A record needs several times its size in memory and must
    be smaller than 2 GB.

    Duplicate payloads become revisit records, as described in `warc.with_revisits`. A file with
    null or empty content has no records, and empty input produces an empty archive. Payloads may be
    empty, and a repeated capture remains a separate record. Unparseable bytes are preserved as
    `metadata` records. A record cut off by EOF or a corrupt gzip member is marked as truncated, and
    subsequent members are read normally. Other columns are ignored.
    """
    records = to_warc_records(read_arc(files, range_bytes))
    write_warc(with_revisits(records, priority, revisit_bytes), path)


def read_arc(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Parse plain or gzipped ARC files into one row per record.

    Each row has its `path`, its `offset` in the decompressed file, the `version`, the
    `HEADER_FIELDS`, `declared_length`, `http_head` and `payload`. Unparseable bytes are returned as
    a payload with null header fields.
    """
    header_ddl = ", ".join(f"{name} string" for name in HEADER_FIELDS)
    body_ddl = "declared_length long, http_head binary, payload binary"
    arc_format = ArchiveFormat(
        _parse_records,
        f"offset long, version int, {header_ddl}, {body_ddl}",
        _detect_version,
        _get_version_if_complete,
    )
    arc_records = parse_files(files, arc_format, range_bytes)
    offset = F.col("unpacked_start") + F.col("offset")
    return arc_records.withColumn("offset", offset).drop("unpacked_start")


def to_warc_records(arc_records: DataFrame) -> DataFrame:
    """Map the output of `read_arc` to WARC records, deriving ids, dates, types and digests.

    Short timestamps are padded with zeros; missing or invalid ones become `DEFAULT_DATE`.
    """
    is_http = F.length("http_head") > 0
    is_capture = ~F.col("url").startswith(FILEDESC_PREFIX)
    record_type = (
        F.when(is_http, "response")
        .when(is_capture, "resource")
        .when(~is_capture, "warcinfo")
    )
    timestamp = F.rpad("stamp", 14, "0")
    date = F.regexp_replace(
        timestamp, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    is_truncated = F.length("http_head") + F.length("payload") < F.col(
        "declared_length"
    )
    has_ip_address = is_capture & ~F.col("ip_address").isin("-", "0", "0.0.0.0")
    content_type = F.when(is_http, HTTP_RESPONSE_CONTENT_TYPE).when(
        F.col("mime_type").contains("/"), F.col("mime_type")
    )
    fields = {
        "record_type": record_type.otherwise("metadata"),
        "record_id": _uuid_urn(F.concat_ws("#", "path", "offset")),
        "date": F.nvl2(F.try_to_timestamp(date), date, F.lit(DEFAULT_DATE)),
        "target_uri": F.when(is_capture, F.replace("url", F.lit(" "), F.lit("%20"))),
        "ip_address": F.when(has_ip_address, F.col("ip_address")),
        "payload_digest": F.when(is_capture, sha1_digest("payload")),
        "truncated": F.when(is_truncated, "unspecified"),
        "content_type": content_type.otherwise("application/octet-stream"),
    }
    columns = (
        fields.get(name, F.lit(None)).cast("string").alias(name) for name in FIELDS
    )
    return arc_records.select(*columns, "http_head", "payload")


def _uuid_urn(name: Column) -> Column:
    """Return the version 5 UUID of `name` in the URL namespace (RFC 9562) as a WARC record id."""
    namespace = F.unhex(F.lit("6ba7b8119dad11d180b400c04fd430c8"))
    hex_digest = F.sha1(F.concat(namespace, name.cast("binary")))
    variant = F.translate(
        F.substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4
    )
    with_variant = F.overlay(hex_digest, variant, 17)
    uuid_pattern = "(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return F.regexp_replace(with_variant, uuid_pattern, "<urn:uuid:$1-$2-5$3-$4-$5>")


def _parse_records(streams: Iterable[BinaryIO]) -> Iterator[tuple]:
    version, offset, unparsed = None, 0, bytearray()
    for stream, line in _iter_stream_lines(streams):
        is_filedesc = line.startswith(FILEDESC_PREFIX.encode())
        line_version = (
            _detect_version(line) if is_filedesc or version is None else version
        )
        header = line_version and HEADER_PATTERNS[line_version].fullmatch(line)
        if unparsed and (header or not line or len(unparsed) >= BLOCK_BYTES):
            null_fields = [None] * len(HEADER_FIELDS)
            yield offset - len(unparsed), version, *null_fields, None, b"", bytes(
                unparsed
            )
            unparsed.clear()
        if header:
            declared_length = int(header["length"])
            block = read_block(stream, declared_length)
            version = {b"1": 1, b"2": 2}.get(block[:1]) if is_filedesc else line_version
            raw_values = map(header.groupdict().get, HEADER_FIELDS)
            fields = (value and value.decode(errors="replace") for value in raw_values)
            head_and_payload = (
                split_http(block) if block.startswith(b"HTTP/") else (b"", block)
            )
            yield offset, version, *fields, declared_length, *head_and_payload
            offset += len(block)
        elif unparsed or line.strip():
            unparsed += line
        offset += len(line)


def _iter_stream_lines(streams: Iterable[BinaryIO]) -> Iterator[tuple[BinaryIO, bytes]]:
    """Yield (stream, line) pairs, with an empty line marking the end of each stream."""
    for stream in streams:
        for line in chain(iter_lines(stream), [b""]):
            yield stream, line


def _detect_version(line: bytes) -> int | None:
    """Return a header line's version. Try v2 first, as it also matches v1 with a long URL."""
    return next(
        (version for version in (2, 1) if HEADER_PATTERNS[version].fullmatch(line)),
        None,
    )


def _get_version_if_complete(record: tuple) -> int | None:
    _, version, *_, declared_length, http_head, payload = record
    return version if len(http_head) + len(payload) == declared_length else None
