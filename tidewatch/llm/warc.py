"""Read and write WARC 1.1 archives (ISO 28500), and deduplicate identical payloads.

Each record is a row with the `FIELDS` columns, `http_head` (the block up to and including the blank
line) and `payload` (the rest). A non-HTTP block is stored entirely in `payload`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.archive_bytes import BLOCK_BYTES, iter_lines, read_block
from tidewatch.llm.archive_files import (
    RANGE_BYTES,
    ArchiveFormat,
    parse_files,
    write_files,
)
from tidewatch.llm.groups import with_group_aggregates
from tidewatch.llm.storage import materialize
from tidewatch.operators.joins import broadcast_if_small

# Maps record column names to WARC header fields.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "truncated": "WARC-Truncated",
    "content_type": "Content-Type",
}
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
CRLF = "\r\n"
HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
MIN_REVISIT_BYTES = 1000

# The RFC 4648 base32 alphabet, and the corresponding digits used by Spark's `conv`.
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def sha1_digest(content: Column | str) -> Column:
    """Return the SHA-1 digest in the `sha1:<base32>` format used by crawlers and their indexes."""
    digits = _convert_base(F.sha1(content), 16, 32)
    return F.concat(F.lit("sha1:"), F.translate(digits, CONV_DIGITS, BASE32_DIGITS))


def sha1_hex(label: Column | str) -> Column:
    """Convert a base32 or hex `sha1:` digest to unprefixed lowercase hex; otherwise return null."""
    label = F.upper(label)
    digits = F.substring_index(label, ":", -1)
    decoded = _convert_base(F.translate(digits, BASE32_DIGITS, CONV_DIGITS), 32, 16)
    is_base32 = label.rlike("^SHA1:[A-Z2-7]{32}$")
    is_hex = label.rlike("^SHA1:[0-9A-F]{40}$")
    return F.lower(F.when(is_base32, decoded).when(is_hex, digits))


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into head and payload. Accepts the bare LF that old servers send."""
    header_end = HEADER_END_PATTERN.search(block)
    return (
        (block[: header_end.end()], block[header_end.end() :])
        if header_end
        else (block, b"")
    )


def with_revisits(
    records: DataFrame,
    priority: Column | None = None,
    min_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Deduplicate payloads by converting duplicate responses to revisit records.

    Only untruncated responses with payloads of at least `min_bytes` are considered. The one with
    the highest `priority` is kept, by default the earliest. Nulls rank lowest, and the record id
    breaks ties. A revisit keeps its HTTP head and digest.

    Payloads are grouped by SHA-256, because the declared digest may be missing and SHA-1 collisions
    exist on the web. Payloads are shuffled only if there are too many revisits to broadcast.
    """
    priority = (
        -F.unix_micros(F.try_to_timestamp("date")) if priority is None else priority
    )
    is_complete_response = (F.col("record_type") == "response") & F.isnull("truncated")
    candidates = materialize(
        records.where(is_complete_response & (F.length("payload") >= min_bytes)).select(
            F.sha2("payload", 256).alias("sha256"),
            "record_id",
            priority.alias("priority"),
        )
    )
    original_id = F.max(F.struct("priority", "record_id"))["record_id"]
    revisits = (
        with_group_aggregates(
            candidates, ["sha256"], {"original": original_id}, spread_by="record_id"
        )
        .where(F.col("record_id") != F.col("original"))
        .select("record_id", "original")
        .distinct()
    )
    overrides = {
        "record_type": F.lit("revisit"),
        "refers_to": F.col("original"),
        "profile": F.lit(IDENTICAL_PAYLOAD_PROFILE),
        "payload": F.lit(b""),
    }
    return (
        records.select(*FIELDS, "http_head", "payload")
        .join(broadcast_if_small(materialize(revisits)), "record_id", "left")
        .withColumns(
            {name: F.nvl2("original", value, name) for name, value in overrides.items()}
        )
        .drop("original")
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write records to the new directory `path`, as one `.warc.gz` file per partition.

    Null fields are omitted, line breaks in a field become spaces, and a null head or payload is
    treated as empty. Every row is written, and other columns are ignored.
    """
    block = F.concat(
        *(F.coalesce(part, F.lit(b"")) for part in ("http_head", "payload"))
    )
    values = {
        field: F.regexp_replace(name, "[\r\n]", " ") for name, field in FIELDS.items()
    }
    values |= {
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": F.length(block),
    }
    lines = (F.concat(F.lit(f"{field}: "), value) for field, value in values.items())
    header = F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines, F.lit(CRLF)).cast("binary")
    write_files(
        records, F.concat(header, block, F.lit(2 * CRLF.encode())), path, "warc"
    )


def read_warc(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Parse plain or gzipped files from `read_files` into records with their source `path`.

    `intact` is true if a block matches its declared length and, when present, its SHA-1 digest.
    Any data between records is skipped.
    """
    schema = ", ".join(f"{name} string" for name in (*FIELDS, "block_digest"))
    schema += ", intact boolean, http_head binary, payload binary"
    digest_matches = F.sha1(F.concat("http_head", "payload")) == sha1_hex(
        "block_digest"
    )
    archive_format = ArchiveFormat(
        _parse_records, schema, _match_record_start, _match_record_end
    )
    records = parse_files(files, archive_format, range_bytes).drop("unpacked_start")
    return records.withColumn(
        "intact", F.col("intact") & F.coalesce(digest_matches, F.lit(True))
    )


def inventory(records: DataFrame, name: Column) -> DataFrame:
    """List the captures in `records` by `name`, resolving revisits to their original records.

    Returns `name`, the `payload_bytes` and hex `payload_digest` of the full payload, `record_type`,
    and `refers_to` (the original's name, for revisits). An inventory must be complete, so it fails
    on a corrupt or truncated record, and on a revisit whose original is missing.
    """
    is_complete = F.col("intact") & F.isnull("truncated")
    corrupt_error = F.raise_error(
        F.format_string("%s in %s is damaged.", "record_id", "path")
    )
    captures = records.where(
        F.when(is_complete, F.isnotnull("target_uri")).otherwise(corrupt_error)
    )
    entries = captures.select(
        F.struct(
            F.length("payload").cast("long").alias("size"), name.alias("name")
        ).alias("own"),
        sha1_hex("payload_digest").alias("payload_digest"),
        "record_type",
        "record_id",
        F.coalesce("refers_to", "record_id").alias("holder"),
    )
    is_revisit = F.col("record_type") == "revisit"
    original_agg = {"held": F.max(F.when(~is_revisit, F.col("own")))}
    missing_error = F.raise_error(
        F.format_string("The revisited record %s is missing.", "holder")
    )
    return with_group_aggregates(
        materialize(entries), ["holder"], original_agg, spread_by="record_id"
    ).select(
        "own.name",
        F.coalesce("held.size", missing_error).alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.when(is_revisit, F.col("held.name")).alias("refers_to"),
    )


def _convert_base(digits: Column, from_base: int, to_base: int) -> Column:
    """Convert between base 16 and base 32 in 40-bit groups, which align with digits in both."""
    digits_per_group = {16: 10, 32: 8}

    def convert_group(group: Column) -> Column:
        return F.lpad(F.conv(group, from_base, to_base), digits_per_group[to_base], "0")

    groups = F.regexp_extract_all(digits, F.lit("." * digits_per_group[from_base]), 0)
    return F.array_join(F.transform(groups, convert_group), "")


def _parse_records(streams: Iterable[BinaryIO]) -> Iterator[tuple]:
    return (
        _record(stream)
        for stream in streams
        for line in iter_lines(stream)
        if _match_record_start(line)
    )


def _match_record_start(line: bytes) -> int | None:
    return 1 if line.startswith(b"WARC/") else None


def _match_record_end(record: tuple) -> int | None:
    *_, length_matches, _, _ = record
    return 1 if length_matches else None


def _record(stream: BinaryIO) -> tuple:
    """Parse one record from a stream positioned just after its version line."""
    fields = _parse_header_fields(stream)
    values = (
        fields.get(field.lower()) for field in (*FIELDS.values(), "WARC-Block-Digest")
    )
    content_length = fields.get("content-length", "")
    size = int(content_length) if re.fullmatch("[0-9]{1,10}", content_length) else None
    block = read_block(stream, size or 0)
    is_http = fields.get("content-type", "").startswith("application/http")
    parts = split_http(block) if is_http else (b"", block)
    return *values, len(block) == size, *parts


def _parse_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the blank line. Leading whitespace marks a continuation line."""
    fields, name = {}, None
    while line := stream.readline(BLOCK_BYTES).decode(errors="replace").rstrip(CRLF):
        if line[0] in " \t" and name is not None:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields
