"""Tests for ARC-to-WARC conversion. All captures, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
import uuid
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    count_rows,
    measure_peak_memory,
    rows_per_task,
    with_conflicting_columns,
)
from tidewatch.llm import arc, archive_files, warc
from tidewatch.llm.archive_bytes import (
    BLOCK_BYTES,
    DecompressedFile,
    can_open,
    open_range,
    read_block,
)
from tidewatch.llm.archive_files import read_files

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"
# A payload that resembles ARC and WARC record headers and is not valid UTF-8.
HEADER_LIKE_PAYLOAD = b"\nhttp://inner.example/ 192.0.2.9 20000101000000 text/html 5\r\n\r\nWARC/1.1\r\n\xff\x00"
# A payload that is still large after compression.
RANDOM_PAYLOAD = random.Random(1).randbytes(30_000).hex().encode()


def record(url, block, timestamp="19990102030405", more="", mime_type="text/html"):
    return (
        f"{url} 192.0.2.7 {timestamp} {mime_type}{more} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_filedesc_record(version):
    extra_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return record(
        "filedesc://old.arc",
        f"{version} 0 Crawler\nURL ...\n".encode(),
        more=extra_fields,
    )


def label(content, encode=base64.b32encode):
    return f"sha1:{encode(hashlib.sha1(content).digest()).decode()}"


def create_files_df(spark, **contents):
    columns = {"path": pa.array(contents, pa.string())}
    columns["content"] = pa.array(contents.values(), pa.binary())
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns)), "payload", "offset"
    )


def convert_and_read_warc(files_df, output_dir):
    arc.convert_to_warc(files_df, output_dir)
    return warc.read_warc(read_files(files_df.sparkSession, output_dir))


def test_converts_arc_v1_and_v2_with_ids_dates_types_and_digests(spark, output_dir):
    v1_records = [
        make_filedesc_record(1),
        record("http://a.example/two words", HTTP_HEADER + HEADER_LIKE_PAYLOAD),
        record(
            "dns:a.example",
            b"a.example. 60 IN A 192.0.2.7",
            "199901020304",
            "",
            "text/dns",
        ),
    ]
    redirect_header = b"HTTP/1.0 302 Moved\n\n"
    v2_records = [
        make_filedesc_record(2),
        record("http://b.example/", redirect_header, "19991399", " 302 - /new 9 x.arc"),
    ]
    files_df = create_files_df(
        spark, one=b"".join(v1_records), two=b"".join(map(gzip.compress, v2_records))
    )
    redirects_df = arc.read_arc(files_df).where("status = '302'")
    assert count_rows(redirects_df, "version", "location") == count_rows([(2, "/new")])

    records_df = convert_and_read_warc(files_df, output_dir)
    captures_df = records_df.where("record_type != 'warcinfo'")
    assert count_rows(
        captures_df, "target_uri", "record_type", "date", "http_head"
    ) == count_rows(
        [
            (
                "http://a.example/two%20words",
                "response",
                "1999-01-02T03:04:05Z",
                HTTP_HEADER,
            ),
            ("dns:a.example", "resource", "1999-01-02T03:04:00Z", b""),
            ("http://b.example/", "response", arc.DEFAULT_DATE, redirect_header),
        ]
    )
    assert count_rows(records_df, "intact") == {(True,): 5}
    page = captures_df.where("target_uri LIKE '%words'").first()
    assert page.payload == HEADER_LIKE_PAYLOAD
    assert page.payload_digest == label(HEADER_LIKE_PAYLOAD)
    assert (
        page.record_id
        == f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'one#{len(v1_records[0])}').urn}>"
    )


def test_duplicate_payloads_of_at_least_1000_bytes_become_revisits_of_earliest(
    spark, output_dir
):
    def make_arc_file(year):
        pages = (
            record(f"http://{year}/{n}", HTTP_HEADER + b"x" * n, f"{year}0101")
            for n in (999, 1000)
        )
        return make_filedesc_record(1) + b"".join(pages)

    files_df = create_files_df(
        spark, a=make_arc_file(2001), b=make_arc_file(1998), c=make_arc_file(2001)
    )
    records_df = convert_and_read_warc(files_df, output_dir)
    original = records_df.where("target_uri = 'http://1998/1000'").first()
    expected_revisit = (
        "http://2001/1000",
        original.record_id,
        original.payload_digest,
        HTTP_HEADER,
        b"",
    )
    columns = "target_uri", "refers_to", "payload_digest", "http_head", "payload"
    assert count_rows(records_df.where("record_type = 'revisit'"), *columns) == {
        expected_revisit: 2
    }
    assert records_df.where("record_type = 'response'").count() == 4


@pytest.mark.parametrize("stated", [None, label(b"both")], ids=["missing", "colliding"])
def test_revisits_do_not_rely_on_declared_digest(spark, stated):
    payloads = {2001: b"x" * 1000, 2002: b"y" * 1000, 2003: b"y" * 1000}
    pages = (
        record(f"http://{year}/", HTTP_HEADER + payload, f"{year}0101")
        for year, payload in payloads.items()
    )
    records_df = arc.to_warc_records(
        arc.read_arc(create_files_df(spark, old=b"".join(pages)))
    )
    result_df = warc.with_revisits(
        records_df.withColumn("payload_digest", F.lit(stated).cast("string"))
    )
    assert count_rows(
        result_df.where("record_type = 'revisit'"), "target_uri"
    ) == count_rows([["http://2003/"]])


def test_digests_are_written_as_base32_and_parsed_from_base32_or_hex(spark):
    contents = [str(number).encode() for number in range(300)]
    df = spark.createDataFrame(pa.table({"content": contents}))
    base32_digest = warc.sha1_digest("content")
    hex_digest = F.concat(F.lit("SHA1:"), F.sha1("content"))
    digests = base32_digest, hex_digest, F.concat(F.lit("md5:"), F.md5("content"))
    expected = ((label(c), *2 * [hashlib.sha1(c).hexdigest()], None) for c in contents)
    assert count_rows(
        df.select(base32_digest, *map(warc.sha1_hex, digests))
    ) == count_rows(expected)


def test_corruption_does_not_affect_other_records(spark, output_dir):
    pages = [record(f"http://{number}/", HTTP_HEADER + b"page") for number in range(4)]
    members = [
        gzip.compress(part) for part in (make_filedesc_record(1), pages[2], pages[3])
    ]
    files_df = create_files_df(
        spark,
        cut=make_filedesc_record(1) + b"stray bytes\n" + pages[0] + pages[1][:-3],
        broken=members[0] + members[1][:10] + b"\xff" * 20 + members[2],
        empty=b"",
        missing=None,
    )
    records_df = convert_and_read_warc(files_df, output_dir).where(
        "record_type != 'warcinfo'"
    )
    assert count_rows(
        records_df, "target_uri", "record_type", "truncated", "payload"
    ) == count_rows(
        [
            (None, "metadata", None, b"stray bytes\n"),
            ("http://0/", "response", None, b"page"),
            ("http://1/", "response", "unspecified", b"pa"),
            ("http://3/", "response", None, b"page"),
        ]
    )


def make_corrupted_files(first_record, *other_records):
    """Return two files whose first gzip member is corrupt: one has a bad checksum, one is truncated."""
    first_member = gzip.compress(first_record, mtime=0)
    other_members = b"".join(gzip.compress(other, mtime=0) for other in other_records)
    return {
        "checksum": first_member[:-8] + bytes(8) + other_members,
        "half": first_member[: len(first_member) // 2] + other_members,
    }


def test_truncated_arc_record_does_not_consume_next_record(spark):
    pages = (
        record(f"http://{n}/", HTTP_HEADER + payload)
        for n, payload in enumerate([RANDOM_PAYLOAD, b"1", b"2"])
    )
    records_df = arc.to_warc_records(
        arc.read_arc(create_files_df(spark, **make_corrupted_files(*pages)))
    )
    expected = [("http://0/", "unspecified"), ("http://1/", None), ("http://2/", None)]
    assert count_rows(records_df, "target_uri", "truncated") == count_rows(2 * expected)
    assert len(count_rows(records_df, "record_id")) == 6


def test_truncated_warc_record_does_not_consume_next_record(spark):
    template = b"WARC/1.1\r\nWARC-Record-ID: %d\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    raw_records = (
        template % (n, len(payload), payload)
        for n, payload in enumerate([RANDOM_PAYLOAD, b"1", b"2"])
    )
    records_df = warc.read_warc(
        create_files_df(spark, **make_corrupted_files(*raw_records))
    )
    assert count_rows(records_df, "record_id", "intact") == count_rows(
        2 * [("0", False), ("1", True), ("2", True)]
    )


def test_read_block_does_not_preallocate_declared_length():
    tracemalloc.start()
    try:
        assert (
            read_block(io.BufferedReader(io.BytesIO(b"short")), 9_999_999_999)
            == b"short"
        )
        assert tracemalloc.get_traced_memory()[1] < 2 * BLOCK_BYTES
    finally:
        tracemalloc.stop()


def test_writes_one_gzip_member_per_record_regardless_of_size(spark, output_dir):
    payload = b"long " * 4_000_000
    files_df = create_files_df(
        spark,
        big=make_filedesc_record(1) + record("http://big/", HTTP_HEADER + payload),
    )
    assert (
        convert_and_read_warc(files_df, output_dir)
        .where(f"length(payload) = {len(payload)}")
        .count()
        == 1
    )
    warc_bytes = max(
        (file.read_bytes() for file in Path(output_dir).glob("*.warc.gz")), key=len
    )
    assert zlib.decompressobj(31).decompress(warc_bytes).endswith(b"URL ...\n\r\n\r\n")
    assert gzip.decompress(warc_bytes).endswith(HTTP_HEADER + payload + b"\r\n\r\n")


@pytest.mark.parametrize("contents", [{}, {"empty": b""}])
def test_empty_input_produces_no_records(spark, output_dir, contents):
    assert (
        convert_and_read_warc(create_files_df(spark, **contents), output_dir).count()
        == 0
    )


@pytest.mark.parametrize("encode", [base64.b16encode, base64.b32encode])
def test_read_warc_unfolds_headers_and_detects_corruption(spark, encode):
    header = "WARC/1.0\r\nwarc-type: resource\r\nContent-Type: text/plain;\r\n charset=ascii\r\n"
    header += f"WARC-Block-Digest: {label(b'text', encode)}\r\n"
    header += "Content-Length: 4\r\n\r\n"
    files_df = create_files_df(
        spark, **{block: (header + block).encode() for block in ("text", "test", "te")}
    )
    records_df = warc.read_warc(files_df)
    assert count_rows(records_df, "path", "intact") == count_rows(
        [("text", True), ("test", False), ("te", False)]
    )
    assert records_df.first().content_type == "text/plain; charset=ascii"


def stored(content):
    """Return an uncompressed gzip member, so that nested records appear verbatim in its bytes."""
    return gzip.compress(content, compresslevel=0, mtime=0)


def test_split_reads_match_whole_file_reads(spark, tmp_path):
    def make_crawl_records(version, encode_record):
        extra_fields = " 200 - - 12345678 old.arc" if version == 2 else ""
        pages = [
            record(
                f"http://{n}/",
                HTTP_HEADER + RANDOM_PAYLOAD[n:][:900],
                more=extra_fields,
            )
            for n in range(25)
        ]
        # A nested archive whose records look like record boundaries across multiple byte ranges.
        nested_archive = record(
            "http://inner/",
            HTTP_HEADER + b"".join(map(encode_record, pages)),
            more=extra_fields,
        )
        return [
            make_filedesc_record(version),
            *pages,
            nested_archive,
            b"stray bytes\n",
            *pages[:15],
        ]

    members = [stored(part) for part in make_crawl_records(1, stored)]
    members[9] = members[9][:-8] + bytes(8)
    contents = {
        "plain, 100%.arc": b"".join(
            make_crawl_records(1, bytes)[:20] + make_crawl_records(2, bytes)
        ),
        "members.arc.gz": b"".join(members),
        "single.arc.gz": stored(b"".join(make_crawl_records(2, stored)[20:])),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    whole_files_df = create_files_df(
        spark, **{f"file:{tmp_path / name}": data for name, data in contents.items()}
    )
    split_records_df = arc.read_arc(
        read_files(spark, str(tmp_path)), range_bytes=10_000
    )
    assert count_rows(split_records_df) == count_rows(arc.read_arc(whole_files_df))
    assert len(rows_per_task(split_records_df)) >= 8


def test_reads_large_file_in_bounded_memory(tmp_path):
    path = tmp_path / "large.arc.gz"
    member = stored(record("http://a/", HTTP_HEADER + RANDOM_PAYLOAD))
    path.write_bytes(member * 1500)

    def read_records():
        with open_range(f"file:{path}", 0, path.stat().st_size) as file:
            assert (
                sum(
                    parsed[-1] == RANDOM_PAYLOAD
                    for parsed in arc._parse_records(DecompressedFile(file))
                )
                == 1500
            )

    assert measure_peak_memory(read_records) < 3 * BLOCK_BYTES < path.stat().st_size / 6


def test_falls_back_to_whole_file_reads_on_spark_only_filesystems(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "old.arc").write_bytes(make_filedesc_record(1))
    assert can_open(f"file:{tmp_path}/old.arc") and not can_open(
        "unheard://host/old.arc"
    )
    monkeypatch.setattr(archive_files, "can_open", lambda path: False)
    files_df = read_files(spark, str(tmp_path))
    assert "content" in files_df.columns and arc.read_arc(files_df).count() == 1


def test_inventory_of_converted_crawl_matches_source_pages(spark, tmp_path, output_dir):
    rng = random.Random(2)
    payloads = [
        b"",
        b"x" * 999,
        b"x" * 1000,
        HEADER_LIKE_PAYLOAD * 20,
        *(RANDOM_PAYLOAD[n:][:1500] for n in range(40)),
    ]
    pages = {
        f"http://{n:03}/": rng.choice(payloads[: 4 if n % 3 else None])
        for n in range(150)
    }
    members = (
        gzip.compress(record(url, HTTP_HEADER + payload))
        for url, payload in pages.items()
    )
    (tmp_path / "old.arc.gz").write_bytes(b"".join(members))

    url_col = F.col("target_uri")
    arc.convert_to_warc(
        read_files(spark, f"{tmp_path}/old.arc.gz"),
        output_dir,
        url_col,
        range_bytes=5_000,
    )
    assert len(list(Path(output_dir).glob("*.warc.gz"))) > 1
    records_df = warc.read_warc(read_files(spark, output_dir), range_bytes=10_000)

    def build_expected_row(url, payload):
        canonical_url = max(
            other_url for other_url in pages if pages[other_url] == payload
        )
        type_and_reference = (
            ("revisit", canonical_url)
            if len(payload) >= 1000 and url != canonical_url
            else ("response", None)
        )
        return url, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_reference

    assert count_rows(warc.inventory(records_df, url_col)) == count_rows(
        build_expected_row(*page) for page in pages.items()
    )
    with pytest.raises(Exception, match="is missing"):
        warc.inventory(records_df.where("record_type = 'revisit'"), url_col).collect()
    with pytest.raises(Exception, match="is damaged"):
        warc.inventory(
            records_df.withColumn("intact", url_col != "http://007/"), url_col
        )
