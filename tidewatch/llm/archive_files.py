"""Read crawl archives of any size with one task per split, and write them as gzip members.

Archives have no reliable record delimiter, because a captured file may itself be an archive. The
first likely boundary in each byte range is therefore only a candidate. It is confirmed if the
preceding split ends there with a complete record and a complete gzip member, and dropped otherwise.
The first split starts at offset 0, so once all boundaries are confirmed, reading the splits is
equivalent to reading the file sequentially.
"""

from __future__ import annotations

import io
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewatch.llm.archive_bytes import (
    BLOCK_BYTES,
    GZIP_WBITS,
    GZIP_MAGIC,
    DecompressedFile,
    can_open,
    is_gzipped,
    open_range,
    iter_candidate_offsets,
)
from tidewatch.llm.documents import ROW_BYTES, make_blockwise_udf
from tidewatch.llm.storage import materialize
from tidewatch.sinks.files import Folder
from tidewatch.workspace import scratch_dir

RANGE_BYTES = 64 * 2**20
GZIP_LEVEL = 1

SPLIT_COLUMNS = ["path", "start", "end", "unpacked_start"]


class ArchiveFormat(NamedTuple):
    """An archive format's parser (`records`) and DDL schema (`columns`, with the payload last).

    `opened_by` returns the format version if a line can start a record, and `closed_by` returns it
    if a record is complete. A split must end with the same version that the next one starts with.
    """

    records: Callable[[Iterable[BinaryIO]], Iterable[tuple]]
    columns: str
    opened_by: Callable[[bytes], int | None]
    closed_by: Callable[[tuple], int | None]


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `path` and `length` of each file under `path`, for tasks to read by byte range.

    Arrow supports range reads on mounted disks, HDFS and the common object stores. On other
    storage, each file's `content` is also returned and must fit in executor memory several times.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    first_file = files.select("path").first()
    if first_file is None or can_open(first_file.path):
        return files.select("path", "length")
    return files.select("path", "length", "content")


def parse_files(
    files: DataFrame, form: ArchiveFormat, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return each record's columns, its file's `path`, and the `unpacked_start` of its split.

    Files with a `content` column are read as a single split, and null content yields no records.
    Other files are read in splits of about `range_bytes`. A task holds one record and a few buffers
    in memory at a time.
    """
    schema = StructType.fromDDL(f"path string, unpacked_start long, {form.columns}")
    if "content" in files.columns:
        splits = files.select("path", "content", F.lit(0).alias("unpacked_start"))
    else:
        splits = _repartition_one_per_task(split_files(files, form, range_bytes))
    return splits.mapInArrow(
        partial(_parse_splits, form=form, schema=to_arrow_schema(schema)), schema
    )


def split_files(
    files: DataFrame, form: ArchiveFormat, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Split files at confirmed record boundaries, returning one row of `SPLIT_COLUMNS` per split.

    A file consisting of a single gzip member is not splittable.
    """
    if range_bytes < 1:
        raise ValueError("range_bytes must be positive.")
    listing = materialize(files.select("path", "length"))
    zero = F.lit(0).cast("long")
    is_large = F.col("length") > range_bytes
    small_file_splits = (
        listing.where(~is_large)
        .select("path", zero, "length", zero)
        .toDF(*SPLIT_COLUMNS)
    )
    if listing.where(is_large).isEmpty():
        return small_file_splits

    starts = F.explode(F.sequence(zero, F.col("length") - 1, F.lit(range_bytes)))
    null_columns = {
        name: F.lit(None).cast("long") for name in ("version", "end", "size")
    }
    ranges = listing.where(is_large).withColumns({"start": starts, **null_columns})
    file_window = Window.partitionBy("path").orderBy("start")
    end = F.coalesce(F.lead("start").over(file_window), "length")
    extent_columns = {
        "end": end,
        "size": F.when(F.col("end") == end, F.col("size")),
        "next_version": F.lead("version").over(file_window),
    }
    with scratch_dir(files.sparkSession, "archive-borders") as scratch_path:
        boundaries = _map_and_materialize(
            ranges,
            partial(_find_candidate_boundary, form=form, reach=range_bytes),
            scratch_path,
        )
        while True:
            splits = _map_and_materialize(
                boundaries.withColumns(extent_columns),
                partial(_measure_split, form=form),
                scratch_path,
            )
            if splits.where(F.isnull("size")).isEmpty():
                break
            flagged_splits = splits.withColumn(
                "refuted", F.lag(F.isnull("size"), 1, False).over(file_window)
            )
            boundaries = flagged_splits.where(~F.col("refuted")).drop("refuted")
        decompressed_offset = F.sum("size").over(file_window) - F.col("size")
        return small_file_splits.union(
            materialize(
                splits.withColumn("unpacked_start", decompressed_offset).select(
                    SPLIT_COLUMNS
                )
            )
        )


def write_files(df: DataFrame, record: Column, path: str, extension: str) -> None:
    """Write a new directory with one file per partition and one gzip member per `record`.

    Spark's text writer commits the files, so task retries leave no duplicates. It appends a line
    separator to every row, so the separator is set to the zero byte that ends each member.
    """
    members = df.select(
        make_blockwise_udf(_compress_records, "binary", BLOCK_BYTES)(record).cast(
            "string"
        )
    )
    members.write.text(path, compression="none", lineSep="\0")
    folder = Folder(df.sparkSession, path)
    for name in folder.names("part-*.txt"):
        folder.move(name, f"{name.removesuffix('.txt')}.{extension}.gz")


def _compress_records(records: pa.Array) -> pa.Array:
    """Gzip each record and drop the last byte, the most significant byte of the size trailer."""
    members = (
        zlib.compress(record, GZIP_LEVEL, GZIP_WBITS) for record in records.to_pylist()
    )
    # That byte is nonzero for records of 16 MiB or more, so append an empty member to those.
    empty_member = zlib.compress(b"", GZIP_LEVEL, GZIP_WBITS)
    return pa.array(
        [(member + empty_member if member[-1] else member)[:-1] for member in members]
    )


def _repartition_one_per_task(splits: DataFrame) -> DataFrame:
    """Use one partition per split, since Spark cannot tell how much data each row refers to."""
    return splits.repartitionByRange(max(splits.count(), 1), "path", "start")


def _map_and_materialize(
    splits: DataFrame, map_fn: Callable[[dict], dict | None], scratch_path: str
) -> DataFrame:
    """Apply `map_fn` to each row, drop None results and materialize the rest."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = filter(None, map(map_fn, batch.to_pylist()))
            yield pa.RecordBatch.from_pylist(list(rows), batch.schema)

    return materialize(
        _repartition_one_per_task(splits).mapInArrow(map_batches, splits.schema),
        scratch_path,
    )


def _find_candidate_boundary(
    piece: dict, form: ArchiveFormat, reach: int
) -> dict | None:
    """Advance a range's `start` to the first candidate record boundary within `reach` bytes."""
    path, start = piece["path"], piece["start"]
    if start == 0:
        return piece
    with open_range(path, 0, len(GZIP_MAGIC)) as header:
        gzipped = is_gzipped(header)
    with open_range(path, start, min(start + reach, piece["length"])) as file:
        for offset, line in iter_candidate_offsets(file, gzipped):
            if version := form.opened_by(line):
                return piece | {"start": start + offset, "version": version}
    return None


def _measure_split(piece: dict, form: ArchiveFormat) -> dict:
    """Set a split's decompressed `size`, or None if it does not end at a valid record boundary.

    The last split of a file is not read.
    """
    if piece["size"] is not None or piece["next_version"] is None:
        return piece | {"size": piece["size"] or 0}
    with open_range(piece["path"], piece["start"], piece["end"]) as file:
        decompressed = DecompressedFile(file)
        tail = deque(form.records(decompressed), maxlen=1)
    is_complete = (
        tail
        and form.closed_by(tail[0]) == piece["next_version"]
        and not decompressed.breaks_off
    )
    return piece | {"size": decompressed.size if is_complete else None}


def _parse_splits(
    batches: Iterator[pa.RecordBatch], form: ArchiveFormat, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        if "content" in split:
            source = io.BytesIO(split["content"] or b"")
        else:
            source = open_range(split["path"], split["start"], split["end"])
        with source as file:
            for record in form.records(DecompressedFile(file)):
                rows.append((split["path"], split["unpacked_start"], *record))
                buffered_bytes += len(record[-1]) + ROW_BYTES
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)
