"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
import re
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "an ble ción de er é ing keit la ñ on qu re ß th tion ung ö".split()
Document = tuple[int | None, str | None]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic synthetic text of `num_words` words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def edge_case_documents() -> list[Document]:
    """Return documents with nulls, shared passages, periodic text and duplicate texts, ids and rows."""
    passage = generate_text(1, 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (5, "ONE"),
        (6, f"{generate_text(2, 40)} {passage}\n{generate_text(3, 40)}"),
        (7, f"{passage.replace(' ', '  ', 3)} {generate_text(4, 30)}"),
        (8, f"{generate_text(5, 60)} — {generate_text(5, 60)}"),
        (9, "again " * 400),
        (10, "a" * 3000),
        (11, generate_text(6, 90)),
        (12, generate_text(6, 90)),
        (13, generate_text(7, 80)),
        (13, generate_text(7, 80)),
        (14, generate_text(8, 50)),
        (14, generate_text(9, 50)),
        (-15, "ÉCOLE école İstanbul ΟΔΟΣ 漢字 🙂 é \x00\x1c it's 2024!"),
        (None, f"{generate_text(10, 30)} {passage}"),
        (None, None),
        (2**40, generate_text(11, 40_000)),
    ]


def create_documents_df(
    spark: SparkSession, documents: Sequence[Document], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` pairs."""
    ids = pa.array([doc_id for doc_id, _ in documents], pa.int64())
    texts = pa.array([text for _, text in documents], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        partitions
    )


def with_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add string columns for `names` and for names that operators use as intermediate columns."""
    internal_names = (
        "id",
        "digest",
        "document",
        "data",
        "start",
        "copy",
        "ranges",
        "unique",
        "a.b",
    )
    return rows.withColumns(
        {name: F.lit("extra") for name in (*internal_names, *names)}
    )


def count_rows(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Count the occurrences of each distinct row, optionally selecting `columns` of a DataFrame."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def run_sql(sql: str, data_dir: str, *tables: str) -> pa.Table:
    """Run a DuckDB query against the given Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def rows_per_task(rows: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    rows_with_partition_id = rows.select(F.spark_partition_id(), "*").collect()
    return list(Counter(row[0] for row in rows_with_partition_id).values())


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak increase in resident memory (RSS), in bytes, while `func` runs."""

    def read_status_bytes(field: str) -> int:
        return 1024 * int(
            re.search(rf"{field}:\s*(\d+)", Path("/proc/self/status").read_text())[1]
        )

    if sys.platform != "linux":
        pytest.skip("Peak memory is read from Linux's process files.")
    pa.default_memory_pool().release_unused()
    # Reset the process's high-water mark (VmHWM) to the current RSS.
    Path("/proc/self/clear_refs").write_text("5")
    baseline_rss = read_status_bytes("VmRSS")
    func()
    return read_status_bytes("VmHWM") - baseline_rss
