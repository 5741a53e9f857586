"""Helpers to build small input tables and to compare results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
TABLE_SCHEMAS = {
    "feed_actions": {
        "user_id": pa.int64(),
        "time": TIMESTAMP_TYPE,
        "action": pa.string(),
        "source": pa.string(),
        "os": pa.string(),
        "ingested_at": TIMESTAMP_TYPE,
    },
    "message_actions": {
        "user_id": pa.int64(),
        "time": TIMESTAMP_TYPE,
        "source": pa.string(),
        "os": pa.string(),
        "ingested_at": TIMESTAMP_TYPE,
    },
    "export_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line": pa.string(),
    },
    "job_runs": {
        "job": pa.string(),
        "as_of": TIMESTAMP_TYPE,
        "started_at": TIMESTAMP_TYPE,
    },
    "destinations": {"job": pa.string(), "channel": pa.string(), "enabled": pa.bool_()},
    "alert_rules": {
        "rule_id": pa.int64(),
        "metric": pa.string(),
        "iqr_factor": pa.float64(),
        "history_points": pa.int32(),
    },
    "incident_labels": {
        "incident_id": pa.int64(),
        "service": pa.string(),
        "started_at": TIMESTAMP_TYPE,
        "ended_at": TIMESTAMP_TYPE,
        "kind": pa.string(),
    },
}
LOG_TABLES = {"feed": "feed_actions", "msg": "message_actions"}


class Event(NamedTuple):
    service: str
    user_id: int | None
    time: datetime | None
    action: str | None
    source: str | None
    os: str | None
    ingested_at: datetime


def at(moment: str | datetime | None) -> datetime | None:
    """Parse a string like `04-13 10:00` as a UTC datetime in 2025. Return other values unchanged."""
    if isinstance(moment, str):
        return datetime.fromisoformat(f"2025-{moment}").replace(tzinfo=timezone.utc)
    return moment


def feed(user, time, action="view", source="ads", os="iOS", arrived=None) -> Event:
    """Build a feed event. The ingestion time defaults to one second after the event time."""
    ingested_at = at(arrived) or at(time) + timedelta(seconds=1)
    return Event("feed", user, at(time), action, source, os, ingested_at)


def message(user, time, source="ads", os="iOS", arrived=None) -> Event:
    """Build a message event. The ingestion time defaults to one second after the event time."""
    return feed(user, time, None, source, os, arrived)._replace(service="msg")


def write_table(data_dir: Path, table_name: str, records: Iterable[Sequence]) -> str:
    """Append `records` to a table as one Parquet file and return the table directory."""
    columns = TABLE_SCHEMAS[table_name]
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in records], pa.schema(columns)
    )
    pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(table_dir)


def write_logs(data_dir: Path, events: Iterable[Event]) -> str:
    """Append `events` to the feed and message log tables in `data_dir` and return its path."""
    events = list(events)
    for service, table_name in LOG_TABLES.items():
        service_events = (event for event in events if event.service == service)
        write_table(
            data_dir,
            table_name,
            (
                [getattr(e, column) for column in TABLE_SCHEMAS[table_name]]
                for e in service_events
            ),
        )
    return str(data_dir)


def list_data_files(directory: str | Path) -> set[Path]:
    """Return the Parquet files under `directory`. Spark gives each file it writes a unique name."""
    return set(Path(directory).rglob("part-*.parquet"))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def run_concurrently(check: Callable[..., None], *cases: object) -> None:
    """Run `check` on each case in a thread pool, since Spark is mostly idle on inputs this small."""

    def run_case(case: object) -> None:
        try:
            check(case)
        except Exception as error:
            error.add_note(f"Input: {case}")
            raise

    with ThreadPoolExecutor() as pool:
        list(pool.map(run_case, cases))


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result, or the given columns of it, as sorted tuples with UTC timestamps."""
    table = _normalize_result(result)
    selected = table.select(columns) if columns else table
    return sorted(
        zip(*(column.to_pylist() for column in selected.columns)), key=_row_sort_key
    )


def assert_close(actual: Sequence[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two sets of rows are equal within float tolerance. `actual` must be sorted."""
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that two results have the same columns, types and rows."""
    actual = _normalize_result(actual)
    expected = _normalize_result(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_close(rows(actual), rows(expected))


def _normalize_result(result: DataFrame | pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_list(data_type):
            return pa.list_(data_type.value_type)
        return TIMESTAMP_TYPE if pa.types.is_timestamp(data_type) else data_type

    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _row_sort_key(row: tuple) -> list:
    return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return found == wanted
