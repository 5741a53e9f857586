"""Input schema definitions and schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidewatch.functions.events import FEED, MESSENGER


class SchemaMismatchError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FEED_LOG_SCHEMA = _schema(
    user_id=LongType(),
    time=TimestampType(),
    action=StringType(),
    source=StringType(),
    os=StringType(),
)
MESSAGE_LOG_SCHEMA = StructType(
    [field for field in FEED_LOG_SCHEMA if field.name != "action"]
)
INGESTED_AT_FIELD = StructField("ingested_at", TimestampType())

EXPORT_LINES_SCHEMA = _schema(
    line_id=LongType(), file_name=StringType(), line=StringType()
)
JOB_RUNS_SCHEMA = _schema(job=StringType(), as_of=TimestampType())
JOB_STARTS_SCHEMA = _schema(job=StringType(), started_at=TimestampType())
DESTINATIONS_SCHEMA = _schema(
    job=StringType(), channel=StringType(), enabled=BooleanType()
)
ALERT_RULES_SCHEMA = _schema(
    rule_id=LongType(),
    metric=StringType(),
    iqr_factor=DoubleType(),
    history_points=IntegerType(),
)
INCIDENT_LABELS_SCHEMA = _schema(
    incident_id=LongType(),
    service=StringType(),
    started_at=TimestampType(),
    ended_at=TimestampType(),
    kind=StringType(),
)


def log_schema(service: str, include_ingested_at: bool = False) -> StructType:
    """Return the schema of a service's log, optionally including `ingested_at`."""
    base_schema = {FEED: FEED_LOG_SCHEMA, MESSENGER: MESSAGE_LOG_SCHEMA}[service]
    return (
        StructType([*base_schema, INGESTED_AT_FIELD])
        if include_ingested_at
        else base_schema
    )


def require_schema(
    df: DataFrame, expected_schema: StructType, source_label: str
) -> None:
    """Raise `SchemaMismatchError` listing every missing or wrongly typed column in `df`.

    Extra columns are allowed.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in expected_schema:
        expected = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} ({expected}) is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            errors.append(f"column {field.name} is {actual}, expected {expected}")
    if errors:
        raise SchemaMismatchError(f"{source_label}: {'; '.join(errors)}")
