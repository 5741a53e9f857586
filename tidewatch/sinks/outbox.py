"""The outbox: a table of rendered messages that any notifier can post to chat channels.

Messages are keyed by *address*: product, job, run and channel. An edition lists the addresses it
covers and supersedes earlier messages for those addresses only. A digest and an archive of the same
run can therefore coexist, as can a run's messages to different channels.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions import utc
from tidewatch.sinks import editions
from tidewatch.sinks.editions import Edition

DEFAULT_CHANNEL = "default"
MARKDOWN = "markdown"
PLAIN = "plain"

TABLE_NAME = "outbox"
# A row with a null message is a tombstone for earlier messages at its address. If the channel is
# also null, it applies to all channels of the run.
SCHEMA = (
    "job string, run string, as_of timestamp, channel string, subject string,"
    " text_format string, message string, figures map<string, double>"
)
RUN_KEY_COLUMNS = ("product", "job", "run")


def format_run_name(as_of: datetime) -> str:
    """Return the name under which a run's messages and charts are stored."""
    return f"{utc.to_datetime(as_of):%Y%m%d_%H%M%S_%f}"


def run_name_column() -> Column:
    """Return a column that formats `as_of` the same way as `format_run_name`."""
    return utc.format_timestamp("as_of", "yyyyMMdd_HHmmss_SSSSSS")


def figures(*columns: str) -> Column:
    """Build a message's optional `figures` map of unformatted metrics, keyed by column name."""
    values = F.array(*(F.col(name).cast("double") for name in columns))
    return F.map_from_arrays(F.lit(list(columns)), values).alias("figures")


def read(
    spark: SparkSession,
    output_dir: str,
    job: str | None = None,
    product: str | None = None,
) -> DataFrame:
    """Read current messages with `product` and `edition`, optionally filtered by job or product."""
    outbox_df = editions.read_all_editions(
        spark, output_dir, TABLE_NAME, SCHEMA, product
    )
    if job is not None:
        outbox_df = outbox_df.where(F.col("job") == job)
    return standing(outbox_df).where(F.isnotnull("message"))


def standing(rows: DataFrame) -> DataFrame:
    """Return the rows, including tombstones, that no later edition has superseded."""
    latest_for_run = F.max(F.when(F.isnull("channel"), F.col("edition"))).over(
        Window.partitionBy(*RUN_KEY_COLUMNS)
    )
    latest_for_address = F.max("edition").over(
        Window.partitionBy(*RUN_KEY_COLUMNS, "channel")
    )
    return (
        rows.withColumn("latest", latest_for_run)
        .withColumn("latest", F.greatest("latest", latest_for_address))
        .where(F.col("edition") == F.col("latest"))
        .drop("latest")
    )


def write(edition: Edition, messages: DataFrame, addresses: DataFrame) -> None:
    """Write `messages` to an edition, superseding all earlier messages for `addresses`.

    `addresses` has the columns `job, as_of, channel`. Omit `channel` to cover all channels.
    Messages from earlier attempts are superseded even if an address has no new message.
    """
    outbox_df = messages.unionByName(addresses, allowMissingColumns=True)
    edition.write(TABLE_NAME, SCHEMA, outbox_df.withColumn("run", run_name_column()))


def write_run(
    edition: Edition,
    messages: DataFrame,
    job: str,
    as_of: datetime,
    channel: str,
    text_format: str,
) -> None:
    """Write `messages(subject, message, figures)` as a run's complete output for one channel."""
    address_cols = literal_columns(
        job=job, as_of=utc.to_datetime(as_of), channel=channel
    )
    addressed_df = messages.withColumns(
        address_cols | literal_columns(text_format=text_format)
    )
    write(
        edition, addressed_df, edition.spark.range(0, 1, 1, 1).withColumns(address_cols)
    )


def write_batch(edition: Edition, messages: DataFrame, channel: str) -> None:
    """Write Markdown `messages(as_of, subject, message, figures)` to a micro-batch's edition."""
    run_name = f"batch_{edition.name}"
    metadata_cols = literal_columns(
        job=edition.product, run=run_name, channel=channel, text_format=MARKDOWN
    )
    edition.write(TABLE_NAME, SCHEMA, messages.withColumns(metadata_cols))


def publish_batch(
    messages: DataFrame, output_dir: str, stream: str, batch_id: int, channel: str
) -> None:
    """Publish a micro-batch's messages as their own edition, unless empty or already published."""
    edition = Edition.of_batch(messages.sparkSession, output_dir, stream, batch_id)
    if not edition.is_published() and not messages.isEmpty():
        with edition:
            write_batch(edition, messages, channel)


def literal_columns(**values: object) -> dict[str, Column]:
    """Return a literal column for each keyword argument, keyed by name."""
    return {name: F.lit(value) for name, value in values.items()}
