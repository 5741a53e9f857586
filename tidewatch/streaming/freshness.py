"""Alert when a service's log becomes stale, and again when it recovers.

A row keeps its log *fresh* from ingestion until its event is `max_age` old. Rows that are already
that old at ingestion are late and count towards `held_rows`. Many late rows in a stale period
indicate stalled delivery; none indicates a real outage. Rows from either log advance the clock,
so an idle log is detected before it resumes. To detect when both logs are idle, supply the
arrivals with ticks from one of the `clocks`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions import events, text, utc
from tidewatch.functions.numeric import zero_if_null
from tidewatch.operators.joins import broadcast_if_small
from tidewatch.operators.sessions import merge_spans
from tidewatch.sinks import outbox
from tidewatch.sinks.versioned import VersionedTable
from tidewatch.streaming.arrivals import CLOCK, Arrivals, with_ticks
from tidewatch.streaming.batches import start_query
from tidewatch.workspace import materialize

NAME = "freshness_alerts"
SERVICES = events.SERVICES
STALE_PERIOD_KEY_COLUMNS = ["service", "stale_from"]
# One row per contiguous fresh span, with the late row count of the stale period that follows it,
# plus one row whose service is `CLOCK` and whose `session_end` is the latest ingestion time.
SCHEMA = (
    "service string, session_start timestamp, session_end timestamp, held_rows long"
)

STALE_TEMPLATE = (
    "*Stale log*\nThe `{service}` log has had no recent events since {since}."
)
RECOVERED_TEMPLATE = "*Log recovered*\nThe `{service}` log, stale since {since}, is fresh again at {until}."


def start(
    arrivals: Arrivals,
    output_dir: str,
    interval: timedelta | None = None,
    channel: str = outbox.DEFAULT_CHANNEL,
    max_age: timedelta = utc.QUARTER_HOUR,
) -> StreamingQuery:
    """Start a query that notifies once when a stale period begins and once when it ends.

    Rows with a null or future event time only advance the clock.
    """
    delay_micros = events.ingestion_delay_micros()
    max_age_micros = utc.to_micros(max_age)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _get_table(batch_df.sparkSession, output_dir)
        if table.has_batch(batch_id):
            return
        previous_df = table.read()
        fresh_df = _compute_fresh_spans(
            batch_df.where((delay_micros >= 0) & (delay_micros < max_age_micros)),
            max_age,
        )
        spans_df = materialize(
            _extend_spans(previous_df, fresh_df, batch_df.select("ingested_at"))
        )
        updated_df = materialize(
            _add_held_row_counts(
                spans_df, batch_df.where(delay_micros >= max_age_micros)
            )
        )
        unsent_df = _build_notifications(updated_df).join(
            _build_notifications(previous_df), ["subject", "stale_from"], "left_anti"
        )
        outbox.publish_batch(unsent_df, output_dir, NAME, batch_id, channel)
        table.replace(updated_df, batch_id)

    stream_df = with_ticks(arrivals.rows, arrivals.ticks).select(
        "service", "time", "ingested_at"
    )
    return start_query(
        stream_df, "append", write_batch, f"{output_dir}/checkpoints/{NAME}", interval
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each stale period's `stale_from`, `fresh_at` (null if ongoing) and `held_rows`."""
    return _find_stale_periods(_get_table(spark, output_dir).read()).drop("now")


def _compute_fresh_spans(on_time_df: DataFrame, max_age: timedelta) -> DataFrame:
    """Merge fresh spans within each ingestion minute, so that no single task sorts a whole log."""
    spans_df = on_time_df.groupBy(
        "service", F.col("ingested_at").alias("session_start")
    ).agg(
        utc.shift(F.max("time"), max_age).alias("session_end"),
        F.lit(0).alias("held_rows"),
    )
    bucketed_df = spans_df.withColumn(
        "minute", utc.period_number("session_start", utc.MINUTE)
    )
    return merge_spans(bucketed_df, timedelta(0), ["service", "minute"]).drop("minute")


def _extend_spans(
    stored_df: DataFrame, fresh_df: DataFrame, arrivals: DataFrame
) -> DataFrame:
    is_clock = F.col("service") == CLOCK
    ingestion_times_df = stored_df.where(is_clock).select("session_end").union(arrivals)
    clock_df = ingestion_times_df.agg(
        F.lit(CLOCK).alias("service"), F.max("session_end").alias("session_end")
    )
    spans_df = merge_spans(
        stored_df.where(~is_clock).unionByName(fresh_df), timedelta(0), ["service"]
    )
    return spans_df.unionByName(clock_df, allowMissingColumns=True)


def _find_stale_periods(spans_df: DataFrame) -> DataFrame:
    now = spans_df.where(F.col("service") == CLOCK).agg(F.max("session_end")).scalar()
    fresh_at = F.lead("session_start").over(
        Window.partitionBy("service").orderBy("session_start")
    )
    gaps_df = spans_df.select("service", "session_end", fresh_at, "held_rows", now)
    gaps_df = gaps_df.toDF(*STALE_PERIOD_KEY_COLUMNS, "fresh_at", "held_rows", "now")
    return gaps_df.where(
        (F.col("service") != CLOCK) & (F.col("stale_from") <= F.col("now"))
    )


def _add_held_row_counts(spans_df: DataFrame, held: DataFrame) -> DataFrame:
    """Add the late rows in `held` to the count of the stale period containing their event time.

    These rows arrive too late to change when a period starts.
    """
    period_end = F.coalesce("fresh_at", "now").alias("end")
    hours = F.sequence(
        *(utc.period_number(bound, utc.HOUR) for bound in ("stale_from", period_end))
    )
    stale_hours_df = _find_stale_periods(spans_df).select(
        *STALE_PERIOD_KEY_COLUMNS, period_end, F.explode(hours).alias("hour")
    )
    late_counts_df = (
        held.withColumn("hour", utc.period_number("time", utc.HOUR))
        .join(broadcast_if_small(stale_hours_df), ["service", "hour"])
        .where((F.col("time") >= F.col("stale_from")) & (F.col("time") < F.col("end")))
        .groupBy("service", F.col("stale_from").alias("session_end"))
        .count()
    )
    joined_df = spans_df.join(late_counts_df, ["service", "session_end"], "left")
    return joined_df.withColumn(
        "held_rows", F.col("held_rows") + zero_if_null("count")
    ).drop("count")


def _build_notifications(spans_df: DataFrame) -> DataFrame:
    """Return a notification for the start of each stale period and for each recovery."""
    transitions = F.stack(
        F.lit(2), F.lit("stale"), "stale_from", F.lit("recovered"), "fresh_at"
    )
    since, until = (
        utc.format_timestamp(col_name, "yyyy-MM-dd HH:mm")
        for col_name in ("stale_from", "fresh_at")
    )
    stale_message, recovered_message = (
        text.format_template(
            template, service=F.col("service"), since=since, until=until
        )
        for template in (STALE_TEMPLATE, RECOVERED_TEMPLATE)
    )
    transitions_df = (
        _find_stale_periods(spans_df)
        .select("*", transitions.alias("kind", "as_of"))
        .dropna(subset="as_of")
    )
    return transitions_df.select(
        "as_of",
        "stale_from",
        F.concat_ws("/", "service", "kind").alias("subject"),
        F.when(F.col("kind") == "stale", stale_message)
        .otherwise(recovered_message)
        .alias("message"),
        outbox.figures("held_rows"),
    )


def _get_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/{NAME}", SCHEMA, F.col("service"))
