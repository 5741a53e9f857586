"""Event log constants, row predicates and metric definitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.functions import utc

FEED = "feed"
MESSENGER = "msg"
SERVICES = (FEED, MESSENGER)
APP = "app"

VIEW = "view"
LIKE = "like"
ACTIONS = (VIEW, LIKE)

ADS = "ads"
ORGANIC = "organic"
SOURCES = (ADS, ORGANIC)
OTHER_CHANNEL = "other"


def is_feed() -> Column:
    """Whether a row comes from the feed log."""
    return F.col("service") == FEED


def is_messenger() -> Column:
    """Whether a row comes from the message log."""
    return F.col("service") == MESSENGER


def is_view() -> Column:
    """Whether a row's action is exactly `view`."""
    return F.col("action") == VIEW


def is_like() -> Column:
    """Whether a row's action is exactly `like`."""
    return F.col("action") == LIKE


def has_invalid_action() -> Column:
    """Whether a feed row's action is null or unknown. Messages have no action to validate."""
    return is_feed() & ~F.coalesce(F.col("action").isin(*ACTIONS), F.lit(False))


def has_user() -> Column:
    """Whether `user_id` is non-null."""
    return F.col("user_id").isNotNull()


def has_user_and_time() -> Column:
    """Whether both `user_id` and `time` are non-null."""
    return has_user() & F.col("time").isNotNull()


def ingestion_delay_micros() -> Column:
    """Return microseconds from event time to ingestion; negative if the device clock was ahead."""
    return utc.micros_between("time", "ingested_at")


def explode_scopes() -> Column:
    """Explode each row into two aggregation scopes: its own service and the whole app."""
    return F.explode(F.array("service", F.lit(APP))).alias("scope")


def count_views() -> Column:
    """Count views with a non-null `user_id`."""
    return F.count_if(is_view() & has_user()).alias("views")


def count_likes() -> Column:
    """Count likes with a non-null `user_id`."""
    return F.count_if(is_like() & has_user()).alias("likes")


def messages() -> Column:
    """Count messages with a non-null `user_id`."""
    return F.count_if(is_messenger() & has_user()).alias("messages")


def ctr() -> Column:
    """Compute CTR as `likes` / `views`. It is null when there are no views and may exceed 1."""
    return F.try_divide("likes", "views").alias("ctr")


def first_touch_channel() -> Column:
    """Aggregate to `ads`, `organic` or `other` by the earliest row's source. Ties go to `ads`."""
    first_time = F.min("time")
    first_ads, first_organic = (
        F.min(F.when(F.col("source") == source, F.col("time"))) for source in SOURCES
    )
    channel = F.when(first_ads == first_time, ADS).when(
        first_organic == first_time, ORGANIC
    )
    return channel.otherwise(OTHER_CHANNEL).alias("channel")
