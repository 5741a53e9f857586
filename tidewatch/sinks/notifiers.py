"""Compute the pending commands for the consumers that post outbox messages.

The outbox holds the desired state of each channel, and each *notifier* tracks the delivered state.
The diff between them is a *handoff*, a batch of commands: post a new message, edit one whose text
changed in a rerun, redraw one where only the chart changed, or withdraw one that a rerun no longer
produces. A retry with identical text and charts generates no commands.

A handoff is persisted before the notifier receives it and is immutable until confirmed, so a
notifier that fails partway receives the same commands again. Building a handoff reads only the
editions the notifier has not consumed, and only the weekly state partitions that they affect.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions import utc
from tidewatch.sinks import charts, editions, outbox
from tidewatch.sinks.editions import Edition
from tidewatch.sinks.files import Folder
from tidewatch.sinks.versioned import VersionedTable

POST = "post"
EDIT = "edit"
REDRAW = "redraw"
WITHDRAW = "withdraw"

RECORD_SCHEMA = f"product string, edition string, {outbox.SCHEMA}, chart_digest string"
HANDOFFS_DIR = "handovers"
# Name and schema of the two tables in a handoff: its commands and the editions it consumes.
COMMANDS_TABLE = (
    "orders",
    f"message_id string, action string, entry struct<{RECORD_SCHEMA}>",
)
CONSUMED_TABLE = "taken", "folder string"


@dataclass(frozen=True)
class Notifier:
    """A consumer of the outbox in `output_dir`. Only one process may use a `name` at a time.

    Redraw commands are only issued when `shows_charts` is set.
    """

    spark: SparkSession
    output_dir: str
    name: str
    shows_charts: bool = False

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", self.name):
            raise ValueError(f"{self.name!r} is no plain name for a notifier.")

    def take(self) -> DataFrame:
        """Return the pending handoff's commands, creating one from any new editions if needed.

        A command is an outbox row with an `action` and a `message_id` that is stable across edits
        and withdrawal. A message added and removed between two handoffs produces no command.
        """
        handoff = self._open_handover() or self._new_handover()
        folders = [handoff.folder] if handoff else []
        commands_df = editions.read_folders(
            self.spark, self._home, folders, *COMMANDS_TABLE
        )
        return commands_df.select("message_id", "action", "entry.*")

    def charts(self) -> DataFrame:
        """Return chart points by run and channel for the `take` commands, except withdrawals."""
        messages_df = self.take().where(F.col("action") != WITHDRAW)
        return charts.read_points_for_messages(
            messages_df, self.output_dir, self._folders_of(self._open_handover())
        )

    def confirm(self) -> None:
        """Acknowledge the pending handoff, if any, as processed."""
        if (handoff := self._open_handover()) is None:
            return
        folders = self._folders_of(handoff)
        for folder in folders:
            self._seen().create_folder(folder)
        # The handoff stays pending until this commit, so an earlier failure loses no commands.
        self._record().merge(self._news(folders), handoff.name, outbox.standing)

    def _open_handover(self) -> Edition | None:
        latest = Edition.latest(self.spark, self._home, HANDOFFS_DIR)
        return (
            None if latest is None or self._record().has_batch(latest.name) else latest
        )

    def _new_handover(self) -> Edition | None:
        published = editions.list_edition_folders(
            editions.get_root_folder(self.spark, self.output_dir)
        )
        if not (
            new_folders := sorted(
                published - editions.list_edition_folders(self._seen())
            )
        ):
            return None
        updates_df = self._news(new_folders)
        before_df = (
            self._record()
            .read_around(updates_df)
            .join(updates_df, list(outbox.RUN_KEY_COLUMNS), "left_semi")
        )
        after_df = outbox.standing(before_df.unionByName(updates_df))
        with Edition.next(self.spark, self._home, HANDOFFS_DIR) as handoff:
            handoff.write(
                *COMMANDS_TABLE, _diff_outbox(before_df, after_df, self.shows_charts)
            )
            handoff.write(
                *CONSUMED_TABLE,
                self.spark.createDataFrame(pa.table({"folder": new_folders})),
            )
        return handoff

    def _folders_of(self, handoff: Edition | None) -> list[str]:
        return (
            [row.folder for row in handoff.read(*CONSUMED_TABLE).collect()]
            if handoff
            else []
        )

    def _news(self, folders: list[str]) -> DataFrame:
        outbox_table = outbox.TABLE_NAME, outbox.SCHEMA
        outbox_df = editions.read_folders(
            self.spark, self.output_dir, folders, *outbox_table
        )
        return charts.with_digests(outbox_df, self.output_dir, folders)

    def _record(self) -> VersionedTable:
        """Return the state table, a snapshot of the outbox as of the last confirmed handoff."""
        week = F.coalesce(
            utc.week_start(utc.day("as_of")).cast("string"), F.lit("undated")
        )
        return VersionedTable(self.spark, f"{self._home}/record", RECORD_SCHEMA, week)

    def _seen(self) -> Folder:
        """Return the folder that holds an empty marker directory for each consumed edition."""
        return Folder(self.spark, f"{self._home}/seen")

    @property
    def _home(self) -> str:
        return f"{self.output_dir}/notifiers/{self.name}"


def _diff_outbox(
    before_df: DataFrame, after_df: DataFrame, shows_charts: bool
) -> DataFrame:
    """Return the commands that transform one outbox snapshot into another."""
    old, new = F.col("old"), F.col("new")
    old_text, new_text = (
        F.struct(entry["message"], entry["text_format"]) for entry in (old, new)
    )
    action = (
        F.when(old.isNull(), POST)
        .when(new.isNull(), WITHDRAW)
        .when(old_text != new_text, EDIT)
    )
    if shows_charts:
        action = action.when(
            ~old["chart_digest"].eqNullSafe(new["chart_digest"]), REDRAW
        )
    return (
        _with_message_id(before_df, "old")
        .join(_with_message_id(after_df, "new"), "message_id", "full")
        .select(
            "message_id", action.alias("action"), F.coalesce(new, old).alias("entry")
        )
        .where(F.isnotnull("action"))
    )


def _with_message_id(df: DataFrame, struct_name: str) -> DataFrame:
    """Return each message as a struct, with an ID hashed from its address, time and subject."""
    as_of_micros = F.unix_micros("as_of").alias("as_of")
    message_key = F.to_json(
        F.struct(*outbox.RUN_KEY_COLUMNS, "channel", as_of_micros, "subject")
    )
    row_num = F.row_number().over(Window.partitionBy(message_key).orderBy("message"))
    message_id = F.sha2(F.concat_ws("#", message_key, row_num), 256).alias("message_id")
    return df.where(F.isnotnull("message")).select(
        message_id, F.struct("*").alias(struct_name)
    )
