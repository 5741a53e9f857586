"""The catalog's actions table through deliveries, expiry, compaction and stops."""

from datetime import date
from itertools import groupby
from pathlib import Path

import pytest

from tests.support import (
    assert_same,
    at,
    list_data_files,
    feed,
    run_concurrently,
    message,
    rows,
)
from tidewatch import cli
from tidewatch.jobs import alerts, app_report, feed_report, report_archive
from tidewatch.jobs.upkeep import ActionsTable
from tidewatch.sinks import catalog, charts
from tidewatch.sinks.versioned import VersionedTable
from tidewatch.sources.expiry import ExpiredDays, Expiry
from tidewatch.sources.logs import (
    LogPaths,
    read_actions,
    read_daily_counts,
    read_history,
    read_log,
)

AS_OF = at("04-14 11:15")
EVENTS = [
    feed(1, "03-30 23:59:59"),
    feed(1, "03-30 23:59:59"),
    feed(1, "03-31 00:00"),
    feed(2, "03-31 10:00", arrived="04-07 01:00"),
    message(None, None, arrived="04-01 08:00"),
    message(3, None, arrived="04-07 08:00"),
]
LATE_EVENTS = [feed(user, "03-30 08:00", arrived="04-08 09:00") for user in (1, 2)]
INVENTORY_WITH_LATE = [
    ("feed", date(2025, 3, 30), 0, 4, 2, 2),
    ("feed", date(2025, 3, 31), 2, 0, 2, 0),
    ("msg", None, 2, 0, 1, 0),
]


@pytest.fixture
def table(spark, output_dir):
    with catalog.temporary_database(spark) as database:
        yield ActionsTable(spark, database, output_dir)


def list_active_files(table):
    retired = set(map(Path, table.retired_folders()))
    parts = (
        file
        for file in list_data_files(table.output_dir)
        if file.parent.name.startswith("part=")
    )
    return {file for file in parts if file.parent not in retired}


def collect_daily_counts(spark, logs):
    counts = read_daily_counts(spark, logs)
    return rows(counts.groupBy("service", "user_id", "source", "day").sum("events"))


def test_old_days_expire_and_late_rows_join_their_summary(spark, table, actions_of):
    table.catch_up(actions_of(EVENTS))
    assert len(list_active_files(table)) == 5
    table.upkeep(AS_OF)
    assert len(list_active_files(table)) == 3
    assert_same(
        spark.table(f"{table.database}.actions").select(actions_of([]).columns),
        actions_of(EVENTS[2:]),
    )

    table.catch_up(actions_of(EVENTS + LATE_EVENTS))
    table.upkeep(AS_OF)
    summary = spark.table(f"{table.database}.expired_days")
    assert rows(summary, "user_id", "events") == [(1, 3), (2, 1)]

    written = list_data_files(table.output_dir)
    with catalog.temporary_database(spark) as database:
        again = ActionsTable(spark, database, table.output_dir)
        again.upkeep(AS_OF)
        assert rows(again.inventory()) == INVENTORY_WITH_LATE
        stated = f"{database}.expired_days", date(2025, 3, 31), at("04-08 09:00")
        for name in ("actions", "feed_actions", "message_actions"):
            assert Expiry.of_table(spark, f"{database}.{name}") == stated
    assert list_data_files(table.output_dir) == written


def test_a_job_that_needs_expired_rows_is_refused(spark, table, actions_of, output_dir):
    names = LogPaths.in_database(table.database)
    table.catch_up(actions_of(EVENTS))
    assert read_actions(spark, names).count() == len(EVENTS)
    table.upkeep(AS_OF)
    assert read_actions(spark, names, since=date(2025, 3, 31)).count() == 4

    with pytest.raises(
        ExpiredDays, match="from 2025-03-31 on, but all of them.*expired_days"
    ):
        read_actions(spark, names)
    too_early = (feed_report, "04-06", names.feed), (app_report, "04-07", names)
    for job, day, logs in (*too_early, (alerts, "03-31", names)):
        with pytest.raises(ExpiredDays, match="those from 2025-03-30 on are needed"):
            job.run(spark, at(day), logs, output_dir)


def test_views_and_frames_of_an_expired_table_serve_recent_days_only(
    spark, table, actions_of
):
    names = LogPaths.in_database(table.database)
    view = f"{table.database}.on_ios"
    table.catch_up(actions_of(EVENTS))
    spark.sql(f"CREATE VIEW {view} AS SELECT * FROM {names.feed} WHERE os = 'iOS'")
    assert read_log(spark, view, "feed").count() == 4
    table.upkeep(AS_OF)

    renamed = spark.table(view).alias("mine").drop("day")
    for derived in (view, renamed, spark.table(names.feed)):
        assert read_log(spark, derived, "feed", since=date(2025, 3, 31)).count() == 2
        with pytest.raises(
            ExpiredDays, match=f"made from {names.feed}, which has its rows only"
        ):
            app_report.run(
                spark, AS_OF, LogPaths(derived, names.messages), table.output_dir
            )


def test_a_segment_keeps_its_history_if_the_summary_can_tell(
    spark, table, logs_of, tmp_path
):
    # Only the summary knows that user 1 has come by an ad before, and that user 6 has not.
    returning = [feed(6, "03-30", source="organic"), feed(6, "04-13"), feed(1, "04-13")]
    whole = logs_of(EVENTS + returning)
    kept = LogPaths.in_database(table.database)
    table.catch_up(read_actions(spark, whole, arrivals=True))
    table.upkeep(AS_OF)

    report = ["app-report", "--feed", kept.feed, "--messages", kept.messages]
    report += ["--output-dir", table.output_dir, "--as-of", "2025-04-14", "--where"]
    saved = str(tmp_path / "figures")
    assert cli.main([*report, "source = 'ads'", "--save", saved], spark) == 0
    in_app = rows(
        spark.read.parquet(saved).where("scope = 'app'"), "metric", "yesterday"
    )
    assert in_app == [("activity", 2), ("dau", 2), ("new_users", 1)]
    narrow = (
        logs.where("source = 'ads'").where("user_id != 2") for logs in (kept, whole)
    )
    assert collect_daily_counts(spark, next(narrow)) == collect_daily_counts(
        spark, next(narrow)
    )

    on_ios = kept.where("os = 'iOS'")
    assert read_actions(spark, on_ios, since=date(2025, 4, 1)).count() == 6
    with pytest.raises(ExpiredDays, match="cannot tell which expired rows meet"):
        app_report.run(spark, AS_OF, on_ios, table.output_dir)


def test_runs_after_an_upkeep_are_served_from_its_summary(
    spark, table, logs_of, output_dir
):
    def archive(logs, as_of, folder):
        runs = spark.createDataFrame([("app_report", at(as_of))], ["job", "as_of"])
        return report_archive.run(spark, logs, runs, f"{output_dir}/{folder}")

    # User 4 is in last week's cohort, which the summary alone still knows.
    later = [
        feed(4, "03-26"),
        feed(4, "03-28"),
        feed(4, "04-08 10:00"),
        feed(5, "04-08 10:00"),
    ]
    whole = logs_of(EVENTS + later)
    kept = LogPaths.in_database(table.database)
    table.catch_up(read_actions(spark, whole, arrivals=True))
    table.upkeep(AS_OF)
    assert_same(archive(kept, "04-09", "kept"), archive(whole, "04-09", "whole"))
    drawn = [charts.read(spark, f"{output_dir}/{name}") for name in ("kept", "whole")]
    assert_same(*(points.drop("edition") for points in drawn))
    assert drawn[0].where("series = 'feed/previous' AND y = 1").count() == 2
    with pytest.raises(ExpiredDays, match="Serve runs before the upkeep"):
        archive(kept, "04-08 10:00", "early")


def test_history_is_exact_or_refused_at_every_step_of_an_upkeep(
    spark, table, logs_of, monkeypatch
):
    whole = logs_of(EVENTS + LATE_EVENTS)
    kept = LogPaths.in_database(table.database)
    table.catch_up(read_actions(spark, logs_of(EVENTS), arrivals=True))
    table.upkeep(AS_OF)
    table.catch_up(read_actions(spark, whole, arrivals=True))
    answers = [collect_daily_counts(spark, kept)]
    run_statement = spark.sql

    def watched(statement, *given, **named):
        result = run_statement(statement, *given, **named)
        if statement.startswith("ALTER VIEW"):
            try:
                answers.append(collect_daily_counts(spark, kept))
            except ExpiredDays:
                answers.append(None)
        return result

    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", watched)
        table.upkeep(at("04-15"))
    exact = collect_daily_counts(spark, whole)
    assert [answer for answer, _ in groupby(answers)] == [exact, None, exact]


def test_an_upkeep_for_an_earlier_day_summarizes_late_rows(
    spark, table, actions_of, tmp_path
):
    for events, as_of in ((EVENTS, AS_OF), (EVENTS + LATE_EVENTS, at("04-10"))):
        table.catch_up(actions_of(events))
        table.upkeep(as_of)
    assert rows(table.inventory()) == INVENTORY_WITH_LATE
    names = LogPaths.in_database(table.database)
    saved = str(tmp_path / "history")
    logs = "--feed", names.feed, "--messages", names.messages
    assert cli.main(["audience-history", *logs, "--save", saved], spark) == 0
    history = rows(
        spark.read.parquet(saved), "day", "activity", "app_dau", "first_ever"
    )
    assert history == [(date(2025, 3, 30), 4, 2, 2), (date(2025, 3, 31), 2, 2, 0)]


def test_large_parts_are_not_rewritten(table, actions_of):
    table.catch_up(actions_of(EVENTS[2:]))
    written = list_data_files(table.output_dir)
    table.upkeep(AS_OF, small_bytes=1)
    assert list_active_files(table) == written


@pytest.mark.parametrize(
    "owner, step",
    [(VersionedTable, "replace"), (catalog, "define_view")],
    ids=["after the summary", "while publishing"],
)
def test_a_stop_neither_loses_nor_doubles_rows(spark, table, actions_of, owner, step):
    table.catch_up(actions_of(EVENTS))
    works_once = [getattr(owner, step)]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            owner, step, lambda *given, **named: works_once.pop()(*given, **named)
        )
        table.upkeep(AS_OF)
    assert spark.table(f"{table.database}.actions").count() == len(EVENTS)
    history = read_history(
        spark, LogPaths.in_database(table.database), date(2025, 4, 6)
    )
    assert (1, date(2025, 3, 30)) in rows(history, "user_id", "day")

    table.catch_up(actions_of(EVENTS + LATE_EVENTS))
    table.upkeep(AS_OF)
    assert rows(table.inventory()) == INVENTORY_WITH_LATE


def test_the_jobs_say_the_same_after_upkeep(spark, table, sample_dir, tmp_path):
    whole = LogPaths.under(sample_dir)
    kept = LogPaths.in_database(table.database)

    def command(name, logs, *more):
        places = (
            "--feed",
            logs.feed,
            "--messages",
            logs.messages,
            "--output-dir",
            table.output_dir,
        )
        saved = str(tmp_path / name)
        arguments = [
            name,
            *places,
            "--as-of",
            "2025-04-14T12:00",
            "--save",
            saved,
            *more,
        ]
        assert cli.main(arguments, spark) == 0
        return spark.read.parquet(saved)

    assert rows(command("upkeep", whole, table.database)) == list(
        zip(table.retired_folders())
    )

    def same_feed_report(folder):
        assert_same(
            *(
                feed_report.run(spark, AS_OF, logs.feed, folder)
                for logs in (kept, whole)
            )
        )

    def same_alerts(folder):
        assert_same(*(alerts.run(spark, AS_OF, logs, folder) for logs in (kept, whole)))

    def same_app_report(folder):
        figures = command("app-report", kept)
        assert_same(figures, app_report.run(spark, AS_OF, whole, folder))
        assert rows(
            figures.where("metric = 'new_users' AND scope = 'app'"), "yesterday"
        ) == [(38,)]
        drawn = (charts.read(spark, place) for place in (table.output_dir, folder))
        assert_same(*(points.drop("edition", "as_of") for points in drawn))

    checks = same_feed_report, same_alerts, same_app_report
    run_concurrently(lambda check: check(str(tmp_path / check.__name__)), *checks)
