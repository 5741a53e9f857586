"""Tests for jobs that persist tables: idempotency, partition isolation and failure recovery."""

import logging
import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same,
    at,
    list_data_files,
    feed,
    message,
    rows,
    run_sql,
    write_logs,
)
from tests.test_scaling import get_physical_plan
from tidewatch.jobs import dashboards, rollups, source_history, tuning
from tidewatch.plans import alerting, defaults, ingestion_sql
from tidewatch.sinks import layered, tables
from tidewatch.sinks.files import Folder
from tidewatch.sinks.versioned import VersionedTable

MARCH_3 = date(2025, 3, 3)
MARCH_4 = date(2025, 3, 4)


def stop(*_):
    raise InterruptedError


def test_append_ignores_temporary_files_from_failed_write(spark, output_dir):
    spark.range(5).write.parquet(f"{output_dir}/_temporary/0/task_0001_m_000000/day=1")
    tables.append(spark.range(1).withColumn("day", F.lit(1)), output_dir, ["day"])
    assert spark.read.parquet(output_dir).count() == 1


def test_batch_is_idempotent_and_preserves_other_partitions(
    spark, actions_of, output_dir
):
    table = rollups.USER_DAYS.table(spark, output_dir)
    rollups.USER_DAYS.apply(
        actions_of([feed(1, "03-03"), feed(1, "03-04")]), "one", output_dir
    )
    locations_before = table.locations()
    for _ in range(2):
        rollups.USER_DAYS.apply(
            actions_of([feed(1, "03-03 08:00", "like")]), "two", output_dir
        )
    assert rows(table.read(), "day", "events", "likes") == [
        (MARCH_3, 2, 1),
        (MARCH_4, 1, 0),
    ]
    assert table.locations()["2025-03-04"] == locations_before["2025-03-04"]


@pytest.mark.parametrize(
    ("rollup", "definition"),
    [
        (rollups.USER_DAYS, ingestion_sql.USER_DAYS_UPSERT),
        (rollups.FIRST_SEEN, ingestion_sql.FIRST_SEEN_MERGE),
    ],
    ids=["user_days", "first_seen"],
)
def test_rollups_stay_readable_after_failure_and_resume_mid_week(
    spark, odd_dir, output_dir, monkeypatch, rollup, definition
):
    actions = defaults.actions(spark, odd_dir, arrivals=True)
    snapshot = rollup.catch_up(
        actions, output_dir, complete_until=at("03-19 12:00")
    ).toArrow()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_text", stop)
        rollup.catch_up(actions, output_dir)
    assert_same(rollup.table(spark, output_dir).read(), snapshot)
    assert_same(rollup.catch_up(actions, output_dir), run_sql(definition, odd_dir))

    files_before = list_data_files(output_dir)
    rollup.catch_up(actions, output_dir)
    assert list_data_files(output_dir) == files_before


def test_first_seen_writes_only_users_in_batch(spark, actions_of, output_dir):
    rollups.FIRST_SEEN.apply(
        actions_of(feed(user, "03-04") for user in range(3)), "a", output_dir
    )
    files_before = list_data_files(output_dir)
    rollups.FIRST_SEEN.apply(actions_of([feed(1, "03-03")]), "b", output_dir)
    assert (
        spark.read.parquet(
            *map(str, list_data_files(output_dir) - files_before)
        ).count()
        == 1
    )
    stored_df = rollups.FIRST_SEEN.table(spark, output_dir).read()
    assert rows(stored_df, "user_id", "first_day") == [
        (0, MARCH_4),
        (1, MARCH_3),
        (2, MARCH_4),
    ]


def test_layered_table_compacts_by_tier_and_skips_replayed_batches(
    spark, output_dir, monkeypatch
):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(layered, "LAYERS_PER_TIER", 2)
    table = layered.LayeredTable(spark, output_dir, "id long, n long", sum_by_id)
    for batch_id in (0, 1, 2, 1, 3, 4, 0):
        table.add(spark.range(2).withColumn("n", F.lit(1)), batch_id)
    assert rows(table.read()) == [(0, 5), (1, 5)]
    assert sorted(layer[0] for layer in table.locations()) == ["0", "2"]


def test_late_row_splits_period_and_retried_batch_applies_once(
    actions_of, output_dir, monkeypatch
):
    events = [
        feed(1, time, source="organic")
        for time in ("03-03 08:00", "03-03 12:00", "03-05")
    ]
    history = source_history.catch_up(actions_of(events), output_dir)
    assert rows(history) == [(1, at("03-03 08:00"), None, "organic", 3)]

    events.append(message(1, "03-03 12:00", arrived="03-11"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_text", stop)
        source_history.catch_up(actions_of(events), output_dir)
    events.append(feed(1, "03-12", source="organic"))
    assert rows(source_history.catch_up(actions_of(events), output_dir)) == [
        (1, at("03-03 08:00"), at("03-03 12:00"), "organic", 1),
        (1, at("03-03 12:00"), at("03-05"), "ads", 2),
        (1, at("03-05"), None, "organic", 2),
    ]


def test_batch_looks_up_only_slots_overlapping_prior_batches(
    actions_of, output_dir, monkeypatch
):
    def record_lookup(slots):
        lookups.append(rows(slots, "user_id"))
        return slots

    lookups = []
    late_event = feed(1, "03-09 10:01", source="organic", arrived="03-10")
    monkeypatch.setattr(source_history, "broadcast_if_small", record_lookup)
    events = [
        feed(user, time) for user in range(5) for time in ("03-09 10:00", "03-11")
    ]
    history = source_history.catch_up(actions_of([*events, late_event]), output_dir)
    assert lookups == [[], [(1,)]]
    assert rows(history.where("user_id < 2")) == [
        (0, at("03-09 10:00"), None, "ads", 2),
        (1, at("03-09 10:00"), at("03-09 10:01"), "ads", 1),
        (1, at("03-09 10:01"), at("03-11"), "organic", 1),
        (1, at("03-11"), None, "ads", 1),
    ]


def test_source_claims_are_computed_once_per_batch(
    spark, actions_of, output_dir, monkeypatch
):
    udf_calls = spark.sparkContext.accumulator(0)

    def count_call(day):
        udf_calls.add(1)
        return day

    def instrumented_claims(actions, original=source_history.source_history.claims):
        return original(actions).withColumn("day", F.udf(count_call, "date")("day"))

    monkeypatch.setattr(source_history.source_history, "claims", instrumented_claims)
    history = source_history.catch_up(
        actions_of([feed(1, "03-03"), feed(1, "03-10")]), output_dir
    )
    assert rows(history) == [(1, at("03-03"), None, "ads", 2)]
    assert udf_calls.value == 2


def test_source_history_reads_latest_revisions_in_one_scan(
    actions_of, output_dir, capsys
):
    history = source_history.catch_up(actions_of([feed(1, "03-03")]), output_dir)
    assert get_physical_plan(history, capsys).count("FileScan") == 1


def test_source_history_handles_edge_cases_across_week_boundary(
    spark, tmp_path, output_dir
):
    sources = ["ads", "organic"] * 3
    events = [
        *(
            feed(1, f"03-09 10:0{minute}", source=source)
            for minute, source in enumerate(sources)
        ),
        *[message(1, "03-09 10:01", arrived="03-10")] * 2,
        feed(1, "03-09 09:00"),
        feed(1, "03-09 11:00", source="organic", arrived="03-10"),
        feed(2, "03-10 01:01", source="organic", arrived="03-09 23:00"),
        *(feed(2, time) for time in ("03-10 01:00", "03-10 01:02", "03-10 02:00")),
        feed(3, "03-04"),
        feed(3, "02-01", source="organic", arrived="03-11"),
        *(
            feed(3, "03-04", source=source, arrived="03-18")
            for source in (None, "", "Ads")
        ),
        feed(None, "03-10"),
        feed(3, None, arrived="03-25"),
    ]
    data_dir = write_logs(tmp_path, events)
    history = source_history.catch_up(
        defaults.actions(spark, data_dir, arrivals=True), output_dir
    )
    assert_same(history, run_sql(ingestion_sql.USER_SOURCE_HISTORY, data_dir))


def test_upserts_match_null_keys_and_can_set_null(spark, output_dir):
    schema = "shard int, key string, value int"
    table = VersionedTable(spark, output_dir, schema, F.col("shard"))
    batches = [
        [(1, None, 1), (1, "a", 2), (1, "b", 3)],
        [(1, None, 10), (1, "a", None), (2, "c", 4)],
    ]
    for batch_id, batch in enumerate(batches):
        table.upsert(spark.createDataFrame(batch, schema), batch_id, ["shard", "key"])
    assert rows(table.read()) == [
        (1, "a", None),
        (1, "b", 3),
        (1, None, 10),
        (2, "c", 4),
    ]


def test_partial_backfill_preserves_other_days(actions_of, output_dir):
    dashboards.backfill_feed_metrics(
        actions_of([feed(1, "03-03"), feed(1, "03-04")]), output_dir
    )
    daily_df = dashboards.backfill_feed_metrics(
        actions_of([feed(1, "03-04")] * 3), output_dir
    )
    assert rows(daily_df, "date", "views") == [(MARCH_3, 1), (MARCH_4, 3)]


def test_restatement_updates_only_changed_metrics(spark, actions_of, output_dir):
    events = [feed(1, "02-20"), feed(2, "03-04")]
    table = dashboards.get_daily_metrics_table(spark, output_dir)
    assert dashboards.restate_metrics(
        actions_of(events), date(2025, 3, 5), output_dir
    ).isEmpty()
    february_location = table.locations()["2025-02-01"]

    events.append(feed(2, "03-03", arrived="03-05 11:00"))
    dashboards.restate_metrics(actions_of(events), date(2025, 3, 6), output_dir)
    assert rows(
        table.read().where("metric = 'new_users'"), "day", "reported", "value"
    ) == [
        (date(2025, 2, 20), 1, 1),
        (MARCH_3, 0, 1),
        (MARCH_4, 1, 0),
    ]
    assert table.locations()["2025-02-01"] == february_location


def test_invalid_rules_are_reported(spark, odd_dir, output_dir, caplog):
    with caplog.at_level(logging.WARNING):
        alerting.alert_rule_sweep(spark, odd_dir, output_dir=output_dir)
    invalid_df = spark.read.parquet(f"{output_dir}/invalid_rules")
    assert rows(invalid_df, "rule_id") == [(rule_id,) for rule_id in range(5, 11)]
    assert "6 invalid alert rules" in caplog.text


def test_all_incidents_get_status_and_invalid_ones_are_reported(
    spark, odd_dir, output_dir
):
    statuses = dict(
        rows(alerting.incident_detection(spark, odd_dir), "incident_id", "status")
    )
    invalid_statuses = {
        3: "no_duration",
        5: "no_duration",
        8: "unknown_service",
        9: "unknown_service",
    }
    assert (
        statuses == dict.fromkeys(range(11), "closed") | {6: "open"} | invalid_statuses
    )
    alerting.incident_impact(spark, odd_dir, output_dir=output_dir)
    invalid_df = spark.read.parquet(f"{output_dir}/invalid_incidents")
    assert dict(rows(invalid_df, "incident_id", "status")) == invalid_statuses


def test_tuned_settings_can_be_loaded(spark, sample_dir, output_dir):
    scores = alerting.detector_tuning(spark, sample_dir, output_dir=output_dir)
    for service, iqr_factor, history_size in rows(
        scores.where("chosen"), "service", "a", "n"
    ):
        detector = tuning.load_tuned_detector(spark, output_dir, service)
        assert (detector.iqr_factor, detector.history) == (iqr_factor, history_size)
