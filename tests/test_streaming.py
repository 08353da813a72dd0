"""Tests that streaming jobs process records exactly once across stops, crashes and restarts."""

import itertools
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from listinglake.ml.forest import ForestSettings
from listinglake.operators.ingest import LINEAGE_COLUMNS
from listinglake.operators.market import market_analytics
from listinglake.operators.trends import price_trends
from listinglake.plans.maintenance import backfill_posted_dates, compact_bronze
from listinglake.plans.modelling import save_full_model
from listinglake.plans.streams import run_stream
from listinglake.queries import ingestion_sql, markets_sql, streams, streams_sql
from listinglake.queries.common import SETTINGS
from listinglake.sources.exports import replay_as_stream, create_scratch_warehouse
from listinglake.sources.topics import FolderTopic
from listinglake.streaming import landing, scoring, upserts
from listinglake.streaming.runner import StreamLimits, run_available_batches
from listinglake.warehouse import Warehouse
from listinglake.warehouse.schemas import (
    ALERTS,
    BRONZE,
    FEATURES,
    MARKET,
    SILVER,
    TOPIC,
    TRENDS,
)
from listinglake.warehouse.table import BATCH_BYTES_SETTING
from tests.support import (
    EARLIER,
    NOW,
    assert_matches_sql,
    assert_same_table,
    expire_superseded,
    make_df,
    make_listing_json,
    collect_sorted_rows,
    run_sql,
    create_isolated_session,
    make_silver_row,
)


def run_with_crash_and_restart(warehouse, run_job, fatal_write=2):
    """Crash the job right after write number `fatal_write` commits, then restart it twice."""
    write_counter = itertools.count(1)

    def after_write(table):
        if next(write_counter) == fatal_write:
            raise OSError("made-up crash")

    warehouse.catalog.refresh = after_write
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_job()
    assert run_job().caught_up
    assert run_job().batches == 0


def publish_messages(spark, topic, *payloads):
    topic.publish(
        make_df(spark, "payload binary", [(payload.encode(),) for payload in payloads]),
        NOW,
    )


def test_bronze_load_recovers_from_crash(spark, awkward_dir):
    warehouse = create_scratch_warehouse(spark, awkward_dir, BRONZE)
    messages = replay_as_stream(spark, awkward_dir, TOPIC)
    run_with_crash_and_restart(
        warehouse, lambda: landing.load_bronze(messages, warehouse, NOW)
    )
    appended_df = warehouse.bronze.read_appended()
    assert_matches_sql(
        appended_df, ingestion_sql.BRONZE_FROM_PENDING_MESSAGES, awkward_dir
    )


def test_load_recovers_from_crash_between_bronze_and_silver_writes(spark, awkward_dir):
    warehouse = create_scratch_warehouse(spark, awkward_dir, SILVER)
    messages = replay_as_stream(spark, awkward_dir, TOPIC)
    run_with_crash_and_restart(
        warehouse,
        lambda: landing.load_bronze_and_silver(messages, warehouse, NOW),
        fatal_write=3,
    )
    assert_matches_sql(
        warehouse.bronze.read(), ingestion_sql.BRONZE_FROM_ALL_MESSAGES, awkward_dir
    )
    assert_matches_sql(
        warehouse.silver.read_appended(), streams_sql.CLEANED_MESSAGES, awkward_dir
    )


KEYED_STREAMS = {
    "hours": (
        TOPIC,
        landing.monitor_ingest,
        (),
        landing.INGEST_HOURS,
        streams_sql.HOURLY_VOLUME,
    ),
    "trends": (
        SILVER,
        upserts.keep_trends_current,
        (NOW,),
        TRENDS,
        markets_sql.MONTHLY_TRENDS,
    ),
    "market": (
        SILVER,
        upserts.keep_market_current,
        (NOW,),
        MARKET,
        markets_sql.MARKET_METRICS,
    ),
    "best rows": (
        SILVER,
        upserts.keep_best_rows_current,
        (),
        upserts.BEST_LISTINGS,
        streams_sql.BEST_ROWS_WITH_COUNTS,
    ),
}


@pytest.mark.parametrize("name", KEYED_STREAMS)
def test_retried_batch_does_not_double_count_rows(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(upserts, "LOADS_BEFORE_COMPACTION", 2)
    source, job, args, target, sql = KEYED_STREAMS[name]
    warehouse = create_scratch_warehouse(spark, awkward_dir)
    stream_df = replay_as_stream(spark, awkward_dir, source)
    run_with_crash_and_restart(warehouse, lambda: job(stream_df, warehouse, *args))
    result_df = (
        upserts.best_rows(warehouse)
        if name == "best rows"
        else warehouse.table(target).read()
    )
    assert_matches_sql(result_df.drop("updated_at"), sql, awkward_dir)


def test_each_time_limited_run_makes_progress(spark, awkward_dir):
    warehouse = create_scratch_warehouse(spark, awkward_dir)
    messages = replay_as_stream(spark, awkward_dir, TOPIC)
    reports = [
        landing.load_bronze(messages, warehouse, NOW, StreamLimits(seconds=0))
        for _ in range(4)
    ]
    outcomes = [(report.batches, report.caught_up) for report in reports]
    assert outcomes == [(1, False), (1, False), (1, True), (0, True)]
    assert_matches_sql(
        warehouse.bronze.read(), ingestion_sql.BRONZE_FROM_ALL_MESSAGES, awkward_dir
    )
    rejected_count = run_sql(ingestion_sql.REJECTED_MESSAGES, awkward_dir).num_rows
    assert sum(report.counts["dropped"] for report in reports) == rejected_count


def test_rewind_replays_all_messages_and_later_runs_resume_incrementally(
    spark, warehouse
):
    topic = FolderTopic(warehouse.table(TOPIC))

    def load(**options):
        return landing.load_bronze(topic.stream(), warehouse, NOW, **options).counts[
            "loaded"
        ]

    publish_messages(spark, topic, make_listing_json("a"), make_listing_json("b"))
    assert load() == 2
    publish_messages(spark, topic, make_listing_json("c"))
    assert [load(rewind=True), load(), load(rewind=True)] == [3, 0, 3]
    assert collect_sorted_rows(compact_bronze(warehouse), "id", "copies") == [
        ("a", 3),
        ("b", 3),
        ("c", 2),
    ]
    publish_messages(spark, topic, make_listing_json("d"))
    assert load() == 1
    assert collect_sorted_rows(warehouse.bronze.read(), "id") == [
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]


def test_single_query_processes_small_batches_and_stops_near_deadline(
    spark, sample_dir, tmp_path
):
    messages = replay_as_stream(
        create_isolated_session(spark, {BATCH_BYTES_SETTING: "12000"}),
        sample_dir,
        TOPIC,
    )
    seen, run_ids, start_times = [], set(), []

    def write_slowly(batch_df, load_id):
        start_times.append(time.monotonic())
        run_ids.update(query.runId for query in messages.sparkSession.streams.active)
        seen.extend(collect_sorted_rows(batch_df, *LINEAGE_COLUMNS))
        time.sleep(0.3)

    first = run_available_batches(
        messages, str(tmp_path), write_slowly, StreamLimits(seconds=2)
    )
    assert (
        not first.caught_up
        and len(run_ids) == 1
        and start_times[-1] - start_times[0] < 2
    )
    second = run_available_batches(messages, str(tmp_path), write_slowly)
    assert second.caught_up and first.batches + second.batches >= 10
    assert (
        len(seen)
        == len(set(seen))
        == run_sql("FROM topic_messages", sample_dir).num_rows
    )


def test_alternating_bronze_loaders_load_each_message_once(spark, warehouse):
    topic = FolderTopic(warehouse.table(TOPIC))
    loaders = itertools.cycle([landing.load_bronze, landing.load_bronze_and_silver])
    for listing_id, load in zip("abc", loaders):
        publish_messages(spark, topic, make_listing_json(listing_id))
        load(topic.stream(), warehouse, NOW)
    assert collect_sorted_rows(warehouse.bronze.read(), "id") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def add_to_silver(warehouse, *rows):
    warehouse.silver.append(make_df(warehouse.spark, SILVER.ddl, list(rows)))


def test_streamed_gold_matches_batch_refresh_after_silver_rewrite(spark, warehouse):
    def assert_streams_catch_up():
        expire_superseded(warehouse.silver)
        for name, batch_transform in {
            "market": market_analytics,
            "trends": price_trends,
        }.items():
            assert run_stream(name, warehouse, SETTINGS).caught_up
            streamed_df = getattr(warehouse, name).read().drop("updated_at")
            assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
                batch_transform(warehouse.silver.read())
            )

    bronze_rows = [
        (listing_id, make_listing_json(listing_id, posted_date="2026-01-01"))
        for listing_id in "abc"
    ]
    warehouse.bronze.append(make_df(spark, "id string, raw_data string", bronze_rows))
    add_to_silver(
        warehouse,
        *(make_silver_row(listing_id, 2e9, city=listing_id) for listing_id in "aabc")
    )
    assert_streams_catch_up()
    backfill_posted_dates(warehouse)
    assert_streams_catch_up()
    add_to_silver(
        warehouse, make_silver_row("d", 5e9, city="a", posted_date=NOW.date())
    )
    assert_streams_catch_up()
    warehouse.silver.replace(warehouse.silver.read().filter("city != 'b'"))
    assert_streams_catch_up()
    assert collect_sorted_rows(warehouse.trends.read(), "city", "listing_count") == [
        ("a", 3),
        ("c", 1),
    ]


def test_gold_upsert_skips_partial_aggregates_and_preserves_existing_groups(
    spark, tmp_path
):
    def run_and_collect_metrics(settings):
        run_stream("market", warehouse, settings)
        return collect_sorted_rows(
            warehouse.market.read(), "city", "total_listings", "updated_at"
        )

    warehouse = Warehouse(
        create_isolated_session(spark, {BATCH_BYTES_SETTING: "1"}), str(tmp_path)
    )
    group_keys = {"district": "1", "property_type": "Nhà"}
    existing_rows = [
        group_keys | {"city": city, "total_listings": 9, "updated_at": EARLIER}
        for city in "AZ"
    ]
    warehouse.market.append(make_df(spark, MARKET.ddl, existing_rows))
    for city in "AA":
        add_to_silver(warehouse, make_silver_row("a", city=city, **group_keys))
    assert run_and_collect_metrics(replace(SETTINGS, drain_seconds=0)) == [
        (c, 9, EARLIER) for c in "AZ"
    ]
    assert run_and_collect_metrics(SETTINGS) == [("A", 2, NOW), ("Z", 9, EARLIER)]
    add_to_silver(warehouse, make_silver_row("b", city="B", **group_keys))
    later = replace(SETTINGS, run_ts=NOW.replace(day=2))
    assert run_and_collect_metrics(later) == [
        ("A", 2, NOW),
        ("B", 1, later.run_ts),
        ("Z", 9, EARLIER),
    ]


def test_small_batches_do_not_rewrite_large_best_rows_table(warehouse, monkeypatch):
    def upsert_and_list_files(*rows):
        add_to_silver(warehouse, *rows)
        run_stream("best-rows", warehouse, SETTINGS)
        return set(warehouse.table(upserts.BEST_LISTINGS).read().inputFiles())

    monkeypatch.setattr(upserts, "LOADS_BEFORE_COMPACTION", 1)
    base_files = upsert_and_list_files(
        *(make_silver_row(str(n), float(n + 10)) for n in range(5000))
    )
    assert (
        base_files
        < upsert_and_list_files(make_silver_row("7", 1.0))
        < upsert_and_list_files(make_silver_row("7", 2.0))
    )
    best_df = upserts.best_rows(warehouse)
    assert best_df.count() == 5000
    assert collect_sorted_rows(best_df.filter("id = '7'"), "price", "rows_seen") == [
        (1, 3)
    ]
    warehouse.silver.replace(warehouse.silver.read().filter("price = 2"))
    upsert_and_list_files(make_silver_row("8", 3.0))
    assert collect_sorted_rows(upserts.best_rows(warehouse), "price", "rows_seen") == [
        (2, 1),
        (3, 1),
    ]


def assert_one_alert_per_listing_and_type(alerts_df, data_dir):
    candidates = run_sql(streams_sql.ALERTING_MESSAGES, data_dir)
    keys = {(row["property_id"], row["anomaly_type"]) for row in candidates.to_pylist()}
    assert keys and collect_sorted_rows(
        alerts_df, "property_id", "anomaly_type"
    ) == sorted(keys, key=repr)
    actual = alerts_df.toArrow()
    assert_same_table(
        actual,
        candidates.join(
            actual, ["anomaly_type", *LINEAGE_COLUMNS], join_type="left semi"
        ),
    )


def test_streamed_alerts_come_from_qualifying_messages(large_spark, sample_dir):
    alerts_df = streams.stream_price_alerts(large_spark, sample_dir)
    assert_one_alert_per_listing_and_type(alerts_df, sample_dir)


def test_crash_before_alert_log_write_loses_no_alerts(spark, awkward_dir):
    warehouse = create_scratch_warehouse(spark, awkward_dir, FEATURES, ALERTS)
    messages = replay_as_stream(spark, awkward_dir, TOPIC)
    run_with_crash_and_restart(
        warehouse,
        lambda: scoring.alert_on_arrival(messages, warehouse, NOW),
        fatal_write=1,
    )
    alerts_df = warehouse.table(scoring.STREAMED_ALERTS).read()
    assert_one_alert_per_listing_and_type(alerts_df.drop("description"), awkward_dir)
    shared_cols = alerts_df.drop(*LINEAGE_COLUMNS).columns
    assert collect_sorted_rows(
        warehouse.alerts.read_appended(), *shared_cols
    ) == collect_sorted_rows(alerts_df, *shared_cols)


def test_restart_does_not_duplicate_predictions(spark, planted_dir, tmp_path):
    warehouse = create_scratch_warehouse(spark, planted_dir, FEATURES)
    model_path = str(tmp_path / "model")
    settings = replace(SETTINGS, forest=ForestSettings(trees=2, max_depth=2))
    assert save_full_model(warehouse.features.read(), model_path, settings)
    messages = replay_as_stream(spark, planted_dir, TOPIC)
    run_with_crash_and_restart(
        warehouse, lambda: scoring.estimate_on_arrival(messages, warehouse, model_path)
    )
    scored_df = warehouse.table(scoring.PRICE_ESTIMATES).read().drop("estimated_price")
    assert_matches_sql(scored_df, streams_sql.MESSAGES_TO_SCORE, planted_dir)
