"""Tests for end-to-end pipeline runs, failure recovery, maintenance jobs and the CLI."""

from dataclasses import replace

import pytest

from listinglake import cli
from listinglake.ml.forest import ForestSettings
from listinglake.plans import maintenance, runs
from listinglake.plans.recovery import SimulatedOutage, FaultInjectingWarehouse
from listinglake.plans.settings import RunSettings
from listinglake.queries.common import SETTINGS
from listinglake.sources.exports import create_scratch_warehouse
from listinglake.sources.topics import FolderTopic
from listinglake.streaming.upserts import best_rows
from listinglake.warehouse import Warehouse, schemas
from listinglake.warehouse.table import BATCH_BYTES_SETTING
from tests.support import (
    ALL_TABLES,
    NOW,
    assert_same_table,
    make_df,
    make_listing_json,
    collect_sorted_rows,
    create_isolated_session,
)

FAST_SETTINGS = replace(SETTINGS, forest=ForestSettings(trees=2, max_depth=2))


def snapshot_tables(warehouse, tables):
    return [warehouse.table(schema).read().toArrow() for schema in tables]


def assert_same_contents(actual, expected):
    for actual_table, expected_table in zip(actual, expected, strict=True):
        assert_same_table(actual_table, expected_table)


def test_full_run_is_idempotent(spark, tiny_dir):
    warehouse = create_scratch_warehouse(spark, tiny_dir, *ALL_TABLES)
    topic = FolderTopic(warehouse.table(schemas.TOPIC), consumed=warehouse.bronze)
    documents = warehouse.table(schemas.DOCUMENTS).read()
    reports = runs.load_and_refresh(warehouse, FAST_SETTINGS, topic, documents)
    assert tuple(reports) == runs.STEPS
    assert all(
        row_count > 0
        for report in reports.values()
        for row_count in report.written.values()
    )
    snapshot = snapshot_tables(warehouse, ALL_TABLES)
    runs.load_and_refresh(warehouse, FAST_SETTINGS, topic, documents)
    assert_same_contents(snapshot_tables(warehouse, ALL_TABLES), snapshot)


def test_run_ingests_every_document_exactly_once_unless_capped(
    spark, warehouse, caplog
):
    documents = spark.range(10_500).selectExpr("string(id) AS doc_id", "'{}' AS body")
    topic = FolderTopic(warehouse.table(schemas.TOPIC))
    steps = ("publish", "bronze", "silver")
    runs.run_steps(warehouse, RunSettings(max_documents=100), steps, documents, topic)
    assert "incomplete: the cap leaves 10400 documents" in caplog.text
    caplog.clear()
    runs.run_steps(warehouse, RunSettings(), steps, documents, topic)
    assert "incomplete" not in caplog.text
    assert collect_sorted_rows(warehouse.silver.read(), "id") == collect_sorted_rows(
        documents, "doc_id"
    )


def test_run_is_logged_as_incomplete_on_drain_timeout(spark, tmp_path, caplog):
    warehouse = Warehouse(
        create_isolated_session(spark, {BATCH_BYTES_SETTING: "1"}), str(tmp_path)
    )
    topic = FolderTopic(warehouse.table(schemas.TOPIC))
    topic.publish(
        spark.range(2, numPartitions=2).selectExpr("binary('{}') AS payload"), NOW
    )
    runs.run_steps(warehouse, RunSettings(drain_seconds=0), ["bronze"], topic=topic)
    assert "incomplete: messages are still waiting" in caplog.text


def test_failed_step_aborts_run_and_restart_completes_it(spark, awkward_dir):
    steps = ("silver", "gold", "alerts")
    tables = schemas.WAREHOUSE_TABLES
    baseline, interrupted = (
        create_scratch_warehouse(spark, awkward_dir, *tables) for _ in range(2)
    )
    runs.run_steps(baseline, FAST_SETTINGS, steps)

    unchanged_tables = (schemas.FEATURES, schemas.ALERTS)
    snapshot = snapshot_tables(interrupted, unchanged_tables)
    with pytest.raises(SimulatedOutage):
        runs.run_steps(
            FaultInjectingWarehouse(interrupted, [schemas.FEATURES]),
            FAST_SETTINGS,
            steps,
        )
    assert_same_contents(snapshot_tables(interrupted, unchanged_tables), snapshot)

    restart_reports = runs.run_steps(interrupted, FAST_SETTINGS, steps)
    assert restart_reports["silver"].figures["pending"] == 0
    assert len(interrupted.silver.loads()) == 1
    assert_same_contents(
        snapshot_tables(interrupted, tables), snapshot_tables(baseline, tables)
    )


def test_anomaly_detection_runs_when_training_data_is_insufficient(spark, warehouse):
    rows = [(str(n), "A", 50.0, 9e9 if n == 0 else 1e9) for n in range(99)]
    schema = "id string, city string, area double, price double"
    warehouse.features.append(make_df(spark, schema, rows))
    reports = runs.run_steps(warehouse, FAST_SETTINGS, ("model", "alerts"))
    assert reports["model"].written == {}
    assert (
        warehouse.predictions.read().count() == warehouse.registry.read().count() == 0
    )
    assert collect_sorted_rows(warehouse.alerts.read(), "property_id") == [("0",)]


@pytest.mark.parametrize("steps", [["sliver"], ["publish"], ["bronze"]])
def test_run_rejects_unknown_steps_and_missing_inputs(warehouse, steps):
    with pytest.raises(ValueError):
        runs.run_steps(warehouse, FAST_SETTINGS, steps)


@pytest.mark.parametrize(
    "job", [maintenance.compact_bronze, maintenance.backfill_posted_dates]
)
def test_maintenance_job_writes_returned_rows_and_is_idempotent(
    spark, awkward_dir, job
):
    tables = (schemas.BRONZE, schemas.SILVER)
    target = schemas.BRONZE if job is maintenance.compact_bronze else schemas.SILVER
    warehouse = create_scratch_warehouse(spark, awkward_dir, *tables)
    assert collect_sorted_rows(job(warehouse), *target.columns) == collect_sorted_rows(
        warehouse.table(target).read()
    )
    snapshot = snapshot_tables(warehouse, tables)
    job(warehouse)
    assert_same_contents(snapshot_tables(warehouse, tables), snapshot)


def test_cli_loads_json_lines_end_to_end_into_views(spark, warehouse, tmp_path):
    lines = [
        make_listing_json({"$oid": f"id{n}"}, f"{n} tỷ", on="2025-11-03")
        for n in range(1, 5)
    ]
    source = tmp_path / "listings.jsonl"
    source.write_text("\n".join(lines))
    options = ["--documents", str(source), "--max-documents", "3", "--date-key", "on"]
    cli.main(["run", warehouse.root, *options])
    cli.main(["maintain", warehouse.root, "compact-bronze"])
    sql = "SELECT year_month, avg_price FROM v_price_trends WHERE city = :city"
    output = str(tmp_path / "result")
    cli.main(
        ["sql", warehouse.root, sql, "--param", "city=Sông Mây", "--output", output]
    )
    assert collect_sorted_rows(spark.read.parquet(output)) == [("2025-11", 2e9)]
    cli.main(["stream", warehouse.root, "best-rows"])
    assert best_rows(warehouse).count() == 3


def test_cli_runs_query_on_export(spark, tiny_dir, capsys):
    cli.main(["query", "cleaning.silver_stats", tiny_dir])
    assert "avg_quality_score" in capsys.readouterr().out
