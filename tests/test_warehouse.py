"""Tests for table writes, column defaults, and catalog registration."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from listinglake.queries.runs import lasting_table_names
from listinglake.sources.exports import (
    import_tables,
    read_table,
    create_scratch_warehouse,
)
from listinglake.warehouse import Warehouse, views
from listinglake.warehouse.catalogs import Metastore
from listinglake.warehouse.schemas import (
    ALERTS,
    PREDICTIONS,
    SILVER,
    TRENDS,
    WAREHOUSE_TABLES,
)
from listinglake.warehouse.table import MergeCounts
from tests.support import (
    ALL_TABLES,
    EARLIER,
    NOW,
    expire_superseded,
    make_df,
    collect_sorted_rows,
)


def make_trends_df(spark, *rows):
    return make_df(
        spark, "city string, year_month string, avg_price double", list(rows)
    )


@pytest.fixture(params=["session", "metastore"])
def named_warehouse(request, spark, tmp_path):
    root = os.path.relpath(tmp_path / "ware house")
    metastore = Metastore(spark, root, prefix=f"test_{uuid.uuid4().hex}_")
    return Warehouse(spark, root, metastore if request.param == "metastore" else None)


def test_declared_schemas_match_sample_tables(spark, tiny_dir):
    for schema in ALL_TABLES:
        sample_df = spark.read.parquet(f"{tiny_dir}/{schema.name}.parquet")
        assert sample_df.dtypes == list(schema.types.items())


def test_missing_table_reads_as_empty(warehouse):
    assert warehouse.silver.read().columns == SILVER.columns
    assert (
        warehouse.silver.read().count() == warehouse.silver.read_appended().count() == 0
    )


def test_append_applies_schema_types_and_defaults(spark, warehouse):
    alert_rows = [("a", "T", 4, "x"), ("a", "U", 5, "x")]
    input_schema = (
        "property_id string, anomaly_type string, anomaly_score int, extra string"
    )
    assert warehouse.alerts.append(make_df(spark, input_schema, alert_rows), NOW) == 2
    stored_df = warehouse.alerts.read()
    assert collect_sorted_rows(
        stored_df, "anomaly_score", "detected_at", "is_resolved", "resolved_at"
    ) == [
        (4.0, NOW, False, None),
        (5.0, NOW, False, None),
    ]
    assert (
        len(
            {
                uuid.UUID(alert_id)
                for (alert_id,) in collect_sorted_rows(stored_df, "alert_id")
            }
        )
        == 2
    )


def test_append_with_load_id_is_idempotent_across_rewrite(spark, warehouse):
    table = warehouse.trends
    trends_df = make_trends_df(spark, ("A", "2025-01", 1.0))
    assert [
        table.append(trends_df, load=load_id) for load_id in ("b-1", "b-1", "b-10")
    ] == [1, 0, 1]
    assert table.replace(table.read()) == 2
    expire_superseded(table)
    assert table.append(trends_df, load="b-1") == 0
    assert table.read().count() == 2


def test_upsert_overwrites_matches_even_with_nulls_and_keeps_unmatched_rows(
    spark, warehouse
):
    table = warehouse.trends
    table.append(
        make_trends_df(spark, ("A", "2025-01", 1.0), ("A", "2025-02", 2.0)), EARLIER
    )
    source_df = make_trends_df(spark, ("A", "2025-02", None), ("a", "2025-01", 3.0))
    expected_rows = [("A", 1.0, EARLIER), ("A", None, NOW), ("a", 3.0, NOW)]
    for expected_counts in (MergeCounts(1, 1, 1), MergeCounts(0, 2, 1)):
        assert table.upsert(source_df, NOW) == expected_counts
        assert (
            collect_sorted_rows(table.read(), "city", "avg_price", "updated_at")
            == expected_rows
        )


def test_replace_version_overwrites_or_clears_only_target_version(spark, warehouse):
    table = warehouse.predictions
    initial_rows = [("a", "v1"), ("b", "v1"), ("a", "v1/0 *")]
    table.append(make_df(spark, "id string, model_version string", initial_rows))
    table.replace_version(make_df(spark, "id string", [("c",)]), "v1")
    assert collect_sorted_rows(table.read(), "id", "model_version") == [
        ("a", "v1/0 *"),
        ("c", "v1"),
    ]
    table.replace_version(make_df(spark, "id string", []), "v1/0 *")
    assert collect_sorted_rows(table.read(), "id", "model_version") == [("c", "v1")]


def test_replace_version_does_not_rewrite_files_of_other_versions(
    spark, named_warehouse
):
    named_warehouse.setup()
    table = named_warehouse.predictions
    table.append(
        make_df(spark, "id string, model_version string", [("a", "v1"), ("b", "v2")])
    )
    original_paths = dict(
        collect_sorted_rows(table.read(), "id", "_metadata.file_path")
    )
    table.replace_version(make_df(spark, "id string", [("c",)]), "v1")
    expire_superseded(table)
    assert collect_sorted_rows(named_warehouse.read_named(PREDICTIONS), "id") == [
        ("b",),
        ("c",),
    ]
    assert (
        dict(collect_sorted_rows(table.read(), "id", "_metadata.file_path"))["b"]
        == original_paths["b"]
    )


def test_non_persistent_catalog_is_reported(spark, awkward_dir, caplog):
    catalog_rows = lasting_table_names(spark, awkward_dir).collect()
    assert len(catalog_rows) == 13 and "end with this process" in caplog.text
    assert {
        (row.found_by_new_session, row.outlives_process) for row in catalog_rows
    } == {(True, False)}
    assert all(
        spark.table(row.sql_name).count() == row.row_count for row in catalog_rows[::4]
    )


@pytest.mark.parametrize("write", ["append", "replace", "upsert"])
def test_task_failure_during_write_leaves_table_unchanged(spark, warehouse, write):
    table = warehouse.trends
    table.append(make_trends_df(spark, ("A", "2025-01", 1.0)))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "string(id) AS city",
        "'x' AS year_month",
        "if(id = 99, raise_error('lost'), 1) AS avg_price",
    )
    with pytest.raises(Exception, match="lost"):
        getattr(table, write)(failing_df)
    assert collect_sorted_rows(table.read(), "city") == [("A",)]


def test_previous_snapshot_stays_readable_and_is_listed_as_superseded(spark, warehouse):
    table = warehouse.trends
    table.append(make_trends_df(spark, ("A", "2025-01", 1.0)))
    old_df = table.read()
    old_location = table.location
    table.replace(make_trends_df(spark, ("B", "2025-01", 1.0)))
    assert collect_sorted_rows(old_df, "city") == [("A",)]
    assert table.superseded() == [old_location]


def test_scratch_warehouse_does_not_modify_source_export(spark, awkward_dir):
    exported_rows = collect_sorted_rows(read_table(spark, awkward_dir, TRENDS))
    table = create_scratch_warehouse(spark, awkward_dir, TRENDS).trends
    table.append(make_trends_df(spark, ("A", "2025-01", 1.0)))
    assert table.read().count() == len(exported_rows) + 1
    table.replace(table.read().filter("city = 'A'"))
    assert table.read().count() == 1
    assert collect_sorted_rows(read_table(spark, awkward_dir, TRENDS)) == exported_rows


def test_scratch_warehouse_requires_at_least_one_exported_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        create_scratch_warehouse(spark, str(tmp_path), SILVER)
    make_trends_df(spark, ("A", "2025-01", 1.0)).write.parquet(
        str(tmp_path / "gold_trends.parquet")
    )
    scratch_warehouse = create_scratch_warehouse(spark, str(tmp_path), SILVER, TRENDS)
    assert (
        scratch_warehouse.silver.read().count(),
        scratch_warehouse.trends.read().count(),
    ) == (0, 1)


def test_views_reflect_new_writes_and_setup_preserves_rows(spark, named_warehouse):
    def collect_cities():
        return [
            row.city
            for row in named_warehouse.read_named(views.v_price_trends).collect()
        ]

    named_warehouse.setup()
    assert collect_cities() == []
    named_warehouse.trends.append(make_trends_df(spark, ("B", "2025-01", 1.0)))
    assert collect_cities() == ["B"]
    named_warehouse.trends.upsert(
        make_trends_df(spark, ("A", "2025-01", 1.0), ("C", "2025-01", 1.0))
    )
    assert collect_cities() == ["A", "B", "C"]
    named_warehouse.setup()
    assert collect_cities() == ["A", "B", "C"]


def test_query_parameters_prevent_sql_injection(spark, warehouse):
    warehouse.trends.append(make_trends_df(spark, ("A", "2025-01", 1.0)))
    warehouse.register(TRENDS)
    sql = "SELECT * FROM gold_trends WHERE city = :city"
    assert warehouse.query_tables(sql, {"city": "A"}).count() == 1
    assert warehouse.query_tables(sql, {"city": "' OR '' = '"}).count() == 0


def test_active_anomalies_view_sorts_unresolved_alerts_by_severity_label_then_newest(
    spark,
):
    alerts = [
        {
            "alert_id": alert_id,
            "severity": severity,
            "detected_at": detected_at,
            "is_resolved": is_resolved,
        }
        for alert_id, severity, detected_at, is_resolved in [
            ("high", "HIGH", NOW, False),
            ("old", "MEDIUM", EARLIER, False),
            ("low", "LOW", NOW, False),
            ("new", "MEDIUM", NOW, False),
            ("closed", "MEDIUM", NOW, True),
            ("unflagged", "MEDIUM", NOW, None),
        ]
    ]
    active_df = views.v_active_anomalies(make_df(spark, ALERTS.ddl, alerts)).select(
        F.col("alert_id")
    )
    assert [row[0] for row in active_df.collect()] == ["new", "old", "low", "high"]


def test_import_tables_is_idempotent(spark, warehouse, awkward_dir):
    import_tables(warehouse, awkward_dir)
    import_tables(warehouse, awkward_dir)
    for schema in WAREHOUSE_TABLES:
        exported_df = read_table(spark, awkward_dir, schema)
        assert collect_sorted_rows(
            warehouse.table(schema).read()
        ) == collect_sorted_rows(exported_df)
