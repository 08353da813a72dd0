"""Warehouse setup and end-to-end pipeline runs across multiple layers."""

from dataclasses import astuple
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.operators.anomalies import anomaly_summary
from listinglake.plans import gold, maintenance, runs, validation
from listinglake.plans.recovery import run_recovery_drill
from listinglake.queries.alerts import new_alerts
from listinglake.queries.common import RUN_TIME, SETTINGS
from listinglake.scale.checkpoints import new_scratch_path
from listinglake.sources.exports import (
    import_tables,
    read_table,
    create_scratch_warehouse,
)
from listinglake.sources.topics import FolderTopic
from listinglake.warehouse import Warehouse, schemas
from listinglake.warehouse.catalogs import (
    PERSISTENT_CATALOG_MESSAGE,
    IN_MEMORY_CATALOG_MESSAGE,
    Metastore,
)
from listinglake.warehouse.views import VIEWS, View


def setup_tables_and_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a warehouse in the metastore, load the export, rerun setup, and list its objects."""
    warehouse = _import_into_metastore(spark, data_dir)
    warehouse.setup()

    def describe_relation(relation: schemas.TableSchema | View) -> DataFrame:
        df = warehouse.read_named(relation)
        return df.selectExpr(
            f"'{relation.name}' AS object_name",
            f"'{_object_type(relation)}' AS object_type",
            f"'{relation.layer}' AS layer",
            f"{len(df.columns)} AS column_count",
            "count(*) AS row_count",
        )

    return reduce(
        DataFrame.union, map(describe_relation, (*schemas.WAREHOUSE_TABLES, *VIEWS))
    )


def lasting_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register tables and views, then report their persistence and visibility to a new session.

    Names survive a process restart only in a persistent catalog; `note` gives the requirements.
    """
    catalog = _import_into_metastore(spark, data_dir).catalog
    new_session = spark.newSession()

    def describe_relation(relation: schemas.TableSchema | View) -> DataFrame:
        sql_name = catalog.sql_name(relation)
        metadata = {
            "object_name": relation.name,
            "object_type": _object_type(relation),
            "sql_name": sql_name.replace("`", ""),
            "found_by_new_session": new_session.catalog.tableExists(sql_name),
            "outlives_process": catalog.is_lasting,
            "note": (
                PERSISTENT_CATALOG_MESSAGE
                if catalog.is_lasting
                else IN_MEMORY_CATALOG_MESSAGE
            ),
        }
        columns = [F.lit(value).alias(column) for column, value in metadata.items()]
        return spark.table(sql_name).select(*columns, F.expr("count(*) AS row_count"))

    return reduce(
        DataFrame.union, map(describe_relation, (*schemas.WAREHOUSE_TABLES, *VIEWS))
    )


def validate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate keys, value ranges and referential integrity in every layer.

    Quarantines failing rows and returns the checked and failed row counts per rule.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, *schemas.WAREHOUSE_TABLES)
    results = [astuple(result) for result in validation.validate(warehouse, RUN_TIME)]
    result_schema = "rule_name string, checked_rows bigint, failed_rows bigint"
    return spark.createDataFrame(results, result_schema)


def apply_listing_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply seller edits to Silver and Gold; return each updated row with its price category."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, schemas.BRONZE, schemas.SILVER, *schemas.GOLD_TABLES
    )
    updates_df = maintenance.apply_listing_updates(warehouse, SETTINGS)
    return updates_df.join(
        warehouse.features.read().select("id", "price_category"), "id"
    )


def refresh_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Silver into the three Gold tables and return merge metrics for each."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, schemas.SILVER, *schemas.GOLD_TABLES
    )
    merge_counts = gold.refresh_gold(warehouse, SETTINGS).figures["merges"]

    def summarise_merge(schema: schemas.TableSchema) -> DataFrame:
        counts = merge_counts[schema.name]
        df = warehouse.table(schema).read()
        return df.selectExpr(
            f"'{schema.name}' AS table_name",
            f"{counts.inserted}L AS inserted",
            f"{counts.updated}L AS updated",
            f"{counts.kept}L AS kept",
            "count(*) AS rows_after",
            f"sum({'price' if schema is schemas.FEATURES else 'avg_price'}) AS price_total",
        )

    return reduce(DataFrame.union, map(summarise_merge, schemas.GOLD_TABLES))


def train_and_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and register the model, run both anomaly detectors, and summarise open alerts."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, schemas.FEATURES, *schemas.RESULT_TABLES
    )
    existing_df = warehouse.alerts.read().withColumn("is_new", F.lit(False))
    runs.run_steps(warehouse, SETTINGS, ("model", "alerts"))
    new_df = warehouse.alerts.read_appended().withColumn("is_new", F.lit(True))
    return anomaly_summary(
        existing_df.union(new_df), F.expr("count_if(is_new) AS new_count")
    )


def refresh_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Silver, Gold, the model and the alerts from stored Bronze; return the new alerts."""
    warehouse = create_scratch_warehouse(spark, data_dir, *schemas.WAREHOUSE_TABLES)
    runs.refresh_analytics(warehouse, SETTINGS)
    return new_alerts(warehouse)


def drain_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic and refresh downstream layers; return before/after row counts per table."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, schemas.TOPIC, *schemas.WAREHOUSE_TABLES
    )
    topic = FolderTopic(warehouse.table(schemas.TOPIC))
    reports = runs.load_and_refresh(warehouse, SETTINGS, topic, skip_publishing=True)
    rows_written = {
        name: count
        for report in reports.values()
        for name, count in report.written.items()
    }

    def summarise_row_counts(schema: schemas.TableSchema) -> DataFrame:
        before_df = read_table(spark, data_dir, schema).select(
            F.lit(True).alias("is_before")
        )
        return before_df.union(
            warehouse.table(schema).read().select(F.lit(False))
        ).selectExpr(
            f"'{schema.name}' AS table_name",
            "count_if(is_before) AS rows_before",
            f"{rows_written[schema.name]}L AS rows_written",
            "count_if(NOT is_before) AS rows_after",
        )

    tables = (schemas.BRONZE, schemas.SILVER, *schemas.GOLD_TABLES, schemas.ALERTS)
    return reduce(DataFrame.union, map(summarise_row_counts, tables))


def load_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, from source documents to alerts, and return the market table."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, schemas.TOPIC, *schemas.WAREHOUSE_TABLES
    )
    topic = FolderTopic(warehouse.table(schemas.TOPIC), consumed=warehouse.bronze)
    documents_df = read_table(spark, data_dir, schemas.DOCUMENTS)
    runs.load_and_refresh(warehouse, SETTINGS, topic, documents_df)
    return warehouse.market.read()


def refresh_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by injecting a failure into the Gold merges and rerunning the refresh.

    Returns the features table, which must equal that of an uninterrupted run.
    """
    warehouse = create_scratch_warehouse(
        spark, data_dir, schemas.BRONZE, schemas.SILVER, *schemas.GOLD_TABLES
    )
    run_recovery_drill(
        warehouse, SETTINGS, ("silver", "gold"), failing=schemas.GOLD_TABLES
    )
    return warehouse.features.read()


def _import_into_metastore(spark: SparkSession, data_dir: str) -> Warehouse:
    root = new_scratch_path(spark, "warehouse")
    warehouse = Warehouse(
        spark, root, Metastore(spark, root, prefix=f"listinglake_{root[-12:]}_")
    )
    warehouse.setup()
    import_tables(warehouse, data_dir)
    return warehouse


def _object_type(relation: schemas.TableSchema | View) -> str:
    return "view" if isinstance(relation, View) else "table"
