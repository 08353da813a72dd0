"""Validate each layer's keys, value ranges and referential integrity; quarantine failing rows."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from listinglake.functions.payload import UNKNOWN_ID, is_json_object, listing_id
from listinglake.operators.anomalies import ALERT_KEY
from listinglake.plans.settings import log
from listinglake.scale.joins import lookup_join
from listinglake.scale.parallelism import run_concurrently
from listinglake.warehouse import Warehouse, schemas
from listinglake.warehouse.schemas import RUN_TIME, TableSchema

QUARANTINE = TableSchema(
    "quarantine",
    "review",
    "rule_name string, table_name string, failing_row string, checked_at timestamp_ntz",
    defaults={"checked_at": RUN_TIME},
)

# A rule is either a predicate matching invalid rows or a DataFrame of their distinct keys.
Rules = Mapping[str, Column | DataFrame]


@dataclass(frozen=True)
class RuleResult:
    rule_name: str
    checked_rows: int
    failed_rows: int


def warehouse_rules(warehouse: Warehouse) -> list[tuple[TableSchema, Rules]]:
    silver = warehouse.silver.read()
    features = warehouse.features.read()
    registry = warehouse.registry.read()
    alerts = warehouse.alerts.read()
    bronze_rules = {
        "bronze_id": listing_id(F.col("id")) == UNKNOWN_ID,
        "bronze_json": ~is_json_object(F.col("raw_data")),
    }
    silver_rules = {
        "silver_key": _duplicate_keys(silver, "id"),
        "silver_amounts": F.expr("price <= 0 OR area <= 0"),
        "silver_coordinates": F.expr("abs(latitude) > 90 OR abs(longitude) > 180"),
        "silver_date": F.expr("posted_date > date(processed_at)"),
    }
    alert_rules = {
        "alerts_listing": _orphan_keys(
            alerts, features.selectExpr("id AS property_id"), "property_id"
        ),
        "alerts_once": _duplicate_keys(alerts, *ALERT_KEY),
        "alerts_state": F.expr(
            "is_resolved IS DISTINCT FROM (resolved_at IS NOT NULL)"
        ),
    }
    unregistered_versions = _orphan_keys(
        warehouse.predictions.read(), registry, "model_version"
    )
    return [
        (schemas.BRONZE, bronze_rules),
        (schemas.SILVER, silver_rules),
        (schemas.FEATURES, {"features_source": _orphan_keys(features, silver, "id")}),
        (schemas.PREDICTIONS, {"predictions_model": unregistered_versions}),
        (
            schemas.REGISTRY,
            {"registry_version": _duplicate_keys(registry, "model_version")},
        ),
        (schemas.ALERTS, alert_rules),
    ]


def validate(warehouse: Warehouse, run_ts: datetime) -> list[RuleResult]:
    """Apply all rules, and append each failing row to `QUARANTINE` as JSON, once per failed rule.

    Each table's rules are evaluated in a single pass. The validated tables are not modified.
    """
    warehouse.create(QUARANTINE)
    checks = [
        partial(_validate_table, warehouse, *spec, run_ts)
        for spec in warehouse_rules(warehouse)
    ]
    results = [
        result
        for group in run_concurrently(warehouse.spark, *checks)
        for result in group
    ]
    for result in results:
        log.info("%s", result)
    return results


def _validate_table(
    warehouse: Warehouse, schema: TableSchema, rules: Rules, run_ts: datetime
) -> list[RuleResult]:
    df = warehouse.table(schema).read()
    for name, rule in rules.items():
        if isinstance(rule, DataFrame):
            df = lookup_join(
                df, rule.withColumn(name, F.lit(True)), rule.columns, "left"
            )
        else:
            df = df.withColumn(name, rule)
    observation = Observation()
    failure_counts = [F.count_if(name).alias(name) for name in rules]
    failed_rules = F.array_compact(
        F.array(*(F.when(F.col(name), name) for name in rules))
    )
    invalid_df = df.observe(
        observation, F.expr("count(*) AS checked"), *failure_counts
    ).select(
        F.explode(failed_rules).alias("rule_name"),
        F.lit(schema.name).alias("table_name"),
        F.to_json(F.struct(*schema.columns), {"ignoreNullFields": "false"}).alias(
            "failing_row"
        ),
    )
    warehouse.table(QUARANTINE).append(invalid_df, run_ts)
    return [
        RuleResult(name, observation.get["checked"], observation.get[name])
        for name in rules
    ]


def _duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.groupBy(*key_cols).count().filter("count > 1").drop("count")


def _orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    return (
        child_df.select(key)
        .distinct()
        .join(parent_df.select(key).distinct(), key, "left_anti")
    )
