"""DuckDB SQL equivalents of the queries in `runs`."""

from listinglake.queries.alerts_sql import new_alerts
from listinglake.queries.common_sql import (
    NEW_DOCUMENTS,
    RUN_TIME,
    PENDING_MESSAGES,
    apply_quality_gate,
    json_object,
    to_bronze_rows,
    new_silver_rows,
    parse_bronze,
)
from listinglake.queries.listings_sql import features, merged_features
from listinglake.queries.markets_sql import market, merged_market, merged_trends, trends


def _silver_after(bronze: str) -> str:
    return f"(FROM silver_listings UNION ALL FROM {new_silver_rows(bronze)})"


def _describe_object(name: str, layer: str, view_sql: str | None = None) -> str:
    query = view_sql or f"FROM {name}"
    return f"""
    SELECT '{name}' AS object_name, '{"view" if view_sql else "table"}' AS object_type,
           '{layer}' AS layer, (SELECT count(*) FROM (DESCRIBE {query}))::INTEGER AS column_count,
           count(*) AS row_count FROM ({query})"""


def _merge_counts(
    table: str, source: str, merged: str, merge_keys: str, price_column: str
) -> str:
    return f"""
    SELECT '{table}' AS table_name,
           (SELECT count(*) FROM {source} ANTI JOIN {table} USING ({merge_keys})) AS inserted,
           (SELECT count(*) FROM {source} SEMI JOIN {table} USING ({merge_keys})) AS updated,
           (SELECT count(*) FROM {table} ANTI JOIN {source} USING ({merge_keys})) AS kept,
           count(*) AS rows_after, sum({price_column}) AS price_total FROM {merged}"""


def _row_counts(table: str, source: str, merged: str | None = None) -> str:
    rows_after = (
        f"(SELECT count(*) FROM {merged})" if merged else "rows_before + rows_written"
    )
    return f"""
    SELECT *, {rows_after} AS rows_after
    FROM (SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
                 count(*) AS rows_written FROM {source})"""


def _rule_counts(rule_name: str, table: str, failure_condition: str) -> str:
    return f"""
    SELECT '{rule_name}' AS rule_name, count(*) AS checked_rows, count(*) FILTER (fails) AS failed_rows
    FROM (SELECT {failure_condition} AS fails FROM {table})"""


WAREHOUSE_OBJECTS = " UNION ALL ".join(
    [
        _describe_object("bronze_listings", "landing"),
        _describe_object("silver_listings", "cleaned"),
        _describe_object("gold_features", "dwh"),
        _describe_object("gold_market", "dwh"),
        _describe_object("gold_trends", "dwh"),
        _describe_object("price_predictions", "ml_results"),
        _describe_object("anomaly_alerts", "ml_results"),
        _describe_object("model_registry", "ml_results"),
        _describe_object("feature_importance", "ml_results"),
        _describe_object(
            "v_property_listings",
            "semantic",
            "SELECT * EXCLUDE (processed_at) FROM gold_features",
        ),
        _describe_object("v_market_summary", "semantic", "FROM gold_market"),
        _describe_object("v_price_trends", "semantic", "FROM gold_trends"),
        _describe_object(
            "v_active_anomalies",
            "semantic",
            "SELECT * EXCLUDE (is_resolved, resolved_at) FROM anomaly_alerts WHERE NOT is_resolved",
        ),
    ]
)

GOLD_MERGE_COUNTS = " UNION ALL ".join(
    [
        _merge_counts("gold_features", features(), merged_features(), "id", "price"),
        _merge_counts(
            "gold_market",
            market(),
            merged_market(),
            "city, district, property_type",
            "avg_price",
        ),
        _merge_counts(
            "gold_trends", trends(), merged_trends(), "city, year_month", "avg_price"
        ),
    ]
)

OPEN_ALERTS_AFTER_DETECTION = f"""
SELECT anomaly_type, severity, count(*) AS alert_count,
       count(*) FILTER (alert_id IS NULL) AS new_count, avg(anomaly_score) AS avg_score
FROM (FROM anomaly_alerts UNION ALL BY NAME FROM {new_alerts()}) WHERE NOT is_resolved GROUP BY ALL
"""

FEATURES_AFTER_REFRESH = f"""
WITH silver AS MATERIALIZED {_silver_after("bronze_listings")}
SELECT * FROM {merged_features("silver")}
"""

ALERTS_AFTER_REFRESH = f"SELECT * FROM {new_alerts(f'({FEATURES_AFTER_REFRESH})')}"

_BRONZE_AFTER_DRAIN = (
    f"(FROM bronze_listings UNION ALL FROM {to_bronze_rows(PENDING_MESSAGES)})"
)

ROW_COUNTS_AFTER_DRAIN = f"""
WITH silver AS MATERIALIZED {_silver_after(_BRONZE_AFTER_DRAIN)}
{_row_counts("bronze_listings", to_bronze_rows(PENDING_MESSAGES))}
UNION ALL {_row_counts("silver_listings", new_silver_rows(_BRONZE_AFTER_DRAIN))}
UNION ALL {_row_counts("gold_features", features("silver"), merged_features("silver"))}
UNION ALL {_row_counts("gold_market", market("silver"), merged_market("silver"))}
UNION ALL {_row_counts("gold_trends", trends("silver"), merged_trends("silver"))}
UNION ALL {_row_counts("anomaly_alerts", new_alerts(merged_features("silver")))}
"""

_BRONZE_AFTER_LOAD = f"""(
    SELECT id, raw_data FROM {_BRONZE_AFTER_DRAIN} UNION ALL FROM {NEW_DOCUMENTS}
)"""

MARKET_AFTER_FULL_LOAD = (
    f"SELECT * FROM {merged_market(_silver_after(_BRONZE_AFTER_LOAD))}"
)

_FAILURE_CONDITIONS = {
    "bronze_listings": {
        "bronze_id": "id IS NULL OR id = 'unknown'",
        "bronze_json": f"{json_object('raw_data')} IS NULL",
    },
    "silver_listings": {
        "silver_key": "count(*) OVER (PARTITION BY id) > 1",
        "silver_amounts": "least(price, area) <= 0",
        "silver_coordinates": "abs(latitude) > 90 OR abs(longitude) > 180",
        "silver_date": "posted_date > processed_at::DATE",
    },
    "gold_features": {"features_source": "id NOT IN (SELECT id FROM silver_listings)"},
    "price_predictions": {
        "predictions_model": "model_version NOT IN (SELECT model_version FROM model_registry)"
    },
    "model_registry": {
        "registry_version": "count(*) OVER (PARTITION BY model_version) > 1"
    },
    "anomaly_alerts": {
        "alerts_listing": "property_id NOT IN (SELECT id FROM gold_features)",
        "alerts_once": "count(*) OVER (PARTITION BY property_id, anomaly_type) > 1",
        "alerts_state": "is_resolved IS NULL OR is_resolved = (resolved_at IS NULL)",
    },
}

RULE_FAILURES = " UNION ALL ".join(
    _rule_counts(name, table, condition)
    for table, rules in _FAILURE_CONDITIONS.items()
    for name, condition in rules.items()
)

_FIRST_LOADS = """(
    SELECT id, raw_data, kafka_partition, kafka_offset, min(ingested_at) AS loaded_at
    FROM bronze_listings GROUP BY ALL
)"""

UPDATED_LISTINGS = f"""
WITH stored AS (
    SELECT id, max(processed_at) AS latest, min(posted_date) AS earliest, count(*) AS rows_replaced
    FROM silver_listings WHERE id <> 'unknown' GROUP BY id),
updates AS MATERIALIZED (
    SELECT id, property_type, price, area, bedrooms, bathrooms, location, city, district, latitude,
           longitude, description, earliest AS posted_date, {RUN_TIME} AS processed_at,
           data_quality_score, rows_replaced
    FROM {apply_quality_gate(parse_bronze(_FIRST_LOADS))} JOIN stored USING (id) WHERE loaded_at > latest
    QUALIFY row_number() OVER (PARTITION BY id
        ORDER BY loaded_at DESC, kafka_offset DESC, kafka_partition DESC, raw_data DESC) = 1),
silver AS MATERIALIZED (
    FROM updates UNION ALL BY NAME FROM silver_listings ANTI JOIN updates USING (id))
SELECT updates.*, price_category FROM updates JOIN {features("silver")} USING (id)
"""
