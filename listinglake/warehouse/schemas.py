"""Explicit schemas for all tables. The library never relies on schema inference."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from listinglake.functions.dates import timestamp_sql

RUN_TIME = "{run_time}"


@dataclass(frozen=True)
class TableSchema:
    """A table's column DDL, key columns, and SQL defaults for columns that a writer omits.

    `stored_by` optionally names a string column whose values partition the table on disk.
    """

    name: str
    layer: str
    ddl: str
    key: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    stored_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


def conform_to_table(
    df: DataFrame, schema: TableSchema, run_ts: datetime | None = None
) -> DataFrame:
    """Select and cast `df` to the table schema, filling missing columns with defaults or null.

    Audit columns default to `run_ts`, or to the current timestamp if it is not given.
    """
    run_ts_sql = timestamp_sql(run_ts) if run_ts else "localtimestamp()"
    defaults = {
        name: sql.replace(RUN_TIME, run_ts_sql) for name, sql in schema.defaults.items()
    }
    column_exprs = defaults | {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS `{name}`"
            for name, data_type in schema.types.items()
        )
    )


def _deterministic_uuid_sql(*key_cols: str) -> str:
    """Build SQL that derives a UUID from a natural key and run time, so retries are idempotent."""
    digest = f"md5(concat_ws('|', {', '.join(key_cols)}, CAST({RUN_TIME} AS string)))"
    return (
        f"regexp_replace({digest}, '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})', '$1-$2-$3-$4-')"
    )


DOCUMENTS = TableSchema(
    "listing_documents", "source", "doc_id string, body string", ("doc_id",)
)

TOPIC = TableSchema(
    "topic_messages",
    "source",
    "kafka_offset bigint, kafka_partition int, payload binary, sent_at timestamp_ntz",
    ("kafka_partition", "kafka_offset"),
    {"sent_at": RUN_TIME},
)

BRONZE = TableSchema(
    "bronze_listings",
    "landing",
    """id string, raw_data string, ingested_at timestamp_ntz, source string,
    kafka_partition int, kafka_offset bigint""",
    defaults={"ingested_at": RUN_TIME, "source": "'mongodb'"},
)

SILVER = TableSchema(
    "silver_listings",
    "cleaned",
    """id string, property_type string, price double, area double, bedrooms int, bathrooms int,
    location string, city string, district string, latitude double, longitude double,
    description string, posted_date date, processed_at timestamp_ntz,
    data_quality_score double""",
    defaults={"processed_at": RUN_TIME},
)

AGENCY = TableSchema(
    "agency_listings", "source", f"row_key bigint, {SILVER.ddl}", ("row_key",)
)

FEATURES = TableSchema(
    "gold_features",
    "dwh",
    """id string, price double, price_per_sqm double, area double, bedrooms int, bathrooms int,
    rooms_total int, city string, district string, latitude double, longitude double,
    is_high_value boolean, price_category string, area_category string,
    processed_at timestamp_ntz""",
    ("id",),
    {"processed_at": RUN_TIME},
)

MARKET = TableSchema(
    "gold_market",
    "dwh",
    """city string, district string, property_type string, avg_price double,
    median_price double, min_price double, max_price double, avg_price_per_sqm double,
    total_listings bigint, avg_area double, avg_bedrooms double, updated_at timestamp_ntz""",
    ("city", "district", "property_type"),
    {"updated_at": RUN_TIME},
)

TRENDS = TableSchema(
    "gold_trends",
    "dwh",
    """city string, year_month string, avg_price double, avg_price_per_sqm double,
    listing_count bigint, updated_at timestamp_ntz""",
    ("city", "year_month"),
    {"updated_at": RUN_TIME},
)

PREDICTIONS = TableSchema(
    "price_predictions",
    "ml_results",
    """id string, predicted_price double, actual_price double, prediction_error double,
    prediction_error_pct double, model_version string, model_type string, features_used string,
    predicted_at timestamp_ntz""",
    ("id", "model_version"),
    {"predicted_at": RUN_TIME},
    stored_by="model_version",
)

ALERTS = TableSchema(
    "anomaly_alerts",
    "ml_results",
    """alert_id string, property_id string, anomaly_type string, anomaly_score double,
    expected_value double, actual_value double, description string, severity string,
    detected_at timestamp_ntz, is_resolved boolean, resolved_at timestamp_ntz""",
    ("alert_id",),
    {
        "alert_id": _deterministic_uuid_sql("property_id", "anomaly_type"),
        "detected_at": RUN_TIME,
        "is_resolved": "false",
    },
)

REGISTRY = TableSchema(
    "model_registry",
    "ml_results",
    """model_id string, model_name string, model_version string, model_type string,
    training_date timestamp_ntz, metrics string, parameters string, is_active boolean,
    created_at timestamp_ntz, updated_at timestamp_ntz""",
    ("model_id",),
    {
        "model_id": _deterministic_uuid_sql("model_version"),
        "training_date": RUN_TIME,
        "is_active": "true",
        "created_at": RUN_TIME,
        "updated_at": RUN_TIME,
    },
)

IMPORTANCE = TableSchema(
    "feature_importance",
    "ml_results",
    """model_version string, model_type string, feature_name string, importance_score double,
    rank int, created_at timestamp_ntz""",
    ("model_version", "feature_name"),
    {"created_at": RUN_TIME},
    stored_by="model_version",
)

GOLD_TABLES = (FEATURES, MARKET, TRENDS)
RESULT_TABLES = (PREDICTIONS, ALERTS, REGISTRY, IMPORTANCE)
WAREHOUSE_TABLES = (BRONZE, SILVER, *GOLD_TABLES, *RESULT_TABLES)
