"""Semantic-layer views for reporting tools."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from listinglake.warehouse.schemas import ALERTS, FEATURES, MARKET, TRENDS, TableSchema


@dataclass(frozen=True)
class View:
    """A named SELECT over one source table, referenced in the SQL as `{table}`."""

    name: str
    source: TableSchema
    select: str
    layer: str = "semantic"

    def __call__(self, df: DataFrame) -> DataFrame:
        """Run the view's query on a DataFrame that has the source table's schema."""
        return df.sparkSession.sql(self.select, table=df)


def _columns_except(schema: TableSchema, *excluded_cols: str) -> str:
    return ", ".join(name for name in schema.columns if name not in excluded_cols)


v_property_listings = View(
    "v_property_listings",
    FEATURES,
    f"SELECT id AS property_id, {_columns_except(FEATURES, 'id', 'processed_at')} FROM {{table}}",
)

v_market_summary = View("v_market_summary", MARKET, "SELECT * FROM {table}")

v_price_trends = View(
    "v_price_trends", TRENDS, "SELECT * FROM {table} ORDER BY city, year_month"
)

# Severity sorts lexicographically, so descending order is MEDIUM, LOW, HIGH.
v_active_anomalies = View(
    "v_active_anomalies",
    ALERTS,
    f"""SELECT {_columns_except(ALERTS, "is_resolved", "resolved_at")} FROM {{table}}
    WHERE NOT is_resolved ORDER BY severity DESC, detected_at DESC""",
)

VIEWS = (v_property_listings, v_market_summary, v_price_trends, v_active_anomalies)
