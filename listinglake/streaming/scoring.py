"""Streaming jobs that score listings from the topic: outlier alerts and price estimates."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listinglake.functions.measures import price_per_sqm
from listinglake.ml.features import with_rooms_total
from listinglake.ml.forest import PriceModel
from listinglake.operators import anomalies
from listinglake.operators.gold import apply_quality_gate
from listinglake.operators.ingest import LINEAGE_COLUMNS
from listinglake.operators.silver import clean_messages
from listinglake.scale.joins import Lookup
from listinglake.streaming.runner import (
    UNLIMITED,
    StreamRunResult,
    StreamLimits,
    run_available_batches,
)
from listinglake.warehouse import Warehouse
from listinglake.warehouse.schemas import TableSchema

STREAMED_ALERTS = TableSchema(
    "streamed_alerts",
    "ml_results",
    """property_id string, anomaly_type string, kafka_partition int, kafka_offset bigint,
    anomaly_score double, expected_value double, actual_value double, severity string,
    description string""",
    anomalies.ALERT_KEY,
)

PRICE_ESTIMATES = TableSchema(
    "price_estimates",
    "ml_results",
    """kafka_partition int, kafka_offset bigint, id string, city string, area double,
    price double, estimated_price double""",
    LINEAGE_COLUMNS,
)


def alert_on_arrival(
    messages: DataFrame,
    warehouse: Warehouse,
    run_ts: datetime,
    limits: StreamLimits = UNLIMITED,
) -> StreamRunResult:
    """Detect outliers against stored city baselines, with at most one alert per listing and type.

    Each batch's alerts are written to `STREAMED_ALERTS` first, with their message lineage. The
    alert log is appended from there, so the two stay consistent if the job fails between writes.
    """
    listings = apply_quality_gate(clean_messages(messages)).withColumn(
        "price_per_sqm", price_per_sqm(F.col("price"), F.col("area"))
    )
    baselines = anomalies.baseline_lookup(warehouse.features.read())
    streamed_alerts = warehouse.table(STREAMED_ALERTS)
    alert_log = warehouse.alerts
    row_num = F.row_number().over(
        Window.partitionBy(*anomalies.ALERT_KEY).orderBy(*LINEAGE_COLUMNS)
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> dict[str, int]:
        outliers = anomalies.build_outlier_alerts(
            anomalies.attach_city_baseline(batch_df, baselines), keep=LINEAGE_COLUMNS
        )
        deduped = Lookup(
            outliers.withColumn("n", row_num).filter("n = 1"), anomalies.ALERT_KEY
        )
        # Filter the alert log map-side, so only alerts for this batch's listings are shuffled.
        existing_df = deduped.attach(alert_log.read(), "left_semi")
        streamed_alerts.append(
            anomalies.suppress_known_alerts(deduped.rows, existing_df), load=load_id
        )
        return {
            "alerts": alert_log.append(
                streamed_alerts.read_appended(load_id), run_ts, load_id
            )
        }

    stream_df = listings.select(
        "id", *LINEAGE_COLUMNS, "city", "price", "price_per_sqm"
    )
    return run_available_batches(
        stream_df, warehouse.stream_folder(STREAMED_ALERTS.name), write_batch, limits
    )


def estimate_on_arrival(
    messages: DataFrame,
    warehouse: Warehouse,
    model_path: str,
    limits: StreamLimits = UNLIMITED,
) -> StreamRunResult:
    """Append an estimate to `PRICE_ESTIMATES` for each incoming listing with a positive area.

    The saved model is loaded and sent to the executors once per run, not once per batch.
    """
    listings = with_rooms_total(clean_messages(messages).filter("area > 0"))
    # A batch may come from a single file or partition, and scoring costs far more than a shuffle.
    listings = listings.repartition(warehouse.spark.sparkContext.defaultParallelism)
    model = PriceModel.load(warehouse.spark, model_path)
    table = warehouse.table(PRICE_ESTIMATES)

    def write_batch(batch_df: DataFrame, load_id: str) -> dict[str, int]:
        return {"estimates": table.append(batch_df, load=load_id)}

    estimates = model.predict_prices(listings, "estimated_price").select(
        *PRICE_ESTIMATES.columns
    )
    return run_available_batches(
        estimates, warehouse.stream_folder(PRICE_ESTIMATES.name), write_batch, limits
    )
