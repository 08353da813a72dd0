"""Kafka and file-backed implementations of the topic between the document store and Bronze.

Both use the same message schema: kafka_offset, kafka_partition, payload, sent_at.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from listinglake.operators.ingest import LINEAGE_COLUMNS, with_last_offset
from listinglake.warehouse.table import Table

DEFAULT_TOPIC = "data_ingestion"

# `monotonically_increasing_id` puts the row index in these low bits and the partition ID above.
_ROW_BITS = 33


class Topic(Protocol):
    def read(self) -> DataFrame:
        """Read all retained messages as a batch."""

    def stream(self) -> DataFrame:
        """Stream all retained and future messages, from each partition's earliest offset."""

    def publish(self, messages: DataFrame, run_ts: datetime) -> int:
        """Publish each row's `payload` as an unkeyed message and return the message count."""


@dataclass
class FolderTopic:
    """A topic backed by a Parquet table, for running without a broker.

    `consumed` is a table, normally Bronze, that may contain offsets the topic no longer retains.
    New offsets start after those too, so consumers do not treat new messages as already processed.
    """

    table: Table
    consumed: Table | None = None

    def read(self) -> DataFrame:
        return self.table.read()

    def stream(self) -> DataFrame:
        return self.table.stream()

    def publish(self, messages: DataFrame, run_ts: datetime) -> int:
        """Append using Spark partition IDs as topic partitions, so payloads are written once."""
        used_offsets = self.read().select(*LINEAGE_COLUMNS)
        if self.consumed:
            used_offsets = used_offsets.union(
                self.consumed.read().select(*LINEAGE_COLUMNS)
            )
        indexed_df = messages.selectExpr(
            "payload",
            "spark_partition_id() AS kafka_partition",
            f"monotonically_increasing_id() % {2**_ROW_BITS} AS number",
        )
        offset = F.expr("nvl(last_offset + 1, 0) + number")
        records = with_last_offset(indexed_df, used_offsets).withColumn(
            "kafka_offset", offset
        )
        return self.table.append(records, run_ts)


@dataclass
class KafkaTopic:
    """A Kafka topic accessed through Spark's Kafka connector (`spark-sql-kafka-0-10`)."""

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    ca_file: str | None = None
    messages_per_batch: int = 5_000_000

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.read_options())
        return from_kafka(
            reader.option("maxOffsetsPerTrigger", self.messages_per_batch).load()
        )

    def publish(self, messages: DataFrame, run_ts: datetime) -> int:
        """Publish with at-least-once delivery. Kafka assigns partitions, offsets and timestamps."""
        metrics = Observation()
        values = messages.selectExpr("payload AS value").observe(
            metrics, F.expr("count(*) AS n")
        )
        values.write.format("kafka").options(
            **self.client_options(), topic=self.name
        ).save()
        return metrics.get["n"]

    def read_options(self) -> dict[str, str]:
        return {
            **self.client_options(),
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }

    def client_options(self) -> Mapping[str, str]:
        """Return options for SCRAM over TLS if username and password are set, else plaintext."""
        options = {"bootstrap.servers": self.servers, "security.protocol": "PLAINTEXT"}
        if self.username and self.password:
            login = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
            options |= {
                "security.protocol": "SASL_SSL",
                "sasl.mechanism": "SCRAM-SHA-256",
                "sasl.jaas.config": (
                    f"org.apache.kafka.common.security.scram.ScramLoginModule required {login};"
                ),
            }
            if self.ca_file:
                options |= {
                    "ssl.truststore.type": "PEM",
                    "ssl.truststore.location": self.ca_file,
                }
        return {f"kafka.{name}": value for name, value in options.items()}


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka connector records to the library's message schema."""
    return records.selectExpr(
        "offset AS kafka_offset",
        "partition AS kafka_partition",
        "value AS payload",
        "convert_timezone('UTC', CAST(timestamp AS timestamp_ntz)) AS sent_at",
    )


def _quote_jaas_value(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
