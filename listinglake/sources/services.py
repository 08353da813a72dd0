"""Live MongoDB and Kafka sources, configured through the Spark session.

Pass settings with `--conf` or a properties file; Spark redacts `password` settings in its logs.
"""

from pyspark.sql import DataFrame, SparkSession

from listinglake.sources.documents import mongodb_options, read_documents
from listinglake.sources.topics import DEFAULT_TOPIC, KafkaTopic

MONGODB = "spark.listinglake.mongodb"
KAFKA = "spark.listinglake.kafka"


def read_mongodb_documents(spark: SparkSession) -> DataFrame | None:
    """Read the configured `database` and `collection`, or return None if `uri` is not set."""
    uri = spark.conf.get(f"{MONGODB}.uri", None)
    if not uri:
        return None
    database = spark.conf.get(f"{MONGODB}.database")
    options = mongodb_options(uri, database, spark.conf.get(f"{MONGODB}.collection"))
    return read_documents(spark, format="mongodb", options=options)


def get_kafka_topic(spark: SparkSession) -> KafkaTopic | None:
    """Return the configured Kafka topic, or None if `servers` is not set."""
    servers = spark.conf.get(f"{KAFKA}.servers", None)
    if not servers:
        return None
    return KafkaTopic(
        spark,
        servers,
        name=spark.conf.get(f"{KAFKA}.topic", DEFAULT_TOPIC),
        username=spark.conf.get(f"{KAFKA}.username", None),
        password=spark.conf.get(f"{KAFKA}.password", None),
        ca_file=spark.conf.get(f"{KAFKA}.caFile", None),
    )
