"""Read the schemaless document collection as `(doc_id, body)`, with the body as JSON text."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.functions.payload import ID_KEY, with_pushdown_barrier, parse_id
from listinglake.warehouse.schemas import DOCUMENTS

JSON_LINES = "jsonl"


def read_documents(
    spark: SparkSession,
    path: str | None = None,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Scan the whole collection with an explicit schema, using input splits instead of pagination.

    `format` is 'jsonl' for an export with one raw document per line, or any Spark source that
    supplies the two columns, such as 'parquet', 'json', or 'mongodb' with `mongodb_options`.
    """
    reader = spark.read.options(**(options or {}))
    if format == JSON_LINES:
        return _extract_doc_ids(reader.text(path).toDF("body"))
    return reader.format(format).schema(DOCUMENTS.ddl).load(path)


def mongodb_options(uri: str, database: str, collection: str) -> dict[str, str]:
    """Return MongoDB Spark connector (10.x) options for reading each document as text."""
    pipeline = [{"$project": {"doc_id": {"$toString": "$_id"}, "body": "$$ROOT"}}]
    return {
        "connection.uri": uri,
        "database": database,
        "collection": collection,
        "aggregation.pipeline": json.dumps(pipeline),
    }


def _extract_doc_ids(lines: DataFrame) -> DataFrame:
    """Extract `doc_id` from `_id` (plain or `{"$oid": ...}`), falling back to the line's MD5."""
    body = F.col("body")
    raw_id = with_pushdown_barrier(parse_id(body)[ID_KEY]).alias("stated")
    doc_id = F.coalesce(F.get_json_object("stated", "$['$oid']"), "stated", F.md5(body))
    documents = lines.filter(F.trim(body) != "").select(body, raw_id)
    return documents.select(doc_id.alias("doc_id"), body)
