"""Read-only access to an export: a directory with one `<table name>.parquet` per table."""

import math
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from listinglake.scale.checkpoints import new_scratch_path
from listinglake.scale.parallelism import run_concurrently
from listinglake.sources.documents import read_documents
from listinglake.warehouse import Warehouse
from listinglake.warehouse.folders import AppendOnlyFolder
from listinglake.warehouse.schemas import DOCUMENTS, WAREHOUSE_TABLES, TableSchema
from listinglake.warehouse.table import batch_bytes

MIN_REPLAY_BATCHES = 3


def table_path(data_dir: str, schema: TableSchema) -> str:
    return f"{data_dir.rstrip('/')}/{schema.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, schema: TableSchema) -> DataFrame:
    """Read an exported table with its declared schema."""
    if schema is DOCUMENTS:
        return read_documents(spark, table_path(data_dir, schema))
    return spark.read.schema(schema.ddl).parquet(table_path(data_dir, schema))


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *schemas: TableSchema
) -> Warehouse:
    """Create a warehouse in shared scratch storage, seeding the given tables from the export.

    All other tables, and any missing from the export, start empty. Seeded tables are
    copy-on-write, so no data is copied until a job writes.
    """
    exported = AppendOnlyFolder(spark, data_dir).names("*.parquet")
    if not exported:
        raise FileNotFoundError(f"No exported tables in {data_dir}")
    origins = {
        s.name: table_path(data_dir, s)
        for s in schemas
        if f"{s.name}.parquet" in exported
    }
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), origins=origins)


def import_tables(warehouse: Warehouse, data_dir: str) -> None:
    """Append the export's nine warehouse tables, including duplicates. Re-importing is a no-op."""
    spark = warehouse.spark
    load_id = f"import-{uuid.uuid5(uuid.NAMESPACE_URL, data_dir)}"

    def import_table(schema: TableSchema) -> None:
        warehouse.table(schema).append(
            read_table(spark, data_dir, schema), load=load_id
        )

    run_concurrently(
        spark, *(partial(import_table, schema) for schema in WAREHOUSE_TABLES)
    )


def replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    schema: TableSchema,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Replay an exported table as a stream, in several micro-batches of at most `batch_bytes`.

    The file source reads whole files, so files larger than a batch are split first.
    """
    df = read_table(spark, data_dir, schema).select(*columns)
    folder = AppendOnlyFolder(spark, table_path(data_dir, schema))
    max_bytes = batch_bytes(spark)
    num_batches = max(MIN_REPLAY_BATCHES, math.ceil(folder.size() / max_bytes))
    if len(df.inputFiles()) < num_batches:
        folder = AppendOnlyFolder(spark, new_scratch_path(spark, "replay"))
        rows_per_file = math.ceil(df.count() / num_batches)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder.path)
    max_bytes = min(max_bytes, math.ceil(folder.size() / MIN_REPLAY_BATCHES))
    reader = spark.readStream.schema(df.schema)
    return reader.option("maxBytesPerTrigger", max_bytes).parquet(folder.path)
