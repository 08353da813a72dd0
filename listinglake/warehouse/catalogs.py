"""Register tables and views for SQL access, either per session or in a shared metastore."""

import logging

from pyspark.sql import SparkSession

from listinglake.warehouse.folders import AppendOnlyFolder
from listinglake.warehouse.schemas import TableSchema
from listinglake.warehouse.table import Table
from listinglake.warehouse.views import View

log = logging.getLogger(__name__)

PERSISTENT_CATALOG_MESSAGE = "The catalog keeps this name after the process ends."
IN_MEMORY_CATALOG_MESSAGE = (
    "The catalog is held in memory, so table and view names end with this process; the data stays. "
    "Set spark.sql.catalogImplementation=hive with a shared metastore to keep them."
)


class SessionCatalog:
    """Registers session-scoped temporary views with unqualified names such as `silver_listings`."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._registered: set[str] = set()

    def sql_name(self, relation: TableSchema | View) -> str:
        return relation.name

    def register_table(self, table: Table) -> None:
        table.read().createOrReplaceTempView(table.schema.name)
        self._registered.add(table.schema.name)

    def register_view(self, view: View) -> None:
        query = view.select.format(table=view.source.name)
        self._spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view.name} AS {query}")

    def refresh(self, table: Table) -> None:
        """Refresh a registered table so that it and its views reflect the latest write."""
        if table.schema.name in self._registered:
            self.register_table(table)


class Metastore:
    """Registers external tables and permanent views with names such as `cleaned.silver_listings`.

    Each layer is a namespace. Use `prefix` to isolate warehouses that share a metastore.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self._spark = spark
        self._root = AppendOnlyFolder(spark, root)
        self._prefix = prefix
        if not self.is_lasting:
            log.warning(IN_MEMORY_CATALOG_MESSAGE)

    @property
    def is_lasting(self) -> bool:
        """Whether the catalog persists after the process exits. Spark's default is in-memory."""
        return self._spark.conf.get("spark.sql.catalogImplementation") != "in-memory"

    def sql_name(self, relation: TableSchema | View) -> str:
        return f"{self._namespace(relation.layer)}.{relation.name}"

    def register_table(self, table: Table) -> None:
        if table.origin:
            raise ValueError("A copy-on-write table has no single folder to register")
        name = self.sql_name(table.schema)
        if self._spark.catalog.tableExists(name):
            self.refresh(table)
            return
        self._create_namespace(table.schema.layer)
        self._spark.sql(
            f"""CREATE TABLE {name} ({table.schema.ddl}) USING parquet
            OPTIONS (recursiveFileLookup true) LOCATION {_quote_sql_string(table.location)}"""
        )

    def register_view(self, view: View) -> None:
        self._create_namespace(view.layer)
        query = view.select.format(table=self.sql_name(view.source))
        self._spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(view)} AS {query}")

    def refresh(self, table: Table) -> None:
        """Refresh a registered table so that it and its views reflect the latest write."""
        name = self.sql_name(table.schema)
        if self._spark.catalog.tableExists(name):
            self._spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(table.location)}"
            )
            self._spark.catalog.refreshTable(name)

    def _namespace(self, layer: str) -> str:
        return f"`{self._prefix}{layer}`"

    def _create_namespace(self, layer: str) -> None:
        location = _quote_sql_string(self._root / layer)
        self._spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._namespace(layer)} LOCATION {location}"
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
