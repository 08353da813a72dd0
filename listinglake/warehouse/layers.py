"""Entry point to the warehouse: nine tables in four layers, and four views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from listinglake.warehouse import schemas
from listinglake.warehouse.catalogs import Metastore, SessionCatalog
from listinglake.warehouse.schemas import WAREHOUSE_TABLES, TableSchema
from listinglake.warehouse.table import Table
from listinglake.warehouse.views import VIEWS, View


class Warehouse:
    """All tables and streaming checkpoints under one root directory.

    `origins` maps table names to existing Parquet data that seeds those tables (copy-on-write).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog: SessionCatalog | Metastore | None = None,
        origins: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog = catalog or SessionCatalog(spark)
        self.origins = origins or {}

    @property
    def bronze(self) -> Table:
        return self.table(schemas.BRONZE)

    @property
    def silver(self) -> Table:
        return self.table(schemas.SILVER)

    @property
    def features(self) -> Table:
        return self.table(schemas.FEATURES)

    @property
    def market(self) -> Table:
        return self.table(schemas.MARKET)

    @property
    def trends(self) -> Table:
        return self.table(schemas.TRENDS)

    @property
    def predictions(self) -> Table:
        return self.table(schemas.PREDICTIONS)

    @property
    def alerts(self) -> Table:
        return self.table(schemas.ALERTS)

    @property
    def registry(self) -> Table:
        return self.table(schemas.REGISTRY)

    @property
    def importance(self) -> Table:
        return self.table(schemas.IMPORTANCE)

    def table(self, schema: TableSchema) -> Table:
        """Return the table for `schema`. It is created lazily on first read or write."""
        path = f"{self.root}/{schema.layer}/{schema.name}"
        return Table(
            self.spark,
            schema,
            path,
            self.origins.get(schema.name),
            self.catalog.refresh,
        )

    def stream_folder(self, name: str) -> str:
        """Return the directory that holds the named stream's checkpoint and state."""
        return f"{self.root}/streams/{name}"

    def setup(self) -> None:
        """Create missing tables, replace the views, and verify that all exist in the catalog."""
        self.create(*WAREHOUSE_TABLES)
        self.register(*WAREHOUSE_TABLES)
        names = [
            self.catalog.sql_name(relation) for relation in (*WAREHOUSE_TABLES, *VIEWS)
        ]
        if missing := [
            name for name in names if not self.spark.catalog.tableExists(name)
        ]:
            raise RuntimeError(f"Setup did not create {', '.join(missing)}")

    def create(self, *tables: TableSchema) -> None:
        """Create the given tables if they do not exist."""
        for schema in tables:
            self.table(schema).create()

    def register(self, *tables: TableSchema) -> None:
        """Register the given tables and their dependent views in the catalog."""
        for schema in tables:
            self.catalog.register_table(self.table(schema))
        for view in VIEWS:
            if view.source in tables:
                self.catalog.register_view(view)

    def read_named(self, relation: TableSchema | View) -> DataFrame:
        """Read a registered table or view through the catalog."""
        return self.spark.table(self.catalog.sql_name(relation))

    def query_tables(
        self, sql: str, args: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run SQL against registered tables and views, binding `:name` parameters from `args`."""
        return self.spark.sql(sql, args=dict(args or {}))
