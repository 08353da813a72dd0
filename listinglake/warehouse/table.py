"""A Parquet table with atomic append, overwrite and upsert.

Plain Parquet has no MERGE and cannot be overwritten while it is read, so every write goes to a
staging folder that is renamed into place:

    gold_features/
        gen-00000001/            superseded generation, no longer read
        gen-00000002/            current generation, readable by any Parquet reader
            part-*.parquet       written by `replace`
            load-<name>/         added by `append`
        _loads/                  markers for earlier generations' loads, to keep appends idempotent

Like streaming checkpoints, a table requires a single writer and atomic folder renames.
"""

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from listinglake.warehouse.folders import AppendOnlyFolder
from listinglake.warehouse.schemas import TableSchema, conform_to_table

BATCH_BYTES_SETTING = "spark.listinglake.batchBytes"
BATCH_BYTES_PER_CORE = 8 * 1024 * 1024

FIRST_GENERATION = "gen-00000000"


def batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch byte limit, which bounds how far a stream can overrun a deadline."""
    default = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default)))


@dataclass(frozen=True)
class MergeCounts:
    """Upsert key counts: source only (inserted), matched (updated) and target only (kept)."""

    inserted: int
    updated: int
    kept: int

    @property
    def written(self) -> int:
        return self.inserted + self.updated


class Table:
    """A table stored at `path`, created empty on first use if it does not exist.

    If `origin` points to existing Parquet data, the table is a copy-on-write clone: it starts
    with those rows and never modifies the original files. `on_change` runs after each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: TableSchema,
        path: str,
        origin: str | None = None,
        on_change: Callable[["Table"], None] = lambda table: None,
    ):
        self.spark = spark
        self.schema = schema
        self.origin = origin
        self.folder = AppendOnlyFolder(spark, path)
        self._on_change = on_change

    @property
    def generation(self) -> str:
        """The name of the current generation, which changes when the table is rewritten."""
        self.create()
        return self.folder.names("gen-*")[-1]

    @property
    def location(self) -> str:
        """The path of the current generation."""
        return self.folder / self.generation

    def create(self) -> None:
        """Create the table if it does not exist. Existing data is unchanged."""
        if not self.folder.names("gen-*"):
            self.folder.make(FIRST_GENERATION)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later appends and rewrites."""
        generation = self.generation
        generation_path = self.folder / generation
        if not self.origin or generation != FIRST_GENERATION:
            return self._scan(generation_path)
        if replaced_keys := self.folder.names("_replaced/*"):
            origin_df = self._scan(self.origin).filter(
                ~self._version_key().isin(replaced_keys)
            )
            return origin_df.union(self._scan(generation_path))
        return self._scan(self.origin, generation_path)

    def read_appended(self, load: str = "*") -> DataFrame:
        """Read one named load or, by default, every append whose folder has not expired."""
        pattern = f"gen-*/load-{load}"
        return (
            self._scan(self.folder / pattern)
            if self.folder.names(pattern)
            else self._scan()
        )

    def stream(self, generation: str | None = None) -> DataFrame:
        """Stream the existing and newly appended rows of a generation (default: the current one).

        A rewrite starts a new generation, which consumers must read from the beginning.
        """
        generation = generation or self.generation
        paths = [self.folder / generation]
        if self.origin and generation == FIRST_GENERATION:
            # The streaming file source only accepts a single file if its path is a glob.
            parent, _, name = self.origin.rstrip("/").rpartition("/")
            paths.append(f"{parent}/{{{name}}}")
        reader = self.spark.readStream.schema(self.schema.ddl).option(
            "recursiveFileLookup", "true"
        )
        reader = reader.option("maxBytesPerTrigger", batch_bytes(self.spark))
        return reduce(DataFrame.unionByName, [reader.parquet(path) for path in paths])

    def has_load(self, load: str) -> bool:
        """Return whether a load with this name was committed in any generation."""
        return bool(self.folder.names(f"{{{self.generation},_loads}}/load-{load}"))

    def loads(self) -> list[str]:
        """List the load folders appended since the table was last rewritten."""
        return self.folder.names(f"{self.generation}/load-*")

    def is_mostly_appended(self) -> bool:
        """Return whether appends make up at least half of the current generation's bytes."""
        generation = self.generation
        appended_bytes = sum(
            self.folder.size(f"{generation}/{name}") for name in self.loads()
        )
        return 2 * appended_bytes >= self.folder.size(generation)

    def append(
        self, df: DataFrame, run_ts: datetime | None = None, load: str | None = None
    ) -> int:
        """Append `df` and return the written row count. Repeating a named `load` is a no-op."""
        if load and self.has_load(load):
            return 0
        return self._write(
            df, run_ts, f"{self.generation}/load-{load or uuid.uuid4().hex}"
        )

    def replace(self, df: DataFrame, run_ts: datetime | None = None) -> int:
        """Overwrite the table with `df` and return the row count. `df` may read from this table."""
        for name in self.loads():
            self.folder.make(f"_loads/{name}")
        next_generation = int(self.generation.removeprefix("gen-")) + 1
        return self._write(df, run_ts, f"gen-{next_generation:08d}")

    def upsert(self, df: DataFrame, run_ts: datetime | None = None) -> MergeCounts:
        """Upsert `df` (one row per key), fully replacing matched rows and keeping the rest."""
        keys = list(self.schema.key)
        values_sql = ", ".join(
            f"`{name}`" for name in self.schema.columns if name not in keys
        )
        target = self.read().selectExpr(*keys, f"struct({values_sql}) AS stored")
        source = conform_to_table(df, self.schema, run_ts)
        joined = target.join(
            source.selectExpr(*keys, f"struct({values_sql}) AS fresh"), keys, "full"
        )
        metrics = Observation()
        merged = joined.observe(
            metrics,
            F.expr("count_if(stored IS NULL) AS inserted"),
            F.expr("count_if(stored IS NOT NULL AND fresh IS NOT NULL) AS updated"),
            F.expr("count_if(fresh IS NULL) AS kept"),
        ).selectExpr(*keys, "coalesce(fresh, stored) AS winner")
        self.replace(merged.select(*keys, "winner.*"))
        return MergeCounts(**metrics.get)

    def replace_version(
        self, df: DataFrame, version: str, run_ts: datetime | None = None
    ) -> None:
        """Overwrite the partition where `stored_by` equals `version` with `df`, even if empty.

        Other partitions are untouched. The old folders are archived once the new data is staged;
        a crash between archiving and publishing leaves the version empty until the job is rerun.
        """
        version_key = hashlib.md5(version.encode()).hexdigest()
        generation = self.generation

        def archive_old_partitions() -> None:
            self.folder.make(f"_replaced/{version_key}")
            for parent in (
                generation,
                *(f"{generation}/{name}" for name in self.loads()),
            ):
                if self.folder.names(old_path := f"{parent}/version={version_key}"):
                    self.folder.rename(
                        old_path, f"_replaced/{version_key}/{uuid.uuid4().hex}"
                    )

        source = df.withColumn(self.schema.stored_by, F.lit(version))
        self._write(
            source,
            run_ts,
            f"{generation}/load-{uuid.uuid4().hex}",
            archive_old_partitions,
        )

    def superseded(self) -> list[str]:
        """List superseded folders that a retention policy can expire once no reader uses them."""
        archived = [
            f"_replaced/{version_key}/{name}"
            for version_key in self.folder.names("_replaced/*")
            for name in self.folder.names(f"_replaced/{version_key}/*")
        ]
        return [
            self.folder / name for name in (*self.folder.names("gen-*")[:-1], *archived)
        ]

    def _version_key(self) -> Column:
        return F.md5(F.coalesce(self.schema.stored_by, F.lit("")))

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema.ddl).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*paths)

    def _write(
        self,
        df: DataFrame,
        run_ts: datetime | None,
        relative_path: str,
        on_staged: Callable[[], None] = lambda: None,
    ) -> int:
        metrics = Observation()
        df = conform_to_table(df, self.schema, run_ts).observe(
            metrics, F.expr("count(*) AS n")
        )
        writer = df.write
        if self.schema.stored_by:
            writer = df.withColumn("version", self._version_key()).write.partitionBy(
                "version"
            )

        def write_to_staging(path: str) -> None:
            writer.parquet(path)
            on_staged()

        self.folder.publish(relative_path, write_to_staging)
        self._on_change(self)
        return metrics.get["n"]
