"""Layered tables and views in the session catalog, stored as Parquet under one root.

Each layer (``staging``, ``alerts``, ``marts``) is a catalog database.  Tables
are external Parquet tables:

- a *refreshed* table is rewritten on every run into a new version folder and
  the catalog entry is re-pointed to it, so readers never see a half-written
  table and nothing is deleted in place;
- an *incremental* table gets one new load folder per run and is read
  recursively, so appends are atomic per load and a retried load rewrites
  only its own folder.

Views are stored as SQL text, so they are recomputed from their inputs on
every read.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _stamp() -> str:
    return time.strftime("%Y%m%d%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def qualified(layer: str, name: str) -> str:
        return f"`{layer}`.`{name}`"

    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _database(self, layer: str) -> None:
        """Create the layer's database with its folder under this warehouse's root."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{self.root}/{layer}.db'")

    def _point(self, layer: str, name: str, location: str, recursive: bool) -> None:
        """Let the catalog table read ``location``.  A table of the same columns is re-pointed in one step."""
        self._database(layer)
        full = self.qualified(layer, name)
        reader = self.spark.read.option("recursiveFileLookup", str(recursive).lower())
        columns = lambda df: [(f.name, f.dataType) for f in df.schema]
        if self.exists(layer, name) and columns(self.table(layer, name)) == columns(reader.parquet(location)):
            self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {full}")
            return
        # Dropping an external table removes catalog metadata only, never data.
        self.spark.sql(f"DROP TABLE IF EXISTS {full}")
        options = "OPTIONS (recursiveFileLookup 'true') " if recursive else ""
        self.spark.sql(f"CREATE TABLE {full} USING parquet {options}LOCATION '{location}'")

    def exists(self, layer: str, name: str) -> bool:
        """Whether this warehouse has published the table (the catalog entry points inside its root)."""
        if not self.spark.catalog.tableExists(f"{layer}.{name}"):
            return False
        rows = (self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, name)}")
                .filter("col_name = 'Location'").select("data_type").collect())
        if not rows:
            return False
        location = rows[0][0].removeprefix("file:").rstrip("/")
        return location.startswith(self.location(layer, name).removeprefix("file:"))

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, name))

    def replace(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the new content of a refreshed table."""
        location = f"{self.location(layer, name)}/v-{_stamp()}"
        df.write.parquet(location)
        self._point(layer, name, location, recursive=False)
        return self.table(layer, name)

    def append(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Add ``df`` as one load of an incremental table; returns the rows of that load."""
        base = self.location(layer, name)
        load = f"{base}/load-{_stamp()}"
        df.write.parquet(load)
        self._point(layer, name, base, recursive=True)
        return self.spark.read.parquet(load)

    def analyze(self, layer: str, name: str, columns: list[str]) -> None:
        """Record table and column statistics (row count, distinct values) for the planner.

        With cost-based estimates on, an aggregate grouped by these columns
        is sized from their distinct counts, so a join against it is planned
        as a broadcast only when those counts are small.
        """
        cols = ", ".join(f"`{c}`" for c in columns)
        self.spark.sql(f"ANALYZE TABLE {self.qualified(layer, name)} COMPUTE STATISTICS FOR COLUMNS {cols}")

    def view(self, layer: str, name: str, sql: str) -> DataFrame:
        self._database(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} AS {sql}")
        return self.table(layer, name)
