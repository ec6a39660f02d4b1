"""Stored tables of the warehouse: reset, replace, append and read.

Tables live as Parquet folders under one root and are registered in the
session catalog under a database.  Every write goes to a fresh versioned
folder; only after the write job commits is the table pointed at it, so a
failed or stopped run never leaves a half-written table current, and a
rerun replaces a table rather than adding to it.  Superseded versions stay
in place, for readers still using them, until ``remove_superseded`` is called.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart import schemas

# Every table the warehouse manages, in creation order (the fact last).
TABLE_SCHEMAS: dict[str, StructType] = {
    "stg_events": schemas.STG_EVENTS,
    "stg_songs": schemas.STG_SONGS,
    "stg_users": schemas.STG_USERS,
    "stg_artists": schemas.STG_ARTISTS,
    "users": schemas.USERS,
    "songs": schemas.SONGS,
    "artists": schemas.ARTISTS,
    "time": schemas.TIME,
    "songplays": schemas.SONGPLAYS,
}


class Warehouse:
    """A set of tables under ``root``, registered in ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "playmart"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._written: dict[str, list[str]] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def new_location(self, name: str) -> str:
        """A fresh folder for the next version of a table."""
        location = f"{self.root}/{name}/v-{uuid.uuid4().hex}"
        self._written.setdefault(name, []).append(location)
        return location

    # Schema management -------------------------------------------------
    def drop_tables(self, names: Sequence[str] | None = None) -> list[str]:
        """Drop each table if present, the fact before its dimensions."""
        names = list(names or TABLE_SCHEMAS)[::-1]
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        return names

    def create_tables(self, names: Sequence[str] | None = None) -> list[str]:
        """Create each table, empty, if absent; the fact last."""
        names = list(names or TABLE_SCHEMAS)
        for name in names:
            if not self.exists(name):
                empty = self.spark.createDataFrame([], TABLE_SCHEMAS[name])
                self.replace(empty, name)
        return names

    def reset(self) -> list[str]:
        """Leave every table present and empty."""
        self.drop_tables()
        return self.create_tables()

    # Writes ------------------------------------------------------------
    def replace(self, df: DataFrame, name: str, bucket_by: str | None = None,
                buckets: int | None = None, sort_by: Sequence[str] = ()) -> str:
        """Write ``df`` as the new content of table ``name``.

        ``bucket_by`` hash-partitions the files on a key so later joins and
        aggregations on it need no shuffle; ``sort_by`` orders rows inside
        each file so Parquet min/max statistics skip row groups.
        """
        location = self.new_location(name)
        staging = f"{name}__{uuid.uuid4().hex[:12]}"
        if bucket_by:
            n = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            # Rebalancing into exactly the bucket count hashes rows as the
            # bucketing does, so each writer holds one bucket (one file per
            # bucket); unlike a plain repartition, adaptive execution may
            # split a hot key's bucket over several writers, and a bucket may
            # then span several files, which bucketed tables allow.
            writer = df.hint("rebalance", n, bucket_by).write.bucketBy(n, bucket_by)
            if sort_by:
                writer = writer.sortBy(*sort_by)
        elif sort_by:
            writer = df.orderBy(*sort_by).write
        else:
            writer = df.write
        writer.format("parquet").mode("error").option("path", location).saveAsTable(
            self.qualified(staging))
        self._make_current(staging, name, location)
        return location

    def _layout(self, name: str) -> list[str]:
        """A table's definition without its name and location."""
        definition = self.spark.sql(f"SHOW CREATE TABLE {self.qualified(name)}").first()[0]
        kept = definition.partition("(")[2].splitlines()
        return [line for line in kept if not line.startswith(("LOCATION", "TBLPROPERTIES", "  'transient"))]

    def _make_current(self, staging: str, name: str, location: str) -> None:
        """Point ``name`` at a committed version.

        With an unchanged layout this is one catalog step, so the table is
        readable throughout; a new layout needs the table's definition replaced.
        """
        if self.exists(name) and self._layout(name) == self._layout(staging):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{location}'")
            self.spark.sql(f"DROP TABLE {self.qualified(staging)}")
            self.spark.catalog.refreshTable(self.qualified(name))
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.spark.sql(f"ALTER TABLE {self.qualified(staging)} RENAME TO {self.qualified(name)}")

    def attach(self, name: str, location: str, schema: StructType) -> None:
        """Make Parquet files that are already written the content of table ``name``."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.spark.catalog.createTable(f"{self.database}.{name}", location, "parquet", schema)

    def location(self, name: str) -> str:
        """The folder that holds the current version of a table."""
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}")
        return details.where("col_name = 'Location'").first().data_type

    def remove_superseded(self, name: str) -> list[str]:
        """Delete the versions of a table that this object wrote and replaced; returns what it deleted.

        Versions written elsewhere are never touched: ``versions`` lists them
        for whoever runs the warehouse.
        """
        current = self.location(name).rsplit("/", 1)[-1]
        old = [path for path in self._written.get(name, []) if not path.endswith(current)]
        for path in old:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            self._written[name].remove(path)
        return old

    def versions(self, name: str) -> list[str]:
        """The folders of all stored versions of a table, the current one included."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return sorted(str(entry.getPath()) for entry in files.listStatus(folder)) if files.exists(folder) else []

    def describe(self, names: Sequence[str] | None = None) -> DataFrame:
        """Every column of the given tables in order, as the catalog has them, with the table's number of rows."""
        rows = []
        for name in names or TABLE_SCHEMAS:
            stored = self.table(name)
            n_rows = stored.count()
            rows += [(name, position, column, n_rows) for position, column in enumerate(stored.columns, 1)]
        return self.spark.createDataFrame(
            rows, "table_name string, position int, column_name string, row_count bigint")

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to ``name`` without rewriting the existing ones."""
        df.select(*self.table(name).columns).write.insertInto(self.qualified(name))

    def row_counts(self, names: Sequence[str]) -> DataFrame:
        """One row per table: ``table_name`` and ``row_count``."""
        counts = [(n, self.table(n).count()) for n in names]
        return self.spark.createDataFrame(counts, schemas.ROW_COUNT)
