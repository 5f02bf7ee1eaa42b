"""Storage of the raw, processed and presentation layers.

A ``Warehouse`` is a root folder with one sub-folder per layer and one Parquet
table per folder.  Tables are addressed by path, so the jobs run the same on a
local disk or an object store, and can be registered in the catalog as
external tables (``register``) for SQL users.

Partitioned writes replace only the partitions present in the written data
(dynamic partition overwrite, passed as a write option so the session setting
is left alone).  Partitions that a job empties are removed explicitly,
because a dynamic overwrite leaves a partition untouched when it receives no
rows.

A change to few rows of many partitions would copy them all.  It is kept apart
instead (``keep_apart``): whole slices, such as races, that replace those in the
partitions whenever the table is read.  ``settle`` moves them to their partitions,
once they are many or when others are to read the table's files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators import fs

LAYERS = ("raw", "processed", "presentation")

# Upper bound on rows per written file, so a large partition is split into
# files a task can read comfortably.
MAX_RECORDS_PER_FILE = 5_000_000

# Slices kept apart go to their partitions once they take this share of the
# partitions' size: late enough to be rare, early enough to keep reads cheap.
APART_SHARE = 0.5


class Warehouse:
    """Layers and tables under one root folder.

    ``db_prefix`` names the catalog databases (``<prefix>raw``,
    ``<prefix>processed``, ``<prefix>presentation``) used by ``register``.
    """

    def __init__(self, spark: SparkSession, root: str, db_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.db_prefix = db_prefix
        self._schemas: dict[tuple[str, str], T.StructType] = {}
        self._partitions: dict[tuple[str, str], str | None] = {}

    # -- naming --------------------------------------------------------
    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def database(self, layer: str) -> str:
        return f"{self.db_prefix}{layer}"

    def staging(self, purpose: str) -> str:
        """A new folder for intermediate results of one step."""
        return f"{self.root}/_staging/{purpose}-{uuid.uuid4().hex[:10]}"

    def exists(self, layer: str, table: str) -> bool:
        return fs.exists(self.spark, self.path(layer, table))

    # -- reading -------------------------------------------------------
    def declare(self, layer: str, table: str, schema: T.StructType, partition_by: str | None = None) -> None:
        """Record a table's schema so reads never infer types from folder names."""
        self._schemas[(layer, table)] = schema
        self._partitions[(layer, table)] = partition_by

    def read(self, layer: str, table: str, with_partition_column: bool = False) -> DataFrame:
        """Current contents of a stored table."""
        path = self.path(layer, table)
        schema = self._schemas.get((layer, table))
        part = self._partitions.get((layer, table))
        if schema is None:
            return self.spark.read.parquet(path)
        full = schema
        if part and part not in schema.fieldNames():
            full = T.StructType(schema.fields + [T.StructField(part, T.IntegerType())])
        if not fs.exists(self.spark, path):
            # A table no load has created yet (its first drop was rejected) is empty.
            df = self.spark.createDataFrame([], full)
        else:
            df = self.spark.read.schema(full).parquet(path)
            apart = self._apart(layer, table)
            if apart:
                changed = self.spark.read.schema(full).parquet(apart[1])
                df = of_slices(df, changed, apart[0], "left_anti").unionByName(changed)
        # Partition columns come back last; restore the declared order.
        names = full.fieldNames() if with_partition_column else schema.fieldNames()
        return df.select(*names)

    def read_or_empty(self, layer: str, table: str, schema: T.StructType) -> DataFrame:
        if self.exists(layer, table):
            return self.read(layer, table)
        return self.spark.createDataFrame([], schema)

    # -- writing -------------------------------------------------------
    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: str | None = None,
        mode: str = "overwrite",
        dynamic: bool = False,
        clustered: bool = False,
    ) -> None:
        """Write a table; with ``dynamic`` only the partitions present are replaced."""
        write_path(df, self.path(layer, table), partition_by=partition_by, mode=mode, dynamic=dynamic, clustered=clustered)
        if mode == "overwrite" and not dynamic:
            fs.delete_owned(self.spark, self._apart_root(layer, table))

    # -- slices kept apart ---------------------------------------------
    def _apart_root(self, layer: str, table: str) -> str:
        return f"{self.root}/_apart/{layer}/{table}"

    def _apart(self, layer: str, table: str) -> tuple[str, str] | None:
        """The slice column and the folder of the slices kept apart, if there are any."""
        root = self._apart_root(layer, table)
        for column in fs.list_names(self.spark, root):
            versions = [int(n) for n in fs.list_names(self.spark, f"{root}/{column}")]
            if versions:
                return column, f"{root}/{column}/{max(versions)}"
        return None

    def keep_apart(self, layer: str, table: str, rows: DataFrame, slice_by: str) -> None:
        """Replace the slices of a stored table that ``rows`` holds, without writing its partitions.

        Each call writes all slices that are apart to a new folder, which counts as soon as it is
        moved to its place; so a stop leaves the table as it was or as it is to be.
        """
        before = self._apart(layer, table)
        staging = self.staging(f"apart-{table}")
        try:
            rows = stage(self.spark, rows.hint("rebalance"), f"{staging}/new")
            version = 1
            if before:
                column, path = before
                if column != slice_by:
                    raise ValueError(f"{layer}.{table} keeps slices by {column} apart, not by {slice_by}")
                version = int(path.rsplit("/", 1)[1]) + 1
                earlier = self.spark.read.schema(rows.schema).parquet(path)
                rows = of_slices(earlier, rows, slice_by, "left_anti").unionByName(rows)
                stage(self.spark, rows.hint("rebalance"), f"{staging}/all")
            fs.move_owned(self.spark, f"{staging}/{'all' if before else 'new'}", f"{self._apart_root(layer, table)}/{slice_by}/{version}")
            if before:
                fs.delete_owned(self.spark, before[1])
        finally:
            fs.delete_owned(self.spark, staging)
        if fs.size(self.spark, self._apart_root(layer, table)) > APART_SHARE * fs.size(self.spark, self.path(layer, table)):
            self.settle(layer, table)

    def settle(self, layer: str, table: str) -> None:
        """Move the slices kept apart to their partitions; the table's rows stay the same."""
        apart = self._apart(layer, table)
        if not apart:
            return
        part = self._partitions[(layer, table)]
        now = self.read(layer, table, with_partition_column=True)
        changed = self.spark.read.schema(now.schema).parquet(apart[1])
        stored = self.spark.read.schema(now.schema).parquet(self.path(layer, table))

        def values(df: DataFrame) -> set:
            # Bounded by the number of partitions.
            return {r[0] for r in df.select(part).distinct().collect()}

        filled = values(changed)
        left = values(of_slices(stored, changed, apart[0], "left_semi")) - filled
        touched = [v for v in filled | left if v is not None]
        rows = now.filter(F.col(part).isin(touched) | F.col(part).isNull())
        emptied = left - values(rows) if left else set()
        self.write(rows, layer, table, partition_by=part, dynamic=True)
        self.drop_partitions(layer, table, sorted(v for v in emptied if v is not None))
        fs.delete_owned(self.spark, self._apart_root(layer, table))

    def partitions(self, layer: str, table: str) -> list[str]:
        """Partition values of a partitioned table, from its folder names (``SHOW PARTITIONS``)."""
        part = self._partitions.get((layer, table))
        if not part:
            return []
        prefix = f"{part}="
        return sorted(n[len(prefix):] for n in fs.list_names(self.spark, self.path(layer, table)) if n.startswith(prefix))

    def drop_partitions(self, layer: str, table: str, values: Iterable) -> None:
        """Remove whole partitions of a table this warehouse manages."""
        part = self._partitions.get((layer, table))
        if not part:
            raise ValueError(f"{layer}.{table} is not partitioned")
        for v in values:
            fs.delete_owned(self.spark, f"{self.path(layer, table)}/{part}={v}")

    def drop_table(self, layer: str, table: str) -> None:
        fs.delete_owned(self.spark, self.path(layer, table))
        fs.delete_owned(self.spark, self._apart_root(layer, table))

    def drop_layer(self, layer: str) -> None:
        """Empty a layer: its catalog database and its folder (``DROP DATABASE ... CASCADE``)."""
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.database(layer)} CASCADE")
        fs.delete_owned(self.spark, f"{self.root}/{layer}")
        fs.delete_owned(self.spark, f"{self.root}/_apart/{layer}")

    # -- catalog -------------------------------------------------------
    def create_layer(self, layer: str) -> str:
        """Create the catalog database of a layer at its folder (``CREATE DATABASE ... LOCATION``)."""
        db = self.database(layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{layer}'")
        return db

    def register(self, layer: str, table: str) -> str:
        """Expose a stored table in the catalog as an external table."""
        self.settle(layer, table)
        db = self.create_layer(layer)
        name = f"{db}.{table}"
        part = self._partitions.get((layer, table))
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.catalog.createTable(name, path=self.path(layer, table), source="parquet")
        if part:
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        return name

    def count(self, layer: str, table: str) -> int:
        if not self.exists(layer, table):
            return 0
        return self.read(layer, table).count()

    def counts(self, tables: list[tuple[str, str]]) -> dict[str, int]:
        """Row counts of several tables in one Spark job, which reads no more than slice columns."""
        frames = [
            self.read(layer, name).select(F.lit(name).alias("t"))
            for layer, name in tables
            if self.exists(layer, name)
        ]
        out = {name: 0 for _, name in tables}
        if not frames:
            return out
        union = frames[0]
        for f in frames[1:]:
            union = union.unionByName(f)
        for row in union.groupBy("t").count().collect():
            out[row["t"]] = int(row["count"])
        return out


def of_slices(df: DataFrame, slices: DataFrame, column: str, how: str) -> DataFrame:
    """The rows of ``df`` whose slice is in ``slices`` (``how="left_semi"``) or isn't (``"left_anti"``).

    Rows without a slice count as one of their own.  One value for each slice is
    broadcast, so ``df`` stays where it is.
    """
    values = F.broadcast(slices.select(F.col(column).alias("__slice")).distinct())
    return df.join(values, F.col(column).eqNullSafe(F.col("__slice")), how)


def write_path(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    mode: str = "overwrite",
    dynamic: bool = False,
    clustered: bool = False,
) -> None:
    """Write Parquet to a folder, one folder per partition value.

    Rows are clustered by the partition column first, so that each partition gets
    few files.  Adaptive execution cuts this shuffle by size: a season with very
    many rows is written by several tasks, and small ones share a task.  Rows that
    lie by partition already (``clustered``) are written without a shuffle.
    """
    writer_df = df.hint("rebalance", partition_by) if partition_by and not clustered else df
    writer = writer_df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(partition_by)
        writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.parquet(path)


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result and read it back, cutting its lineage.

    Later steps then see fixed rows even if the inputs change, and a lost
    executor does not force the whole upstream plan to run again.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
