"""Load checks: row counts per key, duplicate keys, orphans, profiles, catalog listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources import datasets as D
from pitwall.sources import readers
from pitwall.sources.landing import Landing, ParquetLanding, TextLanding


def rows_per_key(df: DataFrame, key: str) -> DataFrame:
    """Row count per key value, highest key first."""
    return df.groupBy(key).count().orderBy(F.desc(key))


def duplicate_keys(raw_results: DataFrame) -> DataFrame:
    """(drop, race, driver) pairs with more than one raw row, before deduplication."""
    return (
        raw_results.groupBy("file_date", "raceId", "driverId")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("resultId").alias("result_ids"))
        .filter(F.col("row_count") > 1)
        .select("file_date", F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                "row_count", "result_ids")
    )


def rows_per_race(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per race in each fact table, 0 where a table has none.

    Each table is reduced to one row per race before the union, so the final
    grouping shuffles per-race counts, not fact rows.
    """
    names = {"results": "results_rows", "pit_stops": "pit_stop_rows", "lap_times": "lap_rows",
             "qualifying": "qualifying_rows"}
    parts = []
    for table, col in names.items():
        counts = tables[table].groupBy("race_id").count()
        parts.append(counts.select("race_id", *[
            (F.col("count") if c == col else F.lit(0).cast("long")).alias(c) for c in names.values()
        ]))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("race_id").agg(*[F.sum(c).cast("long").alias(c) for c in names.values()]).orderBy(
        F.desc("race_id")
    )


def load_counts(ledger: DataFrame) -> DataFrame:
    """Per drop: rows staged for the score-table merge and rows stored after it."""
    return ledger.filter(F.col("table_name") == "calculated_race_results").select(
        "file_date", F.coalesce("staged_rows", F.lit(0)).cast("long").alias("staged_rows"), "stored_rows"
    )


def staged_and_stored(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Two row counts side by side, from one union and one aggregate (no join)."""
    both = staged.select(F.lit(1).alias("s"), F.lit(0).alias("t")).unionByName(
        stored.select(F.lit(0).alias("s"), F.lit(1).alias("t"))
    )
    return both.agg(F.sum("s").cast("long").alias("staged_rows"), F.sum("t").cast("long").alias("stored_rows"))


def orphan_results(results: DataFrame, drivers: DataFrame, races: DataFrame, constructors: DataFrame) -> DataFrame:
    """Stored results whose driver, race or team has no processed row."""
    known = {
        "missing_driver": (drivers.select("driver_id").distinct().withColumn("__d", F.lit(True)), "driver_id", "__d"),
        "missing_race": (races.select("race_id").distinct().withColumn("__r", F.lit(True)), "race_id", "__r"),
        "missing_constructor": (
            constructors.select("constructor_id").distinct().withColumn("__c", F.lit(True)), "constructor_id", "__c"
        ),
    }
    out = results.select("result_id", "race_id", "driver_id", "constructor_id")
    for flag, (ids, key, marker) in known.items():
        out = out.join(ids, key, "left").withColumn(flag, F.col(marker).isNull()).drop(marker)
    any_missing = F.col("missing_driver") | F.col("missing_race") | F.col("missing_constructor")
    return out.filter(any_missing).select(
        "result_id", "race_id", "driver_id", "constructor_id", "missing_driver", "missing_race", "missing_constructor"
    )


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """count, mean, stddev, min and max per column (``describe``), one long table."""
    out = None
    for name, df in tables.items():
        desc = df.describe()
        cols = [c for c in desc.columns if c != "summary"]
        stacked = desc.select(
            F.lit(name).alias("table_name"), "summary",
            F.explode(F.arrays_zip(F.array(*[F.lit(c) for c in cols]).alias("column"),
                                   F.array(*[F.col(c).cast("string") for c in cols]).alias("value"))).alias("cv"),
        ).select("table_name", F.col("cv.column").alias("column_name"), "summary", F.col("cv.value").alias("value"))
        out = stacked if out is None else out.unionByName(stacked)
    return out


def catalog_inventory(spark: SparkSession, databases: list[str]) -> DataFrame:
    """Tables of the given databases with their kind and partitions (catalog metadata only)."""
    rows = []
    for db in databases:
        if not spark.catalog.databaseExists(db):
            continue
        for t in spark.catalog.listTables(db):
            if t.isTemporary:
                continue
            name = f"{db}.{t.name}"
            spark.catalog.refreshTable(name)
            parts = []
            cols = [c for c in spark.catalog.listColumns(t.name, db) if c.isPartition]
            if cols and t.tableType != "VIEW":
                parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]
            rows.append((db, t.name, t.tableType, ",".join(c.name for c in cols) or None, len(parts)))
    return spark.createDataFrame(
        rows, "database STRING, table_name STRING, kind STRING, partition_column STRING, partitions INT"
    )


def raw_layer_tables(spark: SparkSession, landing: Landing, database: str) -> DataFrame:
    """Register each raw dataset as a table over its files and count rows and drops.

    Parquet landings become Parquet tables; text landings become CSV tables
    (with a header where the files have one) and JSON tables (nested or
    multi-line), read across every dated folder.  Nothing is copied.
    """
    counts = []
    for ds in D.ALL:
        name = f"{database}.{ds.name}"
        if isinstance(landing, ParquetLanding):
            readers.external_table(spark, name, ds.landing_schema, landing.path(ds), "parquet")
            drop = F.col("file_date")
        elif isinstance(landing, TextLanding):
            # Every dated folder's file (or folder of parts) for this dataset.
            location = f"{landing.root}/*/{ds.text_path}"
            if ds.text_format == "csv":
                readers.external_csv_table(spark, name, ds.raw_schema, location, header=ds.text_path.endswith(".csv"))
            else:
                readers.external_json_table(spark, name, ds.raw_schema, location,
                                            multiline=ds.text_options.get("multiLine") == "true")
            drop = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{4}-\d{2}-\d{2})/", 1)
        else:
            raise TypeError(type(landing))
        counts.append(
            spark.table(name).agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(drop).alias("drop_count"))
            .select(F.lit(ds.name).alias("table_name"), "row_count", "drop_count")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
