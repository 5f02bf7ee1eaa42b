"""Check raw drops before they are loaded, and set rows with conflicting keys aside.

Rows equal in every column count as one row sent several times.  Different rows
with the same key in the same drop conflict: a load could keep either, so none
is accepted.  NULL equals NULL in both comparisons.

Below the output folder, ``accepted`` is a landing of its own that holds every
accepted row once, ready for loading, and ``quarantine`` has one table per
dataset with the rows set aside, each with its drop and table name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.tables import stage
from pitwall.sources import datasets as D
from pitwall.sources.landing import Landing

#: The column by which other datasets refer to a dimension.
REFERENCES = {"circuitId": D.CIRCUITS, "raceId": D.RACES, "driverId": D.DRIVERS, "constructorId": D.CONSTRUCTORS}

COUNTS = ("received_rows", "repeated_rows", "conflicting_rows", "accepted_rows", "orphan_rows")


def raw_keys(ds: D.Dataset) -> list[str]:
    """Raw columns that identify a row within a drop: the merge keys, or a dimension's own id."""
    raw_name = dict(ds.columns)
    return [raw_name[k] for k in ds.keys] or [ds.columns[0][1]]


def mark_conflicts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each distinct row once, with its number of ``copies`` and whether its key is ``conflicting``.

    The rows are laid out by key first.  Equal rows share their key, so both repeats and
    conflicts are found where the rows then lie, and this is the only time that they are shuffled.
    """
    distinct = rows.repartitionByRange(*keys).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    same_key = Window.partitionBy("file_date", *keys)
    return distinct.withColumn("conflicting", F.count(F.lit(1)).over(same_key) > 1)


def _snapshot_of(landing: Landing, dimension: D.Dataset) -> Column:
    """The date of the dimension's newest snapshot up to a row's drop; NULL if there is none.

    Only drop dates reach the driver, one for each week.
    """
    dates = sorted(r.file_date for r in landing.table(dimension).select("file_date").distinct().collect() if r.file_date)
    return F.array_max(F.filter(F.array(*map(F.lit, dates)).cast("array<string>"), lambda d: d <= F.col("file_date")))


def mark_orphans(rows: DataFrame, landing: Landing, ds: D.Dataset) -> DataFrame:
    """Adds ``orphan``: the row refers to an id that the newest snapshot lacks.  A NULL id refers to nothing."""
    missing = F.lit(False)
    for column, dimension in REFERENCES.items():
        if dimension is ds or column not in rows.columns:
            continue
        known = landing.table(dimension).select(F.col("file_date").alias("snapshot"), column).distinct()
        known = known.withColumn(f"has_{column}", F.lit(True))
        rows = rows.withColumn("snapshot", _snapshot_of(landing, dimension)).join(known, ["snapshot", column], "left")
        missing = missing | (F.col(column).isNotNull() & F.col(f"has_{column}").isNull())
    return rows.withColumn("orphan", missing)


def check_drops(landing: Landing, out: str) -> DataFrame:
    """Write accepted and quarantined rows below ``out`` and count them by ``file_date`` and ``table_name``."""
    names = F.explode(F.array(*[F.lit(ds.name) for ds in D.ALL])).alias("table_name")
    counts = []
    for ds in D.ALL:
        columns = ds.landing_schema.fieldNames()
        marked = stage(landing.spark, mark_conflicts(landing.table(ds).select(columns), raw_keys(ds)), f"{out}/checked/{ds.name}")
        accepted = marked.filter(~F.col("conflicting")).select(columns)
        accepted.write.parquet(f"{out}/accepted/{ds.name}.parquet")
        aside = marked.filter("conflicting").select(F.lit(ds.name).alias("table_name"), *columns)
        aside.write.parquet(f"{out}/quarantine/{ds.name}.parquet")
        conflicting = F.col("conflicting").cast("long")
        # Whether a row is an orphan follows from its references, so rows are added up by those before they are looked up.
        references = [c for c, dimension in REFERENCES.items() if dimension is not ds and c in columns]
        sums = marked.groupBy("file_date", *references).agg(
            F.sum("copies").alias("received_rows"), F.sum(F.col("copies") - 1).alias("repeated_rows"),
            F.sum(conflicting).alias("conflicting_rows"), F.sum(1 - conflicting).alias("accepted_rows"),
        )
        found = mark_orphans(sums, landing, ds).withColumn("orphan_rows", F.when(F.col("orphan"), F.col("accepted_rows")).otherwise(0))
        counts.append(found.groupBy("file_date", F.lit(ds.name).alias("table_name")).agg(*[F.sum(c).alias(c) for c in COUNTS]))
    found = stage(landing.spark, reduce(DataFrame.unionByName, counts), f"{out}/counts")
    # A dataset missing from a drop gets a row of zeros.
    expected = found.select("file_date").distinct().select("file_date", names, *[F.lit(0).cast("long").alias(c) for c in COUNTS])
    return found.unionByName(expected).groupBy("file_date", "table_name").agg(*[F.sum(c).alias(c) for c in COUNTS])
