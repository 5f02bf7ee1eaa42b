"""Season points kept as a ledger of changes.

Each drop adds what it changed in race results to the ledger: points, wins and entries per
season, driver and team, negative where a result was corrected, replaced or removed.  Standings
are sums over the ledger, so a drop costs no second reading of the seasons it touches, and the
standings after any earlier drop stay available.

Points are multiples of a quarter, so sums of doubles are exact in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.tables import Warehouse
from pitwall.sources.schemas import schema

LEDGER = "points_ledger"

LEDGER_SCHEMA = schema(
    "race_year INT, driver_name STRING, driver_nationality STRING, team STRING, entries BIGINT, scored BIGINT, "
    "points DOUBLE, wins BIGINT, file_date STRING"
)

#: What is added up: entries, entries with known points, points and wins.
AMOUNTS = ["entries", "scored", "points", "wins"]


def ranked(totals: DataFrame) -> DataFrame:
    """``totals`` with a ``rank`` by points, then wins, within each season; NULL totals rank last.

    A season holds a few dozen rows, so the window is small however many results it has.
    """
    w = Window.partitionBy("race_year").orderBy(F.desc_nulls_last("total_points"), F.desc("wins"))
    return totals.withColumn("rank", F.rank().over(w))


def signed_changes(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What merging ``source`` into ``target`` changes: rows with a ``change`` of -1 if they go, 1 or more if they come.

    A source row replaces every stored copy of its key.  NULL keys match nothing.
    """
    keys = list(keys)
    gone = target.join(source.select(*keys).distinct(), keys, "left_semi").select(*target.columns)
    copies = gone.groupBy(*keys).agg(F.count(F.lit(1)).alias("change"))
    come = source.join(copies, keys, "left").select(*target.columns, F.coalesce("change", F.lit(1)).alias("change"))
    return gone.withColumn("change", F.lit(-1).cast("long")).unionByName(come)


def account(changes: DataFrame, file_date: Column) -> DataFrame:
    """Ledger rows for race results with a ``change``; what cancels out leaves none."""
    change = F.col("change")
    sums = changes.groupBy("race_year", "driver_name", "driver_nationality", "team", file_date.alias("file_date")).agg(
        F.sum(change).alias("entries"),
        F.sum(F.when(F.col("points").isNotNull(), change).otherwise(0)).alias("scored"),
        F.sum(F.coalesce("points", F.lit(0.0)) * change).alias("points"),
        F.sum(F.when(F.col("position") == 1, change).otherwise(0)).alias("wins"),
    )
    return sums.filter(" OR ".join(f"{name} <> 0" for name in AMOUNTS)).select(*LEDGER_SCHEMA.fieldNames())


def standings(ledger: DataFrame, group: Sequence[str]) -> DataFrame:
    """Season standings of each ``group`` from ledger rows; who has no entries left isn't listed."""
    sums = ledger.groupBy("race_year", *group).agg(*[F.sum(name).alias(name) for name in AMOUNTS]).filter("entries > 0")
    return ranked(sums.select("race_year", *group, F.when(F.col("scored") > 0, F.col("points")).alias("total_points"), "wins"))


def record(wh: Warehouse, file_date: str, target: DataFrame, source: DataFrame, keys: Sequence[str]) -> None:
    """Add a drop to the ledger, just before ``source`` is merged into the stored ``target``.

    A drop that is in the ledger already stopped after this step; what it recorded then holds.
    """
    if file_date not in wh.partitions("presentation", LEDGER):
        rows = account(signed_changes(target, source, keys), F.lit(file_date))
        wh.write(rows, "presentation", LEDGER, partition_by="file_date", dynamic=True)


def restate(wh: Warehouse) -> None:
    """Rebuild the ledger from all stored race results, each under the drop that last wrote it."""
    stored = wh.read("presentation", "race_results").withColumn("change", F.lit(1).cast("long"))
    wh.write(account(stored, F.col("file_date")), "presentation", LEDGER, partition_by="file_date")
