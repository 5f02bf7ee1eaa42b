"""Distinct drivers over any range of seasons, from one small stored sketch per season and drop.

A sketch (HyperLogLog) takes a few kilobytes whatever it counts, and sketches of
several drops or seasons merge into that of all their drivers together.  So a new drop
adds its own sketches, and no question reads the results again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.tables import Warehouse
from pitwall.sources import datasets as D
from pitwall.sources.landing import Landing
from pitwall.sources.schemas import schema

TABLE = ("presentation", "season_drivers")

#: Base-2 logarithm of a sketch's registers: 14 gives a standard error below 1 %.
PRECISION = 14


def add_drops(wh: Warehouse, landing: Landing) -> list[str]:
    """Store the sketches of drops that have none yet and return their dates.

    A result belongs to the season that the races snapshot of its own drop gives.
    A drop without any such result has no sketch and is looked at again.
    """
    wh.declare(*TABLE, _schema(), "file_date")
    new = sorted(set(landing.dates()) - set(wh.partitions(*TABLE)))
    if new:
        season = landing.table(D.RACES).filter(F.col("file_date").isin(new)).select("file_date", "raceId", F.col("year").alias("race_year"))
        results = landing.table(D.RESULTS).filter(F.col("file_date").isin(new)).select("file_date", "raceId", "driverId")
        found = results.join(season.distinct(), ["file_date", "raceId"]).groupBy("file_date", "race_year")
        wh.write(found.agg(F.hll_sketch_agg("driverId", F.lit(PRECISION)).alias("drivers")), *TABLE, partition_by="file_date", dynamic=True)
    return new


def _schema():
    return schema("file_date STRING, race_year INT, drivers BINARY")


def drivers_across_seasons(stored: DataFrame) -> DataFrame:
    """``from_year``, ``to_year`` and the estimated number of ``drivers`` for every range of stored seasons."""
    seasons = stored.groupBy("race_year").agg(F.hll_union_agg("drivers").alias("drivers"))
    # One row per pair of seasons: their number is bounded by the years of racing, not by its results.
    ranges = seasons.withColumn("first", F.min("race_year").over(Window.partitionBy()))
    ranges = ranges.withColumn("from_year", F.explode(F.sequence("first", "race_year")))
    ranges = ranges.join(seasons.select(F.col("race_year").alias("from_year")), "from_year", "left_semi")
    so_far = Window.partitionBy("from_year").orderBy("race_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_union_agg("drivers").over(so_far)
    return ranges.select("from_year", F.col("race_year").alias("to_year"), F.hll_sketch_estimate(merged).alias("drivers"))
