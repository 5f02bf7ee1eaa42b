"""Physical plans: filters reach the Parquet scan and season reads prune partitions."""

from pyspark.sql import functions as F

from pitwall.operators.tables import Warehouse
from pitwall.plans import presentation
from pitwall.sources import datasets as D
from pitwall.sources.landing import ParquetLanding


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_drop_filter_is_pushed_into_the_scan(spark, workdir):
    rows = spark.createDataFrame(
        [(1, 2020, 1, 1, "GP", None, "13:00:00", "u", "2021-03-21")], D.RACES.landing_schema
    )
    rows.write.parquet(f"{workdir}/races.parquet")
    drop = ParquetLanding(spark, workdir).drop(D.RACES, "2021-03-21").select("raceId")
    plan = _plan(drop)
    assert "PushedFilters" in plan and "file_date" in plan
    assert "ReadSchema: struct<raceId:bigint" in plan


def test_season_reads_prune_partitions(spark, workdir):
    wh = Warehouse(spark, workdir)
    presentation.declare_presentation(wh)
    rows = spark.createDataFrame(
        [(1, y, "GP", None, "Town", "A B", 1, "N", "T", 1, 1, None, 1.0, 1, "2021-03-21", None) for y in (2019, 2020)],
        presentation.RACE_RESULTS_SCHEMA,
    )
    wh.write(rows, "presentation", "race_results", partition_by="race_year")
    seasons = wh.read("presentation", "race_results").filter(F.col("race_year").isin([2020]))
    plan = _plan(seasons)
    assert "PartitionFilters: [isnotnull(race_year" in plan and "2020" in plan
    assert seasons.count() == 1
