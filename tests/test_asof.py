"""As-of joins and season sketches against plain loops over made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from pitwall.operators.asof import join_as_of, validity_intervals
from pitwall.operators.tables import Warehouse
from pitwall.plans import sketches
from pitwall.sources import datasets as D
from pitwall.sources.landing import ParquetLanding


def test_values_as_of_each_date(spark):
    r = random.Random(2)
    days = [dt.date(2024, 1, d) for d in (7, 14, 21, 28)]
    snapshots = [(k, day, r.choice(["a", "b", None]), r.choice([1, None])) for k in range(12) for day in days if r.random() < 0.7]
    snapshots += [(None, days[0], "x", 1), (3, None, "x", 1)]
    rows = [(i, r.choice([*range(14), None]), r.choice([None, *(dt.date(2024, 1, d) for d in range(1, 32))])) for i in range(300)]

    def known(key, date):
        listed = sorted((day, name, number) for k, day, name, number in snapshots if k is not None and k == key and day)
        before = [x for x in listed if date and x[0] <= date]
        return (before[-1] if before else listed[0])[1:] if listed else (None, None)

    periods = validity_intervals(spark.createDataFrame(snapshots, "k int, at date, name string, number int"), "k", "at", ["name", "number"])
    found = join_as_of(spark.createDataFrame(rows, "i int, k int, day date"), periods, "k", "day")
    assert {tuple(x) for x in found.collect()} == {(i, k, day, *known(k, day)) for i, k, day in rows}
    assert found.count() == 300
    unchanged = spark.createDataFrame([(1, day, "a") for day in days], "k int, at date, name string")
    assert [tuple(x) for x in validity_intervals(unchanged, "k", "at", ["name"]).collect()] == [(1, "a", None, None)]


def landing(spark, path, drops):
    """Write the races and results of some drops; the years of 20 races run from 2001 to 2004."""
    races = [(race, 2001 + race // 5, date) for date in drops for race in range(20)]
    results = [(race, driver, date) for date, rows in drops.items() for race, driver in rows]
    frames = {"races": spark.createDataFrame(races, "raceId long, year int, file_date string"),
              "results": spark.createDataFrame(results, "raceId long, driverId long, file_date string")}
    for ds in D.ALL:
        rows = frames.get(ds.name, spark.createDataFrame([], ds.landing_schema))
        absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in ds.landing_schema if f.name not in rows.columns]
        rows.select("*", *absent).select(*ds.landing_schema.fieldNames()).write.parquet(f"{path}/{ds.name}.parquet")
    return ParquetLanding(spark, path)


def test_sketches_answer_every_range(spark, workdir):
    r = random.Random(5)
    rows = {d: [(r.randrange(22), r.randrange(r.choice([50, 4000]))) for _ in range(3000)] for d in ("2024-01-07", "2024-01-14")}
    wh = Warehouse(spark, f"{workdir}/wh")
    assert sketches.add_drops(wh, landing(spark, f"{workdir}/one", {"2024-01-07": rows["2024-01-07"]})) == ["2024-01-07"]
    both = landing(spark, f"{workdir}/two", rows)
    assert sketches.add_drops(wh, both) == ["2024-01-14"] and sketches.add_drops(wh, both) == []
    found = {(x.from_year, x.to_year): x.drivers for x in sketches.drivers_across_seasons(wh.read(*sketches.TABLE)).collect()}
    assert found.keys() == {(a, b) for a in range(2001, 2005) for b in range(a, 2005)}
    for (first, last), drivers in found.items():
        exact = len({d for part in rows.values() for race, d in part if race < 20 and first <= 2001 + race // 5 <= last})
        assert abs(drivers - exact) <= max(1, 0.05 * exact)
