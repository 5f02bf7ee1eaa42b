"""What each drop held and changed, checked on small made-up rows and against the stored standings."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.plans import presentation, quarantine, reports
from pitwall.sources import datasets as D
from pitwall.sources.landing import ParquetLanding

#: Made-up drops: only the columns that matter are given, the rest are NULL.
DROPS = {
    "circuits": [{"circuitId": 1, "file_date": "2024-01-07"}],
    "races": [
        {"raceId": 10, "circuitId": 1, "file_date": "2024-01-07"},
        {"raceId": 11, "circuitId": 2, "file_date": "2024-01-07"},
        {"raceId": 10, "circuitId": 1, "file_date": "2024-01-14"},
    ],
    "constructors": [],
    "drivers": [{"driverId": 5, "name": ("Ann", None), "file_date": "2024-01-07"}] * 2,
    "results": [],
    "pit_stops": [
        {"raceId": 10, "driverId": 5, "stop": 1, "lap": 3, "file_date": "2024-01-14"},
        {"raceId": 10, "driverId": 5, "stop": 1, "lap": 4, "file_date": "2024-01-14"},
        {"raceId": 10, "driverId": 5, "stop": 1, "lap": 4, "file_date": "2024-01-14"},
        {"raceId": 11, "driverId": 5, "stop": 1, "lap": 4, "file_date": "2024-01-14"},
        {"raceId": 10, "driverId": None, "stop": 1, "lap": 4, "file_date": "2024-01-14"},
        {"raceId": 10, "driverId": None, "stop": 1, "lap": 5, "file_date": "2024-01-14"},
    ],
    "lap_times": [],
    "qualifying": [],
}


def test_conflicting_rows_are_set_aside(spark, workdir):
    for ds in D.ALL:
        rows = [tuple(row.get(c) for c in ds.landing_schema.fieldNames()) for row in DROPS[ds.name]]
        spark.createDataFrame(rows, ds.landing_schema).write.parquet(f"{workdir}/in/{ds.name}.parquet")
    found = quarantine.check_drops(ParquetLanding(spark, f"{workdir}/in"), f"{workdir}/out").collect()
    counts = {(r.file_date, r.table_name): tuple(r[c] for c in quarantine.COUNTS) for r in found}
    assert len(found) == len(counts) == 16
    assert {k: v for k, v in counts.items() if any(v)} == {
        ("2024-01-07", "circuits"): (1, 0, 0, 1, 0),
        ("2024-01-07", "races"): (2, 0, 0, 2, 1),
        ("2024-01-14", "races"): (1, 0, 0, 1, 0),
        ("2024-01-07", "drivers"): (2, 1, 0, 1, 0),
        ("2024-01-14", "pit_stops"): (6, 1, 4, 1, 1),
    }
    accepted = ParquetLanding(spark, f"{workdir}/out/accepted")
    assert [r.raceId for r in accepted.table(D.PIT_STOPS).collect()] == [11]
    assert accepted.table(D.DRIVERS).count() == 1
    aside = spark.read.parquet(f"{workdir}/out/quarantine/pit_stops.parquet").collect()
    assert {(r.table_name, r.file_date) for r in aside} == {("pit_stops", "2024-01-14")} and len(aside) == 4


def test_rows_are_shuffled_once_to_find_conflicts(spark):
    # Made-up laps of two drops.
    rows = spark.createDataFrame(
        [(10, 5, 1, "d")] * 2 + [(10, 5, 2, "d"), (None, 5, 1, "d"), (None, 5, 1, "e")],
        "race long, driver long, lap int, file_date string",
    )
    marked = quarantine.mark_conflicts(rows, ["race", "driver"])
    assert marked._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert {tuple(r) for r in marked.collect()} == {
        (10, 5, 1, "d", 2, True), (10, 5, 2, "d", 1, True), (None, 5, 1, "d", 1, False), (None, 5, 1, "e", 1, False),
    }


def test_changes_between_two_standings(spark):
    def table(*rows):
        return spark.createDataFrame(rows, presentation.DRIVER_STANDINGS_SCHEMA)

    before = table((2024, "A", None, 10.0, 1, 1), (2024, "B", "x", 5.0, 0, 2), (2024, "C", "x", None, 0, 3))
    after = table((2024, "A", None, 10.0, 1, 2), (2024, "B", "x", 5.0, 0, 2), (2024, None, None, 12.5, 1, 1))
    found = {tuple(r) for r in presentation.standings_changes(before, after, "d").collect()}
    assert found == {
        ("d", 2024, "A", None, 10.0, 10.0, 1, 1, 1, 2),
        ("d", 2024, "C", "x", None, None, 0, None, 3, None),
        ("d", 2024, None, None, None, 12.5, None, 1, None, 1),
    }


def test_points_add_up_by_round(spark):
    results = spark.createDataFrame(
        [(1, 2024, None, 2.0), (2, 2024, None, 4.5), (3, 2024, None, 1.0), (3, 2024, None, 1.0)],
        "race_id long, race_year int, driver_name string, points double",
    ).withColumn("driver_nationality", F.lit(None).cast("string"))
    races = spark.createDataFrame([(1, 2), (2, 1)], "race_id long, round int")
    found = {(r.race_id, r["round"], r.race_points, r.running_points) for r in reports.season_points_progression(results, races).collect()}
    assert found == {(2, 1, 4.5, 4.5), (1, 2, 2.0, 6.5), (3, None, 2.0, 8.5)}


@pytest.fixture(scope="module")
def landing_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_all_changes_lead_to_the_final_standings(spark, landing_dir):
    state = {}
    for r in sorted(jobs.standings_changes_by_drop(spark, landing_dir).collect(), key=lambda r: dt.date.fromisoformat(r.file_date)):
        key = (r.race_year, r.driver_name, r.driver_nationality)
        assert state.pop(key, (None, None, None)) == (r.points_before, r.wins_before, r.rank_before)
        if r.rank_after is not None:
            state[key] = (r.points_after, r.wins_after, r.rank_after)
    final = jobs.driver_standings(spark, landing_dir).collect()
    assert state == {tuple(r)[:3]: tuple(r)[3:] for r in final}


def test_last_running_total_is_the_season_total(spark, landing_dir):
    last = {}
    rows = jobs.driver_season_points_progression(spark, landing_dir).collect()
    for r in sorted(rows, key=lambda r: (r["round"] is None, r["round"] or 0, r.race_id)):
        last[r.race_year, r.driver_name, r.driver_nationality] = r.running_points
    assert last == {tuple(r)[:3]: r.total_points for r in jobs.driver_standings(spark, landing_dir).collect()}
