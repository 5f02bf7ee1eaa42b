"""Weekly text drops in the classic layout: CSV, JSON lines, nested and multi-line JSON."""

import json
import os

from pitwall.operators import audit
from pitwall.operators.tables import Warehouse
from pitwall.plans import refresh
from pitwall.sources import datasets as D
from pitwall.sources.landing import TextLanding, open_landing


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _drop(root, date, points_b, with_second_race):
    # Made-up racing data for the test.
    d = f"{root}/{date}"
    _write(f"{d}/circuits.csv", "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
                                "1,ring,Ring,Town,Land,1.5,2.5,\\N,http://x\n")
    races = "raceId,year,round,circuitId,name,date,time,url\n1,2020,1,1,First GP,2020-07-05,13:10:00,u\n"
    if with_second_race:
        races += "2,2020,2,1,Second GP,2020-07-12,\\N,u\n"
    _write(f"{d}/races.csv", races)
    _write(f"{d}/constructors.json", json.dumps(
        {"constructorId": 10, "constructorRef": "x", "name": "Team X", "nationality": "N", "url": "u"}) + "\n")
    _write(f"{d}/drivers.json", "\n".join(json.dumps(r) for r in [
        {"driverId": 100, "driverRef": "a", "number": "\\N", "code": "AAA",
         "name": {"forename": "Ann", "surname": "Able"}, "dob": "1990-01-02", "nationality": "N", "url": "u"},
        {"driverId": 101, "driverRef": "b", "number": 7, "code": "\\N",
         "name": {"forename": "Solo"}, "dob": None, "nationality": "M", "url": "u"},
    ]) + "\n")
    res = [
        {"resultId": 1, "raceId": 1, "driverId": 100, "constructorId": 10, "number": 1, "grid": 1, "position": 1,
         "positionText": "1", "positionOrder": 1, "points": 25, "laps": 50, "time": "1:00:00", "milliseconds": 1,
         "fastestLap": 3, "rank": 1, "fastestLapTime": "1:20.0", "fastestLapSpeed": "200.5", "statusId": 1},
        {"resultId": 2, "raceId": 1, "driverId": 101, "constructorId": 10, "number": 7, "grid": 0, "position": 2,
         "positionText": "2", "positionOrder": 2, "points": points_b, "laps": 50, "time": "+1.0",
         "milliseconds": None, "fastestLap": None, "rank": None, "fastestLapTime": None,
         "fastestLapSpeed": None, "statusId": 1},
    ]
    _write(f"{d}/results.json", "\n".join(json.dumps(r) for r in res) + "\n")
    _write(f"{d}/pit_stops.json", json.dumps([
        {"raceId": 1, "driverId": 100, "stop": 1, "lap": 10, "time": "13:30:00", "duration": "22.1",
         "milliseconds": 22100}]))
    _write(f"{d}/lap_times/lap_times_split_1.csv", "1,100,1,1,1:25.000,85000\n1,100,2,1,1:24.000,84000\n")
    _write(f"{d}/lap_times/lap_times_split_2.csv", "1,101,1,2,1:26.000,86000\n")
    _write(f"{d}/qualifying/qualifying_split_1.json", json.dumps([
        {"qualifyId": 5, "raceId": 1, "driverId": 100, "constructorId": 10, "number": 1, "position": 1,
         "q1": "1:20.0", "q2": "", "q3": "\\N"}]))


def test_text_drops_load_and_refresh(spark, workdir):
    raw = f"{workdir}/raw"
    _drop(raw, "2021-03-21", 18, with_second_race=False)
    _drop(raw, "2021-03-28", 4.5, with_second_race=True)
    landing = open_landing(spark, raw)
    assert isinstance(landing, TextLanding)
    assert landing.dates() == ["2021-03-21", "2021-03-28"]

    wh = Warehouse(spark, f"{workdir}/wh")
    out = refresh.incremental_refresh(wh, landing, ["2021-03-21", "2021-03-28", "2021-04-04"])
    stored = {(r.file_date, r.table_name): r.stored_rows for r in out.collect()}
    assert stored[("2021-03-28", "results")] == 2
    assert stored[("2021-03-28", "lap_times")] == 3
    assert stored[("2021-03-28", "races")] == 2

    races = {r.race_id: r.race_timestamp for r in wh.read("processed", "races").collect()}
    assert races[1] is not None and races[2] is None
    drivers = {r.driver_id: (r.name, r.number) for r in wh.read("processed", "drivers").collect()}
    assert drivers == {100: ("Ann Able", None), 101: (None, 7)}
    results = {r.result_id: (r.points, r.file_date) for r in wh.read("processed", "results").collect()}
    assert results == {1: (25.0, "2021-03-28"), 2: (4.5, "2021-03-28")}
    # Driver 101 has no surname, so no name: its row stays out of the standings' named groups.
    standings = {(r.driver_name, r.total_points) for r in wh.read("presentation", "driver_standings").collect()}
    assert ("Ann Able", 25.0) in standings

    again = refresh.incremental_refresh(wh, landing)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_raw_layer_tables_over_text_files(spark, workdir):
    raw = f"{workdir}/raw"
    _drop(raw, "2021-03-21", 18, with_second_race=False)
    _drop(raw, "2021-03-28", 18, with_second_race=True)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS raw_text_test LOCATION '{workdir}/db'")
    counts = {r.table_name: (r.row_count, r.drop_count)
              for r in audit.raw_layer_tables(spark, open_landing(spark, raw), "raw_text_test").collect()}
    assert counts["races"] == (3, 2)
    assert counts["lap_times"] == (6, 2)
    assert counts["pit_stops"] == (2, 2)
    assert counts["drivers"] == (4, 2)
    spark.sql("DROP TABLE raw_text_test.races")
    assert os.path.exists(f"{raw}/2021-03-21/races.csv")


def _contents(wh):
    """All maintained tables without the times of loading."""
    times = {"ingestion_date", "created_date", "updated_date"}
    tables = [("processed", ds.name) for ds in D.ALL] + [("presentation", n) for n in refresh.MAINTAINED[len(D.ALL):]]
    found = {}
    for layer, name in tables:
        rows = wh.read(layer, name)
        found[name] = sorted((str(r) for r in rows.select([c for c in rows.columns if c not in times]).collect()))
    return found


def test_refresh_resumes_after_a_stop_anywhere(spark, workdir, monkeypatch):
    # The second drop corrects points and holds a driver without a surname, whose NULL name matches nothing.
    _drop(f"{workdir}/in", "2020-07-06", 18, False)
    _drop(f"{workdir}/in", "2020-07-13", 15, True)
    landing = TextLanding(spark, f"{workdir}/in")

    def load(name, stop=None):
        wh = Warehouse(spark, f"{workdir}/{name}")
        write = Warehouse.write

        def stopping(self, df, layer, table, **options):
            write(self, df, layer, table, **options)
            if table == stop and refresh.completed_dates(self):
                raise InterruptedError(table)

        with monkeypatch.context() as patch:
            patch.setattr(Warehouse, "write", stopping)
            try:
                refresh.incremental_refresh(wh, landing)
                assert stop is None
            except InterruptedError:
                assert refresh.completed_dates(wh) == {"2020-07-06"}
        refresh.incremental_refresh(wh, landing)
        return _contents(wh)

    whole = load("whole")
    assert whole["race_results"]
    for table in ("results", "race_results", "driver_standings"):
        assert load(f"stopped-{table}", table) == whole, table
