"""Raw JSON drops with changed fields and broken lines.  All records are made up for the tests."""

import json
import os

import pytest

from pitwall.operators.tables import Warehouse
from pitwall.plans import archive, raw_checks, reports
from pitwall.sources import datasets as D
from pitwall.sources.landing import TextLanding
from pitwall.sources.schemas import schema


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.writelines(f"{line}\n" for line in lines)


def test_changed_fields_are_listed(spark, workdir):
    whole = {f.name: "x" if f.dataType.typeName() == "string" else 1 for f in D.RESULTS.raw_schema.fields}
    changed = {k: v for k, v in whole.items() if k != "laps"} | {"grid": "1", "sprint": 0}
    write(f"{workdir}/2024-01-07/results.json", [json.dumps(whole)] * 2)
    write(f"{workdir}/2024-01-14/results.json", [json.dumps(changed), json.dumps(changed | {"grid": 2}), json.dumps({"raceId": 1})])
    found = {tuple(r) for r in raw_checks.drift_by_drop(TextLanding(spark, workdir), D.RESULTS).collect()}
    assert found == {
        ("2024-01-14", "sprint", "added", None, "number", 2),
        ("2024-01-14", "grid", "retyped", "number", "text", 2),
        ("2024-01-14", "laps", "missing", "number", None, 0),
    }


def test_broken_lines_are_set_aside_and_the_rest_loads(spark, workdir):
    good = [json.dumps({"raceId": 1, "driverId": d, "stop": 1, "lap": 5, "time": "14:00:00", "duration": "22.1"}) for d in (1, 2)]
    broken = [good[0][:-1], good[0][:-1], "", "no json", good[1].replace('"lap": 5', '"lap": "late"')]
    write(f"{workdir}/in/part-1.json", [good[0], *broken[:3]])
    write(f"{workdir}/in/part-2.json", [*broken[3:], good[1]])
    wh = Warehouse(spark, f"{workdir}/wh")
    for _ in range(2):  # a repeated load changes nothing
        found = raw_checks.load_readable(wh, D.PIT_STOPS, f"{workdir}/in", "2024-01-07").collect()
        assert sorted((r.file_name, r.record) for r in found) == sorted(
            [("part-1.json", good[0][:-1])] * 2 + [("part-2.json", line) for line in broken[3:]]
        )
        assert sorted(r.driver_id for r in wh.read("processed", "pit_stops").collect()) == [1, 2]


RACE_RESULTS = schema("race_id BIGINT, " + archive.COLUMNS)


@pytest.fixture()
def race_results(spark):
    names = ["O'Neil", "x' OR '1'='1", "100% -- ; \\", "O'Neil"]
    rows = [(k, 2020 - k // 3, "GP", None, "Town", name, 1, "N", "T", 1, 1, None, 1.0, 1, None) for k, name in enumerate(names)]
    return spark.createDataFrame(rows, RACE_RESULTS)


def test_names_are_values_whatever_they_hold(race_results):
    for k, name in enumerate(["O'Neil", "x' OR '1'='1", "100% -- ; \\"]):
        assert [r.race_id for r in reports.driver_season_results(race_results, 2020, name).collect()] == [k]
    assert reports.driver_season_results(race_results, 2020, "o'neil").count() == 0


def test_archive_appends_and_takes_its_files_along(spark, workdir, race_results):
    spark.sql(f"CREATE DATABASE archive_test LOCATION '{workdir}/archive'")
    try:
        assert archive.archive_seasons(race_results, "archive_test.seasons", [2019, 1950]).count() == 1
        again = archive.archive_seasons(race_results, "archive_test.seasons", [2019, 2020])
        assert sorted(r.race_year for r in again.collect()) == [2019, 2019, 2020, 2020, 2020]
        assert [r.driver_name for r in again.filter("race_year = 2019").collect()] == ["O'Neil"] * 2
        assert os.listdir(f"{workdir}/archive") == ["seasons"]
        spark.sql("DROP TABLE archive_test.seasons")
        assert os.listdir(f"{workdir}/archive") == []
    finally:
        spark.sql("DROP DATABASE archive_test CASCADE")
