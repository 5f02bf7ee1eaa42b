"""Standings kept as a ledger of changes against standings computed from all results."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from pitwall.plans import build, points, presentation, refresh
from pitwall.plans.compare import differences

KEYS = ("race_id", "driver_name")


def drop(spark, results, file_date):
    """Made-up race results: ``(race, driver, team, position, points)``, two seasons of five races."""
    rows = [
        (race, 2020 + race // 5, f"Race {race}", None, "Town", driver, 1, "Nat", team, 1, 1, None, won, position, file_date, dt.datetime(2021, 1, 1))
        for race, driver, team, position, won in results
    ]
    return spark.createDataFrame(rows, presentation.RACE_RESULTS_SCHEMA)


def check(wh):
    stored, ledger = wh.read("presentation", "race_results"), wh.read("presentation", points.LEDGER)
    assert differences(presentation.driver_standings(stored).collect(), presentation.driver_standings_from_ledger(ledger).collect()) == []
    assert differences(presentation.constructor_standings(stored).collect(), presentation.constructor_standings_from_ledger(ledger).collect()) == []


def test_ledger_follows_corrections_team_changes_and_reruns(spark):
    draw, wh = random.Random(4), build.new_warehouse(spark, "points-test")
    names = [f"D{n}" for n in range(6)]
    for number in range(4):
        results = [
            (race, name, draw.choice("XYZ"), draw.choice([1, 2, 3, None]), draw.choice([0.0, 0.5, 4.5, 10.0, None]))
            for race in range(10) for name in names if draw.random() < 0.5
        ]
        # A result without a name is new each time; a name that comes twice for a new race is stored twice.
        results += [(number, None, "X", 1, 8.0), (10 + number, "D9", "Y", 1, 9.0), (10 + number, "D9", "Z", 2, 6.0)]
        if number:
            results.append((9 + number, "D9", "Z", 3, 1.5))
        rows = drop(spark, results, f"2021-01-0{number + 1}")
        presentation.merge_race_results(wh, rows, f"2021-01-0{number + 1}")
        check(wh)
    presentation.merge_race_results(wh, rows, "2021-01-04")
    check(wh)
    other = drop(spark, [(3, "D1", "Z", 1, 99.0)], "2021-01-04")
    presentation.merge_race_results(wh, other, "2021-01-04", loaded_before=True)
    check(wh)


def test_removed_results_leave_the_standings(spark):
    stored = drop(spark, [(1, "A", "X", 1, 9.0), (2, "A", "X", 2, 6.0), (1, "B", "X", 2, None)], "d")
    removed = stored.filter("driver_name = 'B' OR race_id = 2")
    changes = stored.selectExpr("*", "1L AS change").unionByName(removed.selectExpr("*", "-1L AS change"))
    ledger = points.account(changes, F.lit("d"))
    assert [tuple(r) for r in presentation.driver_standings_from_ledger(ledger).collect()] == [(2020, "A", "Nat", 9.0, 1, 1)]


def test_standings_after_an_earlier_drop(spark, data_dir):
    landing = build.landing(spark, os.path.join(data_dir, "sf0.001"))
    wh, dates = build.new_warehouse(spark, "after-drop-test"), landing.dates()[:3]
    refresh.incremental_refresh(wh, landing, dates[:2])
    then = wh.read("presentation", "driver_standings").collect()
    refresh.incremental_refresh(wh, landing, dates)
    check(wh)
    ledger = wh.read("presentation", points.LEDGER).filter(f"file_date <= '{dates[1]}'")
    assert differences(presentation.driver_standings_from_ledger(ledger).collect(), then) == []
