import datetime as dt

from pyspark.sql import functions as F

from pitwall.plans import presentation, reports
from pitwall.plans.presentation import RACE_RESULTS_SCHEMA

# A hand-computed season: race 1 in the first drop, race 2 in the second.
SEASON = [
    # driver, team, race, position, points
    ("A", "X", 1, 1, 25.0), ("B", "X", 1, 3, 15.0), ("C", "Y", 1, 4, 12.0), ("D", "Y", 1, 11, 0.0),
    ("E", "Z", 1, 10, 0.5),
    ("A", "X", 2, None, 0.0), ("B", "X", 2, 5, 10.0), ("C", "Y", 2, 12, 0.0), ("D", "Y", 2, 4, 12.0),
    ("E", "Z", 2, None, 0.0),
]


def _race_results(spark):
    rows = [
        (race, 2020, f"Race {race}", None, "Town", drv, 1, "Nat", team, 1, 1, None, pts, pos,
         "2021-03-21" if race == 1 else "2021-03-28", dt.datetime(2021, 3, 21))
        for drv, team, race, pos, pts in SEASON
    ]
    return spark.createDataFrame(rows, RACE_RESULTS_SCHEMA)


def _scores(spark):
    rr = _race_results(spark).filter(F.col("position") <= 10)
    return rr.select(
        "race_year", F.col("team").alias("team_name"), F.col("driver_name"), "race_id",
        (F.lit(11) - F.col("position")).alias("calculated_points"),
    )


def test_driver_and_team_standings(spark):
    rr = _race_results(spark)
    drivers = {r.driver_name: (r.total_points, r.wins, r["rank"]) for r in presentation.driver_standings(rr).collect()}
    assert drivers == {"A": (25.0, 1, 1), "B": (25.0, 0, 2), "C": (12.0, 0, 3), "D": (12.0, 0, 3),
                       "E": (0.5, 0, 5)}
    teams = {r.team: (r.total_points, r.wins, r["rank"]) for r in presentation.constructor_standings(rr).collect()}
    assert teams == {"X": (50.0, 1, 1), "Y": (24.0, 0, 2), "Z": (0.5, 0, 3)}


def test_dominance_ranking_and_top_k_with_ties(spark):
    scores = _scores(spark)
    assert scores.count() == 6
    ranked = {r.driver_name: (r.total_races, r.total_points, r.avg_points, r.driver_rank)
              for r in reports.dominance_ranking(scores, "driver_name", 1, "driver_rank").collect()}
    assert ranked == {"A": (1, 10, 10.0, 1), "B": (2, 14, 7.0, 2), "C": (1, 7, 7.0, 2), "D": (1, 7, 7.0, 2),
                      "E": (1, 1, 1.0, 5)}
    trend = reports.yearly_trend(scores, "driver_name", 1, 2, "driver_rank", year_as_text=True)
    assert sorted(r.driver_name for r in trend.collect()) == ["A", "B", "C", "D"]
    strict = reports.dominance_ranking(scores, "driver_name", 2, "driver_rank").collect()
    assert [(r.driver_name, r.driver_rank) for r in strict] == [("B", 1)]


def test_era_average_is_decimal(spark):
    out = reports.dominance(_scores(spark), "driver_name", 2, 2020, 2020, exact_average=True).collect()
    assert [(r.driver_name, str(r.avg_points)) for r in out] == [("B", "7.000")]
