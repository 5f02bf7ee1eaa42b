"""Forecast who finishes in the top ten, from what is known before a race starts.

A logistic regression learns from all seasons before the latest one.  It sees an entry's
place on the grid and in qualifying, and how often its driver and team finished in the top
ten in earlier seasons.  Nothing that happens in a race enters its own forecast.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.tables import stage
from pitwall.plans.comparisons import race_years
from pitwall.session import new_run_folder

#: Places that count as success.
TOP = 10

#: A pit-lane start and an unknown place count as this one; later places do too.
LAST_PLACE = 30

#: Entries at the average rate that everyone's record starts with, so that a few races don't decide.
PRIOR = 10

FEATURES = ["grid_place", "front_grid", "qualified", "driver_career", "driver_recent", "team_career", "team_recent"]


def _record(entries: DataFrame, who: str, name: str) -> DataFrame:
    """Per ``who`` and season, the entries and successes before it: of all earlier seasons, and of the last one entered.

    Seasons are summed first, so a window holds one row per season however many races there are.
    """
    seasons = entries.groupBy(who, "race_year").agg(F.count(F.lit(1)).alias("n"), F.sum("success").alias("k"))
    order = Window.partitionBy(who).orderBy("race_year")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return seasons.select(
        who, "race_year",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{name}_career_n"),
        F.coalesce(F.sum("k").over(before), F.lit(0)).alias(f"{name}_career_k"),
        F.coalesce(F.lag("n").over(order), F.lit(0)).alias(f"{name}_recent_n"),
        F.coalesce(F.lag("k").over(order), F.lit(0)).alias(f"{name}_recent_k"),
    )


def _place(place: str) -> Column:
    known = F.when(F.col(place) >= 1, F.least(F.col(place), F.lit(LAST_PLACE)))
    return F.coalesce(known, F.lit(LAST_PLACE)).cast("double")


def entry_features(results: DataFrame, races: DataFrame, qualifying: DataFrame, share: float) -> DataFrame:
    """Every result of a known race with ``FEATURES`` and ``success`` (1 for a top-ten finish, else 0).

    ``share`` is the rate that a driver or team without a record gets.
    """
    success = F.coalesce((F.col("position") <= TOP).cast("int"), F.lit(0))
    entries = results.join(race_years(races), "race_id").select(
        "result_id", "race_id", "driver_id", "constructor_id", "race_year", "grid", success.alias("success")
    )
    timed = qualifying.groupBy("race_id", "driver_id").agg(F.min("position").alias("timed"))
    known = (
        entries.join(timed, ["race_id", "driver_id"], "left")
        .join(_record(entries, "driver_id", "driver"), ["driver_id", "race_year"])
        .join(_record(entries, "constructor_id", "team"), ["constructor_id", "race_year"])
    )
    rates = [
        ((F.col(f"{name}_k") + PRIOR * share) / (F.col(f"{name}_n") + PRIOR)).alias(name)
        for name in ("driver_career", "driver_recent", "team_career", "team_recent")
    ]
    return known.select(
        "result_id", "race_id", "driver_id", "race_year", "success",
        _place("grid").alias("grid_place"),
        F.coalesce(F.col("grid").between(1, TOP), F.lit(False)).cast("double").alias("front_grid"),
        F.when(F.col("timed") >= 1, _place("timed")).otherwise(_place("grid")).alias("qualified"),
        *rates,
    )


def points_finish_forecast(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """The chance of a top-ten finish for every entry of the latest season with results.

    Without earlier seasons to learn from, every entry has an even chance.
    """
    spark = results.sparkSession
    seasons = results.join(race_years(races), "race_id").groupBy("race_year").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("position") <= TOP).alias("k")
    ).collect()  # a row per season
    last_year = max((s.race_year for s in seasons), default=0)
    past = [s for s in seasons if s.race_year < last_year]
    columns = ["result_id", "race_id", "driver_id"]
    share = sum(s.k for s in past) / sum(s.n for s in past) if past else 0.5
    entries = entry_features(results, races, qualifying, share)
    if not past or share in (0.0, 1.0):
        return entries.filter(F.col("race_year") == last_year).select(*columns, F.lit(share).alias("probability"))
    # Training reads the entries many times; they are joined once.
    entries = stage(spark, entries, new_run_folder(spark, "forecast-entries"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(entries)
    learner = LogisticRegression(labelCol="success", maxIter=30, regParam=1e-4)
    model = learner.fit(vectors.filter(F.col("race_year") < last_year))
    forecast = model.transform(vectors.filter(F.col("race_year") == last_year))
    return forecast.select(*columns, F.get(vector_to_array("probability"), F.lit(1)).alias("probability"))
