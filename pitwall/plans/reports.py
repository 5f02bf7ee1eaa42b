"""Reports over the processed and presentation tables.

Every function is a pure ``DataFrame -> DataFrame`` transform; the jobs module
feeds them the stored tables.  Aggregations are partial (map-side) by
construction, and ranks that could gather many rows in one task use the
bucketed ranking operator.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import expressions as X
from pitwall.operators.asof import join_as_of, validity_intervals
from pitwall.operators.ranking import rank, top_k_with_ties

# Number of value ranges a global or per-group rank is split into.
RANK_BUCKETS = 32


# ------------------------------------------------------------ dominance
def dominance(scores: DataFrame, entity: str, min_races: int, first_year: int | None = None,
              last_year: int | None = None, exact_average: bool = False) -> DataFrame:
    """Top-ten finishes, score total and mean per driver or team name.

    ``total_races`` counts score rows (top-ten finishes, each car for a team);
    only entities with at least ``min_races`` are kept.  With a season range
    (both ends included) the average is exact to three decimals, rounded half up.
    """
    rows = scores
    if first_year is not None and last_year is not None:
        rows = rows.filter(F.col("race_year").between(first_year, last_year))
    agg = rows.groupBy(entity).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("long").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    )
    agg = agg.filter(F.col("total_races") >= min_races)
    if exact_average:
        agg = agg.withColumn("avg_points", X.rounded_mean("total_points", "total_races", 3))
    return agg.select(entity, "total_races", "total_points", "avg_points").orderBy(F.desc("avg_points"))


def dominance_ranking(scores: DataFrame, entity: str, min_races: int, rank_name: str) -> DataFrame:
    """Dominance rows ranked by unrounded average; the minimum applies before ranking."""
    base = dominance(scores, entity, min_races)
    ranked = rank(base, [("avg_points", True)], rank_name, buckets=RANK_BUCKETS)
    return ranked.select(entity, "total_races", "total_points", "avg_points", rank_name).orderBy(rank_name)


def yearly_trend(scores: DataFrame, entity: str, min_races: int, k: int, rank_name: str,
                 year_as_text: bool) -> DataFrame:
    """Per-season score of the entities ranked ``<= k`` all-time (ties included)."""
    chosen = top_k_with_ties(dominance_ranking(scores, entity, min_races, rank_name), rank_name, k)
    chosen = chosen.filter(F.col(entity).isNotNull()).select(entity)
    per_year = (
        scores.join(chosen, entity, "left_semi")
        .groupBy("race_year", entity)
        .agg(
            F.count(F.lit(1)).alias("total_races"),
            F.sum("calculated_points").cast("long").alias("total_points"),
            F.avg("calculated_points").alias("avg_points"),
        )
    )
    year = F.col("race_year").cast("string") if year_as_text else F.col("race_year")
    return per_year.select(year.alias("race_year"), entity, "total_races", "total_points", "avg_points").orderBy(
        "race_year", F.desc("avg_points")
    )


# ------------------------------------------------------- race result views
def race_classification(race_results: DataFrame, year: int, race_name: str) -> DataFrame:
    """One race's rows (all races of that season sharing the name), most points first."""
    return race_results.filter((F.col("race_year") == year) & (F.col("race_name") == race_name)).orderBy(
        F.desc("points")
    )


def driver_points_summary(race_results: DataFrame, year: int, prefix: str | None = None) -> DataFrame:
    rows = race_results.filter(F.col("race_year") == year)
    if prefix is not None:
        rows = rows.filter(F.col("driver_name").startswith(prefix))
    return (
        rows.groupBy("driver_name")
        .agg(F.sum("points").alias("total_points"), F.count_distinct("race_name").alias("total_races"))
        .orderBy(F.desc("total_points"))
    )


def driver_year_points_rank(race_results: DataFrame, years: list[int]) -> DataFrame:
    agg = (
        race_results.filter(F.col("race_year").isin(years))
        .groupBy("race_year", "driver_name")
        .agg(F.sum("points").alias("total_points"), F.count_distinct("race_name").alias("total_races"))
    )
    ranked = rank(agg, [("total_points", True)], "rank", partition=["race_year"])
    return ranked.orderBy("race_year", F.desc("total_points"))


def touched_seasons(race_results: DataFrame, file_date: str) -> DataFrame:
    """Seasons with rows from one drop, their full size and the drop's share."""
    drop = F.col("file_date") == F.lit(file_date)
    seasons = race_results.filter(drop).select("race_year").distinct()
    return (
        race_results.join(seasons, "race_year", "left_semi")
        .groupBy("race_year")
        .agg(F.count(F.lit(1)).alias("season_rows"), F.count_if(drop).alias("drop_rows"))
    )


def driver_season_compare(standings: DataFrame, year_a: int, year_b: int, how: str = "inner") -> DataFrame:
    cols = ["driver_name", "driver_nationality", "total_points", "wins", "rank"]
    a = standings.filter(F.col("race_year") == year_a).select(*[F.col(c).alias(f"{c}_a") for c in cols])
    b = standings.filter(F.col("race_year") == year_b).select(*[F.col(c).alias(f"{c}_b") for c in cols])
    how = {"inner": "inner", "left": "left", "right": "right", "full": "full"}[how]
    return a.join(b, F.col("driver_name_a") == F.col("driver_name_b"), how)


# ------------------------------------------------------------- drivers
def drivers_nationality_filter(drivers: DataFrame, first: str, second: str, born_from: dt.date) -> DataFrame:
    pred = ((F.col("nationality") == first) & (F.col("dob") >= F.lit(born_from))) | (F.col("nationality") == second)
    return drivers.filter(pred).select("name", "nationality", "dob").orderBy(F.desc_nulls_last("dob"))


def nationality_driver_counts(drivers: DataFrame, threshold: int) -> DataFrame:
    return (
        drivers.groupBy("nationality")
        .agg(F.count(F.lit(1)).alias("driver_count"), F.max("dob").alias("latest_dob"))
        .filter(F.col("driver_count") > threshold)
        .orderBy("nationality")
    )


def driver_age_rank(drivers: DataFrame) -> DataFrame:
    """Youngest first within each nationality; one nationality may hold many drivers."""
    base = drivers.select("nationality", "name", "dob", F.unix_date("dob").alias("__day"))
    ranked = rank(base, [("__day", True)], "age_rank", partition=["nationality"], buckets=RANK_BUCKETS)
    return ranked.select("nationality", "name", "dob", "age_rank").orderBy("nationality", "age_rank")


def driver_name_functions(drivers: DataFrame) -> DataFrame:
    return drivers.select(
        "driver_id",
        F.concat(F.col("driver_ref"), F.lit("-"), F.col("code")).alias("new_driver_ref"),
        X.name_token("name", 0).alias("forename"),
        X.name_token("name", 1).alias("surname"),
        F.date_format("dob", "dd-MM-yyyy").alias("dob_text"),
        F.date_add("dob", 1).alias("dob_next"),
    )


# ------------------------------------------------------- circuits and races
def races_in_season(races: DataFrame, year: int, max_round: int, date_from: dt.date | None = None,
                    date_to: dt.date | None = None) -> DataFrame:
    pred = (F.col("race_year") == year) & (F.col("round") <= max_round)
    if date_from is not None and date_to is not None:
        pred = pred & F.to_date("race_timestamp").between(F.lit(date_from), F.lit(date_to))
    return races.filter(pred)


def _circuit_side(circuits: DataFrame, bound: int) -> DataFrame:
    return circuits.filter(F.col("circuit_id") < bound)


def _race_side(races: DataFrame, year: int) -> DataFrame:
    return races.filter(F.col("race_year") == year)


def circuit_races(circuits: DataFrame, races: DataFrame, bound: int, year: int, how: str) -> DataFrame:
    """Circuits below an id bound against one season's races, by any join kind."""
    c = _circuit_side(circuits, bound).select(
        F.col("circuit_id").alias("c_id"), F.col("name").alias("circuit_name"), "location", "country"
    )
    r = _race_side(races, year).select(F.col("circuit_id").alias("r_id"), F.col("name").alias("race_name"), "round")
    joined = c.join(r, F.col("c_id") == F.col("r_id"), how)
    return joined.select("circuit_name", "location", "country", "race_name", "round")


def circuits_with_races(circuits: DataFrame, races: DataFrame, bound: int, year: int) -> DataFrame:
    c = _circuit_side(circuits, bound)
    out = c.join(_race_side(races, year).select("circuit_id"), "circuit_id", "left_semi")
    return out.withColumnRenamed("name", "circuit_name")


def races_without_circuit(circuits: DataFrame, races: DataFrame, bound: int, year: int) -> DataFrame:
    r = _race_side(races, year)
    out = r.join(_circuit_side(circuits, bound).select("circuit_id"), "circuit_id", "left_anti")
    return out.withColumnRenamed("name", "race_name")


# ----------------------------------------------------------- lap analytics
def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """Rows attaining each race's least lap time (ties give several rows).

    The per-race minimum is a partial aggregate, one row per race, which the
    join then matches back; no race's laps are gathered in one task.
    """
    best = lap_times.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds")).filter(
        F.col("milliseconds").isNotNull()
    )
    return lap_times.join(best, ["race_id", "milliseconds"]).select("race_id", "driver_id", "lap", "milliseconds", "time")


def approx_lap_time_quantiles(lap_times: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile lap time per race from a mergeable sketch."""
    rows = lap_times.filter(F.col("milliseconds").isNotNull())
    return rows.groupBy("race_id").agg(
        F.count("milliseconds").alias("laps"),
        F.percentile_approx("milliseconds", 0.5, accuracy).cast("int").alias("p50_ms"),
        F.percentile_approx("milliseconds", 0.9, accuracy).cast("int").alias("p90_ms"),
    )


def approx_distinct_drivers(results: DataFrame, races: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct drivers per season."""
    seasons = races.select("race_id", "race_year").distinct()
    return (
        results.select("race_id", "driver_id")
        .join(seasons, "race_id")
        .groupBy("race_year")
        .agg(F.approx_count_distinct("driver_id", rsd).alias("drivers"))
    )


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    return pit_stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").cast("long").alias("total_ms"),
        F.min("milliseconds").alias("shortest_ms"),
        F.max("milliseconds").alias("longest_ms"),
    )


def qualifying_to_finish(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    q = qualifying.select("race_id", "driver_id", F.col("position").alias("qualifying_position"))
    r = results.select("race_id", "driver_id", "grid", F.col("position_order").alias("finish_order"))
    return q.join(r, ["race_id", "driver_id"]).select(
        "race_id", "driver_id", "qualifying_position", "grid", "finish_order",
        F.when(F.col("grid") != 0, F.col("grid") - F.col("finish_order")).alias("places_gained"),
    )


def race_results_preview(results: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` stored results by race (newest first) and result id; a top-n by design."""
    return (
        results.orderBy(F.desc("race_id"), F.asc("result_id"))
        .limit(n)
        .select("result_id", "race_id", "driver_id", "position", "points")
    )


def lap_position_changes(lap_times: DataFrame) -> DataFrame:
    """Places gained and lost between a driver's laps; laps without a position are passed over."""
    earlier = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    gained = F.last("position", ignorenulls=True).over(earlier) - F.col("position")
    known_lap = F.when(F.col("position").isNotNull(), F.col("lap"))
    return lap_times.withColumn("gained", F.coalesce(gained, F.lit(0))).groupBy("race_id", "driver_id").agg(
        F.min_by("position", known_lap).alias("first_position"),
        F.max_by("position", known_lap).alias("last_position"),
        F.sum(F.greatest("gained", F.lit(0))).cast("long").alias("positions_gained"),
        F.sum(F.greatest(-F.col("gained"), F.lit(0))).cast("long").alias("positions_lost"),
    )


def lap_gap_to_leader(lap_times: DataFrame) -> DataFrame:
    """Race time after each lap and its distance from the least; unknown once a lap's time is missing."""
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timed = F.when(F.col("lap") >= 1, F.col("milliseconds").cast("long"))
    complete = (F.col("lap") >= 1) & (F.count(timed).over(so_far) == F.col("lap"))
    elapsed = lap_times.withColumn("elapsed_ms", F.when(complete, F.sum(timed).over(so_far)))
    leader = F.min("elapsed_ms").over(Window.partitionBy("race_id", "lap"))
    return elapsed.select("race_id", "driver_id", "lap", "elapsed_ms", (F.col("elapsed_ms") - leader).alias("gap_ms"))


def pit_stop_strategy(pit_stops: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Stops and stint lengths per driver, in races whose stops were recorded; a stop ends the stint with its lap."""
    keys = ["race_id", "driver_id"]
    stops = pit_stops.groupBy(keys).agg(F.array_sort(F.collect_list("lap")).alias("stop_laps"))
    laps = lap_times.groupBy(keys).agg(F.collect_list("lap").alias("laps"))
    none = F.array().cast("array<int>")
    drivers = stops.join(laps, keys, "full_outer").join(pit_stops.select("race_id").distinct(), "race_id", "left_semi")
    drivers = drivers.select(*keys, F.coalesce("stop_laps", none).alias("stop_laps"), F.coalesce("laps", none).alias("laps"))
    driven = F.transform("stop_laps", lambda stop: F.size(F.filter("laps", lambda lap: lap <= stop)).cast("long"))
    ends = F.concat(F.array(F.lit(0).cast("long")), driven, F.array(F.size("laps").cast("long")))
    return drivers.withColumn("ends", ends).select(
        *keys,
        F.size("stop_laps").cast("long").alias("stops"),
        F.transform(F.sequence(F.lit(1), F.size("stop_laps") + 1), lambda i: F.get("ends", i) - F.get("ends", i - 1)).alias("stint_laps"),
    )


def season_points_progression(race_results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's points by race and their running total over the season, in order of rounds."""
    driver = ["race_year", "driver_name", "driver_nationality"]
    points = race_results.groupBy(*driver, "race_id").agg(F.sum("points").alias("race_points"))
    rounds = races.groupBy("race_id").agg(F.min("round").alias("round"))
    so_far = Window.partitionBy(driver).orderBy(F.asc_nulls_last("round"), "race_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return points.join(rounds, "race_id", "left").select(
        *driver, "race_id", "round", "race_points", F.sum("race_points").over(so_far).alias("running_points")
    )


def results_as_raced(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Every result with the driver and team as they were known on race day.

    ``races``, ``drivers`` and ``constructors`` are the raw snapshots of all drops; the
    race's date is taken from the newest one.
    """
    newest = races.agg(F.max("file_date").alias("file_date"))
    dates = races.join(F.broadcast(newest), "file_date").groupBy(F.col("raceId").alias("race_id")).agg(F.min("date").alias("race_date"))
    known_drivers = drivers.select(
        F.col("driverId").alias("driver_id"), F.to_date("file_date").alias("at"), X.full_name("name.forename", "name.surname").alias("driver_name"),
        F.col("number").alias("driver_number"), F.col("nationality").alias("driver_nationality"),
    )
    known_teams = constructors.select(F.col("constructorId").alias("constructor_id"), F.to_date("file_date").alias("at"), F.col("name").alias("team"))
    driver_periods = validity_intervals(known_drivers, "driver_id", "at", ["driver_name", "driver_number", "driver_nationality"])
    dated = results.select("result_id", "race_id", "driver_id", "constructor_id", "position", "points").join(dates, "race_id", "left")
    named = join_as_of(dated, driver_periods, "driver_id", "race_date")
    return join_as_of(named, validity_intervals(known_teams, "constructor_id", "at", ["team"]), "constructor_id", "race_date").select(
        "result_id", "race_id", "race_date", "driver_id", "driver_name", "driver_number", "driver_nationality", "constructor_id", "team",
        "position", "points",
    )


#: One driver's season.  ``:season`` and ``:name`` are filled in as values, never as text of the query.
DRIVER_SEASON_RESULTS = """
SELECT race_id, race_name, race_date, driver_name, team, grid, position, points
FROM {race_results}
WHERE race_year = :season AND driver_name = :name
"""


def driver_season_results(race_results: DataFrame, season: int, name: str) -> DataFrame:
    """Races of one season by a driver's exact name, whatever characters it holds."""
    return race_results.sparkSession.sql(DRIVER_SEASON_RESULTS, {"season": season, "name": name}, race_results=race_results)
