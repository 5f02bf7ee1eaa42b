"""Presentation tables: race results, standings and the era-neutral score.

Each is maintained per drop.  Race results merge the drop's results joined to
their dimensions; standings are summed from the ledger of points for the seasons
the drop touched and replace those season partitions whole; the score table merges the drop's
top-ten finishes, keeping when a row was created and last updated.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sources.schemas import schema

from pitwall.functions import expressions as X
from pitwall.operators.changes import merge_into, overwrite_partitions, touched_values
from pitwall.operators.parallel import side_by_side
from pitwall.operators.tables import Warehouse
from pitwall.plans import points

RACE_RESULTS_SCHEMA = schema(
    "race_id BIGINT, race_year INT, race_name STRING, race_date TIMESTAMP, circuit_location STRING, "
    "driver_name STRING, driver_number INT, driver_nationality STRING, team STRING, grid INT, "
    "fastest_lap INT, race_time STRING, points DOUBLE, position INT, file_date STRING, "
    "created_date TIMESTAMP"
)
DRIVER_STANDINGS_SCHEMA = schema(
    "race_year INT, driver_name STRING, driver_nationality STRING, total_points DOUBLE, wins BIGINT, rank INT"
)
DRIVER_TEAM_STANDINGS_SCHEMA = schema(
    "race_year INT, driver_name STRING, driver_nationality STRING, team STRING, total_points DOUBLE, "
    "wins BIGINT, rank INT"
)
CONSTRUCTOR_STANDINGS_SCHEMA = schema(
    "race_year INT, team STRING, total_points DOUBLE, wins BIGINT, rank INT"
)
STANDINGS_CHANGES_SCHEMA = schema(
    "file_date STRING, race_year INT, driver_name STRING, driver_nationality STRING, points_before DOUBLE, "
    "points_after DOUBLE, wins_before BIGINT, wins_after BIGINT, rank_before INT, rank_after INT"
)
CALCULATED_SCHEMA = schema(
    "race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, "
    "position INT, points DOUBLE, calculated_points INT, created_date TIMESTAMP, updated_date TIMESTAMP"
)

PRESENTATION = {
    "race_results": (RACE_RESULTS_SCHEMA, "race_year"),
    "driver_standings": (DRIVER_STANDINGS_SCHEMA, "race_year"),
    "driver_team_standings": (DRIVER_TEAM_STANDINGS_SCHEMA, "race_year"),
    "constructor_standings": (CONSTRUCTOR_STANDINGS_SCHEMA, "race_year"),
    "calculated_race_results": (CALCULATED_SCHEMA, "race_year"),
    "standings_changes": (STANDINGS_CHANGES_SCHEMA, "file_date"),
    points.LEDGER: (points.LEDGER_SCHEMA, "file_date"),
}


def declare_presentation(wh: Warehouse) -> None:
    for name, (schema, part) in PRESENTATION.items():
        wh.declare("presentation", name, schema, part)


# ---------------------------------------------------------------- race results
def race_results_rows(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    created: dt.datetime,
) -> DataFrame:
    """Results joined to race, circuit, driver and team; orphans drop out.

    The dimension sides are left to adaptive execution: circuits and teams are
    fixed-size and broadcast by size, races and drivers grow with the data and
    are broadcast only while their measured size stays under the threshold.
    """
    race = races.select(
        "race_id", "race_year", F.col("name").alias("race_name"), F.col("race_timestamp").alias("race_date"), "circuit_id"
    )
    circuit = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    driver = drivers.select(
        "driver_id",
        F.col("name").alias("driver_name"),
        F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    team = constructors.select("constructor_id", F.col("name").alias("team"))
    res = results.select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap", F.col("time").alias("race_time"),
        "points", "position", "file_date",
    )
    joined = (
        res.join(race, "race_id")
        .join(circuit, "circuit_id")
        .join(driver, "driver_id")
        .join(team, "constructor_id")
    )
    return joined.select(
        *[c for c in RACE_RESULTS_SCHEMA.fieldNames() if c != "created_date"],
        F.lit(created).cast("timestamp").alias("created_date"),
    )


def merge_race_results(wh: Warehouse, rows: DataFrame, file_date: str, loaded_before: bool = False):
    """Merge one drop on (race_id, driver_name); a stored row matched twice fails the drop.

    The ledger of points gets what the drop changes.  It is rebuilt instead where it can't tell:
    for race results stored before there was a ledger, and for a drop that is loaded again
    (``loaded_before``), perhaps with other rows.
    """
    declare_presentation(wh)
    keys = ("race_id", "driver_name")
    rebuild = loaded_before or (wh.exists("presentation", "race_results") and not wh.exists("presentation", points.LEDGER))
    outcome = merge_into(
        wh, "presentation", "race_results", rows, keys, partition_by="race_year", slice_by="race_id", conflict="target",
        written_before=F.col("file_date") == file_date,
        before_write=None if rebuild else lambda target, source: points.record(wh, file_date, target, source, keys),
    )
    if rebuild:
        points.restate(wh)
    return outcome


# ------------------------------------------------------------------ standings
def standings(race_results: DataFrame, group: list[str]) -> DataFrame:
    """Season totals per group, ranked by points then wins within each season; ``wins`` counts first places."""
    agg = race_results.groupBy("race_year", *group).agg(
        F.sum("points").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    return points.ranked(agg)


def driver_standings(race_results: DataFrame) -> DataFrame:
    return standings(race_results, ["driver_name", "driver_nationality"]).select(*DRIVER_STANDINGS_SCHEMA.fieldNames())


def driver_team_standings(race_results: DataFrame) -> DataFrame:
    return standings(race_results, ["driver_name", "driver_nationality", "team"]).select(
        *DRIVER_TEAM_STANDINGS_SCHEMA.fieldNames()
    )


def constructor_standings(race_results: DataFrame) -> DataFrame:
    return standings(race_results, ["team"]).select(*CONSTRUCTOR_STANDINGS_SCHEMA.fieldNames())


def driver_standings_from_ledger(ledger: DataFrame) -> DataFrame:
    return points.standings(ledger, ["driver_name", "driver_nationality"]).select(*DRIVER_STANDINGS_SCHEMA.fieldNames())


def constructor_standings_from_ledger(ledger: DataFrame) -> DataFrame:
    return points.standings(ledger, ["team"]).select(*CONSTRUCTOR_STANDINGS_SCHEMA.fieldNames())


STANDINGS = {"driver_standings": driver_standings_from_ledger, "constructor_standings": constructor_standings_from_ledger}


def standings_changes(before: DataFrame, after: DataFrame, file_date: str) -> DataFrame:
    """Drivers whose season totals differ between two states of the driver standings.

    A driver absent from a state has NULL values there.  Both states are grouped
    together, which, unlike a join, treats NULL names and nationalities as equal.
    """
    both = before.withColumn("new", F.lit(False)).unionByName(after.withColumn("new", F.lit(True)))
    state = F.struct("total_points", "wins", "rank")
    paired = both.groupBy("race_year", "driver_name", "driver_nationality").agg(
        F.max(F.when(~F.col("new"), state)).alias("before"), F.max(F.when(F.col("new"), state)).alias("after")
    )
    values = [("points", "total_points"), ("wins", "wins"), ("rank", "rank")]
    return paired.filter(~F.col("before").eqNullSafe(F.col("after"))).select(
        F.lit(file_date).alias("file_date"), "race_year", "driver_name", "driver_nationality",
        *[F.col(f"{side}.{name}").alias(f"{short}_{side}") for short, name in values for side in ("before", "after")],
    )


def refresh_standings(wh: Warehouse, seasons: list, file_date: str) -> None:
    """Sum the given seasons from the ledger of points and replace them whole.

    What the drop changed in the driver standings is recorded first, so that a
    rerun after a failure compares with the same earlier state.
    """
    declare_presentation(wh)
    if not seasons:
        return
    ledger = wh.read("presentation", points.LEDGER).filter(F.col("race_year").isin(seasons))
    before = wh.read("presentation", "driver_standings").filter(F.col("race_year").isin(seasons))
    changes = standings_changes(before, driver_standings_from_ledger(ledger), file_date)
    overwrite_partitions(wh, "presentation", "standings_changes", changes, "file_date")
    side_by_side({
        name: partial(overwrite_partitions, wh, "presentation", name, build(ledger), "race_year")
        for name, build in STANDINGS.items()
    })


def rebuild_driver_team_standings(wh: Warehouse) -> None:
    """Full rebuild of the per-team driver standings."""
    declare_presentation(wh)
    wh.write(driver_team_standings(wh.read("presentation", "race_results")), "presentation", "driver_team_standings",
             partition_by="race_year")


# ------------------------------------------------------- era-neutral score
def calculated_rows(results: DataFrame, drivers: DataFrame, constructors: DataFrame, races: DataFrame) -> DataFrame:
    """Top-ten finishes with their era-neutral score ``11 - position``."""
    top = results.filter(F.col("position") <= 10).select("race_id", "driver_id", "constructor_id", "position", "points")
    return (
        top.join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("team_name")), "constructor_id")
        .join(races.select("race_id", "race_year"), "race_id")
        .select(
            "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
            X.era_score("position").alias("calculated_points"),
        )
    )


def merge_calculated(wh: Warehouse, rows: DataFrame, load_time: dt.datetime):
    """Merge on (driver_id, race_id), updating only position, points and score.

    New keys get ``created_date``; matched keys keep it and get ``updated_date``.
    Two source rows with one key fail the drop.
    """
    declare_presentation(wh)
    stamp = F.lit(load_time).cast("timestamp")
    src = rows.withColumn("created_date", stamp).withColumn("updated_date", F.lit(None).cast("timestamp"))
    return merge_into(
        wh,
        "presentation",
        "calculated_race_results",
        src,
        ("driver_id", "race_id"),
        partition_by="race_year",
        slice_by="race_id",
        update_columns=["position", "points", "calculated_points"],
        insert_columns=[c for c in CALCULATED_SCHEMA.fieldNames() if c != "updated_date"],
        on_update={"updated_date": stamp},
        on_insert={"created_date": stamp, "updated_date": F.lit(None).cast("timestamp")},
        conflict="source",
    )


def touched_seasons(rows: DataFrame) -> list:
    return touched_values(rows, "race_year")
