"""Runnable jobs and reports.

Every function takes a ``SparkSession`` and the landing folder that holds the
raw drops, and returns a ``DataFrame``.  Jobs that maintain tables write them
into a warehouse under the session's shared folder (``spark.checkpoint.dir``)
and return what they stored; reports read the tables as they stand after all
drops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import session
from pitwall.operators import audit, changes, history, tables
from pitwall.plans import archive, build, comparisons, forecast, ingest, points, presentation, quarantine, ratings, refresh, reports, sketches
from pitwall.sources import datasets as D
from pitwall.sources import readers
from pitwall.sources.landing import ParquetLanding

# Parameters the reports use unless told otherwise.
CIRCUIT_BOUND = 70
SEASON = 2019
COMPARE_SEASON = 2020
DRIVER_MIN_RACES = 50
TEAM_MIN_RACES = 100
ERA = (2011, 2020)
TOP_DRIVERS = 10
TOP_TEAMS = 5
NATIONALITY_THRESHOLD = 100
BORN_FROM = dt.date(1990, 1, 1)
PREVIEW_ROWS = 20


def _wh(spark: SparkSession, landing_dir: str):
    return build.built_warehouse(spark, landing_dir)


def _processed(spark, landing_dir, name):
    return _wh(spark, landing_dir).read("processed", name)


def _presentation(spark, landing_dir, name):
    return _wh(spark, landing_dir).read("presentation", name)


def _latest_date(spark, landing_dir) -> str:
    return build.landing(spark, landing_dir).dates()[-1]


# =============================================================== ingestion
def _ingested(name: str):
    def job(spark: SparkSession, landing_dir: str) -> DataFrame:
        return _processed(spark, landing_dir, name)

    job.__name__ = f"ingest_{name}"
    job.__doc__ = (
        f"The processed {name} table after every drop has been loaded in date order "
        f"({'full replace per drop' if not D.BY_NAME[name].is_fact else 'keyed upsert per drop'})."
    )
    return job


ingest_circuits = _ingested("circuits")
ingest_races = _ingested("races")
ingest_constructors = _ingested("constructors")
ingest_drivers = _ingested("drivers")
ingest_results = _ingested("results")
ingest_pit_stops = _ingested("pit_stops")
ingest_lap_times = _ingested("lap_times")
ingest_qualifying = _ingested("qualifying")


def ingest_batch(spark: SparkSession, landing_dir: str, file_date: str | None = None) -> DataFrame:
    """Load all eight datasets of one drop (default: the latest) onto the earlier drops.

    Reloading the latest drop is idempotent, so it runs against the warehouse that
    already holds every drop.  An earlier one gets a warehouse of its own with the
    drops up to it, which leaves the tables of other reports alone.
    """
    land = build.landing(spark, landing_dir)
    earlier = [d for d in land.dates() if file_date and d < file_date]
    if file_date is None or file_date >= _latest_date(spark, landing_dir):
        return refresh.ingest_batch(_wh(spark, landing_dir), land, file_date or _latest_date(spark, landing_dir))
    wh = build.new_warehouse(spark, "batch")
    for d in earlier:
        ingest.load_drop(wh, land, d, at_once=len(D.ALL))
    return refresh.ingest_batch(wh, land, file_date)


def incremental_refresh(spark: SparkSession, landing_dir: str, dates: list[str] | None = None) -> DataFrame:
    """The weekly job over a fresh warehouse: every drop in date order, all twelve tables."""
    wh = build.new_warehouse(spark, "refresh")
    return refresh.incremental_refresh(wh, build.landing(spark, landing_dir), dates)


def full_reload(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Empty the layers and rebuild every table from all drops."""
    wh = build.new_warehouse(spark, "reload")
    return refresh.full_reload(wh, build.landing(spark, landing_dir))


def raw_layer_tables(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Register the raw datasets as catalog tables over their files and count them."""
    wh = build.new_warehouse(spark, "raw")
    return audit.raw_layer_tables(spark, build.landing(spark, landing_dir), wh.create_layer("raw"))


# ====================================================== presentation tables
def race_results(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _presentation(spark, landing_dir, "race_results")


def driver_standings(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _presentation(spark, landing_dir, "driver_standings")


def driver_team_standings(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _presentation(spark, landing_dir, "driver_team_standings")


def constructor_standings(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _presentation(spark, landing_dir, "constructor_standings")


def calculated_race_results(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _presentation(spark, landing_dir, "calculated_race_results")


def calculated_race_results_rebuild(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One-shot rebuild of the score table from the current processed tables (CREATE TABLE AS SELECT)."""
    wh = _wh(spark, landing_dir)
    rows = presentation.calculated_rows(
        wh.read("processed", "results"), wh.read("processed", "drivers"),
        wh.read("processed", "constructors"), wh.read("processed", "races"),
    )
    target = build.new_warehouse(spark, "rebuild")
    target.write(rows, "presentation", "calculated_race_results_rebuild")
    return spark.read.parquet(target.path("presentation", "calculated_race_results_rebuild"))


def touched_seasons(spark: SparkSession, landing_dir: str, file_date: str | None = None) -> DataFrame:
    file_date = file_date or _latest_date(spark, landing_dir)
    return reports.touched_seasons(_presentation(spark, landing_dir, "race_results"), file_date)


def season_results_views(spark: SparkSession, landing_dir: str, year: int = COMPARE_SEASON) -> DataFrame:
    """Publish one season as a session view, a global temporary view and a catalog view."""
    wh = _wh(spark, landing_dir)
    table = wh.register("presentation", "race_results")
    season = spark.table(table).filter(F.col("race_year") == year)
    name = f"season_results_{year}"
    season.createOrReplaceTempView(name)
    season.createOrReplaceGlobalTempView(name)
    spark.sql(f"CREATE OR REPLACE VIEW {wh.database('presentation')}.{name} AS "
              f"SELECT * FROM {table} WHERE race_year = {int(year)}")
    return spark.table(name)


def season_archive(spark: SparkSession, landing_dir: str, seasons: tuple = (COMPARE_SEASON,)) -> DataFrame:
    """Append whole seasons of race results to an archive that the catalog owns."""
    layer = build.new_warehouse(spark, "archive").create_layer("archive")
    return archive.archive_seasons(_presentation(spark, landing_dir, "race_results"), f"{layer}.race_results", seasons)


# ================================================================ reports
def results_as_raced(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All results with driver and team as they were known on race day."""
    land = build.landing(spark, landing_dir)
    return reports.results_as_raced(
        _processed(spark, landing_dir, "results"), land.table(D.RACES), land.table(D.DRIVERS), land.table(D.CONSTRUCTORS)
    )


def drivers_across_seasons(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate distinct drivers over every range of seasons, from stored sketches alone."""
    wh = build.new_warehouse(spark, "season-drivers")
    sketches.add_drops(wh, build.landing(spark, landing_dir))
    return sketches.drivers_across_seasons(wh.read(*sketches.TABLE))


def driver_season_results(spark: SparkSession, landing_dir: str, season: int = SEASON, name: str | None = None) -> DataFrame:
    """One driver's races in one season; by default those of the driver with the most points in it."""
    race_results = _presentation(spark, landing_dir, "race_results")
    if name is None:
        best = race_results.filter((F.col("race_year") == season) & F.col("driver_name").isNotNull()).groupBy("driver_name")
        first = best.agg(F.sum("points").alias("points")).orderBy(F.desc_nulls_last("points"), "driver_name").first()
        name = first["driver_name"] if first else ""
    return reports.driver_season_results(race_results, season, name)


def dominant_drivers(spark, landing_dir, min_races: int = DRIVER_MIN_RACES) -> DataFrame:
    return reports.dominance(_presentation(spark, landing_dir, "calculated_race_results"), "driver_name", min_races)


def dominant_drivers_era(spark, landing_dir, first: int = ERA[0], last: int = ERA[1],
                         min_races: int = DRIVER_MIN_RACES) -> DataFrame:
    scores = _presentation(spark, landing_dir, "calculated_race_results")
    return reports.dominance(scores, "driver_name", min_races, first, last, exact_average=True)


def dominant_teams(spark, landing_dir, min_races: int = TEAM_MIN_RACES) -> DataFrame:
    return reports.dominance(_presentation(spark, landing_dir, "calculated_race_results"), "team_name", min_races)


def dominant_teams_era(spark, landing_dir, first: int = ERA[0], last: int = ERA[1],
                       min_races: int = TEAM_MIN_RACES) -> DataFrame:
    scores = _presentation(spark, landing_dir, "calculated_race_results")
    return reports.dominance(scores, "team_name", min_races, first, last, exact_average=True)


def driver_ranking(spark, landing_dir, min_races: int = DRIVER_MIN_RACES) -> DataFrame:
    scores = _presentation(spark, landing_dir, "calculated_race_results")
    return reports.dominance_ranking(scores, "driver_name", min_races, "driver_rank")


def team_ranking(spark, landing_dir, min_races: int = TEAM_MIN_RACES) -> DataFrame:
    scores = _presentation(spark, landing_dir, "calculated_race_results")
    return reports.dominance_ranking(scores, "team_name", min_races, "team_rank")


def top_drivers_by_year(spark, landing_dir, k: int = TOP_DRIVERS, min_races: int = DRIVER_MIN_RACES) -> DataFrame:
    scores = _presentation(spark, landing_dir, "calculated_race_results")
    return reports.yearly_trend(scores, "driver_name", min_races, k, "driver_rank", year_as_text=True)


def top_teams_by_year(spark, landing_dir, k: int = TOP_TEAMS, min_races: int = TEAM_MIN_RACES) -> DataFrame:
    scores = _presentation(spark, landing_dir, "calculated_race_results")
    return reports.yearly_trend(scores, "team_name", min_races, k, "team_rank", year_as_text=False)


def race_classification(spark, landing_dir, year: int = COMPARE_SEASON, race_name: str | None = None) -> DataFrame:
    """One race's classification; by default the final round of the season."""
    rr = _presentation(spark, landing_dir, "race_results")
    if race_name is None:
        last = (
            _processed(spark, landing_dir, "races").filter(F.col("race_year") == year)
            .orderBy(F.desc("round"), F.desc("race_id")).select("name").first()
        )
        race_name = last["name"] if last else ""
    return reports.race_classification(rr, year, race_name)


def driver_points_summary(spark, landing_dir, year: int = COMPARE_SEASON, prefix: str | None = None) -> DataFrame:
    return reports.driver_points_summary(_presentation(spark, landing_dir, "race_results"), year, prefix)


def driver_year_points_rank(spark, landing_dir, years: tuple = (SEASON, COMPARE_SEASON)) -> DataFrame:
    return reports.driver_year_points_rank(_presentation(spark, landing_dir, "race_results"), list(years))


def driver_season_compare(spark, landing_dir, year_a: int = COMPARE_SEASON, year_b: int = SEASON,
                          how: str = "inner") -> DataFrame:
    return reports.driver_season_compare(_presentation(spark, landing_dir, "driver_standings"), year_a, year_b, how)


def _common_nationalities(drivers: DataFrame) -> list[str]:
    # One row per nationality reaches the driver: bounded by the nationality list.
    rows = (
        drivers.filter(F.col("nationality").isNotNull()).groupBy("nationality").count()
        .orderBy(F.desc("count"), "nationality").limit(2).collect()
    )
    names = [r["nationality"] for r in rows]
    return (names + names + [""])[:2] if names else ["", ""]


def drivers_nationality_filter(spark, landing_dir, first: str | None = None, second: str | None = None,
                               born_from: dt.date = BORN_FROM) -> DataFrame:
    """Drivers of one nationality born on or after a date, or of a second one.

    Without names, the two most common nationalities are used.
    """
    drivers = _processed(spark, landing_dir, "drivers")
    if first is None or second is None:
        first, second = _common_nationalities(drivers)
    return reports.drivers_nationality_filter(drivers, first, second, born_from)


def nationality_driver_counts(spark, landing_dir, threshold: int = NATIONALITY_THRESHOLD) -> DataFrame:
    return reports.nationality_driver_counts(_processed(spark, landing_dir, "drivers"), threshold)


def driver_age_rank_by_nationality(spark, landing_dir) -> DataFrame:
    return reports.driver_age_rank(_processed(spark, landing_dir, "drivers"))


def driver_name_functions(spark, landing_dir) -> DataFrame:
    return reports.driver_name_functions(_processed(spark, landing_dir, "drivers"))


def races_in_season_filter(spark, landing_dir, year: int = SEASON, max_round: int = 5,
                           date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    return reports.races_in_season(_processed(spark, landing_dir, "races"), year, max_round, date_from, date_to)


def _circuit_join(how: str):
    def job(spark: SparkSession, landing_dir: str, bound: int = CIRCUIT_BOUND, year: int = SEASON) -> DataFrame:
        wh = _wh(spark, landing_dir)
        return reports.circuit_races(wh.read("processed", "circuits"), wh.read("processed", "races"), bound, year, how)

    job.__name__ = f"circuit_races_{how}"
    job.__doc__ = f"Circuits below an id bound against one season's races, {how} join."
    return job


circuit_races_inner = _circuit_join("inner")
circuit_races_left = _circuit_join("left")
circuit_races_right = _circuit_join("right")
circuit_races_full = _circuit_join("full")


def circuits_with_races(spark, landing_dir, bound: int = CIRCUIT_BOUND, year: int = SEASON) -> DataFrame:
    wh = _wh(spark, landing_dir)
    return reports.circuits_with_races(wh.read("processed", "circuits"), wh.read("processed", "races"), bound, year)


def races_without_circuit(spark, landing_dir, bound: int = CIRCUIT_BOUND, year: int = SEASON) -> DataFrame:
    wh = _wh(spark, landing_dir)
    return reports.races_without_circuit(wh.read("processed", "circuits"), wh.read("processed", "races"), bound, year)


# ============================================================ lap analytics
def fastest_lap_per_race(spark, landing_dir) -> DataFrame:
    return reports.fastest_lap_per_race(_processed(spark, landing_dir, "lap_times"))


def approx_lap_time_quantiles(spark, landing_dir) -> DataFrame:
    return reports.approx_lap_time_quantiles(_processed(spark, landing_dir, "lap_times"))


def approx_distinct_drivers_per_season(spark, landing_dir) -> DataFrame:
    wh = _wh(spark, landing_dir)
    return reports.approx_distinct_drivers(wh.read("processed", "results"), wh.read("processed", "races"))


def pit_stop_summary(spark, landing_dir) -> DataFrame:
    return reports.pit_stop_summary(_processed(spark, landing_dir, "pit_stops"))


def lap_position_changes(spark, landing_dir) -> DataFrame:
    return reports.lap_position_changes(_processed(spark, landing_dir, "lap_times"))


def lap_gap_to_leader(spark, landing_dir) -> DataFrame:
    return reports.lap_gap_to_leader(_processed(spark, landing_dir, "lap_times"))


def pit_stop_strategy(spark, landing_dir) -> DataFrame:
    wh = _wh(spark, landing_dir)
    return reports.pit_stop_strategy(wh.read("processed", "pit_stops"), wh.read("processed", "lap_times"))


def driver_standings_after_drop(spark, landing_dir, file_date: str | None = None) -> DataFrame:
    """Driver standings as they stood after an earlier drop, by default the one before the latest."""
    dates = build.landing(spark, landing_dir).dates()
    ledger = _presentation(spark, landing_dir, points.LEDGER)
    return presentation.driver_standings_from_ledger(ledger.filter(F.col("file_date") <= (file_date or dates[-2:][0])))


def race_lead_history(spark, landing_dir) -> DataFrame:
    """Who led each race from which lap to which."""
    return comparisons.race_lead_history(_processed(spark, landing_dir, "lap_times"))


def stint_pace(spark, landing_dir) -> DataFrame:
    """Average pace and slowdown per lap in every stint between pit stops."""
    wh = _wh(spark, landing_dir)
    return comparisons.stint_pace(wh.read("processed", "pit_stops"), wh.read("processed", "lap_times"))


def teammate_comparison(spark, landing_dir) -> DataFrame:
    """How often each of two team-mates was ahead, season by season."""
    wh = _wh(spark, landing_dir)
    return comparisons.teammate_comparison(*[wh.read("processed", n) for n in ("results", "qualifying", "races")])


def split_standings(spark, landing_dir) -> DataFrame:
    """Drivers whose season is split over several spellings of their name, with their standing if it were whole."""
    return comparisons.split_standings(_presentation(spark, landing_dir, "driver_standings"))


def points_finish_forecast(spark, landing_dir) -> DataFrame:
    """Each entry's chance of a top-ten finish in the latest season, learned from all earlier ones."""
    wh = _wh(spark, landing_dir)
    return forecast.points_finish_forecast(*[wh.read("processed", n) for n in ("results", "races", "qualifying")])


def driver_season_points_progression(spark, landing_dir) -> DataFrame:
    """Running points total per driver through each season, for title-race charts."""
    wh = _wh(spark, landing_dir)
    return reports.season_points_progression(wh.read("presentation", "race_results"), wh.read("processed", "races"))


def driver_network_rating(spark, landing_dir) -> DataFrame:
    """All drivers rated across eras by whom they beat."""
    return ratings.driver_network_rating(_processed(spark, landing_dir, "results"))


def standings_changes_by_drop(spark, landing_dir) -> DataFrame:
    """What each weekly drop changed in the driver standings, late corrections included."""
    return _presentation(spark, landing_dir, "standings_changes")


def drop_quarantine(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Check every drop before loading and set rows with conflicting keys aside."""
    return quarantine.check_drops(build.landing(spark, landing_dir), session.new_run_folder(spark, "checked-drops"))


def qualifying_to_finish(spark, landing_dir) -> DataFrame:
    wh = _wh(spark, landing_dir)
    return reports.qualifying_to_finish(wh.read("processed", "qualifying"), wh.read("processed", "results"))


def race_results_preview(spark, landing_dir, n: int = PREVIEW_ROWS) -> DataFrame:
    return reports.race_results_preview(_processed(spark, landing_dir, "results"), n)


# ================================================================= audits
def rows_per_race_audit(spark, landing_dir) -> DataFrame:
    wh = _wh(spark, landing_dir)
    return audit.rows_per_race(
        {n: wh.read("processed", n) for n in ("results", "pit_stops", "lap_times", "qualifying")}
    )


def duplicate_key_audit(spark, landing_dir) -> DataFrame:
    raw = build.landing(spark, landing_dir).table(D.RESULTS)
    return audit.duplicate_keys(raw)


def load_count_audit(spark, landing_dir) -> DataFrame:
    return audit.load_counts(refresh.ledger(_wh(spark, landing_dir)))


def orphan_result_audit(spark, landing_dir) -> DataFrame:
    wh = _wh(spark, landing_dir)
    return audit.orphan_results(
        wh.read("processed", "results"), wh.read("processed", "drivers"),
        wh.read("processed", "races"), wh.read("processed", "constructors"),
    )


def table_profile(spark, landing_dir) -> DataFrame:
    wh = _wh(spark, landing_dir)
    return audit.profile({n: wh.read("processed", n) for n in ("circuits", "races")})


def catalog_inventory(spark, landing_dir) -> DataFrame:
    """Register the stored layers in the catalog, refresh them and list them."""
    wh = _wh(spark, landing_dir)
    for ds in D.ALL:
        wh.register("processed", ds.name)
    for name in presentation.PRESENTATION:
        if wh.exists("presentation", name):
            wh.register("presentation", name)
    return audit.catalog_inventory(spark, [wh.database(layer) for layer in ("processed", "presentation")])


# ================================================== row-level change jobs
def _results_copy(spark, landing_dir, purpose):
    """A private copy of the processed results to change in place."""
    src = _wh(spark, landing_dir)
    wh = build.new_warehouse(spark, purpose)
    wh.write(src.read("processed", "results", with_partition_column=True), "processed", "results",
             partition_by=D.RACE_BLOCK_COLUMN)
    return wh


def rescore_top_ten(spark, landing_dir, base: int = 11) -> DataFrame:
    """UPDATE results SET points = base - position WHERE position <= 10, then rewrite the table."""
    wh = _results_copy(spark, landing_dir, "rescore")
    changes.rewrite_table(
        wh, "processed", "results",
        lambda df: changes.update_where(df, F.col("position") <= 10, {"points": F.lit(base) - F.col("position")}),
        partition_by=D.RACE_BLOCK_COLUMN,
    )
    return wh.read("processed", "results")


def delete_outside_top_ten(spark, landing_dir, kind: str = "position") -> DataFrame:
    """DELETE FROM results WHERE position > 10 (or points = 0); emptied partitions disappear."""
    predicate = {"position": F.col("position") > 10, "scoreless": F.col("points") == 0}[kind]
    wh = _results_copy(spark, landing_dir, "delete")
    changes.rewrite_table(wh, "processed", "results", lambda df: changes.delete_where(df, predicate),
                          partition_by=D.RACE_BLOCK_COLUMN)
    return wh.read("processed", "results")


def _results_by_race(spark, landing_dir, append: bool, data_source: str) -> DataFrame:
    land = build.landing(spark, landing_dir)
    wh = build.new_warehouse(spark, "results-by-race")
    wh.declare("processed", "results_by_race", D.processed_schema(D.RESULTS), "race_id")
    for d in land.dates():
        drop = ingest.clean_drop(D.RESULTS, land.drop(D.RESULTS, d))
        rows = ingest.to_processed(D.RESULTS, drop, data_source, d, build.drop_midnight(d)).drop(D.RACE_BLOCK_COLUMN)
        if append:
            changes.drop_partitions_append(wh, "processed", "results_by_race", rows, "race_id")
        else:
            changes.overwrite_partitions(wh, "processed", "results_by_race", rows, "race_id")
    return wh.read("processed", "results_by_race").select(*D.processed_schema(D.RESULTS).fieldNames())


def results_partition_overwrite(spark, landing_dir, data_source: str = ingest.DEFAULT_SOURCE) -> DataFrame:
    """Each drop replaces whole race partitions of a results table partitioned by race."""
    return _results_by_race(spark, landing_dir, append=False, data_source=data_source)


def results_drop_and_append(spark, landing_dir, data_source: str = ingest.DEFAULT_SOURCE) -> DataFrame:
    """Each drop drops its races' partitions, then appends its rows."""
    return _results_by_race(spark, landing_dir, append=True, data_source=data_source)


def drivers_insert_only(spark, landing_dir, data_source: str = ingest.DEFAULT_SOURCE) -> DataFrame:
    """Insert drivers not stored yet from each drop; stored drivers never change."""
    land = build.landing(spark, landing_dir)
    wh = build.new_warehouse(spark, "insert-only")
    for d in land.dates():
        rows = ingest.to_processed(D.DRIVERS, land.drop(D.DRIVERS, d), data_source, d, build.drop_midnight(d))
        if wh.exists("processed", "drivers"):
            stored = wh.read("processed", "drivers")
            new = rows.join(stored.select("driver_id").distinct(), "driver_id", "left_anti")
            staged = tables.stage(spark, new, wh.staging("insert"))
            wh.write(staged, "processed", "drivers", mode="append")
        else:
            wh.write(rows, "processed", "drivers")
    return wh.read("processed", "drivers")


AUDIT_DRIVERS_SCHEMA = "driver_id BIGINT, dob DATE, forename STRING, surname STRING, created_date DATE, updated_date DATE"


def drivers_merge_audit_dates(spark, landing_dir) -> DataFrame:
    """Upsert each drivers snapshot into a slim table with created and updated dates."""
    from pitwall.sources.schemas import schema

    land = build.landing(spark, landing_dir)
    wh = build.new_warehouse(spark, "audit-dates")
    target_schema = schema(AUDIT_DRIVERS_SCHEMA)
    wh.declare("processed", "drivers_audit", target_schema)
    if not wh.exists("processed", "drivers_audit"):
        wh.write(spark.createDataFrame([], target_schema), "processed", "drivers_audit")
    for d in land.dates():
        day = F.lit(dt.date.fromisoformat(d))
        src = land.drop(D.DRIVERS, d).select(
            F.col("driverId").alias("driver_id"), "dob",
            F.col("name.forename").alias("forename"), F.col("name.surname").alias("surname"),
            day.alias("created_date"), F.lit(None).cast("date").alias("updated_date"),
        )
        try:
            changes.merge_into(
                wh, "processed", "drivers_audit", src, ("driver_id",),
                update_columns=["dob", "forename", "surname"],
                insert_columns=["driver_id", "dob", "forename", "surname"],
                on_update={"updated_date": day},
                on_insert={"created_date": day, "updated_date": F.lit(None).cast("date")},
                conflict="target",
            )
        except changes.MergeConflict:
            continue
    return wh.read("processed", "drivers_audit")


# ================================================================= history
DRIVER_COLUMNS = ["driver_id", "driver_ref", "number", "code", "name", "dob", "nationality"]
_HISTORY: dict[tuple, str] = {}


def _driver_snapshot(land, d):
    rows = ingest.to_processed(D.DRIVERS, land.drop(D.DRIVERS, d), "", d, build.drop_midnight(d))
    return rows.select(*DRIVER_COLUMNS)


def _change_log(spark, landing_dir) -> tuple[str, list[str]]:
    """Change table of the processed drivers, one version per drop (built once per session)."""
    land = build.landing(spark, landing_dir)
    dates = land.dates()
    key = (spark.sparkContext.applicationId, build._fingerprint(spark, landing_dir))
    if key in _HISTORY:
        return _HISTORY[key], dates
    path = build.new_warehouse(spark, "history").path("history", "drivers")
    for version, d in enumerate(dates, start=1):
        try:
            history.record_changes(spark, path, _driver_snapshot(land, d), ["driver_id"], version,
                                   build.drop_midnight(d))
        except changes.MergeConflict:
            continue
    _HISTORY[key] = path
    return path, dates


def drivers_change_log(spark, landing_dir) -> DataFrame:
    path, _ = _change_log(spark, landing_dir)
    return history.read_changes(spark, path)


def drivers_as_of_version(spark, landing_dir, version: int | None = None) -> DataFrame:
    """State at a version; by default the one before the latest."""
    path, dates = _change_log(spark, landing_dir)
    version = len(dates) - 1 if version is None else version
    return history.as_of_version(spark, path, ["driver_id"], version)


def drivers_as_of_time(spark, landing_dir, ts: dt.datetime | None = None) -> DataFrame:
    """State at a time; by default noon between the last two drops."""
    path, dates = _change_log(spark, landing_dir)
    if ts is None:
        ts = build.drop_midnight(dates[-2] if len(dates) > 1 else dates[-1]) + dt.timedelta(days=1)
    return history.as_of_timestamp(spark, path, ["driver_id"], ts)


def drivers_history_summary(spark, landing_dir) -> DataFrame:
    path, _ = _change_log(spark, landing_dir)
    return history.summary(spark, path, ["driver_id"])


def _history_copy(spark, landing_dir) -> tuple[str, list[str]]:
    """A private copy of the change table for jobs that append to or rewrite it."""
    path, dates = _change_log(spark, landing_dir)
    copy = build.new_warehouse(spark, "history-copy").path("history", "drivers")
    history.read_changes(spark, path).write.parquet(f"{copy}/rows")
    return copy, dates


def drivers_restore_deleted(spark, landing_dir, version: int = 1) -> DataFrame:
    """Bring back drivers deleted since ``version`` as a new version of inserts."""
    path, dates = _history_copy(spark, landing_dir)
    new_version = len(dates) + 1
    ts = build.drop_midnight(dates[-1]) + dt.timedelta(days=1)
    return history.restore(spark, path, ["driver_id"], version, new_version, ts)


def drivers_purge_history(spark, landing_dir, cutoff: int | None = None) -> DataFrame:
    """Erase superseded history up to a cutoff (default: the version before the latest)."""
    path, dates = _history_copy(spark, landing_dir)
    cutoff = len(dates) - 1 if cutoff is None else cutoff
    return history.purge(spark, path, ["driver_id"], cutoff)


def drivers_history_bootstrap(spark, landing_dir, ts: dt.datetime | None = None) -> DataFrame:
    """Adopt the latest processed drivers as version 0 of a new change table."""
    wh = _wh(spark, landing_dir)
    drivers = wh.read("processed", "drivers").select(*DRIVER_COLUMNS)
    ts = ts or build.drop_midnight(_latest_date(spark, landing_dir))
    path = build.new_warehouse(spark, "bootstrap").path("history", "drivers")
    history.bootstrap(spark, path, drivers, ["driver_id"], ts)
    return history.read_changes(spark, path)


# ================================================================ sources
def scan_parquet_landing(spark, landing_dir, dataset: str = "results") -> DataFrame:
    """Every drop of one raw dataset, with declared types."""
    return ParquetLanding(spark, landing_dir).table(D.BY_NAME[dataset])


def raw_circuits_untyped_from(spark: SparkSession, circuits_csv: str) -> DataFrame:
    """A circuits CSV file read without a schema: every column text, header kept as data."""
    return readers.scan_csv_untyped(spark, circuits_csv)
