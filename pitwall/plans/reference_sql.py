"""Reference SQL (DuckDB dialect) for reports whose result is fully determined.

Each constant computes, straight from the raw tables (registered as views
under their dataset names), what the matching job returns.  The SQL states
the outcome of loading every drop in date order in one pass: a fact key keeps
the row of the latest drop that sent it; a presentation row is built from the
dimensions as they stood in the drop that wrote it.  Tests compare the Spark
jobs with these results; they assume drops whose keys do not conflict.
"""

# Last drop date, and the dimension snapshots as they stand after all drops.
_CURRENT = """
last_drop AS (SELECT max(file_date) AS d FROM drivers),
cur_circuits AS (SELECT * FROM circuits WHERE file_date = (SELECT d FROM last_drop)),
cur_races AS (SELECT * FROM races WHERE file_date = (SELECT d FROM last_drop)),
cur_drivers AS (SELECT * FROM drivers WHERE file_date = (SELECT d FROM last_drop)),
cur_constructors AS (SELECT * FROM constructors WHERE file_date = (SELECT d FROM last_drop))
"""

# Results of each drop after cleaning, and the stored results after all drops.
_RESULTS = """
res_clean AS (SELECT DISTINCT * FROM results),
res_surv AS (
  SELECT * FROM res_clean
  QUALIFY rank() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1),
res_final AS (
  SELECT * FROM res_surv
  QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1)
"""

# Race results: each drop's rows joined to that drop's dimensions, merged on
# (race_id, driver_name); NULL names never match, so every such row stays.
# A new key sent twice in one drop (namesakes in one race) is inserted twice,
# and a later single row for that key then updates both copies.
_RACE_RESULTS = """
rr_all AS (
  SELECT r.raceId AS race_id, ra.year AS race_year, ra.name AS race_name, c.location AS circuit_location,
         d.name.forename || ' ' || d.name.surname AS driver_name, d.number AS driver_number,
         d.nationality AS driver_nationality, k.name AS team, r.grid, r.fastestLap AS fastest_lap,
         r.time AS race_time, r.points, r.position, r.file_date
  FROM res_surv r
  JOIN races ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
  JOIN circuits c ON c.circuitId = ra.circuitId AND c.file_date = r.file_date
  JOIN drivers d ON d.driverId = r.driverId AND d.file_date = r.file_date
  JOIN constructors k ON k.constructorId = r.constructorId AND k.file_date = r.file_date),
rr_keyed AS (
  SELECT *, rank() OVER (PARTITION BY race_id, driver_name ORDER BY file_date DESC) AS newest,
         rank() OVER (PARTITION BY race_id, driver_name ORDER BY file_date) AS oldest
  FROM rr_all WHERE driver_name IS NOT NULL),
rr_copies AS (
  SELECT race_id, driver_name, count(*) FILTER (WHERE oldest = 1) AS first_rows,
         count(*) FILTER (WHERE newest = 1) AS last_rows
  FROM rr_keyed GROUP BY race_id, driver_name),
rr AS (
  SELECT race_id, race_year, race_name, circuit_location, driver_name, driver_number, driver_nationality, team,
         grid, fastest_lap, race_time, points, position, file_date
  FROM rr_all WHERE driver_name IS NULL
  UNION ALL
  SELECT k.race_id, race_year, race_name, circuit_location, k.driver_name, driver_number, driver_nationality, team,
         grid, fastest_lap, race_time, points, position, file_date
  FROM rr_keyed k JOIN rr_copies c ON k.race_id = c.race_id AND k.driver_name = c.driver_name
  JOIN range(1, 1000) AS copies(i) ON copies.i <= CASE WHEN c.last_rows = 1 THEN c.first_rows ELSE 1 END
  WHERE k.newest = 1)
"""

# Era-neutral scores: created from the first drop that staged a key, updated
# (position, points, score) by the last one.
_SCORES = """
calc_all AS (
  SELECT ra.year AS race_year, k.name AS team_name, r.driverId AS driver_id,
         d.name.forename || ' ' || d.name.surname AS driver_name, r.raceId AS race_id, r.position, r.points,
         11 - r.position AS calculated_points, r.file_date
  FROM res_surv r
  JOIN drivers d ON d.driverId = r.driverId AND d.file_date = r.file_date
  JOIN constructors k ON k.constructorId = r.constructorId AND k.file_date = r.file_date
  JOIN races ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
  WHERE r.position <= 10),
calc_first AS (
  SELECT * FROM calc_all QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date) = 1),
calc_last AS (
  SELECT * FROM calc_all QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) = 1),
calc AS (
  SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id, l.position, l.points, l.calculated_points
  FROM calc_first f JOIN calc_last l USING (driver_id, race_id))
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts)


def _standings(group: str) -> str:
    return f"""
SELECT race_year, {group}, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM (SELECT race_year, {group}, sum(points) AS total_points,
             CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
      FROM rr GROUP BY race_year, {group})
"""


DRIVER_STANDINGS = _with(_RESULTS, _RACE_RESULTS) + _standings("driver_name, driver_nationality")
CONSTRUCTOR_STANDINGS = _with(_RESULTS, _RACE_RESULTS) + _standings("team")
DRIVER_TEAM_STANDINGS = _with(_RESULTS, _RACE_RESULTS) + _standings("driver_name, driver_nationality, team")


def _dominance(entity: str, minimum: int, era: tuple[int, int] | None = None) -> str:
    where = f"WHERE race_year BETWEEN {era[0]} AND {era[1]}" if era else ""
    avg = (
        "CAST(((2000 * sum(calculated_points) + count(*)) // (2 * count(*))) AS DECIMAL(20,0)) / 1000"
        if era
        else "avg(calculated_points)"
    )
    cast = "DECIMAL(10,3)" if era else "DOUBLE"
    return f"""
SELECT {entity}, CAST(count(*) AS BIGINT) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       CAST({avg} AS {cast}) AS avg_points
FROM calc {where}
GROUP BY {entity} HAVING count(*) >= {minimum}
ORDER BY avg_points DESC
"""


DOMINANT_DRIVERS = _with(_RESULTS, _SCORES) + _dominance("driver_name", 50)
DOMINANT_DRIVERS_ERA = _with(_RESULTS, _SCORES) + _dominance("driver_name", 50, (2011, 2020))
DOMINANT_TEAMS = _with(_RESULTS, _SCORES) + _dominance("team_name", 100)
DOMINANT_TEAMS_ERA = _with(_RESULTS, _SCORES) + _dominance("team_name", 100, (2011, 2020))


def _ranking(entity: str, minimum: int, rank_name: str) -> str:
    return f"""
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS {rank_name}
FROM ({_dominance(entity, minimum)})
ORDER BY {rank_name}
"""


DRIVER_RANKING = _with(_RESULTS, _SCORES) + _ranking("driver_name", 50, "driver_rank")
TEAM_RANKING = _with(_RESULTS, _SCORES) + _ranking("team_name", 100, "team_rank")


def _trend(entity: str, minimum: int, rank_name: str, k: int, year: str) -> str:
    return f"""
SELECT {year} AS race_year, {entity}, CAST(count(*) AS BIGINT) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM calc
WHERE {entity} IN (SELECT {entity} FROM ({_ranking(entity, minimum, rank_name)})
                   WHERE {rank_name} <= {k} AND {entity} IS NOT NULL)
GROUP BY race_year, {entity}
ORDER BY race_year, avg_points DESC
"""


TOP_DRIVERS_BY_YEAR = _with(_RESULTS, _SCORES) + _trend("driver_name", 50, "driver_rank", 10,
                                                        "CAST(race_year AS VARCHAR)")
TOP_TEAMS_BY_YEAR = _with(_RESULTS, _SCORES) + _trend("team_name", 100, "team_rank", 5, "race_year")

CALCULATED_RACE_RESULTS_REBUILD = _with(_CURRENT, _RESULTS) + """
SELECT ra.year AS race_year, k.name AS team_name, r.driverId AS driver_id,
       d.name.forename || ' ' || d.name.surname AS driver_name, r.raceId AS race_id, r.position, r.points,
       CAST(11 - r.position AS INTEGER) AS calculated_points
FROM res_final r
JOIN cur_drivers d ON d.driverId = r.driverId
JOIN cur_constructors k ON k.constructorId = r.constructorId
JOIN cur_races ra ON ra.raceId = r.raceId
WHERE r.position <= 10
"""

DRIVER_POINTS_SUMMARY = _with(_RESULTS, _RACE_RESULTS) + """
SELECT driver_name, sum(points) AS total_points, CAST(count(DISTINCT race_name) AS BIGINT) AS total_races
FROM rr WHERE race_year = 2020 GROUP BY driver_name ORDER BY total_points DESC
"""

DRIVER_YEAR_POINTS_RANK = _with(_RESULTS, _RACE_RESULTS) + """
SELECT race_year, driver_name, total_points, total_races,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT race_year, driver_name, sum(points) AS total_points,
             CAST(count(DISTINCT race_name) AS BIGINT) AS total_races
      FROM rr WHERE race_year IN (2019, 2020) GROUP BY race_year, driver_name)
ORDER BY race_year, total_points DESC
"""

TOUCHED_SEASONS = _with(_RESULTS, _RACE_RESULTS) + """
SELECT race_year, CAST(count(*) AS BIGINT) AS season_rows,
       CAST(count(*) FILTER (WHERE file_date = (SELECT max(file_date) FROM drivers)) AS BIGINT) AS drop_rows
FROM rr
WHERE race_year IN (SELECT race_year FROM rr WHERE file_date = (SELECT max(file_date) FROM drivers))
GROUP BY race_year
"""


def _fact_final(name: str, keys: str) -> str:
    return f"""
{name}_final AS (
  SELECT * FROM (SELECT DISTINCT * FROM {name})
  QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY file_date DESC) = 1)
"""


FASTEST_LAP_PER_RACE = _with(_fact_final("lap_times", "raceId, driverId, lap")) + """
SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds, time
FROM lap_times_final
WHERE (raceId, milliseconds) IN (SELECT raceId, min(milliseconds) FROM lap_times_final GROUP BY raceId)
"""

PIT_STOP_SUMMARY = _with(_fact_final("pit_stops", "raceId, driverId, stop")) + """
SELECT raceId AS race_id, driverId AS driver_id, CAST(count(*) AS BIGINT) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms, min(milliseconds) AS shortest_ms,
       max(milliseconds) AS longest_ms
FROM pit_stops_final GROUP BY raceId, driverId
"""

QUALIFYING_TO_FINISH = _with(_fact_final("qualifying", "qualifyId, raceId"), _RESULTS) + """
SELECT q.raceId AS race_id, q.driverId AS driver_id, q.position AS qualifying_position, r.grid,
       r.positionOrder AS finish_order,
       CASE WHEN r.grid <> 0 THEN r.grid - r.positionOrder END AS places_gained
FROM qualifying_final q JOIN res_final r ON q.raceId = r.raceId AND q.driverId = r.driverId
"""

ROWS_PER_RACE_AUDIT = _with(
    _RESULTS,
    _fact_final("pit_stops", "raceId, driverId, stop"),
    _fact_final("lap_times", "raceId, driverId, lap"),
    _fact_final("qualifying", "qualifyId, raceId"),
) + """
SELECT race_id, CAST(sum(a) AS BIGINT) AS results_rows, CAST(sum(b) AS BIGINT) AS pit_stop_rows,
       CAST(sum(c) AS BIGINT) AS lap_rows, CAST(sum(d) AS BIGINT) AS qualifying_rows
FROM (SELECT raceId AS race_id, 1 AS a, 0 AS b, 0 AS c, 0 AS d FROM res_final
      UNION ALL SELECT raceId, 0, 1, 0, 0 FROM pit_stops_final
      UNION ALL SELECT raceId, 0, 0, 1, 0 FROM lap_times_final
      UNION ALL SELECT raceId, 0, 0, 0, 1 FROM qualifying_final)
GROUP BY race_id ORDER BY race_id DESC
"""

DUPLICATE_KEY_AUDIT = """
SELECT file_date, raceId AS race_id, driverId AS driver_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT resultId) AS BIGINT) AS result_ids
FROM results GROUP BY file_date, raceId, driverId HAVING count(*) > 1
"""

ORPHAN_RESULT_AUDIT = _with(_CURRENT, _RESULTS) + """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       driverId NOT IN (SELECT driverId FROM cur_drivers) AS missing_driver,
       raceId NOT IN (SELECT raceId FROM cur_races) AS missing_race,
       constructorId NOT IN (SELECT constructorId FROM cur_constructors) AS missing_constructor
FROM res_final
WHERE driverId NOT IN (SELECT driverId FROM cur_drivers)
   OR raceId NOT IN (SELECT raceId FROM cur_races)
   OR constructorId NOT IN (SELECT constructorId FROM cur_constructors)
"""

RACE_RESULTS_PREVIEW = _with(_RESULTS) + """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position, points
FROM res_final ORDER BY raceId DESC, resultId ASC LIMIT 20
"""


def _circuit_races(how: str) -> str:
    return _with(_CURRENT) + f"""
SELECT c.name AS circuit_name, c.location, c.country, r.name AS race_name, r.round
FROM (SELECT * FROM cur_circuits WHERE circuitId < 70) c
{how} JOIN (SELECT * FROM cur_races WHERE year = 2019) r ON c.circuitId = r.circuitId
"""


CIRCUIT_RACES_INNER = _circuit_races("INNER")
CIRCUIT_RACES_LEFT = _circuit_races("LEFT")
CIRCUIT_RACES_RIGHT = _circuit_races("RIGHT")
CIRCUIT_RACES_FULL = _circuit_races("FULL")

DRIVER_NAME_FUNCTIONS = _with(_CURRENT) + """
SELECT driverId AS driver_id, driverRef || '-' || code AS new_driver_ref,
       string_split(name.forename || ' ' || name.surname, ' ')[1] AS forename,
       CASE WHEN len(string_split(name.forename || ' ' || name.surname, ' ')) >= 2
            THEN string_split(name.forename || ' ' || name.surname, ' ')[2] END AS surname,
       strftime(dob, '%d-%m-%Y') AS dob_text, CAST(dob + INTERVAL 1 DAY AS DATE) AS dob_next
FROM cur_drivers
"""

NATIONALITY_DRIVER_COUNTS = _with(_CURRENT) + """
SELECT nationality, CAST(count(*) AS BIGINT) AS driver_count, max(dob) AS latest_dob
FROM cur_drivers GROUP BY nationality HAVING count(*) > 100 ORDER BY nationality
"""

DRIVER_AGE_RANK_BY_NATIONALITY = _with(_CURRENT) + """
SELECT nationality, name.forename || ' ' || name.surname AS name, dob,
       CAST(rank() OVER (PARTITION BY nationality ORDER BY dob DESC NULLS LAST) AS INTEGER) AS age_rank
FROM cur_drivers ORDER BY nationality, age_rank
"""

RESULTS_AS_RACED = _with(_RESULTS) + """,
race_dates AS (
  SELECT raceId, min(date) AS race_date FROM races
  WHERE file_date = (SELECT max(file_date) FROM races) GROUP BY raceId),
dated AS (SELECT r.*, d.race_date FROM res_final r LEFT JOIN race_dates d ON d.raceId = r.raceId)
SELECT r.resultId AS result_id, r.raceId AS race_id, r.race_date, r.driverId AS driver_id,
       d.name.forename || ' ' || d.name.surname AS driver_name, d.number AS driver_number,
       d.nationality AS driver_nationality, r.constructorId AS constructor_id, k.name AS team, r.position, r.points
FROM dated r
LEFT JOIN drivers d ON d.driverId = r.driverId
LEFT JOIN constructors k ON k.constructorId = r.constructorId
-- The latest snapshot up to race day comes first, else the earliest one.
QUALIFY row_number() OVER (
  PARTITION BY r.resultId, r.raceId
  ORDER BY coalesce(CAST(d.file_date AS DATE) <= r.race_date, false) DESC,
           CASE WHEN CAST(d.file_date AS DATE) <= r.race_date THEN d.file_date END DESC, d.file_date,
           coalesce(CAST(k.file_date AS DATE) <= r.race_date, false) DESC,
           CASE WHEN CAST(k.file_date AS DATE) <= r.race_date THEN k.file_date END DESC, k.file_date) = 1
"""

RACE_LEAD_HISTORY = _with(_fact_final("lap_times", "raceId, driverId, lap")) + """,
led AS (
  SELECT raceId, lap, min(driverId) AS driverId FROM lap_times_final
  WHERE position = 1 GROUP BY raceId, lap HAVING count(*) = 1),
-- A run starts where the lap before had another leader, or none that is known.
starts AS (
  SELECT *, CASE WHEN lag(lap) OVER w = lap - 1 AND lag(driverId) OVER w = driverId THEN 0 ELSE 1 END AS starts
  FROM led WINDOW w AS (PARTITION BY raceId ORDER BY lap)),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY raceId ORDER BY lap) AS run FROM starts)
SELECT raceId AS race_id, min(driverId) AS driver_id, min(lap) AS first_lap, max(lap) AS last_lap,
       CAST(max(lap) - min(lap) + 1 AS INTEGER) AS laps_led
FROM runs GROUP BY raceId, run
"""

TEAMMATE_COMPARISON = _with(_CURRENT, _RESULTS, _fact_final("qualifying", "qualifyId, raceId")) + """,
years AS (SELECT raceId, min(year) AS race_year FROM cur_races GROUP BY raceId),
raced AS (SELECT * FROM res_final QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId) = 1),
timed AS (SELECT * FROM qualifying_final QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY qualifyId) = 1)
SELECT y.race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       CAST(count(*) AS BIGINT) AS races,
       CAST(count(*) FILTER (WHERE a.positionOrder < b.positionOrder) AS BIGINT) AS a_ahead,
       CAST(count(*) FILTER (WHERE b.positionOrder < a.positionOrder) AS BIGINT) AS b_ahead,
       CAST(count(*) FILTER (WHERE qa.position < qb.position) AS BIGINT) AS a_qualified_ahead,
       CAST(count(*) FILTER (WHERE qb.position < qa.position) AS BIGINT) AS b_qualified_ahead
FROM raced a
JOIN raced b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
JOIN years y ON y.raceId = a.raceId
LEFT JOIN timed qa ON qa.raceId = a.raceId AND qa.driverId = a.driverId
LEFT JOIN timed qb ON qb.raceId = b.raceId AND qb.driverId = b.driverId
GROUP BY ALL
"""

SPLIT_STANDINGS = _with(_RESULTS, _RACE_RESULTS) + f""",
stood AS ({_standings("driver_name, driver_nationality")}),
whole AS (
  SELECT race_year, upper(regexp_replace(trim(driver_name, ' '), ' +', ' ', 'g')) AS name, driver_nationality,
         list_sort(list(DISTINCT driver_name)) AS spellings, sum(total_points) AS total_points,
         CAST(sum(wins) AS BIGINT) AS wins
  FROM stood GROUP BY ALL)
SELECT race_year, name, driver_nationality, spellings, total_points, wins, rank
FROM (SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
      FROM whole)
WHERE len(spellings) > 1
"""

QUERIES = {
    "race_lead_history": RACE_LEAD_HISTORY,
    "teammate_comparison": TEAMMATE_COMPARISON,
    "split_standings": SPLIT_STANDINGS,
    "results_as_raced": RESULTS_AS_RACED,
    "driver_standings": DRIVER_STANDINGS,
    "constructor_standings": CONSTRUCTOR_STANDINGS,
    "driver_team_standings": DRIVER_TEAM_STANDINGS,
    "dominant_drivers": DOMINANT_DRIVERS,
    "dominant_drivers_era": DOMINANT_DRIVERS_ERA,
    "dominant_teams": DOMINANT_TEAMS,
    "dominant_teams_era": DOMINANT_TEAMS_ERA,
    "driver_ranking": DRIVER_RANKING,
    "team_ranking": TEAM_RANKING,
    "top_drivers_by_year": TOP_DRIVERS_BY_YEAR,
    "top_teams_by_year": TOP_TEAMS_BY_YEAR,
    "calculated_race_results_rebuild": CALCULATED_RACE_RESULTS_REBUILD,
    "driver_points_summary": DRIVER_POINTS_SUMMARY,
    "driver_year_points_rank": DRIVER_YEAR_POINTS_RANK,
    "touched_seasons": TOUCHED_SEASONS,
    "fastest_lap_per_race": FASTEST_LAP_PER_RACE,
    "pit_stop_summary": PIT_STOP_SUMMARY,
    "qualifying_to_finish": QUALIFYING_TO_FINISH,
    "rows_per_race_audit": ROWS_PER_RACE_AUDIT,
    "duplicate_key_audit": DUPLICATE_KEY_AUDIT,
    "orphan_result_audit": ORPHAN_RESULT_AUDIT,
    "race_results_preview": RACE_RESULTS_PREVIEW,
    "circuit_races_inner": CIRCUIT_RACES_INNER,
    "circuit_races_left": CIRCUIT_RACES_LEFT,
    "circuit_races_right": CIRCUIT_RACES_RIGHT,
    "circuit_races_full": CIRCUIT_RACES_FULL,
    "driver_name_functions": DRIVER_NAME_FUNCTIONS,
    "nationality_driver_counts": NATIONALITY_DRIVER_COUNTS,
    "driver_age_rank_by_nationality": DRIVER_AGE_RANK_BY_NATIONALITY,
}
