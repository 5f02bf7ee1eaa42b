"""Declarations of the eight raw datasets and their processed form.

Each dataset is described once: its raw schema (names and types as they land),
how a text drop stores it, how raw columns map to processed snake_case
columns, and how a drop is loaded (full replace for dimensions, keyed upsert
for facts).  The ingestion jobs are driven entirely by these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

from pitwall.sources.schemas import schema

# Column names of the lineage stamps every processed table ends with.
LINEAGE = ("data_source", "file_date", "ingestion_date")

# Facts carry no season, so they are partitioned by a block of race ids:
# race_block = race_id DIV RACE_BLOCK.  Blocks are large enough that long
# histories don't end up as thousands of small files.
RACE_BLOCK = 2000
RACE_BLOCK_COLUMN = "race_block"


def _schema(ddl: str) -> T.StructType:
    return schema(ddl)


@dataclass(frozen=True)
class Dataset:
    """One raw dataset and the rules for loading it.

    ``columns`` maps processed names to raw names (or to a SQL expression over
    raw columns) in processed order.  ``keys`` are the processed merge keys of a
    fact; dimensions have none and are replaced whole by each drop.
    """

    name: str
    raw_ddl: str
    columns: tuple[tuple[str, str], ...]
    text_path: str
    text_format: str
    text_options: dict = field(default_factory=dict)
    keys: tuple[str, ...] = ()
    partition_by: str | None = None

    @property
    def raw_schema(self) -> T.StructType:
        return _schema(self.raw_ddl)

    @property
    def landing_schema(self) -> T.StructType:
        """Raw schema plus the drop date, as a landing table stores it."""
        return _schema(self.raw_ddl + ", file_date STRING")

    @property
    def is_fact(self) -> bool:
        return bool(self.keys)

    @property
    def processed_columns(self) -> list[str]:
        return [c for c, _ in self.columns] + list(LINEAGE)


CIRCUITS = Dataset(
    name="circuits",
    raw_ddl=(
        "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
        "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
    ),
    columns=(
        ("circuit_id", "circuitId"),
        ("circuit_ref", "circuitRef"),
        ("name", "name"),
        ("location", "location"),
        ("country", "country"),
        ("latitude", "lat"),
        ("longitude", "lng"),
        ("altitude", "alt"),
    ),
    text_path="circuits.csv",
    text_format="csv",
    text_options={"header": "true"},
)

RACES = Dataset(
    name="races",
    raw_ddl=(
        "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
        "time STRING, url STRING"
    ),
    columns=(
        ("race_id", "raceId"),
        ("race_year", "year"),
        ("round", "round"),
        ("circuit_id", "circuitId"),
        ("name", "name"),
        ("race_timestamp", "race_timestamp"),
    ),
    text_path="races.csv",
    text_format="csv",
    text_options={"header": "true"},
    partition_by="race_year",
)

CONSTRUCTORS = Dataset(
    name="constructors",
    raw_ddl="constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    columns=(
        ("constructor_id", "constructorId"),
        ("constructor_ref", "constructorRef"),
        ("name", "name"),
        ("nationality", "nationality"),
    ),
    text_path="constructors.json",
    text_format="json",
)

DRIVERS = Dataset(
    name="drivers",
    raw_ddl=(
        "driverId BIGINT, driverRef STRING, number INT, code STRING, "
        "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"
    ),
    columns=(
        ("driver_id", "driverId"),
        ("driver_ref", "driverRef"),
        ("number", "number"),
        ("code", "code"),
        ("name", "full_name"),
        ("dob", "dob"),
        ("nationality", "nationality"),
    ),
    text_path="drivers.json",
    text_format="json",
)

RESULTS = Dataset(
    name="results",
    raw_ddl=(
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "grid INT, position INT, positionText STRING, positionOrder INT, points DOUBLE, laps INT, "
        "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
        "fastestLapSpeed FLOAT, statusId INT"
    ),
    columns=(
        ("result_id", "resultId"),
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("constructor_id", "constructorId"),
        ("number", "number"),
        ("grid", "grid"),
        ("position", "position"),
        ("position_text", "positionText"),
        ("position_order", "positionOrder"),
        ("points", "points"),
        ("laps", "laps"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
        ("fastest_lap", "fastestLap"),
        ("rank", "rank"),
        ("fastest_lap_time", "fastestLapTime"),
        ("fastest_lap_speed", "fastestLapSpeed"),
    ),
    text_path="results.json",
    text_format="json",
    keys=("result_id", "race_id"),
    partition_by=RACE_BLOCK_COLUMN,
)

PIT_STOPS = Dataset(
    name="pit_stops",
    raw_ddl=(
        "raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, "
        "milliseconds INT"
    ),
    columns=(
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("stop", "stop"),
        ("lap", "lap"),
        ("time", "time"),
        ("duration", "duration"),
        ("milliseconds", "milliseconds"),
    ),
    text_path="pit_stops.json",
    text_format="json",
    text_options={"multiLine": "true"},
    keys=("race_id", "driver_id", "stop"),
    partition_by=RACE_BLOCK_COLUMN,
)

LAP_TIMES = Dataset(
    name="lap_times",
    raw_ddl="raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
    columns=(
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("lap", "lap"),
        ("position", "position"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
    ),
    text_path="lap_times",
    text_format="csv",
    keys=("race_id", "driver_id", "lap"),
    partition_by=RACE_BLOCK_COLUMN,
)

QUALIFYING = Dataset(
    name="qualifying",
    raw_ddl=(
        "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "position INT, q1 STRING, q2 STRING, q3 STRING"
    ),
    columns=(
        ("qualify_id", "qualifyId"),
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("constructor_id", "constructorId"),
        ("number", "number"),
        ("position", "position"),
        ("q1", "q1"),
        ("q2", "q2"),
        ("q3", "q3"),
    ),
    text_path="qualifying",
    text_format="json",
    text_options={"multiLine": "true"},
    keys=("qualify_id", "race_id"),
    partition_by=RACE_BLOCK_COLUMN,
)

# Load order of a weekly drop: dimensions first, then facts.
ALL = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
BY_NAME = {d.name: d for d in ALL}
DIMENSIONS = tuple(d for d in ALL if not d.is_fact)
FACTS = tuple(d for d in ALL if d.is_fact)


def processed_schema(ds: Dataset) -> T.StructType:
    """Schema of the processed table, lineage columns included."""
    raw = {f.name: f.dataType for f in ds.raw_schema.fields}
    fields = []
    for out, src in ds.columns:
        if src in raw:
            dtype = raw[src]
        elif out == "race_timestamp":
            dtype = T.TimestampType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(out, dtype))
    fields += [
        T.StructField("data_source", T.StringType()),
        T.StructField("file_date", T.StringType()),
        T.StructField("ingestion_date", T.TimestampType()),
    ]
    return T.StructType(fields)
