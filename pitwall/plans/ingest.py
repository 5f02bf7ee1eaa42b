"""Ingestion of one weekly drop into the processed layer.

Dimensions (circuits, races, constructors, drivers) arrive as full snapshots
and replace their table.  Facts (results, pit stops, lap times, qualifying)
are upserted on their keys, writing only the races the drop contains.
Every processed row carries the source text, the drop date and the load time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import expressions as X
from pitwall.operators.changes import MergeConflict, merge_into
from pitwall.operators.parallel import side_by_side
from pitwall.operators.tables import Warehouse
from pitwall.sources import datasets as D
from pitwall.sources.landing import Landing

# Source text stamped on processed rows by the weekly batch runs.
DEFAULT_SOURCE = "Ergast API"


def declare_processed(wh: Warehouse) -> None:
    """Register the processed schemas so reads never infer types."""
    for ds in D.ALL:
        wh.declare("processed", ds.name, D.processed_schema(ds), ds.partition_by)


def clean_drop(ds: D.Dataset, raw: DataFrame) -> DataFrame:
    """Drop-level cleaning of a fact: identical rows count once.

    For results, among rows of one race and driver the lowest ``resultId``
    survives; rows tied on it are kept so the merge reports the conflict.

    The rows are laid out by race first.  Repeats and conflicts lie within a race and
    storage is by blocks of races, so this is the only time that they are shuffled.
    Repeats are found by sorting in the order in which the merge checks keys and the
    table is written, so neither sorts again.
    """
    if not ds.is_fact:
        return raw
    raw = raw.repartitionByRange("raceId")
    if ds is D.RESULTS:
        w = Window.partitionBy("file_date", "raceId", "driverId").orderBy("resultId")
        raw = raw.withColumn("__r", F.rank().over(w)).filter("__r = 1").drop("__r")
    raw_name = dict(ds.columns)
    keys = [raw_name[k] for k in ds.keys]
    rest = [c for c in raw.columns if c not in keys]
    raw = raw.withColumn(D.RACE_BLOCK_COLUMN, race_block(F.col("raceId")))
    w = Window.partitionBy(D.RACE_BLOCK_COLUMN, *keys).orderBy(*rest)
    # Only the first of several equal rows has a number equal to its rank.
    numbered = raw.withColumns({"__n": F.row_number().over(w), "__r": F.rank().over(w)})
    return numbered.filter("__n = __r").drop("__n", "__r")


def to_processed(ds: D.Dataset, raw: DataFrame, data_source: str, file_date: str, load_time: dt.datetime) -> DataFrame:
    """Raw rows of one drop in processed form: snake_case columns and lineage."""
    if ds is D.RACES:
        raw = raw.withColumn("race_timestamp", X.race_timestamp("date", "time"))
    if ds is D.DRIVERS:
        raw = raw.withColumn("full_name", X.full_name("name.forename", "name.surname"))
    columns = [F.col(src).alias(dst) for dst, src in ds.columns]
    columns += [value.alias(name) for name, value in X.lineage(data_source, file_date, load_time).items()]
    if ds.partition_by == D.RACE_BLOCK_COLUMN:
        known = D.RACE_BLOCK_COLUMN in raw.columns
        columns.append(F.col(D.RACE_BLOCK_COLUMN) if known else race_block(F.col("raceId")).alias(D.RACE_BLOCK_COLUMN))
    return raw.select(*columns)


def race_block(race_id) -> F.Column:
    """Partition value of a fact row: its block of race ids."""
    return F.floor(race_id / F.lit(D.RACE_BLOCK)).cast("int")


@dataclass
class LoadReport:
    table_name: str
    drop_rows: int
    stored_rows: int
    status: str
    touched: list


def load_dataset(
    wh: Warehouse,
    landing: Landing,
    ds: D.Dataset,
    file_date: str,
    data_source: str = DEFAULT_SOURCE,
    load_time: dt.datetime | None = None,
    drop_rows: int | None = None,
    count_stored: bool = True,
) -> LoadReport:
    """Load one dataset of one drop from a landing folder."""
    raw = landing.drop(ds, file_date)
    return load_rows(wh, ds, raw, file_date, data_source, load_time, drop_rows, count_stored)


def load_rows(
    wh: Warehouse,
    ds: D.Dataset,
    raw: DataFrame,
    file_date: str,
    data_source: str = DEFAULT_SOURCE,
    load_time: dt.datetime | None = None,
    drop_rows: int | None = None,
    count_stored: bool = True,
) -> LoadReport:
    """Load one drop's raw rows: replace a dimension, upsert a fact.

    A fact drop whose keys conflict is rejected and leaves the table as it was.
    """
    load_time = load_time or X.utc_now()
    declare_processed(wh)
    drop_rows = raw.count() if drop_rows is None else drop_rows
    processed = to_processed(ds, clean_drop(ds, raw), data_source, file_date, load_time)
    status, touched = "loaded", []
    if not ds.is_fact:
        wh.write(processed, "processed", ds.name, partition_by=ds.partition_by)
    elif drop_rows == 0 and wh.exists("processed", ds.name):
        status = "empty"
    else:
        try:
            outcome = merge_into(
                wh,
                "processed",
                ds.name,
                processed,
                ds.keys,
                partition_by=ds.partition_by,
                partition_follows_key=True,
                slice_by="race_id",
                conflict="source",
                written_before=F.col("file_date") == file_date,
            )
            touched = outcome.touched_partitions
        except MergeConflict:
            status = "rejected"
    stored = wh.count("processed", ds.name) if count_stored else -1
    return LoadReport(ds.name, drop_rows, stored, status, touched)


def load_drop(
    wh: Warehouse,
    landing: Landing,
    file_date: str,
    data_source: str = DEFAULT_SOURCE,
    load_time: dt.datetime | None = None,
    at_once: int = 1,
) -> list[LoadReport]:
    """Load all eight datasets of one drop, ``at_once`` at a time, each committing on its own."""
    load_time = load_time or X.utc_now()
    sizes = landing.drop_counts(file_date)
    declare_processed(wh)

    def load(ds: D.Dataset) -> LoadReport:
        return load_dataset(wh, landing, ds, file_date, data_source, load_time, sizes[ds.name], count_stored=False)

    reports = list(side_by_side({ds.name: partial(load, ds) for ds in D.ALL}, at_once).values())
    stored = wh.counts([("processed", ds.name) for ds in D.ALL])
    for r in reports:
        r.stored_rows = stored[r.table_name]
    return reports


def drop_rows_written(wh: Warehouse, ds: D.Dataset, file_date: str, touched: list | None = None) -> DataFrame:
    """Processed rows last written by one drop (``file_date = D``).

    ``touched`` restricts the scan to the race blocks that drop wrote.
    """
    df = wh.read("processed", ds.name, with_partition_column=ds.partition_by == D.RACE_BLOCK_COLUMN)
    if touched is not None and ds.partition_by == D.RACE_BLOCK_COLUMN:
        df = df.filter(F.col(D.RACE_BLOCK_COLUMN).isin(touched))
    df = df.filter(F.col("file_date") == F.lit(file_date))
    if D.RACE_BLOCK_COLUMN in df.columns:
        df = df.drop(D.RACE_BLOCK_COLUMN)
    return df
