"""The weekly job: ingest a drop, then bring every presentation table up to date.

Dates are applied in ascending order.  Each completed date is written to a
small run ledger in the warehouse; a rerun skips completed dates and redoes a
date that stopped part-way (every step is idempotent: dimensions are replaced,
facts and presentation rows are merged on keys, standings are recomputed).
Steps that don't need each other run side by side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sources.schemas import schema

from pitwall.functions import expressions as X
from pitwall.operators.changes import MergeConflict
from pitwall.operators.parallel import side_by_side
from pitwall.operators.tables import Warehouse
from pitwall.plans import ingest, presentation
from pitwall.sources import datasets as D
from pitwall.sources.landing import Landing

LEDGER_SCHEMA = schema(
    "file_date STRING, table_name STRING, drop_rows BIGINT, staged_rows BIGINT, stored_rows BIGINT, "
    "status STRING, loaded_at TIMESTAMP"
)
# The twelve tables the weekly job maintains, in the order it writes them.
MAINTAINED = [ds.name for ds in D.ALL] + [
    "race_results",
    "driver_standings",
    "constructor_standings",
    "calculated_race_results",
]


def _ledger_path(wh: Warehouse) -> str:
    return f"{wh.root}/_runs/refresh"


def ledger(wh: Warehouse) -> DataFrame:
    """Rows of every completed date."""
    path = _ledger_path(wh)
    from pitwall.operators import fs

    if not fs.exists(wh.spark, path):
        return wh.spark.createDataFrame([], LEDGER_SCHEMA)
    return wh.spark.read.schema(LEDGER_SCHEMA).parquet(path)


def completed_dates(wh: Warehouse) -> set[str]:
    # One row per completed weekly drop: bounded by the number of weeks.
    return {r.file_date for r in ledger(wh).select("file_date").distinct().collect()}


def refresh_date(
    wh: Warehouse,
    landing: Landing,
    file_date: str,
    data_source: str = ingest.DEFAULT_SOURCE,
    load_time: dt.datetime | None = None,
) -> list[tuple]:
    """Apply one drop to all twelve tables; returns its ledger rows."""
    load_time = load_time or X.utc_now()
    presentation.declare_presentation(wh)
    loaded_before = file_date in completed_dates(wh)
    loaded = ingest.load_drop(wh, landing, file_date, data_source, load_time, at_once=len(D.ALL))
    reports = {r.table_name: r for r in loaded}
    rows = [(file_date, r.table_name, r.drop_rows, r.drop_rows, r.stored_rows, r.status, load_time) for r in reports.values()]

    results_d = ingest.drop_rows_written(wh, D.RESULTS, file_date, reports["results"].touched)
    races = wh.read("processed", "races")
    circuits = wh.read("processed", "circuits")
    drivers = wh.read("processed", "drivers")
    constructors = wh.read("processed", "constructors")

    def results() -> tuple[int, str]:
        rows = presentation.race_results_rows(results_d, races, circuits, drivers, constructors, load_time)
        try:
            outcome = presentation.merge_race_results(wh, rows, file_date, loaded_before)
        except MergeConflict:
            return 0, "rejected"
        presentation.refresh_standings(wh, outcome.source_partitions, file_date)
        return outcome.source_rows, "merged"

    def scores() -> tuple[int, str]:
        rows = presentation.calculated_rows(results_d, drivers, constructors, races)
        try:
            return presentation.merge_calculated(wh, rows, load_time).source_rows, "merged"
        except MergeConflict:
            return rows.count(), "rejected"

    done = side_by_side({"results": results, "scores": scores})
    (rr_staged, rr_status), (calc_staged, calc_status) = done["results"], done["scores"]

    stored = wh.counts([("presentation", n) for n in MAINTAINED[len(D.ALL):]])
    rows += [
        (file_date, "race_results", None, rr_staged, stored["race_results"], rr_status, load_time),
        (file_date, "driver_standings", None, None, stored["driver_standings"], "recomputed", load_time),
        (file_date, "constructor_standings", None, None, stored["constructor_standings"], "recomputed", load_time),
        (file_date, "calculated_race_results", None, calc_staged, stored["calculated_race_results"], calc_status,
         load_time),
    ]
    wh.spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(_ledger_path(wh))
    return rows


def incremental_refresh(
    wh: Warehouse,
    landing: Landing,
    dates: list[str] | None = None,
    data_source: str = ingest.DEFAULT_SOURCE,
) -> DataFrame:
    """Apply drops in ascending date order, skipping dates without a drop.

    Returns one row per applied date and maintained table:
    ``file_date, table_name, stored_rows``.
    """
    available = landing.dates()
    wanted = sorted(set(available if dates is None else dates) & set(available))
    done = completed_dates(wh)
    for d in wanted:
        if d not in done:
            refresh_date(wh, landing, d, data_source)
    if wh.exists("presentation", "race_results"):
        presentation.rebuild_driver_team_standings(wh)
    return (
        ledger(wh)
        .filter(F.col("file_date").isin(wanted))
        .select("file_date", "table_name", "stored_rows")
    )


def reset_layers(wh: Warehouse) -> None:
    """Empty the raw, processed and presentation layers and the run ledger."""
    from pitwall.operators import fs

    for layer in ("raw", "processed", "presentation"):
        wh.drop_layer(layer)
    fs.delete_owned(wh.spark, _ledger_path(wh))


def full_reload(wh: Warehouse, landing: Landing, data_source: str = ingest.DEFAULT_SOURCE) -> DataFrame:
    """Empty every layer, then reload all drops in date order.

    Returns ``table_name, stored_rows``: each maintained table's final size.
    """
    reset_layers(wh)
    incremental_refresh(wh, landing, None, data_source)
    ingest.declare_processed(wh)
    presentation.declare_presentation(wh)
    stored = wh.counts([("processed" if n in D.BY_NAME else "presentation", n) for n in MAINTAINED])
    return wh.spark.createDataFrame([(n, stored[n]) for n in MAINTAINED], "table_name STRING, stored_rows BIGINT")


def ingest_batch(
    wh: Warehouse,
    landing: Landing,
    file_date: str,
    data_source: str = ingest.DEFAULT_SOURCE,
) -> DataFrame:
    """Load all eight datasets of one drop; a date without a drop changes nothing.

    Returns ``table_name, drop_rows, stored_rows`` (empty for a missing drop).
    """
    schema = "table_name STRING, drop_rows BIGINT, stored_rows BIGINT"
    if not landing.has_drop(file_date):
        return wh.spark.createDataFrame([], schema)
    reports = ingest.load_drop(wh, landing, file_date, data_source)
    return wh.spark.createDataFrame([(r.table_name, r.drop_rows, r.stored_rows) for r in reports], schema)
