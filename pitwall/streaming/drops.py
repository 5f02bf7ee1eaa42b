"""Apply weekly drops as their files land, with Structured Streaming.

A drop lands as a folder ``<source>/<file_date>/`` of any number of files.  A file
stream notes which drops have new files; a drop is applied once its folder holds
the marker ``_SUCCESS``, which Spark and Hadoop jobs write last.  So a drop whose
files arrive over several runs is merged as a whole, with the same batch code as
the weekly job, and drops are applied in ascending order.

Progress lives in the stream's checkpoint (which files were seen) and in two small
tables of the warehouse: drops that arrived and drops that were applied.  A stop at
any point neither loses nor repeats a drop, as each is merged on its keys.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import expressions as X
from pitwall.operators import fs
from pitwall.operators.tables import Warehouse
from pitwall.plans import ingest, refresh
from pitwall.sources import datasets as D
from pitwall.sources import readers
from pitwall.sources.landing import Landing

LEDGER_DDL = "stream STRING, file_date STRING, batch_id BIGINT"

#: The file whose presence tells that a drop's folder is complete.
MARKER = "_SUCCESS"


def _noted(wh: Warehouse, ledger: str, stream_name: str) -> dict[str, int]:
    """Drop dates noted in a ledger, each with its latest batch; one row per weekly drop reaches the driver."""
    path = f"{wh.root}/_runs/{ledger}"
    if not fs.exists(wh.spark, path):
        return {}
    rows = wh.spark.read.schema(LEDGER_DDL).parquet(path).filter(F.col("stream") == stream_name)
    return {r["file_date"]: r["batch_id"] for r in rows.groupBy("file_date").agg(F.max("batch_id").alias("batch_id")).collect()}


def _note(wh: Warehouse, ledger: str, rows: list[tuple[str, str, int]]) -> None:
    wh.spark.createDataFrame(rows, LEDGER_DDL).coalesce(1).write.mode("append").parquet(f"{wh.root}/_runs/{ledger}")


def run_drop_stream(
    spark: SparkSession,
    wh: Warehouse,
    stream_name: str,
    source_dir: str,
    ds: D.Dataset,
    checkpoint: str,
    apply: Callable[[DataFrame, str], None],
    files_per_batch: int = 1000,
) -> list[str]:
    """Note the drops that landed in ``source_dir``, apply the complete ones in date order and return their dates.

    Runs until the files present at start are seen (``availableNow``), which is how a
    scheduled job drains what landed since its last run.  Files that land after their
    drop was applied are reported and change nothing.
    """
    stream = (
        spark.readStream.schema(ds.landing_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .parquet(source_dir)
    )

    def arrived(batch: DataFrame, batch_id: int) -> None:
        dates = [r["file_date"] for r in batch.select("file_date").distinct().collect() if r["file_date"]]
        if dates:
            _note(wh, "arrived", [(stream_name, d, batch_id) for d in dates])

    query = (
        stream.select("file_date").writeStream.foreachBatch(arrived)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    seen, done, applied = _noted(wh, "arrived", stream_name), _noted(wh, "applied", stream_name), []
    for date in sorted(seen):
        folder = f"{source_dir}/{date}"
        if date in done:
            if seen[date] > done[date]:
                warnings.warn(f"{folder}: files landed after their drop was applied", stacklevel=2)
        elif fs.exists(spark, f"{folder}/{MARKER}"):
            rows = readers.scan_parquet(spark, folder, ds.landing_schema)
            apply(rows.filter(F.col("file_date") == date), date)
            _note(wh, "applied", [(stream_name, date, seen[date])])
            applied.append(date)
    return applied


def stream_ingest(
    spark: SparkSession,
    wh: Warehouse,
    source_dir: str,
    ds: D.Dataset,
    checkpoint: str,
    data_source: str = ingest.DEFAULT_SOURCE,
) -> DataFrame:
    """Merge each arriving drop of one fact dataset into its processed table."""

    def apply(rows: DataFrame, file_date: str) -> None:
        ingest.load_rows(wh, ds, rows, file_date, data_source, X.utc_now(), count_stored=False)

    run_drop_stream(spark, wh, f"ingest-{ds.name}", source_dir, ds, checkpoint, apply)
    return wh.read("processed", ds.name)


def stream_refresh(
    spark: SparkSession,
    wh: Warehouse,
    landing: Landing,
    signal_dir: str,
    checkpoint: str,
    data_source: str = ingest.DEFAULT_SOURCE,
) -> DataFrame:
    """Run the weekly refresh for each drop whose results files land in ``signal_dir``.

    The arrival of a drop's results starts that drop's refresh; the other
    datasets of the drop are read from the landing folder.
    """

    def apply(_rows: DataFrame, file_date: str) -> None:
        refresh.refresh_date(wh, landing, file_date, data_source)

    run_drop_stream(spark, wh, "refresh", signal_dir, D.RESULTS, checkpoint, apply)
    return wh.read("presentation", "driver_standings")
