"""Join rows to dimension values as they were known at the row's own date.

Snapshots repeat a dimension in every drop.  ``validity_intervals`` reduces them to
one row per key and unchanged period, which is usually one or two rows a key, and
``join_as_of`` finds the one period that holds a row's date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(snapshots: DataFrame, key: str, date: str, columns: list[str]) -> DataFrame:
    """``key``, ``columns``, ``valid_from`` (included) and ``valid_to`` (not included) of each period.

    A key's first period has no start and its last one no end (NULL), so that every
    date falls into exactly one.  A key missing from later snapshots keeps its last
    values.  Where one snapshot lists a key more than once, one of the rows counts.
    Rows without a key or date are left out.
    """
    rows = snapshots.filter(F.col(key).isNotNull() & F.col(date).isNotNull())
    listed = rows.groupBy(key, F.col(date).alias("at")).agg(F.min(F.struct(*columns)).alias("values"))
    # A key has one row per snapshot here: a small window, however many rows refer to the key.
    by_date = Window.partitionBy(key).orderBy("at")
    before = F.lag(F.struct("values")).over(by_date)
    changed = listed.withColumn("before", before).filter(F.col("before").isNull() | ~F.col("before.values").eqNullSafe(F.col("values")))
    return changed.select(
        key,
        *[F.col(f"values.{c}").alias(c) for c in columns],
        F.when(F.col("before").isNotNull(), F.col("at")).alias("valid_from"),
        F.lead("at").over(by_date).alias("valid_to"),
    )


def join_as_of(rows: DataFrame, intervals: DataFrame, key: str, date: str) -> DataFrame:
    """``rows`` with the values of ``intervals`` that held at ``date``.

    A row dated before its key's first snapshot, or without a date, gets the first
    known values; an unknown key gets NULLs.  No row is lost or repeated.
    """
    values = [c for c in intervals.columns if c not in (key, "valid_from", "valid_to")]
    periods = intervals.select(F.col(key).alias("__key"), "valid_from", "valid_to", *values)
    started = F.col("valid_from").isNull() | F.coalesce(F.col("valid_from") <= F.col(date), F.lit(False))
    ended = F.coalesce(F.col("valid_to") <= F.col(date), F.lit(False))
    return rows.join(periods, (F.col(key) == F.col("__key")) & started & ~ended, "left").drop("__key", "valid_from", "valid_to")
