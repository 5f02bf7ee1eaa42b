"""Where raw drops arrive, and how one drop is read.

Two layouts are supported:

* ``ParquetLanding``: one Parquet table per dataset (``<root>/<name>.parquet``)
  holding every drop, with the drop date in ``file_date``.  A drop is a
  filter on ``file_date`` that Spark pushes into the Parquet scan.
* ``TextLanding``: the classic weekly folders ``<root>/<yyyy-MM-dd>/`` with
  CSV and JSON files (``circuits.csv``, ``drivers.json``, the ``lap_times``
  folder of CSV parts, ...).  The drop date comes from the folder name.

Both return the raw column names and declared types plus ``file_date``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import fs
from pitwall.sources import readers
from pitwall.sources.datasets import ALL, Dataset

_DATE_FOLDER = re.compile(r"^\d{4}-\d{2}-\d{2}$")


class Landing:
    """A source of dated raw drops."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._dates: list[str] | None = None

    def table(self, ds: Dataset) -> DataFrame:  # pragma: no cover - interface
        raise NotImplementedError

    def drop(self, ds: Dataset, file_date: str) -> DataFrame:
        """Rows of one dataset in one drop."""
        return self.table(ds).filter(F.col("file_date") == F.lit(file_date))

    def dates(self) -> list[str]:  # pragma: no cover - interface
        raise NotImplementedError

    def drop_counts(self, file_date: str) -> dict[str, int]:
        """Rows per dataset in one drop, counted in a single job."""
        frames = [self.drop(ds, file_date).select(F.lit(ds.name).alias("t")) for ds in ALL]
        union = frames[0]
        for f in frames[1:]:
            union = union.unionByName(f)
        out = {ds.name: 0 for ds in ALL}
        for row in union.groupBy("t").count().collect():
            out[row["t"]] = int(row["count"])
        return out

    def has_drop(self, file_date: str) -> bool:
        return file_date in set(self.dates())


class ParquetLanding(Landing):
    """One Parquet table per dataset, every drop in it, tagged by ``file_date``."""

    def path(self, ds: Dataset) -> str:
        return f"{self.root}/{ds.name}.parquet"

    def table(self, ds: Dataset) -> DataFrame:
        return readers.scan_parquet(self.spark, self.path(ds), ds.landing_schema)

    def dates(self) -> list[str]:
        if self._dates is None:
            self._dates = self._scan_dates()
        return list(self._dates)

    def _scan_dates(self) -> list[str]:
        # One row per (dataset, date) after partial aggregation, so the
        # collected list is bounded by the number of weekly drops.
        frames = [self.table(ds).select("file_date").distinct() for ds in ALL if fs.exists(self.spark, self.path(ds))]
        if not frames:
            return []
        union = frames[0]
        for f in frames[1:]:
            union = union.unionByName(f)
        rows = union.distinct().filter(F.col("file_date").isNotNull()).collect()
        return sorted(r.file_date for r in rows)


class TextLanding(Landing):
    """Weekly folders of CSV and JSON files, ``<root>/<file_date>/...``."""

    def drop_path(self, ds: Dataset, file_date: str) -> str:
        return f"{self.root}/{file_date}/{ds.text_path}"

    def drop(self, ds: Dataset, file_date: str) -> DataFrame:
        path = self.drop_path(ds, file_date)
        if not fs.exists(self.spark, path):
            return self.spark.createDataFrame([], ds.landing_schema)
        if ds.text_format == "csv":
            if ds.text_path.endswith(".csv"):
                df = readers.scan_csv_header(self.spark, path, ds.raw_schema)
            else:
                df = readers.scan_csv_multifile(self.spark, path, ds.raw_schema)
        elif ds.text_options.get("multiLine") == "true":
            df = readers.scan_json_multiline(self.spark, path, ds.raw_schema)
        else:
            df = readers.scan_json_lines(self.spark, path, ds.raw_schema)
        return df.withColumn("file_date", F.lit(file_date))

    def table(self, ds: Dataset) -> DataFrame:
        frames = [self.drop(ds, d) for d in self.dates()]
        if not frames:
            return self.spark.createDataFrame([], ds.landing_schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def dates(self) -> list[str]:
        return sorted(n for n in fs.list_names(self.spark, self.root) if _DATE_FOLDER.match(n))


def open_landing(spark: SparkSession, root: str) -> Landing:
    """Pick the layout from what the folder holds."""
    if any(fs.exists(spark, f"{root.rstrip('/')}/{ds.name}.parquet") for ds in ALL):
        return ParquetLanding(spark, root)
    return TextLanding(spark, root)
