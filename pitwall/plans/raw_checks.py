"""Look at raw JSON drops before they are loaded: fields that changed, and records that can't be read."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators import fs
from pitwall.operators.parallel import side_by_side
from pitwall.operators.tables import Warehouse, stage
from pitwall.plans import ingest
from pitwall.sources import datasets as D
from pitwall.sources import readers
from pitwall.sources.landing import TextLanding

DRIFT = "file_date STRING, field STRING, change STRING, declared_type STRING, found_type STRING, records BIGINT"


def _kind(dtype: T.DataType) -> str:
    """``text``, ``number`` or, for anything else, Spark's name of the type."""
    if isinstance(dtype, T.StringType | T.DateType | T.TimestampType):
        return "text"
    return "number" if isinstance(dtype, T.NumericType) else dtype.typeName()


def schema_drift(spark: SparkSession, path: str, declared: T.StructType) -> list[tuple]:
    """Fields of the JSON records at ``path`` that deviate: ``field, change, declared_type, found_type, records``.

    Types are inferred from all records.  A field that is text in some records and a
    number in others counts as text.
    """
    found = readers.scan_json_inferred(spark, path)
    held = found.agg(*[F.count(F.col(f"`{name}`")).alias(name) for name in found.columns]).first().asDict() if found.columns else {}
    expected = {f.name: _kind(f.dataType) for f in declared.fields}
    actual = {f.name: _kind(f.dataType) for f in found.schema.fields if held[f.name]}
    rows = [(name, "added", None, kind, held[name]) for name, kind in actual.items() if name not in expected]
    for name, kind in expected.items():
        if name not in actual:
            rows.append((name, "missing", kind, None, 0))
        elif actual[name] != kind:
            rows.append((name, "retyped", kind, actual[name], held[name]))
    return rows


def drift_by_drop(landing: TextLanding, ds: D.Dataset) -> DataFrame:
    """The deviating fields of every drop's file; only field names and counts reach the driver."""
    dates = [d for d in landing.dates() if fs.exists(landing.spark, landing.drop_path(ds, d))]
    found = side_by_side({d: partial(schema_drift, landing.spark, landing.drop_path(ds, d), ds.raw_schema) for d in dates})
    return landing.spark.createDataFrame([(d, *row) for d, rows in found.items() for row in rows], DRIFT)


def load_readable(wh: Warehouse, ds: D.Dataset, path: str, file_date: str) -> DataFrame:
    """Load the readable records of a drop's JSON lines and return the broken ones.

    Broken are lines that aren't a JSON object or hold a value of another type than
    declared.  They are kept, with their file's name and text, in the table
    ``raw.broken_<dataset>``, which has one partition per drop, and load no row.
    """
    broken_table = f"broken_{ds.name}"
    wh.declare("raw", broken_table, T.StructType([T.StructField(c, T.StringType()) for c in ("file_date", "file_name", "record")]), "file_date")
    staging = wh.staging(f"read-{ds.name}")
    try:
        read = readers.scan_json_checked(wh.spark, path, ds.raw_schema).withColumn("file_date", F.lit(file_date))
        # Each line is parsed once; both tables are taken from what was read.
        read = stage(wh.spark, read, staging)
        broken = read.filter(F.col(readers.BROKEN).isNotNull())
        wh.write(broken.select("file_date", "file_name", F.col(readers.BROKEN).alias("record")), "raw", broken_table,
                 partition_by="file_date", dynamic=True)
        readable = read.filter(F.col(readers.BROKEN).isNull()).drop(readers.BROKEN, "file_name")
        ingest.load_rows(wh, ds, readable, file_date)
    finally:
        fs.delete_owned(wh.spark, staging)
    return wh.read("raw", broken_table).filter(F.col("file_date") == file_date)
