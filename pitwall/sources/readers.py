"""File readers for raw drops and catalog tables over raw files.

Every typed reader takes a declared schema: inference costs an extra pass over
the data and makes types depend on the contents.  Spark's default parse mode
applies, so a value of the wrong type becomes NULL and its row is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Column with the text of records that can't be read.
BROKEN = "broken_record"


def scan_csv_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header row; columns bind to the schema by position."""
    return spark.read.schema(schema).option("header", True).csv(path)


def scan_csv_multifile(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headerless CSV parts read as one table; ``path`` is a folder or a glob."""
    return spark.read.schema(schema).option("recursiveFileLookup", not _is_glob(path)).csv(path)


def scan_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """CSV without a schema: string columns ``_c0, _c1, ...``, header kept as data."""
    return spark.read.csv(path)


def scan_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """One JSON object per line; a broken line becomes an all-NULL row.

    The schema may be a ``StructType`` or a DDL string and may nest structs.
    """
    return spark.read.schema(schema).json(path)


def scan_json_multiline(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """JSON documents spanning many lines (an array of objects per file).

    Such files cannot be split, so each file is read by one task; a drop is
    therefore delivered as many bounded files rather than one large one.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("recursiveFileLookup", not _is_glob(path))
        .json(path)
    )


def scan_json_checked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One JSON object per line, with ``file_name`` and, for a line that can't be read in full, its text in ``BROKEN``."""
    checked = T.StructType([*schema.fields, T.StructField(BROKEN, T.StringType())])
    reader = spark.read.schema(checked).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", BROKEN)
    return reader.json(path).select("*", F.col("_metadata.file_name").alias("file_name"))


def scan_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with the schema inferred from all records, to see what a source really holds."""
    return spark.read.json(path)


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet folder or file, with partition discovery."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def scan_table(spark: SparkSession, name_or_path: str, fmt: str = "parquet") -> DataFrame:
    """Current state of a stored table, by catalog name or by path."""
    if "/" in name_or_path:
        return spark.read.format(fmt).load(name_or_path)
    return spark.table(name_or_path)


def _is_glob(path: str) -> bool:
    return any(ch in path for ch in "*?[{")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _options(opts: dict) -> str:
    body = ", ".join(f"{k} '{v}'" for k, v in opts.items())
    return f"OPTIONS ({body})" if body else ""


def external_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    fmt: str,
    options: dict | None = None,
) -> None:
    """Register files in place as a catalog table with a declared schema.

    Nothing is copied; dropping the table leaves the files where they are.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({_ddl(schema)}) USING {fmt} {_options(options or {})} "
        f"LOCATION '{location}'"
    )


def external_csv_table(
    spark: SparkSession, name: str, schema: T.StructType, location: str, header: bool = True, **options
) -> None:
    """A CSV table queried in place (``CREATE TABLE ... USING csv``)."""
    external_table(spark, name, schema, location, "csv", {"header": str(header).lower(), **options})


def external_json_table(
    spark: SparkSession, name: str, schema: T.StructType, location: str, multiline: bool = False, **options
) -> None:
    """A JSON table queried in place: flat, nested or multi-line."""
    external_table(spark, name, schema, location, "json", {"multiLine": str(multiline).lower(), **options})
