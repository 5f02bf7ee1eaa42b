"""Small file-system helpers through Hadoop's FileSystem API.

Going through Hadoop keeps them valid for any store Spark can write to
(local disk, HDFS, object stores), not just the driver's local disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty if it is absent."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def size(spark: SparkSession, path: str) -> int:
    """Bytes in a folder and all below it; 0 if it is absent."""
    fs, p = _fs_and_path(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def delete_owned(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same run (staging, emptied partitions)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def move_owned(spark: SparkSession, path: str, to: str) -> None:
    """Move a folder this library created in the same run to a place that is still free."""
    fs, source = _fs_and_path(spark, path)
    _, target = _fs_and_path(spark, to)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"{path} can't be moved to {to}")


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (for example a recorded cutoff)."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    jvm = spark._jvm
    data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return str(data)
