"""Small file-system operations through Hadoop's FileSystem API, so they work on any store
Spark can write to (local, HDFS, object stores). They never touch data rows."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job created earlier in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename_endings(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Give the files in ``folder`` whose names end in ``old`` the ending ``new`` instead."""
    for name in list_names(spark, folder):
        if name.endswith(old) and not name.startswith((".", "_")):
            fs, source = _fs(spark, f"{folder}/{name}")
            target = _fs(spark, f"{folder}/{name.removesuffix(old)}{new}")[1]
            if not fs.rename(source, target):
                raise OSError(f"cannot rename {source} to {target}")
