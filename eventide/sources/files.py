"""Questions to the file system that holds the tables, asked through Spark so that any store it reads will do."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    fs, hpath = _located(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``; none if it does not exist."""
    fs, hpath = _located(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
