"""Batch readers for the stored tables.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
It is read with its declared schema from :mod:`eventide.schemas`, so column
pruning and filter push-down reach the Parquet scan and no schema inference
pass runs over the data.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventide import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Read one stored table with a declared schema.

    ``fmt`` and ``options`` pass through to ``spark.read`` so the same jobs
    run over other formats a deployment has connectors for.  With
    ``missing_ok`` a table that has not been written yet reads as an empty
    DataFrame of its schema (a fresh deployment's count tables, say).
    """
    schema = schema or schemas.TABLE_SCHEMAS[name]
    reader = spark.read.format(fmt).schema(schema).options(**(options or {}))
    path = table_path(root, name) if fmt == "parquet" else f"{root.rstrip('/')}/{name}"
    try:
        return reader.load(path).select(*schema.fieldNames())
    except AnalysisException as exc:
        if missing_ok and exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def read_feed(spark: SparkSession, root: str, **kw) -> DataFrame:
    """The raw feed, spread over the cluster's cores (see :func:`spread`)."""
    return spread(read_table(spark, root, "event_feed", schemas.FEED, **kw))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Parquet splits a file only at row-group boundaries, so a feed written as
    one large row group is read by a single task, and every body would then
    be parsed by one core.  Such a scan is redistributed round-robin before
    the CPU-heavy work; a scan that is already wide (the usual case for a
    large table of many files) is left alone and costs no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_log(spark: SparkSession, root: str, **kw) -> DataFrame:
    return read_table(spark, root, "event_log", schemas.LOG, **kw)


def read_changes(spark: SparkSession, root: str, **kw) -> DataFrame:
    return read_table(spark, root, "log_changes", schemas.CHANGES, **kw)


def read_count_table(spark: SparkSession, root: str, name: str, **kw) -> DataFrame:
    """``event_counts``, ``running_count`` or ``sliding_count``."""
    return read_table(spark, root, name, schemas.COUNT_TABLE, **kw)


def register_tables(spark: SparkSession, root: str, names=None, aliases: dict | None = None) -> list[str]:
    """Register stored tables as temporary views so SQL can name them.

    ``names`` defaults to every known table present under ``root``; ``aliases``
    maps a table to the view name it should be known by (the event log is
    queried as ``events``, for instance).  Views are lazy: registering reads
    only file metadata.
    """
    aliases = aliases or {}
    registered = []
    for name in names or schemas.TABLE_SCHEMAS:
        try:
            df = read_table(spark, root, name)
        except AnalysisException as error:
            if names or error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        view = aliases.get(name, name)
        df.createOrReplaceTempView(view)
        registered.append(view)
    return registered
