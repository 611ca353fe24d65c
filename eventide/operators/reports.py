"""Reports over the stored event log: totals and per-type / per-customer counts.

Every count is an aggregate with a map-side partial step, so a hot event type
or customer is pre-combined in each task before the (small) shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The per-type report as SQL over the log registered as a view named `events`.
EVENTS_PER_TYPE_SQL = "select event_type, count(*) as type_count from events group by event_type"

_JSON_OPTS = {"ignoreNullFields": "false"}


def event_count(log: DataFrame) -> DataFrame:
    """One row: the number of stored rows (0 for an empty log)."""
    return log.agg(F.count(F.lit(1)).alias("count"))


def event_count_text(log: DataFrame) -> DataFrame:
    """One row: the number of stored rows as base-10 text."""
    return event_count(log).select(F.col("count").cast("string").alias("body"))


def group_count(log: DataFrame, key: str = "event_type") -> DataFrame:
    """Rows per distinct value of ``key`` (exact text; nulls form one group)."""
    return log.groupBy(key).agg(F.count(F.lit(1)).alias("count")).select(F.col(key).alias("event"), "count")


def group_count_sql(spark: SparkSession, log: DataFrame, view: str = "events") -> DataFrame:
    """The per-type report as a SQL statement over ``log`` registered as ``view``."""
    log.createOrReplaceTempView(view)
    return spark.sql(EVENTS_PER_TYPE_SQL.replace(" from events ", f" from {view} "))


def report_json(report: DataFrame) -> DataFrame:
    """One row whose ``body`` is the report as a JSON array of objects.

    The report has one row per event type, so the single document is as large
    as the number of types, not the number of events.  Empty report -> ``[]``.
    """
    items = F.array_sort(F.collect_list(F.struct("event", "count")))
    return report.agg(F.to_json(items, _JSON_OPTS).alias("body"))


def group_count_json(log: DataFrame) -> DataFrame:
    return report_json(group_count(log))


def customer_counts(log: DataFrame) -> DataFrame:
    """Rows per distinct customer_id."""
    return log.groupBy("customer_id").agg(F.count(F.lit(1)).alias("count"))
