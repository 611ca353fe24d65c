"""Per-customer event histories: filters, timelines and first/latest-n lists.

A customer's order is (event_ts, event_uuid, id), with text compared by code
point (Spark's binary string order), so id "10" sorts before "2".  Top-n lists
use ``row_number() <= n``, which Spark plans as a partial WindowGroupLimit in
every task before the shuffle: a hot customer contributes at most n rows per
task to the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.wire import encode_wire_array
from eventide.operators.ranking import DEFAULT_SEGMENT_ROWS, split_row_number
from eventide.schemas import LOG_FIELDS, LOG_ORDER


def _order(newest: bool):
    return [F.col(c).desc() if newest else F.col(c).asc() for c in LOG_ORDER]


def customer_filter(log: DataFrame, customer: str) -> DataFrame:
    """All rows of one customer (exact match), without the stamp columns."""
    return log.where(F.col("customer_id") == F.lit(customer)).select(*LOG_FIELDS)


def first_events(log: DataFrame, n: int = 5, newest: bool = False) -> DataFrame:
    """The first (or, with ``newest``, latest) ``n`` rows of every customer.

    Columns: customer_id, rn (int, 1 = first in the chosen direction), id,
    event_type, staff_id.
    """
    w = Window.partitionBy("customer_id").orderBy(*_order(newest))
    ranked = log.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= F.lit(n))
    return ranked.select("customer_id", F.col("rn").cast("int").alias("rn"), *LOG_FIELDS[1:])


def customer_events(log: DataFrame, customer: str, n: int = 5, newest: bool = False) -> DataFrame:
    """The first ``n`` rows of one customer, oldest first unless ``newest``."""
    picked = first_events(log.where(F.col("customer_id") == F.lit(customer)), n, newest)
    return picked.select("rn", *LOG_FIELDS)


# The first-n lookup of one customer as one statement with bound parameters;
# ``{log}`` stands for the event log DataFrame.
FIRST_EVENTS_OF_CUSTOMER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_ts, event_uuid, id) AS INT) AS rn,
       customer_id, id, event_type, staff_id
FROM (SELECT * FROM {log} WHERE customer_id = :customer
      ORDER BY event_ts, event_uuid, id LIMIT :n)
"""


def customer_events_sql(spark, log: DataFrame, customer: str, n: int = 5) -> DataFrame:
    """:func:`customer_events` as a parameterized SQL statement.

    The customer and the limit are bound as parameters, not spliced into the
    text, so one statement serves every lookup; the equality filter reaches
    the Parquet scan and the limit plans as a top-n sort.  The log is passed
    to the statement as a DataFrame, so no session-wide view name is taken.
    """
    return spark.sql(FIRST_EVENTS_OF_CUSTOMER_SQL, args={"customer": customer, "n": n}, log=log)


def customer_timeline(log: DataFrame, segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """Every row numbered by its position in its customer's history.

    Columns: customer_id, event_uuid, id, rn (bigint, from 1, no gaps).
    Hot customers are split across tasks; see :mod:`eventide.operators.ranking`.
    """
    numbered = split_row_number(log.select("customer_id", *LOG_ORDER), "customer_id", list(LOG_ORDER), "rn", segment_rows)
    return numbered.select("customer_id", "event_uuid", "id", F.col("rn").cast("long").alias("rn"))


def lookup_layout(docs: DataFrame) -> DataFrame:
    """Arrange per-customer rows for point lookups before writing them.

    Rows are range-partitioned and sorted by customer_id, so every file and
    row group covers a narrow id range and a ``customer_id = x`` read skips
    the rest by their min/max statistics instead of scanning the table.
    """
    return docs.repartitionByRange("customer_id").sortWithinPartitions("customer_id")


def lookup_customer(docs: DataFrame, customer: str) -> DataFrame:
    """Rows of one customer from a table written with :func:`lookup_layout`."""
    return docs.where(F.col("customer_id") == F.lit(customer))


def customer_history_json(log: DataFrame, n: int = 5) -> DataFrame:
    """Per customer, a JSON array of its latest ``n`` events, newest first.

    Each element is a wire-format object (customerId, id, eventType, staffId,
    nulls written as null), ready to serve a lookup without scanning the log.
    """
    latest = first_events(log, n, newest=True)
    grouped = latest.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct("rn", "customer_id", *LOG_FIELDS[1:]))).alias("__events")
    )
    return grouped.select("customer_id", encode_wire_array(F.col("__events")).alias("events"))
