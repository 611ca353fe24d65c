"""Later writes to the event log, applied as an upsert keyed by the log key.

A change replaces all non-key columns of its key (nulls included); among the
changes of one key the greatest (written_at, change_seq) wins.  The latest
change per key is found with an aggregate (partial per task).  The log's rows
without a change are kept as they are, and the changes are added.  Few changes
are broadcast, so the log isn't shuffled.  Otherwise the key, which holds a UUID,
spreads the join evenly however skewed customers are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.schemas import LOG, LOG_KEY

_VALUES = ("event_ts", "event_type", "staff_id")


def latest_changes(changes: DataFrame) -> DataFrame:
    """One row per changed key with the values of its winning write."""
    winner = F.max_by(F.struct(*_VALUES), F.struct("written_at", "change_seq"))
    latest = changes.groupBy(*LOG_KEY).agg(winner.alias("__w"))
    return latest.select(*LOG_KEY, *[F.col(f"__w.{c}").alias(c) for c in _VALUES])


def upsert_log(log: DataFrame, changes: DataFrame) -> DataFrame:
    """The log with the latest change of every key applied; new keys added.

    Idempotent: applying the same changes to the output gives the output.
    """
    latest = latest_changes(changes)
    kept = log.join(latest.select(*LOG_KEY), list(LOG_KEY), "left_anti")
    return kept.select(*LOG.fieldNames()).unionByName(latest.select(*LOG.fieldNames()))


def type_count_changes(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Per-type count adjustments that the changes make to the log.

    Rows (event_type, delta): -1 for the stored type of every changed key that
    is in the log, +1 for the type its latest change gives it.  Adding these
    to the log's per-type counts gives the counts of the upserted log without
    materialising it: only the changed keys meet the log in a join, which the
    planner may run as a size-checked broadcast of the changes.
    """
    latest = latest_changes(changes)
    stored = log.select(*LOG_KEY, "event_type").join(latest.select(*LOG_KEY), list(LOG_KEY), "left_semi")
    removed = stored.select("event_type", F.lit(-1).cast("long").alias("delta"))
    added = latest.select("event_type", F.lit(1).cast("long").alias("delta"))
    return removed.unionByName(added)


def log_versions(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every stored event, with the time from which and until which it was valid.

    The stored row is a key's first version, from its ``event_ts`` on; each change, in the order of
    ``written_at`` and ``change_seq``, begins another.  ``valid_to`` is null for the latest.
    """
    none = F.lit(None)
    rows = (log.select(*LOG_KEY, F.col("event_ts").alias("valid_from"), none.cast("timestamp").alias("written_at"),
                       none.cast("bigint").alias("change_seq"), "event_type", "staff_id")
            .union(changes.select(*LOG_KEY, "written_at", "written_at", "change_seq", "event_type", "staff_id")))
    order = Window.partitionBy(*LOG_KEY).orderBy("written_at", "change_seq")  # the stored row's nulls come first
    return rows.select(*LOG_KEY, F.row_number().over(order).alias("version"), "valid_from",
                       F.lead("valid_from").over(order).alias("valid_to"), "event_type", "staff_id")


def as_of(versions: DataFrame, when: str) -> DataFrame:
    """The version of each event that was valid at a time."""
    at = F.lit(when).cast("timestamp")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def log_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns one log into another: rows ``added``, ``removed`` or ``changed``, nulls compared like values.

    Columns: ``change`` and those of the log, with the new values (the old ones of a removed row).
    Both logs meet in one grouping by key, which holds a UUID and so spreads evenly.
    """
    values = F.struct(*_VALUES)
    none = F.lit(None).cast(old.select(values.alias("v")).schema["v"].dataType)
    both = (old.select(*LOG_KEY, values.alias("before"), none.alias("after"))
            .union(new.select(*LOG_KEY, none, values)).groupBy(*LOG_KEY).agg(F.max("before").alias("before"), F.max("after").alias("after")))
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
              .when(~F.col("before").eqNullSafe(F.col("after")), "changed"))
    now = F.coalesce("after", "before").alias("now")
    return (both.select(change.alias("change"), *LOG_KEY, now).where("change is not null")
            .select("change", *LOG_KEY, *[F.col(f"now.{c}").alias(c) for c in _VALUES]))


def apply_difference(log: DataFrame, difference: DataFrame) -> DataFrame:
    """The log that :func:`log_difference` compared this one with."""
    columns = LOG.fieldNames()
    kept = log.join(difference.select(*LOG_KEY), list(LOG_KEY), "left_anti")
    return kept.select(*columns).union(difference.where("change != 'removed'").select(*columns))
