"""The three stored count tables and how new results combine with them.

* ``event_counts`` is a durable counter: new counts add to the stored ones.
* ``running_count`` keeps the last running count written per type.
* ``sliding_count`` keeps the last window count written per type, so a type
  that goes quiet keeps its old value.

Nothing is ever deleted: types without new results keep their stored rows.
Count tables hold one row per event type, so these merges are small joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_counts(stored: DataFrame, increments: DataFrame, key: str = "event_type") -> DataFrame:
    """Counter semantics: stored count (0 if absent) plus the increments."""
    inc = increments.groupBy(key).agg(F.sum("count").alias("__inc"))
    merged = stored.join(inc, key, "full_outer")
    total = F.coalesce(F.col("count"), F.lit(0)) + F.coalesce(F.col("__inc"), F.lit(0))
    return merged.select(key, total.cast("long").alias("count"))


def replace_counts(stored: DataFrame, latest: DataFrame, key: str = "event_type") -> DataFrame:
    """Last-write semantics: a new value replaces the stored one per key."""
    new = latest.select(key, F.col("count").alias("__new"))
    merged = stored.join(new, key, "full_outer")
    return merged.select(key, F.coalesce(F.col("__new"), F.col("count")).cast("long").alias("count"))


def labelled(tables: dict[str, DataFrame]) -> DataFrame:
    """Union of count tables with a ``table_name`` column."""
    parts = [df.select(F.lit(name).alias("table_name"), "event_type", "count") for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
