"""Table writers that never delete existing data.

``write_table`` refuses to write over an existing table.  ``append_batch``
adds one micro-batch's rows tagged with (run, batch_id); a replayed batch
appends identical rows again, and readers collapse such copies by that tag, so
replays and retried tasks change no result and nothing is ever overwritten.

A table that micro-batches append to for months would be read from ever more
files.  ``fold_batches`` therefore writes a snapshot of what all earlier batches came to.  It
also says which batches it holds, so readers pass over their files, and a held batch that is
written again changes nothing.  The writing query folds between two of its own
batches, so it never stops for it::

    <table>/span=<run>.<n>/                 rows of SPAN micro-batches
    <table>/_snapshots/<run>.<batch>.<id>/  what the batches before that one came to
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.sources.files import list_names

# Micro-batches that share a folder.  A table is folded once for each such folder, so
# readers open at most twice as many files and one snapshot.
SPAN = 100


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` as a new table at ``path``; fails if it already exists."""
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def append_batch(
    df: DataFrame, path: str, run: int, batch_id: int, fmt: str = "parquet", single_file: bool = False
) -> None:
    """Append one micro-batch's rows with its (run, batch_id) tag.

    ``single_file`` writes the rows as one file; use it for outputs bounded by
    a small key set (one row per event type), which would otherwise leave one
    tiny file per shuffle partition on every trigger.  It adds a shuffle of
    those few rows instead of narrowing the upstream stage, which for a
    stateful aggregation would serialise all its state-store partitions.
    """
    tagged = df.withColumn("run", F.lit(run).cast("long")).withColumn("batch_id", F.lit(batch_id).cast("long"))
    if single_file:
        tagged = tagged.repartition(1)
    tagged.write.format(fmt).mode("append").save(f"{path}/span={run}.{batch_id // SPAN}")


def _tagged(schema: StructType) -> StructType:
    return StructType(list(schema.fields)).add("run", "long").add("batch_id", "long")


def _snapshot(spark: SparkSession, path: str, schema: StructType, fmt: str) -> tuple[DataFrame, dict[int, int]]:
    """The rows of the latest whole snapshot, and the last batch of every run that it holds."""
    full = _tagged(schema)
    by_age = sorted(list_names(spark, f"{path}/_snapshots"), key=lambda n: [int(x) for x in n.split(".")[:2]])
    for name in reversed(by_age):
        folder = f"{path}/_snapshots/{name}"
        if "_SUCCESS" in list_names(spark, folder):
            rows = spark.read.format(fmt).schema(StructType(list(full.fields)).add("held", "boolean")).load(folder)
            held = {r.run: r.batch_id for r in rows.where("held").select("run", "batch_id").collect()}  # a row per run
            return rows.where(~F.col("held")).drop("held"), held
    return spark.createDataFrame([], full), {}


def _later(spark: SparkSession, path: str, schema: StructType, fmt: str, held: dict[int, int]) -> DataFrame:
    """Rows of the batches that the snapshot does not hold, from their folders only."""
    spans = [tuple(map(int, n[5:].split("."))) for n in list_names(spark, path) if n.startswith("span=")]
    spans = [(run, n) for run, n in spans if (n + 1) * SPAN - 1 > held.get(run, -1)]
    if not spans:
        return spark.createDataFrame([], _tagged(schema))
    rows = spark.read.format(fmt).schema(_tagged(schema)).load([f"{path}/span={run}.{n}" for run, n in sorted(spans)])
    for run in {run for run, _ in spans} & set(held):
        rows = rows.where((F.col("run") != run) | (F.col("batch_id") > held[run]))
    return rows


def read_batches(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read an ``append_batch`` table: its latest snapshot and the rows written since.

    An unwritten table reads as empty.
    """
    rows, held = _snapshot(spark, path, schema, fmt)
    later = _later(spark, path, schema, fmt, held)
    return rows.unionByName(later) if held else later


def fold_batches(spark: SparkSession, path: str, schema: StructType, reduce: Callable[[DataFrame], DataFrame],
                 run: int, batch_id: int, fmt: str = "parquet", single_file: bool = False) -> None:
    """Write a snapshot of everything before ``batch_id`` of ``run``.

    Only the query that writes the table may call this, while it handles that batch: its earlier
    batches are then complete, and so are earlier runs.  ``reduce`` takes the table's rows with their ``run`` and
    ``batch_id`` and returns fewer rows with the same columns that mean the same.
    """
    rows, held = _snapshot(spark, path, schema, fmt)
    later = _later(spark, path, schema, fmt, held).where((F.col("run") < run) | ((F.col("run") == run) & (F.col("batch_id") < batch_id)))
    held |= {r.run: r.last for r in later.groupBy("run").agg(F.max("batch_id").alias("last")).collect()}
    held[run] = max(batch_id - 1, held.get(run, -1))
    marks = spark.createDataFrame([(r, b, True) for r, b in held.items()], "run bigint, batch_id bigint, held boolean")
    kept = reduce(rows.unionByName(later)).withColumn("held", F.lit(False))
    snapshot = kept.unionByName(marks, allowMissingColumns=True)
    if single_file:
        snapshot = snapshot.repartition(1)
    snapshot.write.format(fmt).mode("errorifexists").save(f"{path}/_snapshots/{run}.{batch_id}.{uuid.uuid4().hex}")
